"""Co-occurrence and graph queries over words, entities and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import entities, relations
from wordtide.sources.data_folder import DataFolder


def adjective_noun_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adjectives that immediately precede each noun."""
    data = DataFolder(spark, data_dir)
    return relations.adjective_noun_pairs(data.posts(), data.tags())


def noun_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noun pairs that co-occur in at least three posts, with their lift."""
    data = DataFolder(spark, data_dir)
    return relations.noun_cooccurrence(data.posts(), data.tags())


def noun_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each noun's PageRank in the noun co-occurrence graph."""
    data = DataFolder(spark, data_dir)
    return relations.noun_centrality(data.posts(), data.tags())


def noun_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring nouns into stories (connected components)."""
    return relations.cluster_nouns(noun_cooccurrence(spark, data_dir))


def spread_sentiment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment for adjectives missing from the lexicon using label propagation."""
    data = DataFolder(spark, data_dir)
    return relations.propagate_sentiment(data.posts(), data.tags(), data.weights())


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count, depth and sentiment polarity of each reply thread."""
    data = DataFolder(spark, data_dir)
    return relations.summarize_reply_threads(
        data.texts("post_messages"), data.weights()
    )


def entity_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five adjectives that occur most often near each entity."""
    data = DataFolder(spark, data_dir)
    posts = data.posts().select("delivery_id", "text")
    return entities.entity_descriptors(posts, data.tags(), data.gazetteer())


def entity_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity pairs mentioned in the same post, with first-seen and last-seen times."""
    data = DataFolder(spark, data_dir)
    return entities.entity_comentions(data.posts(), data.gazetteer())
