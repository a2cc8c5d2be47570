"""Queries that parse posts and annotate posts and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import annotate, entities, external
from wordtide.sources.data_folder import DataFolder


def _read_post_texts(data: DataFolder) -> DataFrame:
    return data.posts().select("delivery_id", "text")


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and language of every delivery that parses as a post."""
    return (
        DataFolder(spark, data_dir)
        .posts()
        .select("delivery_id", "publish_time", "text", "lang")
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens with their positions and UTF-16 offsets."""
    return annotate.tokenize(
        _read_post_texts(DataFolder(spark, data_dir)), offsets=True
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens with their part-of-speech tags."""
    data = DataFolder(spark, data_dir)
    return annotate.tag_tokens(annotate.tokenize(_read_post_texts(data)), data.tags())


def terms_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's nouns and adjectives as two arrays ordered by token position."""
    data = DataFolder(spark, data_dir)
    return annotate.terms_by_tag(_read_post_texts(data), data.tags())


def noun_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nouns in each post, excluding hash signs and URLs."""
    return annotate.noun_terms(tag_tokens(spark, data_dir))


def adjective_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjectives in each post."""
    return annotate.adjective_terms(tag_tokens(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's polarity, score and magnitude from the sentiment lexicon weights."""
    data = DataFolder(spark, data_dir)
    return annotate.sentiment(_read_post_texts(data), data.weights())


def post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's named entities, with mention counts and salience."""
    data = DataFolder(spark, data_dir)
    return entities.entities(_read_post_texts(data), data.gazetteer())


def analyze_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post with its nouns, adjectives, emoticons and polarity."""
    data = DataFolder(spark, data_dir)
    return annotate.analyze(_read_post_texts(data), data.tags(), data.weights())


def annotate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document, of any length, with tagged tokens, sentiment and entities."""
    data = DataFolder(spark, data_dir)
    return entities.annotate(
        data.texts("documents"), data.tags(), data.weights(), data.gazetteer()
    )


def external_model_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each post through the pluggable model interface, using the built-in example."""
    posts = _read_post_texts(DataFolder(spark, data_dir))
    return external.annotate_with_model(posts, external.open_surface_model)
