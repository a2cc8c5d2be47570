"""Unsupervised topic modelling over the nouns in posts.

A single post has too few nouns to learn topics from, so latent Dirichlet allocation (LDA) runs on
one pseudo-document per noun, made of the nouns it co-occurs with (Zuo, Zhao and Xu, 2016). The
training set is therefore bounded by the vocabulary size, regardless of the number of posts.
Feature hashing bounds the model size without dropping any nouns. Topics are assigned and named
by joining on the original, unhashed nouns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.arrays import collect_in_order
from wordtide.functions.clock import MINUTE
from wordtide.operators.annotate import distinct_nouns
from wordtide.operators.windows import select_with_window_start
from wordtide.scaling.baskets import (
    symmetrize_pairs,
    frequent_pairs,
    deduplicate_baskets,
    with_support,
)
from wordtide.scaling.groups import first_per_group, top_k
from wordtide.scaling.joins import (
    Lookup,
    fits_broadcast,
    salted_join,
    hint_shuffle_join,
)
from wordtide.scratch import create_literal_df, materialize

# Only co-occurrences in excess of this multiple of the count expected by chance are used.
MIN_LIFT = 2
# LDA optimizes this prior during fitting. With Spark's much sparser default, documents lock onto
# a random topic in the first iteration, and unrelated topics stay merged.
INITIAL_CONCENTRATION = 0.7
# With far more hash buckets than nouns, most would be empty and their prior would dominate the data.
HASH_BUCKETS_PER_NOUN = 4

TOPIC_SHARES_SCHEMA = "window_start timestamp, topic int, leading_nouns string, posts bigint, share double"


def _noun_cooccurrences(bags: DataFrame, min_support: int) -> DataFrame:
    """Return each noun's co-occurring nouns as ``items``, repeated by strength of association.

    Posts with identical noun sets are deduplicated, so mass reposts cannot create their own topic.
    """
    baskets = deduplicate_baskets(bags).withColumn("weight", F.lit(1))
    pairs = frequent_pairs(with_support(baskets, min_support), min_support)
    expected_count = (
        F.col("a.support") / baskets.agg(F.count("*")).scalar() * F.col("b.support")
    )
    excess = F.col("weight") - MIN_LIFT * expected_count
    repeated_items = F.array_repeat(
        "partner.item", F.ceil(F.log2(1 + F.col("excess"))).cast("int")
    )
    return (
        symmetrize_pairs(
            pairs.withColumn("excess", excess).filter("excess > 0"), "noun", "partner"
        )
        .groupBy(F.col("noun.item").alias("noun"))
        .agg(F.flatten(F.collect_list(repeated_items)).alias("items"))
    )


def _assign_topics(bags: DataFrame, topic_weights: DataFrame) -> DataFrame:
    """Assign each bag the ``topic`` with the highest total noun weight, or null if there is none."""
    topic_weights = materialize(topic_weights.select("noun", "topic", "leaning"))
    bag_nouns = bags.select("bag", F.explode("items").alias("noun"))
    weighted_nouns = salted_join(
        bag_nouns,
        topic_weights,
        "noun",
        spread_by="bag",
        small=fits_broadcast(topic_weights),
    )
    totals = weighted_nouns.groupBy("bag", "topic").agg(
        F.round(F.sum("leaning"), 9).alias("total")
    )
    best_topics = first_per_group(
        totals, ["bag"], [F.desc("total"), F.asc("topic")]
    ).drop("total")
    return materialize(
        bags.drop("topic").join(hint_shuffle_join(best_topics), "bag", "left")
    )


def _noun_topic_distribution(assigned_bags: DataFrame) -> DataFrame:
    """Count bags per ``noun`` and ``topic``, with ``leaning`` as the share of the noun's total."""
    topic_nouns = assigned_bags.dropna(subset="topic").select(
        "topic", F.explode("items").alias("noun")
    )
    # A noun has one row per topic, so a plain window function is safe from skew here.
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("noun"))
    return (
        topic_nouns.groupBy("noun", "topic").count().withColumn("leaning", topic_share)
    )


def discover_topics(
    posts: DataFrame,
    tags: Lookup,
    *,
    topics: int = 30,
    size: timedelta = 10 * MINUTE,
    name_length: int = 5,
    max_features: int = 2**16,
    min_support: int = 3,
    iterations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the ``leading_nouns``, ``posts`` count and ``share`` for each window and ``topic``.

    Nouns are lower-cased and hashed into at most ``max_features`` buckets. Every post with a noun
    is assigned its most likely topic. Nouns too rare to have co-occurrences inherit the topics of
    the posts that contain them. Posts that still have no topic are counted under a null topic.
    """
    nouns = distinct_nouns(
        select_with_window_start(posts, size, "delivery_id", "text"), tags
    )
    bags = materialize(
        nouns.groupBy("delivery_id", "window_start")
        .agg(F.sort_array(F.collect_set(F.lower("noun"))).alias("items"))
        .groupBy("items", "window_start")
        .agg(F.count("*").alias("posts"))
        .withColumn("bag", F.monotonically_increasing_id())
    )
    # Sort the documents so that the fit is reproducible.
    cooccurrences = materialize(
        _noun_cooccurrences(bags, min_support).sortWithinPartitions("noun")
    )
    num_features = min(HASH_BUCKETS_PER_NOUN * cooccurrences.count(), max_features)
    if not num_features:
        return create_literal_df(posts.sparkSession, [], TOPIC_SHARES_SCHEMA)

    hashing_tf = HashingTF(
        inputCol="items", outputCol="features", numFeatures=num_features
    )
    documents = hashing_tf.transform(cooccurrences)
    model = LDA(
        k=topics,
        maxIter=iterations,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[INITIAL_CONCENTRATION],
    ).fit(documents)
    topic_mixture = F.posexplode(vector_to_array(F.col("topicDistribution"))).alias(
        "topic", "leaning"
    )
    topic_weights = model.transform(documents).select("noun", topic_mixture)
    first_pass = _assign_topics(
        bags, topic_weights.filter(F.col("leaning") >= 1 / topics)
    )
    noun_topics = materialize(_noun_topic_distribution(first_pass))
    assigned_bags = first_pass.dropna(subset="topic").unionByName(
        _assign_topics(first_pass.filter(F.col("topic").isNull()), noun_topics)
    )

    relevance_order = [(F.col("count") * F.col("leaning")).desc(), F.asc("noun")]
    topic_name = F.array_join(
        collect_in_order(F.col("noun"), F.col("rank")), " "
    ).alias("leading_nouns")
    topic_names = (
        top_k(noun_topics, ["topic"], relevance_order, name_length)
        .groupBy("topic")
        .agg(topic_name)
    )
    total_posts = F.sum("posts").over(Window.partitionBy("window_start"))
    return (
        assigned_bags.groupBy("window_start", "topic")
        .agg(F.sum("posts").alias("posts"))
        .join(F.broadcast(topic_names), "topic", "left")
        .select("window_start", "topic", "leading_nouns", "posts")
        .withColumn("share", F.col("posts") / total_posts)
    )
