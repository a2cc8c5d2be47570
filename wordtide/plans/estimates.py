"""Approximate queries computed from sketches, with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs.summaries import store_token_sketches, store_vocabulary_sketches
from wordtide.operators import feed, sketches
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct nouns and adjectives per ten minutes, hour and day."""
    data = DataFolder(spark, data_dir)
    table = Workspace(spark).table("sketches")
    sketch_table = store_vocabulary_sketches(data.posts(), data.tags(), table)
    return sketches.vocabulary_sizes(sketch_table.read())


def approx_noun_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that use each noun per hour."""
    data = DataFolder(spark, data_dir)
    return sketches.noun_reach(data.posts(), data.tags())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that account for at least 0.1% of all words in the documents."""
    return sketches.frequent_words(DataFolder(spark, data_dir).document_lines())


def approx_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sentiment term's hourly count from sketches built without the lexicon."""
    data = DataFolder(spark, data_dir)
    sketch_table = store_token_sketches(
        data.posts(), Workspace(spark).table("sketches")
    )
    return sketches.estimate_term_counts(
        sketch_table.read(), data.table("sentiment_lexicon")
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per hour and collector."""
    return feed.delivery_lag(DataFolder(spark, data_dir).table("post_messages"))
