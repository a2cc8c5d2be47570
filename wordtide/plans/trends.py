"""Batch queries for trending terms in posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import MINUTE
from wordtide.jobs.trends import backfill_trends, retag_trends, roll_up_trends
from wordtide.operators import charts, samples, trends
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder
from wordtide.sources.trend_tables import TrendTables


def _create_trend_tables(spark: SparkSession, workspace: Workspace) -> TrendTables:
    return TrendTables(spark, workspace.table("nouns"), workspace.table("adjectives"))


def noun_counts(spark: SparkSession, data_dir: str, size: timedelta) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return trends.noun_counts(data.posts(), data.tags(), size)


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nouns and adjectives per 30-second window in a single batch."""
    data = DataFolder(spark, data_dir)
    return trends.term_trends(data.posts(), data.tags())


def trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trend tables by post creation time, deduplicating redelivered messages."""
    data = DataFolder(spark, data_dir)
    tables = _create_trend_tables(spark, Workspace(spark))
    backfill_trends(data.texts("post_messages"), data.tags(), tables)
    return tables.read()


def retag_trend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lexicon edits to the stored trend tables and return the counts that changed."""
    data = DataFolder(spark, data_dir)
    tables = _create_trend_tables(spark, Workspace(spark))
    tables.add(term_trends(spark, data_dir))
    return retag_trends(
        data.texts("post_messages"),
        data.table("tag_lexicon"),
        data.table("lexicon_edits"),
        tables,
    )


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored trend tables to hourly and daily grain, with each term's peak."""
    workspace = Workspace(spark)
    tables = _create_trend_tables(spark, workspace)
    tables.add(term_trends(spark, data_dir))
    return roll_up_trends(tables, workspace.table("rollup")).read()


def top_terms_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 nouns and top 10 adjectives per 30-second window."""
    return charts.top_terms(term_trends(spark, data_dir))


def noun_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 nouns per 10-minute window, with rank changes from the previous window."""
    return charts.rank_movers(noun_counts(spark, data_dir, 10 * MINUTE), 10 * MINUTE)


def top_noun_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-filled, smoothed per-minute time series for the 100 most frequent nouns."""
    return charts.smoothed_series(noun_counts(spark, data_dir, MINUTE), MINUTE)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure noun vocabulary drift between consecutive 10-minute windows."""
    return charts.vocabulary_drift(
        noun_counts(spark, data_dir, 10 * MINUTE), 10 * MINUTE
    )


def trends_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-folded nouns and adjectives per language and 30-second window."""
    data = DataFolder(spark, data_dir)
    return trends.trends_by_language(data.posts(), data.tags())


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole hashtags per five-minute window, with distinct post and account counts."""
    return trends.hashtag_trends(DataFolder(spark, data_dir).posts())


def emoticon_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emoji and emoticons per 30-second window."""
    return trends.emoticon_trends(DataFolder(spark, data_dir).posts())


def noun_phrase_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count noun phrases of two or more words per hour."""
    data = DataFolder(spark, data_dir)
    return trends.noun_phrase_trends(data.posts(), data.tags())


def trend_account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per noun and 10-minute window, with the top account's share."""
    data = DataFolder(spark, data_dir)
    return trends.account_concentration(data.posts(), data.tags())


def noun_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly sentiment of the posts that mention each noun."""
    data = DataFolder(spark, data_dir)
    return trends.noun_sentiment(data.posts(), data.tags(), data.weights())


def sample_trend_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random posts for each of the top 100 nouns by post count."""
    data = DataFolder(spark, data_dir)
    return samples.sample_trend_posts(data.texts("post_messages"), data.tags())
