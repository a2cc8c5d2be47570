"""Trending nouns and adjectives from a topic of JSON posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import MINUTE, TREND_WINDOW, TREND_ZONE
from wordtide.operators.annotate import tokenize
from wordtide.operators.posts import parse_posts
from wordtide.operators.trends import (
    filter_trend_terms,
    noun_counts,
    sliding_counts,
    term_trends,
)
from wordtide.operators.windows import with_local_date, windowed_counts, with_event_time
from wordtide.scaling.joins import Lookup
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, sum_merge_sql
from wordtide.sources.tables import partition_by_hour
from wordtide.streaming.runner import Subscription

SLIDING_NOUN_TRENDS = MergedLayout(
    "window_start timestamp, window_end timestamp, noun string, count bigint",
    sum_merge_sql("window_start, window_end, noun", "count"),
    partition_by_hour("window_start"),
)


def start_term_trends(
    spark: SparkSession,
    subscription: Subscription,
    tags: Lookup,
    noun_table: str,
    adj_table: str,
    *,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
    allowed_delay: timedelta | None = None,
) -> StreamingQuery:
    """Start the main job, which writes per-window noun and adjective counts to two tables.

    Each post is parsed and tagged once for both tables. By default a window is visible immediately
    and late posts update it. With ``allowed_delay``, Spark holds each window in its state store and
    appends it once, when the watermark passes its end; posts that arrive after that are dropped. In
    that mode, call ``Subscription.finish`` when the feed ends to close the remaining windows.
    """
    has_watermark = allowed_delay is not None
    trend_tables = subscription.trend_tables(
        spark, noun_table, adj_table, final=has_watermark
    )
    tags, columns = tags.snapshot(), ["publish_time", "value"]

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        trend_tables.add(term_trends(parse_posts(batch_df), tags, size, zone), journal)

    def write_closed_windows(batch_df: DataFrame, journal: BatchJournal) -> None:
        trend_tables.add(
            with_local_date(filter_trend_terms(batch_df.drop("earliest"), tags), zone),
            journal,
        )

    if allowed_delay is None:
        return subscription.consume(spark, columns, process_batch)
    messages_df = subscription.read_to_the_end(spark, columns)
    posts_df = with_event_time(parse_posts(messages_df), F.col("publish_time"))
    counts_df = windowed_counts(tokenize(posts_df), ["token"], size, allowed_delay)
    return subscription.start(counts_df, write_closed_windows)


def start_sliding_noun_trends(
    spark: SparkSession,
    subscription: Subscription,
    tags: Lookup,
    table: str,
    *,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Count nouns in sliding windows, which give smoother trends than tumbling windows."""
    sink, tags = subscription.sink(spark, table, SLIDING_NOUN_TRENDS), tags.snapshot()

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        counts_df = sliding_counts(
            noun_counts(parse_posts(batch_df), tags, slide), size, slide
        )
        sink.add(counts_df, journal)

    return subscription.consume(spark, ["publish_time", "value"], process_batch)
