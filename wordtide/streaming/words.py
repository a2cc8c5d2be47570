"""Word counts from a topic of text lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import clock, text
from wordtide.functions.clock import MINUTE
from wordtide.operators.annotate import explode_item_counts
from wordtide.operators.windows import (
    TimestampMode,
    windowed_word_counts,
    to_word_count_rows,
)
from wordtide.operators.words import extract_words
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, sum_merge_sql
from wordtide.sources.tables import Layout, partition_by_hour
from wordtide.sources.topics import TIME_ATTRIBUTE
from wordtide.streaming.runner import Subscription

EVENT_TIME_WORDS = MergedLayout(
    "window_start timestamp, word string, count bigint, fallback_count bigint",
    sum_merge_sql("window_start, word", "count", "fallback_count"),
    partition_by_hour("window_start"),
)
REPLAYED_WORDS = MergedLayout(
    "window_start timestamp, word string, count bigint, first_event_ms bigint",
    """
    SELECT window_start, word, sum(count) AS count, min(first_event_ms) AS first_event_ms
    FROM parts GROUP BY ALL
    """,
    partition_by_hour("window_start"),
)
WORD_TOTALS = MergedLayout(
    "word string, count bigint, messages bigint, first_seen timestamp, last_seen timestamp",
    """
    SELECT word, sum(count) AS count, sum(messages) AS messages,
        min(first_seen) AS first_seen, max(last_seen) AS last_seen
    FROM parts GROUP BY word
    """,
)
SEEN_MESSAGES = Layout(
    "message_id bigint, publish_time timestamp", partition_by_hour("publish_time")
)


def windowed_words_layout(size: timedelta) -> MergedLayout:
    """Return a word count layout that buckets ``window_timestamp`` into windows of ``size``."""
    micros_sql = "unix_micros(parts.window_timestamp)"
    return MergedLayout(
        "word string, count bigint, window_timestamp timestamp",
        f"""
        SELECT word, sum(count) AS count, min(window_timestamp) AS window_timestamp
        FROM parts GROUP BY word, {micros_sql} - pmod({micros_sql}, {clock.to_micros(size)})
        """,
        partition_by_hour("window_timestamp"),
    )


def start_windowed_word_count(
    spark: SparkSession,
    subscription: Subscription,
    table: str,
    *,
    size: timedelta = MINUTE,
    stamp: TimestampMode = "earliest",
    allowed_delay: timedelta | None = None,
) -> StreamingQuery:
    """Count words per window of ``publish_time``.

    By default late lines update their window. With ``allowed_delay``, a window is appended once,
    when the watermark passes its end, and lines that arrive after that are dropped.
    """
    sink = subscription.sink(
        spark, table, windowed_words_layout(size), final=allowed_delay is not None
    )
    columns = ["publish_time", "value"]

    def count_words(lines_df: DataFrame) -> DataFrame:
        counts_df = windowed_word_counts(
            lines_df, F.col("publish_time"), size, allowed_delay
        )
        return to_word_count_rows(counts_df, size, stamp)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        sink.add(count_words(batch_df), journal)

    def write_closed_windows(batch_df: DataFrame, journal: BatchJournal) -> None:
        # Materialize even a replayed batch: the state store only advances if the batch is computed.
        sink.add(materialize(batch_df), journal)

    if allowed_delay is None:
        return subscription.consume(spark, columns, process_batch)
    lines_df = subscription.read_to_the_end(spark, columns)
    return subscription.start(count_words(lines_df), write_closed_windows)


def start_event_time_word_count(
    spark: SparkSession,
    subscription: Subscription,
    table: str,
    *,
    size: timedelta = MINUTE,
    time_attribute: str = TIME_ATTRIBUTE,
) -> StreamingQuery:
    """Count words per event-time window, using the timestamp attribute set by the publisher.

    A message with a missing or unparseable event time falls back to ``publish_time``;
    ``fallback_count`` is the part of each count that came from such messages.
    """
    sink = subscription.sink(spark, table, EVENT_TIME_WORDS)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        event_time = clock.from_time_attribute(F.col("attributes")[time_attribute])
        lines_df = batch_df.select(
            clock.window_start(F.coalesce(event_time, "publish_time"), size).alias(
                "window_start"
            ),
            event_time.isNull().alias("fell_back"),
            "value",
        )
        counts_df = (
            extract_words(lines_df)
            .groupBy("window_start", "word")
            .agg(
                F.count("*").alias("count"),
                F.count_if("fell_back").alias("fallback_count"),
            )
        )
        sink.add(counts_df, journal)

    return subscription.consume(
        spark, ["publish_time", "attributes", "value"], process_batch
    )


def start_replay_count(
    spark: SparkSession,
    subscription: Subscription,
    table: str,
    *,
    size: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Count replayed words by original event time, recording each word's first occurrence.

    Messages without an event time are dropped, since the replay time is not a meaningful fallback.
    """
    sink = subscription.sink(spark, table, REPLAYED_WORDS)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        event_time = clock.from_time_attribute(
            F.col("attributes")[TIME_ATTRIBUTE], before_epoch=True
        )
        counts_df = windowed_word_counts(batch_df, event_time, size)
        first_event_ms = F.unix_millis("earliest").alias("first_event_ms")
        sink.add(
            counts_df.select("window_start", "word", "count", first_event_ms), journal
        )

    return subscription.consume(spark, ["attributes", "value"], process_batch)


def start_running_word_totals(
    spark: SparkSession, subscription: Subscription, table: str
) -> StreamingQuery:
    """Maintain all-time totals per word, deduplicating on ``message_id`` with no time limit.

    Processed IDs are stored in ``<table>_seen``. A redelivery has the same ``publish_time`` as the
    original, so each batch only needs to read the hourly partitions that its messages fall in.
    """
    totals_sink = subscription.sink(spark, table, WORD_TOTALS)
    seen_table = subscription.table(spark, f"{table}_seen", SEEN_MESSAGES)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        seen_df = hint_shuffle_join(seen_table.read(seen_table.partitions_of(batch_df)))
        unseen_df = batch_df.dropDuplicates(["message_id"]).join(
            seen_df, "message_id", "left_anti"
        )
        unseen_df = journal.keep("unseen", unseen_df)
        totals_sink.add(_word_totals(unseen_df), journal)
        seen_table.append_once(unseen_df, journal)

    return subscription.consume(
        spark, ["message_id", "publish_time", "value"], process_batch
    )


def _word_totals(messages_df: DataFrame) -> DataFrame:
    words = text.words(F.col("value")).alias("items")
    word_counts_df = explode_item_counts(messages_df.select("publish_time", words))
    return WORD_TOTALS.merged(
        word_counts_df.withColumnsRenamed(
            {"item": "word", "uses": "count", "posts": "messages"}
        ).withColumns(
            {"first_seen": F.col("publish_time"), "last_seen": F.col("publish_time")}
        )
    )
