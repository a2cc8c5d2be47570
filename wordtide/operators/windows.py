"""Event time and tumbling window operators for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.operators.words import extract_words

TimestampMode = Literal["earliest", "start", "end"]


def with_event_time(df: DataFrame, event_time: Column) -> DataFrame:
    """Add an ``event_time`` column and drop the rows where it is null."""
    timestamped = df.withColumn("event_time", event_time.cast("timestamp"))
    return timestamped.filter(F.col("event_time").isNotNull())


def windowed_counts(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    allowed_delay: timedelta | None = None,
) -> DataFrame:
    """Count rows per key and ``event_time`` window: ``window_start``, ``count``, ``earliest``.

    On a stream, ``allowed_delay`` sets the watermark. In append mode each window is then emitted
    once, when the watermark passes its end, and rows that arrive later are dropped.
    """
    if df.isStreaming and allowed_delay is not None:
        df = df.withWatermark(
            "event_time", f"{clock.to_micros(allowed_delay)} microseconds"
        )
    window = F.window("event_time", f"{clock.to_micros(size)} microseconds")
    return (
        df.groupBy(window, *keys)
        .agg(F.count("*").alias("count"), F.min("event_time").alias("earliest"))
        .select(F.col("window.start").alias("window_start"), *keys, "count", "earliest")
    )


def windowed_word_counts(
    lines: DataFrame,
    event_time: Column,
    size: timedelta,
    allowed_delay: timedelta | None = None,
) -> DataFrame:
    """Compute ``windowed_counts`` per ``word``. Each word inherits its line's event time."""
    timestamped = with_event_time(lines, event_time).select("event_time", "value")
    return windowed_counts(extract_words(timestamped), ["word"], size, allowed_delay)


def to_word_count_rows(
    counts: DataFrame, size: timedelta, stamp: TimestampMode = "earliest"
) -> DataFrame:
    """Project windowed word counts to the table schema: ``word``, ``count``, ``window_timestamp``.

    ``stamp`` selects the word's earliest occurrence in the window, the window's start, or its last
    millisecond. All three fall inside the window, so the window can be derived from the row.
    """
    timestamp_by_mode = {
        "earliest": F.col("earliest"),
        "start": F.col("window_start"),
        "end": clock.shift(F.col("window_start"), size - timedelta(milliseconds=1)),
    }
    if stamp not in timestamp_by_mode:
        raise ValueError(
            f"stamp must be one of {sorted(timestamp_by_mode)}, not {stamp!r}"
        )
    return counts.select(
        "word", "count", timestamp_by_mode[stamp].alias("window_timestamp")
    )


def select_with_window_start(
    df: DataFrame, size: timedelta, *columns: str
) -> DataFrame:
    """Select the ``window_start`` of each row's ``publish_time``, followed by ``columns``."""
    start = clock.window_start(F.col("publish_time"), size)
    return df.select(start.alias("window_start"), *columns)


def with_local_date(df: DataFrame, zone: str = clock.TREND_ZONE) -> DataFrame:
    """Convert ``window_start`` to local time in ``zone`` and rename it to ``date``."""
    local_time = clock.to_local_time(F.col("window_start"), zone)
    return df.withColumn("window_start", local_time).withColumnRenamed(
        "window_start", "date"
    )
