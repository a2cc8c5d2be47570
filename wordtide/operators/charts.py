"""Reports on windowed counts: top terms, rank changes, time series, drift, bursts and rollups.

``trends`` is the output of ``term_trends`` and ``counts`` is the output of ``noun_counts``, either
freshly computed or read from storage. Ranking ties are broken by term in code point order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.scaling.groups import sum_by, top_k
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scaling.ordering import with_row_number
from wordtide.scratch import materialize


def top_terms(trends: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top terms per window and tag, with their ``share`` of the group's total count."""
    trends = materialize(trends)
    totals = trends.groupBy("date", "tag").agg(F.sum("count").alias("total"))
    ranked_terms = top_k(
        trends, ["date", "tag"], [F.desc("count"), F.asc("term")], top_n
    )
    return ranked_terms.join(hint_shuffle_join(totals), ["date", "tag"]).select(
        "date",
        "tag",
        "rank",
        "term",
        "count",
        (F.col("count") / F.col("total")).alias("share"),
    )


def rank_movers(counts: DataFrame, size: timedelta, top_n: int = 20) -> DataFrame:
    """Return each window's top nouns, with their rank among all nouns in the previous window.

    A top noun can have any previous rank, so every noun must be ranked. One distributed sort
    assigns global row numbers, and ranks are derived from the offset to each window's first row.
    """
    sort_cols = [F.asc("window_start"), F.desc("count"), F.asc("noun")]
    numbered = with_row_number(counts, sort_cols, "number")
    previous = numbered.select(
        clock.shift(F.col("window_start"), size).alias("window_start"),
        "noun",
        "number",
        F.col("count").alias("before"),
    )
    previous_offsets = previous.groupBy("window_start").agg(
        F.min("number").alias("first")
    )
    top_nouns = top_k(numbered, ["window_start"], [F.asc("number")], top_n).drop(
        "number"
    )
    previous_rank = F.col("number") - F.col("first") + 1
    return (
        top_nouns.join(hint_shuffle_join(previous_offsets), "window_start", "left")
        .join(hint_shuffle_join(previous), ["window_start", "noun"], "left")
        .select(
            "window_start",
            F.col("rank").cast("bigint"),
            "noun",
            "count",
            previous_rank.alias("previous_rank"),
            F.coalesce("before", F.lit(0)).alias("previous_count"),
            (previous_rank - F.col("rank")).alias("climb"),
        )
    )


def top_noun_series(counts: DataFrame, top_n: int) -> DataFrame:
    """Return counts for the overall ``top_n`` nouns, zero-filled across all non-empty windows."""
    counts = materialize(counts)
    totals = counts.groupBy("noun").agg(F.sum("count").alias("total"))
    top_nouns = [
        row.noun for row in totals.orderBy(F.desc("total"), "noun").take(top_n)
    ]
    zero_counts = (
        counts.select("window_start")
        .distinct()
        .withColumn("noun", F.explode(F.lit(top_nouns).cast("array<string>")))
        .withColumn("count", F.lit(0))
    )
    observed_counts = counts.filter(F.col("noun").isin(top_nouns))
    return sum_by(observed_counts.unionByName(zero_counts), "noun", "window_start")


def noun_time_window() -> WindowSpec:
    """Return a window spec partitioned by noun and ordered by ``window_start`` in microseconds.

    A partition has at most one row per time window regardless of the noun's frequency, so its
    size is bounded by the time range.
    """
    return Window.partitionBy("noun").orderBy(F.unix_micros("window_start"))


def smoothed_series(
    counts: DataFrame, size: timedelta, top_n: int = 100, span: int = 10
) -> DataFrame:
    """Add a ``span``-window ``moving_mean`` and a ``running_total`` to ``top_noun_series``."""
    trailing_window = noun_time_window().rangeBetween(
        -clock.to_micros((span - 1) * size), Window.currentRow
    )
    return top_noun_series(counts, top_n).withColumns(
        {
            "moving_mean": F.sum("count").over(trailing_window) / span,
            "running_total": F.sum("count").over(noun_time_window()),
        }
    )


def vocabulary_drift(counts: DataFrame, size: timedelta) -> DataFrame:
    """Compare each window's nouns with those of the previous window.

    Returns the number of distinct ``nouns``, how many ``entered`` and ``dropped`` out, and the
    cosine ``similarity`` of the two count vectors, which is null if the previous window is empty.
    """
    start = F.col("window_start")
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    next_start = clock.shift(start, size)
    contributions = F.array(
        F.struct(start.alias("window_start"), count.alias("now"), zero.alias("before")),
        F.struct(
            next_start.alias("window_start"), zero.alias("now"), count.alias("before")
        ),
    )
    paired_counts = sum_by(
        counts.select("noun", F.inline(contributions)), "window_start", "noun"
    )
    current = F.col("now").cast("double")
    previous = F.col("before").cast("double")
    norm_product = F.sqrt(F.sum(current * current) * F.sum(previous * previous))
    return (
        paired_counts.groupBy("window_start")
        .agg(
            F.count_if(current > 0).alias("nouns"),
            F.count_if(previous == 0).alias("entered"),
            F.count_if(current == 0).alias("dropped"),
            F.try_divide(F.sum(current * previous), norm_product).alias("similarity"),
        )
        .filter(F.col("nouns") > 0)
    )


def detect_bursts(
    counts: DataFrame,
    size: timedelta,
    lookback: timedelta,
    min_count: int = 5,
    factor: int = 4,
) -> DataFrame:
    """Find windows where a noun reaches both ``min_count`` and ``factor`` times its ``baseline``.

    The baseline is the noun's mean count per window over the preceding ``lookback`` period.
    """
    num_windows = lookback // size
    lookback_window = noun_time_window().rangeBetween(-clock.to_micros(lookback), -1)
    return (
        counts.withColumn(
            "before", F.coalesce(F.sum("count").over(lookback_window), F.lit(0))
        )
        .filter(F.col("count") >= min_count)
        .filter(F.col("count") * num_windows >= F.col("before") * factor)
        .select(
            "window_start",
            "noun",
            "count",
            (F.col("before") / num_windows).alias("baseline"),
        )
    )


def hourly_rollup(trends: DataFrame) -> DataFrame:
    """Aggregate ``count``, ``active_windows`` and the peak window by wall-clock hour, tag and term.

    Ties for the peak are broken by earliest window.
    """
    windows = trends.withColumns(
        {
            "period_start": F.col("date"),
            "active_windows": F.lit(1),
            "peak_count": F.col("count"),
            "peak_date": F.col("date"),
        }
    )
    return _roll_up(windows, "hour", clock.HOUR)


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate the output of ``hourly_rollup`` to daily grain."""
    return _roll_up(hourly, "day", clock.DAY)


def _roll_up(periods: DataFrame, grain: str, size: timedelta) -> DataFrame:
    start = clock.period_start(F.col("period_start"), size).alias("period_start")
    peak = F.min(F.struct((-F.col("peak_count")).alias("negated_count"), "peak_date"))
    return (
        periods.groupBy(start, "tag", "term")
        .agg(
            F.sum("count").alias("count"),
            F.sum("active_windows").alias("active_windows"),
            (-peak["negated_count"]).alias("peak_count"),
            peak["peak_date"].alias("peak_date"),
        )
        .select(F.lit(grain).alias("grain"), "*")
    )
