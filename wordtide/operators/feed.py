"""Feed health metrics from a subscriber's delivery log, including messages that are not posts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.functions.clock import HOUR, MINUTE, SECOND, TREND_WINDOW
from wordtide.operators.posts import is_post, parse_messages
from wordtide.scaling.joins import Lookup
from wordtide.scaling.ordering import running_min, with_lag, with_running_aggregates
from wordtide.scratch import materialize

CANDIDATE_DELAY_SECONDS = (0, 5, 30, 120, 600, 1800)
LAG_PERCENTILES = (50, 95, 99)
UNKNOWN_COLLECTOR = "unknown"


def _lag_micros() -> Column:
    return F.unix_micros("receive_time") - F.unix_micros("publish_time")


def health_by_minute(deliveries: DataFrame) -> DataFrame:
    """Report volume, redeliveries, parse success, lag and the preceding gap per publish minute."""
    minute_metrics = (
        parse_messages(deliveries)
        .select(
            clock.window_start(F.col("publish_time"), MINUTE).alias("minute_start"),
            "message_id",
            "account_id",
            is_post().alias("is_post"),
            _lag_micros().alias("lag"),
        )
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_if("is_post").alias("posts"),
            F.max("lag").alias("max_lag_us"),
        )
    )
    epoch_minute = F.expr("unix_seconds(minute_start) div 60")
    return (
        with_lag(minute_metrics, [F.asc("minute_start")], epoch_minute, "previous")
        .withColumn("silent_minutes_before", epoch_minute - F.col("previous") - 1)
        .drop("previous")
    )


def estimate_watermark_drops(
    deliveries: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    size: timedelta = TREND_WINDOW,
) -> DataFrame:
    """Count the late deliveries dropped and the windows affected for each watermark delay.

    A window closes when the first message published at least the delay after its end is received;
    later arrivals for that window are dropped. Close times are computed from per-second
    aggregates, so the deliveries are scanned twice but never sorted.
    """
    if size % SECOND:
        raise ValueError(f"The window must last whole seconds, not {size}")
    arrivals = deliveries.select(
        clock.window_start(F.col("publish_time"), size).alias("window_start"),
        F.unix_seconds("publish_time").alias("second"),
        F.unix_micros("receive_time").alias("received"),
    )
    delays = list(dict.fromkeys(delay_seconds))
    close_times = Lookup.measured(
        materialize(_window_close_times(arrivals, delays, size)), "window_start"
    )
    received = F.col("received")
    drop_counts = [
        F.count_if(received > F.col(f"closed_{d}")).alias(f"lost_{d}") for d in delays
    ]
    window_counts = (
        close_times.attach(arrivals, F.col("window_start"))
        .groupBy("window_start")
        .agg(F.count("*").alias("deliveries"), *drop_counts)
    )

    def summarize_delay(delay: int) -> Column:
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"),
            F.coalesce(F.sum(f"lost_{delay}"), F.lit(0)).alias("lost"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("windows_hit"),
        )

    return window_counts.agg(
        F.array(*map(summarize_delay, delays)).alias("all")
    ).select(F.inline("all"))


def _window_close_times(
    arrivals: DataFrame, delays: Sequence[int], size: timedelta
) -> DataFrame:
    """Return each window's close time per delay as ``closed_<delay>``; null if it never closes."""
    earliest_arrivals = materialize(
        arrivals.groupBy("window_start", "second").agg(
            F.min("received").alias("received")
        )
    )
    thresholds = (
        earliest_arrivals.select("window_start")
        .distinct()
        .withColumn("delay", F.explode(F.lit(list(delays))))
        .withColumn(
            "second", F.unix_seconds("window_start") + size // SECOND + F.col("delay")
        )
    )
    # Sort by descending time, placing each threshold right after the arrivals for the same second.
    sort_order = [F.desc("second"), F.asc_nulls_first("delay")]
    timeline = with_running_aggregates(
        earliest_arrivals.unionByName(thresholds, allowMissingColumns=True),
        sort_order,
        closed=running_min(F.col("received")),
    )
    return timeline.groupBy("window_start").agg(
        *(
            F.max(F.when(F.col("delay") == d, F.col("closed"))).alias(f"closed_{d}")
            for d in delays
        )
    )


def delivery_lag(
    deliveries: DataFrame, size: timedelta = HOUR, accuracy: int = 2000
) -> DataFrame:
    """Compute delivery lag percentiles in seconds, per window and ``collector`` attribute.

    Each percentile is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    collector = F.coalesce(F.col("attributes")["collector"], F.lit(UNKNOWN_COLLECTOR))
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    quantiles = F.percentile_approx(
        _lag_micros() / clock.to_micros(SECOND), probabilities, accuracy
    )
    return deliveries.groupBy(
        clock.window_start(F.col("publish_time"), size).alias("window_start"),
        collector.alias("collector"),
    ).agg(
        F.count("*").alias("deliveries"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(LAG_PERCENTILES)
        ),
    )
