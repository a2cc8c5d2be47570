"""Sessionize each hashtag's activity into episodes separated by an inactivity gap.

A *span* is one account's contribution to a period of activity: ``hashtag``, ``started_at``,
``ended_at``, ``account_id`` and ``posts``. Spans from different batches can be merged at any time
and in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import clock, text
from wordtide.operators.windows import select_with_window_start
from wordtide.scaling.joins import fits_broadcast, salted_join
from wordtide.scratch import materialize


def hashtag_spans(posts: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate posts into spans per tumbling window of length ``gap``.

    A window of this length cannot contain an episode boundary.
    """
    hashtag = F.explode(F.array_distinct(text.hashtags(F.col("text"))))
    hashtag_posts = posts.withColumn("hashtag", hashtag)
    return (
        select_with_window_start(
            hashtag_posts, gap, "hashtag", "account_id", "publish_time"
        )
        .groupBy("window_start", "hashtag", "account_id")
        .agg(
            F.min("publish_time").alias("started_at"),
            F.max("publish_time").alias("ended_at"),
            F.count("*").alias("posts"),
        )
        .drop("window_start")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans that are at most ``gap`` apart into one span per episode and account.

    Episode boundaries are detected on time slots rather than posts, so each hashtag's window
    partition has one row per slot even for hot hashtags. ``spans`` is scanned more than once.
    """
    slotted_spans = spans.withColumn(
        "slot", clock.window_start(F.col("started_at"), gap)
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy("slot")
    previous_end = F.max("end").over(
        hashtag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = previous_end.isNull() | (
        F.col("start") > clock.shift(previous_end, gap)
    )
    episodes = materialize(
        slotted_spans.groupBy("hashtag", "slot")
        .agg(F.min("started_at").alias("start"), F.max("ended_at").alias("end"))
        .withColumn("start", F.when(is_new_episode, F.col("start")))
        .withColumn("start", F.max("start").over(hashtag_window))
        .withColumn("end", F.max("end").over(Window.partitionBy("hashtag", "start")))
    )
    can_broadcast = fits_broadcast(episodes)
    return (
        salted_join(
            slotted_spans,
            episodes,
            "hashtag",
            "slot",
            spread_by="account_id",
            small=can_broadcast,
        )
        .drop("started_at", "ended_at")
        .withColumnsRenamed({"start": "started_at", "end": "ended_at"})
        .groupBy("hashtag", "started_at", "ended_at", "account_id")
        .agg(F.sum("posts").alias("posts"))
    )


def summarize_episodes(merged_spans: DataFrame) -> DataFrame:
    """Return one row per episode with its number of ``posts`` and distinct ``accounts``."""
    return merged_spans.groupBy("hashtag", "started_at", "ended_at").agg(
        F.sum("posts").alias("posts"), F.count("account_id").alias("accounts")
    )
