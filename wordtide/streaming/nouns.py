"""Streaming noun analytics: burst alerts, first occurrences and a time-decayed leaderboard."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import clock
from wordtide.functions.clock import HOUR, MINUTE
from wordtide.operators.annotate import distinct_nouns, filter_noun_tokens, tokenize
from wordtide.operators.charts import detect_bursts
from wordtide.operators.posts import parse_posts
from wordtide.operators.trends import noun_counts
from wordtide.operators.windows import select_with_window_start
from wordtide.scaling.groups import top_k
from wordtide.scaling.joins import Lookup, broadcast_if_small
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, negate_counts, sum_merge_sql
from wordtide.sources.tables import Layout, partition_by_hour
from wordtide.streaming.runner import Subscription

NOUN_HISTORY = MergedLayout(
    "window_start timestamp, noun string, count bigint",
    sum_merge_sql("window_start, noun", "count"),
    partition_by_hour("window_start"),
)
LEADERBOARD = Layout("rank int, noun string, score double, as_of timestamp")


def _burst_alerts_layout(history: timedelta) -> MergedLayout:
    """Return the alerts layout, where a copy with a negated count retracts an outdated alert.

    A row with a null noun marks the first window of each batch, and the earliest marker gives the
    start of the feed. Alerts within ``history`` of that start are stored but hidden from readers.
    """
    return MergedLayout(
        "window_start timestamp, noun string, count bigint, baseline double",
        sum_merge_sql("window_start, noun, baseline", "count"),
        partition_by_hour("window_start"),
        visible=f"""
            noun IS NOT NULL AND unix_micros(window_start)
            >= (SELECT unix_micros(min(window_start)) + {clock.to_micros(history)} FROM parts)
        """,
    )


def _noun_registry_layout(caught_on: int) -> MergedLayout:
    return MergedLayout(
        "noun string, first_seen timestamp, first_delivery_id bigint, caught_on_at timestamp, "
        "posts bigint, first_posts array<struct<publish_time:timestamp,delivery_id:bigint>>",
        f"""
        SELECT *, get(first_posts, 0).publish_time AS first_seen,
            get(first_posts, 0).delivery_id AS first_delivery_id,
            get(first_posts, {caught_on - 1}).publish_time AS caught_on_at
        FROM (
            SELECT noun, sum(posts) AS posts,
                slice(sort_array(flatten(collect_list(first_posts))), 1, {caught_on}) AS first_posts
            FROM parts GROUP BY noun
        )
        """,
    )


def _noun_scores_layout(half_life: timedelta) -> MergedLayout:
    return MergedLayout(
        "noun string, score double, as_of timestamp",
        f"""
        SELECT noun, sum(score * pow(0.5D, age / {clock.to_micros(half_life)})) AS score,
            max(as_of) AS as_of
        FROM (
            SELECT *, unix_micros(max(as_of) OVER (PARTITION BY noun)) - unix_micros(as_of) AS age
            FROM parts
        ) GROUP BY noun
        """,
    )


def start_burst_alerts(
    spark: SparkSession,
    subscription: Subscription,
    tags: Lookup,
    table: str,
    *,
    size: timedelta = 5 * MINUTE,
    history: timedelta = 30 * MINUTE,
    min_count: int = 5,
    factor: int = 4,
) -> StreamingQuery:
    """Maintain a table of the windows in which a noun's count spikes above its recent baseline.

    Counts are stored in ``<table>_history``. Each batch recomputes alerts for its nouns, in its own
    hourly partitions and those up to ``history`` later, so a late post can raise or retract an
    alert without creating duplicates. Alerts are suppressed for the first ``history`` of the feed,
    when every noun would still look new.
    """
    layout = _burst_alerts_layout(history)
    alerts_sink = subscription.sink(spark, table, layout)
    history_sink = subscription.sink(spark, f"{table}_history", NOUN_HISTORY)
    tags, hour_offsets = tags.snapshot(), range(math.ceil(history / HOUR) + 1)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        counts_df = materialize(noun_counts(parse_posts(batch_df), tags, size))
        affected_hours = {
            hour + offset
            for hour in NOUN_HISTORY.hours_of(counts_df)
            for offset in hour_offsets
        }
        if not affected_hours:
            return
        history_sink.add(counts_df, journal)

        nouns_df = broadcast_if_small(counts_df.select("noun").distinct())
        window_start = F.col("window_start")
        history_df = history_sink.read(
            {hour - offset for hour in affected_hours for offset in hour_offsets}
        )
        new_alerts_df = detect_bursts(
            history_df.join(nouns_df, "noun", "left_semi"),
            size,
            history,
            min_count,
            factor,
        )
        new_alerts_df = new_alerts_df.filter(
            clock.epoch_hour(window_start).isin(list(affected_hours))
        )
        old_alerts_df = alerts_sink.read(affected_hours).join(
            nouns_df, "noun", "left_semi"
        )
        marker_df = counts_df.agg(
            F.min(window_start).alias("window_start"), F.count("*").alias("count")
        )
        changes_df = new_alerts_df.unionByName(
            negate_counts(old_alerts_df)
        ).unionByName(marker_df, allowMissingColumns=True)
        alerts_sink.add(layout.merged(changes_df), journal)

    return subscription.consume(spark, ["publish_time", "value"], process_batch)


def start_noun_register(
    spark: SparkSession,
    subscription: Subscription,
    tags: Lookup,
    table: str,
    *,
    caught_on: int = 10,
) -> StreamingQuery:
    """Track each noun's first post, its post count, and when that count reached ``caught_on``.

    Each row stores the earliest ``caught_on`` posts, which is enough state to handle late posts.
    """
    layout = _noun_registry_layout(caught_on)
    sink, tags = subscription.sink(spark, table, layout), tags.snapshot()

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        post_nouns_df = materialize(
            distinct_nouns(parse_posts(batch_df).drop("lang"), tags)
        )
        order_cols = [F.col("publish_time"), F.col("delivery_id")]
        earliest_df = top_k(post_nouns_df, ["noun"], order_cols, caught_on)
        first_posts_df = earliest_df.select(
            "noun", F.array(F.struct(*order_cols)).alias("first_posts")
        )
        counts_df = post_nouns_df.groupBy("noun").agg(F.count("*").alias("posts"))
        sink.add(
            layout.merged(
                first_posts_df.unionByName(counts_df, allowMissingColumns=True)
            ),
            journal,
        )

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )


def start_leaderboard(
    spark: SparkSession,
    subscription: Subscription,
    tags: Lookup,
    table: str,
    *,
    half_life: timedelta = 10 * MINUTE,
    top: int = 100,
) -> StreamingQuery:
    """Maintain the ``top`` nouns by occurrence count, exponentially decayed with ``half_life``.

    ``<table>_scores`` holds each noun's score as of its latest occurrence. Decay is multiplicative,
    so two scores can be merged by decaying both to the later timestamp and adding them.
    """
    layout = _noun_scores_layout(half_life)
    leaderboard_table = subscription.table(spark, table, LEADERBOARD)
    scores_sink, tags = (
        subscription.sink(spark, f"{table}_scores", layout),
        tags.snapshot(),
    )

    def decay_factor(from_time: Column, to_time: Column) -> Column:
        return F.pow(
            0.5,
            (F.unix_micros(to_time) - F.unix_micros(from_time))
            / clock.to_micros(half_life),
        )

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        # Windows of one half-life keep the weights between 1 and 2, so their sum can't overflow.
        window_start = F.col("window_start")
        publish_time = F.col("publish_time")
        score = F.sum(decay_factor(publish_time, window_start)) * decay_factor(
            window_start, F.max(publish_time)
        )
        partial_scores_df = (
            tokenize(
                select_with_window_start(
                    parse_posts(batch_df), half_life, "publish_time", "text"
                )
            )
            .groupBy(window_start, "token")
            .agg(score.alias("score"), F.max(publish_time).alias("as_of"))
        )
        scores_sink.add(
            layout.merged(
                filter_noun_tokens(partial_scores_df.drop("window_start"), tags)
            ),
            journal,
        )

        stored_scores_df = scores_sink.read()
        latest_time = stored_scores_df.agg(F.max("as_of")).scalar()
        decayed_score = F.col("score") * decay_factor(F.col("as_of"), latest_time)
        current_scores_df = stored_scores_df.withColumns(
            {"score": decayed_score, "as_of": latest_time}
        )
        leaderboard_table.overwrite(
            top_k(
                current_scores_df, [], [F.round("score", 6).desc(), F.asc("noun")], top
            )
        )

    return subscription.consume(spark, ["publish_time", "value"], process_batch)
