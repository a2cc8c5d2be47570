"""Incremental sessionization of a post stream into hashtag episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import clock
from wordtide.functions.clock import MINUTE
from wordtide.operators.episodes import hashtag_spans, merge_spans, summarize_episodes
from wordtide.operators.posts import parse_posts
from wordtide.scaling.joins import broadcast_if_small
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, negate_counts
from wordtide.sources.tables import partition_by_hour
from wordtide.streaming.runner import Subscription

# An outdated episode is retracted by writing a copy with a negated post count.
EPISODES = MergedLayout(
    "hashtag string, started_at timestamp, ended_at timestamp, posts bigint, accounts bigint",
    """
    SELECT hashtag, started_at, ended_at, sum(posts) AS posts, accounts FROM parts
    GROUP BY hashtag, started_at, ended_at, accounts HAVING sum(parts.posts) != 0
    """,
    partition_by_hour("ended_at"),
)
HASHTAG_SPANS = MergedLayout(
    "hashtag string, slot bigint, account_id bigint, started_at timestamp, ended_at timestamp, "
    "posts bigint",
    """
    SELECT hashtag, slot, account_id,
        min(started_at) AS started_at, max(ended_at) AS ended_at, sum(posts) AS posts
    FROM parts GROUP BY ALL
    """,
    partition_by_hour("ended_at"),
)

_SLOT_KEY_COLUMNS = ["hashtag", "slot"]


def _explode_slots(df: DataFrame, gap: timedelta, margin: int = 0) -> DataFrame:
    """Explode each span or episode into one row per overlapping ``slot`` (a ``gap``-sized time bucket)."""
    first_slot, last_slot = (
        (
            F.unix_micros(clock.window_start(F.col(column), gap)) / clock.to_micros(gap)
        ).cast("bigint")
        for column in ("started_at", "ended_at")
    )
    return df.withColumn(
        "slot", F.explode(F.sequence(first_slot - margin, last_slot + margin))
    )


def start_hashtag_episodes(
    spark: SparkSession,
    subscription: Subscription,
    table: str,
    *,
    gap: timedelta = 2 * MINUTE,
) -> StreamingQuery:
    """Start a stream that maintains one row per hashtag episode (posts at most ``gap`` apart).

    Ongoing episodes are included, and a late post may merge two episodes. Participants are stored
    in ``<table>_accounts``, so an account that appears in both is still counted once. Each batch
    recomputes only the episodes adjacent to its posts, however late those posts are.
    """
    episodes_sink = subscription.sink(spark, table, EPISODES)
    spans_sink = subscription.sink(spark, f"{table}_accounts", HASHTAG_SPANS)

    def get_lookback_hour(df: DataFrame) -> int | None:
        return df.agg(
            clock.epoch_hour(clock.shift(F.min("started_at"), -2 * gap))
        ).first()[0]

    def process_batch(messages_df: DataFrame, journal: BatchJournal) -> None:
        new_spans_df = materialize(
            _explode_slots(hashtag_spans(parse_posts(messages_df), gap), gap)
        )
        since_hour = get_lookback_hour(new_spans_df)
        if since_hour is None:
            return
        spans_sink.add(new_spans_df, journal)

        nearby_slots_df = broadcast_if_small(
            _explode_slots(new_spans_df, gap, margin=1)
            .select(*_SLOT_KEY_COLUMNS)
            .distinct()
        )
        matched_df = _explode_slots(episodes_sink.read(since=since_hour), gap).join(
            nearby_slots_df, _SLOT_KEY_COLUMNS, "left_semi"
        )
        old_episodes_df = materialize(matched_df.drop("slot").distinct())
        affected_df = _explode_slots(old_episodes_df, gap).unionByName(
            new_spans_df, allowMissingColumns=True
        )
        affected_slots_df = broadcast_if_small(
            affected_df.select(*_SLOT_KEY_COLUMNS).distinct()
        )
        affected_spans_df = spans_sink.read(since=get_lookback_hour(affected_df)).join(
            affected_slots_df, _SLOT_KEY_COLUMNS, "left_semi"
        )
        new_episodes_df = summarize_episodes(merge_spans(affected_spans_df, gap))
        episodes_sink.add(
            EPISODES.merged(
                new_episodes_df.unionByName(negate_counts(old_episodes_df, "posts"))
            ),
            journal,
        )

    return subscription.consume(
        spark, ["account_id", "publish_time", "value"], process_batch
    )
