"""Append-only ledger tables of noun and adjective trends that never drop late posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import clock
from wordtide.functions.clock import TREND_WINDOW, TREND_ZONE
from wordtide.functions.tags import ADJ, NOUN
from wordtide.operators.posts import parse_posts
from wordtide.operators.trends import (
    count_tokens,
    filter_trend_terms,
    select_trends_for_tag,
)
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.scaling.groups import sum_by
from wordtide.scaling.joins import Lookup
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.tables import Layout
from wordtide.sources.trend_tables import union_trends
from wordtide.streaming.runner import Subscription

NOUN_LEDGER = Layout("date timestamp_ntz, noun string, count bigint, due_at timestamp")
ADJ_LEDGER = Layout("date timestamp_ntz, adj string, count bigint, due_at timestamp")

# Holds the pending counts plus one marker row (null tag) whose due_at is the current period's end.
PENDING_TRENDS = Layout(
    "date timestamp_ntz, tag string, term string, count bigint, due_at timestamp"
)


class TrendLedger:
    """Writes trend counts to append-only tables from a subscriber log ordered by ``receive_time``.

    Receive time is divided into periods of the window size. A post is due at the end of its window
    or of the period in which it was received, whichever is later. A window's counts are therefore
    emitted when it closes, late posts append more rows, and summing across ``due_at`` gives the
    full count. Counts are buffered in ``<noun_table>_pending`` until they are due. An out-of-order
    post for a period that was already emitted is assigned to the current period.
    """

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        tags: Lookup,
        noun_table: str,
        adj_table: str,
        *,
        size: timedelta = TREND_WINDOW,
        zone: str = TREND_ZONE,
    ):
        self.by_tag = {
            NOUN: subscription.table(spark, noun_table, NOUN_LEDGER),
            ADJ: subscription.table(spark, adj_table, ADJ_LEDGER),
        }
        self.pending = subscription.table(
            spark, f"{noun_table}_pending", PENDING_TRENDS
        )
        self._spark = spark
        self._subscription = subscription
        self._size = size
        self._zone = zone
        self._tags = tags.snapshot()

    def start(self) -> StreamingQuery:
        columns = ["publish_time", "receive_time", "value"]
        return self._subscription.consume(self._spark, columns, self._advance)

    def append_pending(self) -> None:
        """Flush pending counts to the ledgers. Call after the feed ends and the query stops."""
        pending_df = self.pending.read()
        for tag, ledger in self.by_tag.items():
            ledger.append_missing(
                select_trends_for_tag(pending_df, tag), ledger.columns
            )
        self.pending.overwrite(pending_df.filter(F.col("tag").isNull()))

    def read(self) -> DataFrame:
        """Return both ledgers as rows of ``date``, ``tag``, ``term``, ``due_at`` and ``count``."""
        trends_df = union_trends(*(ledger.read() for ledger in self.by_tag.values()))
        return trends_df.select("date", "tag", "term", "due_at", "count")

    def _end_of_period(self, timestamp: Column) -> Column:
        return clock.shift(clock.window_start(timestamp, self._size), self._size)

    def _advance(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        pending_df = self.pending.snapshot(None, journal)
        prev_period_df = pending_df.filter(F.col("tag").isNull()).select("due_at")
        batch_periods_df = batch_df.select(self._end_of_period(F.col("receive_time")))
        current_period_df = materialize(
            prev_period_df.union(batch_periods_df).agg(F.max("due_at").alias("due_at"))
        )

        due_at = self._end_of_period(F.greatest("publish_time", "receive_time"))
        posts_df = parse_posts(batch_df).withColumn(
            "due_at", F.greatest(due_at, prev_period_df.scalar())
        )
        token_counts_df = count_tokens(
            select_with_window_start(posts_df, self._size, "due_at", "text")
        )
        new_counts_df = with_local_date(
            filter_trend_terms(token_counts_df, self._tags), self._zone
        )
        counts_df = pending_df.dropna(subset="tag").unionByName(new_counts_df)
        counts_df = materialize(sum_by(counts_df, "date", "tag", "term", "due_at"))

        is_due = F.col("due_at") < current_period_df.scalar()
        for tag, ledger in self.by_tag.items():
            ledger.append_once(
                select_trends_for_tag(counts_df.filter(is_due), tag), journal
            )
        not_due_df = counts_df.filter(~is_due.eqNullSafe(True))
        self.pending.overwrite(
            not_due_df.unionByName(current_period_df, allowMissingColumns=True)
        )
