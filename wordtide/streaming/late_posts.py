"""Noun trends with immutable published counts. Late posts go to a side table rather than being dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide import schemas
from wordtide.functions import clock
from wordtide.functions.clock import TREND_WINDOW
from wordtide.operators.posts import parse_posts, post_messages
from wordtide.operators.trends import noun_counts
from wordtide.operators.windows import with_local_date
from wordtide.scaling.groups import sum_by
from wordtide.scaling.joins import Lookup
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.tables import Layout
from wordtide.sources.trend_tables import NOUN_TRENDS
from wordtide.streaming.runner import Subscription

PUBLISHED_TRENDS = Layout(NOUN_TRENDS.columns)
LATE_POSTS = Layout(schemas.DELIVERY)

# Holds the pending counts, plus a sentinel row (null noun) marking the latest published window.
OPEN_WINDOWS = Layout("window_start timestamp, noun string, count bigint")


class LatePostRouter:
    """Routes a subscriber's log, read in ``receive_time`` order, to a trend table and a late table.

    A window closes ``grace`` after its end, as measured by ``receive_time``. Its counts are buffered
    in ``<trend_table>_open`` until then, and appended to the trend table exactly once on closing.
    Posts received after their window closes are copied unchanged to the late table, as are
    out-of-order posts for a window that has already been published.
    """

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        tags: Lookup,
        trend_table: str,
        late_table: str,
        *,
        size: timedelta = TREND_WINDOW,
        grace: timedelta = timedelta(seconds=10),
    ):
        self.trends = subscription.table(spark, trend_table, PUBLISHED_TRENDS)
        self.late_posts = subscription.table(spark, late_table, LATE_POSTS)
        self.open_windows = subscription.table(
            spark, f"{trend_table}_open", OPEN_WINDOWS
        )
        self._spark = spark
        self._subscription = subscription
        self._size = size
        self._grace = grace
        self._tags = tags.snapshot()

    def start(self) -> StreamingQuery:
        return self._subscription.consume(
            self._spark, self.late_posts.columns, self._route
        )

    def close_open_windows(self) -> None:
        """Flush the remaining open windows. Call after the feed has ended and the query has stopped."""
        pending_df = self.open_windows.read()
        self.trends.append_missing(
            with_local_date(pending_df.dropna(subset="noun")), ["date", "noun"]
        )
        self._keep_open(pending_df, is_closed=F.lit(True))

    def summary(self) -> DataFrame:
        """Return the published ``on_time_count`` and the ``late_count`` per ``date`` and ``noun``."""
        late_df = with_local_date(
            noun_counts(parse_posts(self.late_posts.read()), self._tags, self._size)
        )
        on_time_df = self.trends.read().withColumnRenamed("count", "on_time_count")
        combined_df = on_time_df.unionByName(
            late_df.withColumnRenamed("count", "late_count"), True
        )
        return sum_by(combined_df.fillna(0), "date", "noun")

    def _route(self, deliveries_df: DataFrame, journal: BatchJournal) -> None:
        pending_df = self.open_windows.snapshot(None, journal)
        last_published_start = (
            pending_df.filter(F.col("noun").isNull()).select("window_start").scalar()
        )
        window_start = clock.window_start(F.col("publish_time"), self._size)
        received_late = F.col("receive_time") >= self._closing_time(window_start)
        is_late = received_late | (window_start <= last_published_start).eqNullSafe(
            True
        )
        late_df = post_messages(deliveries_df.filter(is_late))
        self.late_posts.append_once(late_df, journal, ["delivery_id"])

        batch_counts_df = noun_counts(
            parse_posts(deliveries_df.filter(~is_late)), self._tags, self._size
        )
        counts_df = materialize(
            sum_by(pending_df.unionByName(batch_counts_df), "window_start", "noun")
        )
        max_receive_micros = deliveries_df.agg(
            F.max(F.unix_micros("receive_time"))
        ).first()[0]
        if max_receive_micros is not None:
            should_close = (
                F.unix_micros(self._closing_time(F.col("window_start")))
                <= max_receive_micros
            )
            self.trends.append_once(
                with_local_date(counts_df.dropna(subset="noun").filter(should_close)),
                journal,
            )
            self._keep_open(counts_df, is_closed=should_close | F.col("noun").isNull())

    def _closing_time(self, window_start: Column) -> Column:
        return clock.shift(window_start, self._size + self._grace)

    def _keep_open(self, counts_df: DataFrame, is_closed: Column) -> None:
        """Store the open windows' counts, plus a sentinel row with the latest closed window's start."""
        sentinel_df = counts_df.filter(is_closed).agg(
            F.max("window_start").alias("window_start")
        )
        open_df = counts_df.filter(~is_closed)
        self.open_windows.overwrite(
            open_df.unionByName(sentinel_df, allowMissingColumns=True)
        )
