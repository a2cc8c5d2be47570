"""Trend table maintenance jobs: backfills, corrections and rollups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.functions.clock import DAY, HOUR, TREND_WINDOW, TREND_ZONE
from wordtide.operators.annotate import tokenize
from wordtide.operators.charts import daily_rollup, hourly_rollup
from wordtide.operators.lexicons import apply_edits, tag_lookup, to_baseline_edits
from wordtide.operators.posts import created_at, parse_posts
from wordtide.operators.trends import filter_trend_terms, retag_corrections
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.operators.words import count_values
from wordtide.scaling.groups import first_per_group
from wordtide.scaling.joins import Lookup
from wordtide.scratch import materialize
from wordtide.sources.tables import Layout, Partitioning, Table, ensure_table
from wordtide.sources.trend_tables import NOUN_TRENDS, TrendTables

HOURS_PER_DAY = DAY // HOUR

TREND_ROLLUP_LAYOUT = Layout(
    "grain string, period_start timestamp_ntz, tag string, term string, count bigint, "
    "active_windows bigint, peak_count bigint, peak_date timestamp_ntz",
    Partitioning("epoch_day", lambda: F.unix_date(F.col("period_start").cast("date"))),
)


def backfill_trends(
    deliveries: DataFrame,
    tags: Lookup,
    tables: TrendTables,
    *,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> None:
    """Rebuild the trend tables from stored messages for every day that has a post.

    Unlike the streaming job, this deduplicates redelivered posts and uses ``created_at`` as the
    event time when it can be parsed. Other days are unchanged, and reruns are idempotent.
    """
    messages = deliveries.select("delivery_id", "message_id", "publish_time", "value")
    posts = parse_posts(messages, written=created_at())
    deduped_posts = first_per_group(posts, ["message_id"], [F.asc("delivery_id")])
    event_time = F.coalesce("written", "publish_time").alias("publish_time")
    documents = select_with_window_start(
        deduped_posts.select(event_time, "text"), size, "text"
    )

    # Keep posts with no tokens until the days are collected, so their days are overwritten too.
    counts = count_values(tokenize(documents, keep_empty=True), "window_start", "token")
    counts = materialize(with_local_date(counts, zone))
    days = counts.select(F.unix_date(F.col("date").cast("date"))).distinct().collect()
    hours = [
        day * HOURS_PER_DAY + hour for (day,) in days for hour in range(HOURS_PER_DAY)
    ]
    tables.replace(filter_trend_terms(counts, tags), hours)


def retag_trends(
    deliveries: DataFrame, tag_lexicon: DataFrame, edits: DataFrame, tables: TrendTables
) -> DataFrame:
    """Correct trend counts that were computed from the deliveries before the lexicon was edited.

    Returns the corrections. ``deliveries`` must be complete for every window it covers.
    """
    new_lexicon = materialize(apply_edits(to_baseline_edits(tag_lexicon), edits))
    corrections = materialize(
        retag_corrections(
            parse_posts(deliveries), tag_lookup(tag_lexicon), tag_lookup(new_lexicon)
        )
    )
    apply_corrections(corrections, tables)
    return corrections


def apply_corrections(corrections: DataFrame, tables: TrendTables) -> None:
    """Upsert the ``new_count`` values from ``retag_corrections``; a count of 0 deletes the row.

    Counts are overwritten rather than incremented, so the operation is idempotent.
    """
    tables.set_counts(
        corrections.select("date", "tag", "term", F.col("new_count").alias("count"))
    )


def roll_up_trends(
    tables: TrendTables, rollup_table: str, since: datetime | None = None
) -> Table:
    """Update the hourly and daily rollups for all windows dated ``since`` or later.

    ``since`` is in the tables' local time. Affected hours are recomputed from the trend tables and
    affected days from the hourly rows, so reruns do not double count.
    """
    rollup = ensure_table(tables.spark, rollup_table, TREND_ROLLUP_LAYOUT, adopt=True)
    window_counts = tables.read(since=since and (since - datetime(1970, 1, 1)) // HOUR)
    hours = NOUN_TRENDS.hours_of(window_counts)
    days = {hour // HOURS_PER_DAY for hour in hours}
    unchanged_hourly = rollup.read(days).filter(
        (F.col("grain") == "hour")
        & ~clock.local_epoch_hour(F.col("period_start")).isin(hours)
    )
    hourly = materialize(unchanged_hourly.unionByName(hourly_rollup(window_counts)))
    rollup.replace(hourly.unionByName(daily_rollup(hourly)), days)
    return rollup
