"""A typed archive of the current posts, with edits and delete notices applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.posts import parse_archive_changes
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout
from wordtide.streaming.runner import Subscription

# A delete is stored as a tombstone with only post_id set. It supersedes all versions and is hidden.
ARCHIVE = MergedLayout(
    "post_id string, publish_time timestamp, created_at timestamp, screen_name string, "
    "followers bigint, reply_to string, lang string, text string, delivery_id bigint",
    """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id
            ORDER BY delivery_id IS NULL DESC, publish_time DESC, delivery_id DESC
        ) AS rank
        FROM parts
    ) WHERE rank = 1
    """,
    visible="delivery_id IS NOT NULL",
)


def start_post_archive(
    spark: SparkSession, subscription: Subscription, table: str
) -> StreamingQuery:
    """Start a stream that maintains the latest version of every non-deleted post.

    Versions are ordered by ``publish_time``, then ``delivery_id``. Tombstones are retained, so a
    post stays deleted even if it arrives after its delete notice. Each batch writes only its changes.
    """
    archive_sink = subscription.sink(spark, table, ARCHIVE)

    def process_batch(messages_df: DataFrame, journal: BatchJournal) -> None:
        parsed_df = materialize(parse_archive_changes(messages_df))
        versions_df = parsed_df.dropna(subset="post_id").select(*ARCHIVE.names)
        tombstones_df = parsed_df.select(F.col("deleted_id").alias("post_id")).dropna()
        changes_df = versions_df.unionByName(tombstones_df, allowMissingColumns=True)
        archive_sink.add(ARCHIVE.merged(changes_df), journal)

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )
