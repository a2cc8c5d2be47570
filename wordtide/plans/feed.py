"""Queries for message publishing, reconciliation, quarantine and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.jobs import messages
from wordtide.operators import feed
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder
from wordtide.sources.topics import TIME_ATTRIBUTE, read_message_batch


def publish_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each non-empty line to a topic with its event time, then read the topic back."""
    topic = Workspace(spark).path("topic")
    lines = DataFolder(spark, data_dir).table("text_lines")
    messages.publish_lines(spark, lines, topic, time_attribute=TIME_ATTRIBUTE)
    event_time = F.try_element_at("attributes", F.lit(TIME_ATTRIBUTE))
    return read_message_batch(spark, topic).select(
        "value", event_time.alias(TIME_ATTRIBUTE)
    )


def reconcile_published_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source lines with the topic and return the missing and surplus lines."""
    data = DataFolder(spark, data_dir)
    return messages.reconcile_lines(
        data.table("text_lines"), data.table("line_messages")
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that are not valid posts and return them with the rejection reason."""
    deliveries = DataFolder(spark, data_dir).texts("post_messages")
    return messages.quarantine_messages(
        deliveries, Workspace(spark).table("quarantine")
    ).read()


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics for volume, parse success, redeliveries, lag and data gaps."""
    return feed.health_by_minute(DataFolder(spark, data_dir).texts("post_messages"))


def lateness_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many deliveries the trend windows would drop for each watermark delay."""
    return feed.estimate_watermark_drops(
        DataFolder(spark, data_dir).table("post_messages")
    )
