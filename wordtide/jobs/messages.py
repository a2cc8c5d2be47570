"""Jobs that publish lines to a topic, reconcile delivery and quarantine unparseable messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE
from wordtide.operators.posts import rejected_messages
from wordtide.operators.quality import diff_rows, require_none
from wordtide.sources import topics
from wordtide.sources.files import read_lines
from wordtide.sources.sinks import Sink
from wordtide.sources.tables import Layout, Table, partition_by_hour, ensure_table
from wordtide.streaming.runner import Subscription
from wordtide.streaming.words import REPLAYED_WORDS, start_replay_count

QUARANTINE_LAYOUT = Layout(
    "delivery_id bigint, publish_time timestamp, reason string, value string",
    partition_by_hour("publish_time"),
)


def publish_lines(
    spark: SparkSession,
    source: str | DataFrame,
    topic: str,
    *,
    time_attribute: str | None = None,
    event_time: Column | None = None,
) -> None:
    """Publish every non-empty line from text files or a DataFrame of lines to a topic.

    If ``time_attribute`` is given, that message attribute is set to the line's ``event_time``,
    which defaults to ``written_at``.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    time_col = F.col("written_at") if event_time is None else event_time
    topics.publish_messages(
        topics.lines_to_messages(lines, time_attribute, time_col), topic
    )


def replay_lines(
    spark: SparkSession,
    source: str | DataFrame | None,
    subscription: Subscription,
    table: str,
    *,
    size: timedelta = 10 * MINUTE,
) -> Sink:
    """Run the streaming word count end to end: create the topic and sink, publish, and count.

    Pass ``source=None`` to resume a stopped query without publishing anything.
    """
    topics.create_topic(spark, subscription.topic)
    target = subscription.sink(spark, table, REPLAYED_WORDS)
    if source is not None:
        publish_lines(
            spark, source, subscription.topic, time_attribute=topics.TIME_ATTRIBUTE
        )
    start_replay_count(spark, subscription, table, size=size).awaitTermination()
    return target


def reconcile_lines(
    lines: DataFrame, messages: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the lines whose counts differ between a topic and its source files.

    Messages are deduplicated by ``message_id``, so redeliveries are not reported as surplus. With
    ``strict``, any difference raises ``CheckFailed``.
    """
    sent = lines.select("value").filter(F.col("value") != "")
    received = messages.select("message_id", "value").distinct().select("value")
    differences = diff_rows(sent, received)
    if strict:
        require_none(differences, "The topic differs from its files")
    return differences


def quarantine_messages(deliveries: DataFrame, table: str) -> Table:
    """Store deliveries that are not valid posts, with the rejection reason. Idempotent."""
    quarantine = ensure_table(
        deliveries.sparkSession, table, QUARANTINE_LAYOUT, adopt=True
    )
    rejected = rejected_messages(
        deliveries.select("delivery_id", "publish_time", "value")
    )
    quarantine.append_missing(rejected, ["delivery_id"])
    return quarantine
