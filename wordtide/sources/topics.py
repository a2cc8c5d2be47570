"""Readers and writers for message topics, which are specified in one of three formats.

* ``PATH``: a shared directory of Parquet files.
* ``json:PATH``: a shared directory of files with one JSON envelope per line.
* ``kafka://host:port/name``: a Kafka topic (requires the Spark Kafka connector).
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wordtide import jvm, schemas
from wordtide.functions import clock

JSON_SCHEME = "json:"
KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16
TIME_ATTRIBUTE = "event_ms"
RECEIVE_ATTRIBUTE = "receive_ms"


def is_kafka(topic: str) -> bool:
    return topic.startswith(KAFKA_SCHEME)


def kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    servers, _, topic_name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/name, got {topic!r}")
    return {
        "kafka.bootstrap.servers": servers,
        topic_option: topic_name,
        "includeHeaders": "true",
    }


def from_kafka(records_df: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka records to messages, with IDs from partition and offset and the key as account ID.

    ``receive_time`` comes from the ``receive_ms`` header, falling back to the record timestamp. It
    is never the processing time, so replaying a backlog gives the same results as a live feed.
    """
    record_id = F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")
    deduplicated_headers = F.filter(
        "headers",
        lambda header, i: F.array_position("headers.key", header["key"]) == i + 1,
    )
    attributes = F.map_from_entries(deduplicated_headers).cast("map<string,string>")
    header_receive_time = clock.from_time_attribute(attributes[RECEIVE_ATTRIBUTE])
    fields = {
        "delivery_id": record_id,
        "message_id": record_id,
        "account_id": F.col("key").cast("string").try_cast("bigint"),
        "publish_time": F.col("timestamp"),
        "receive_time": F.coalesce(header_receive_time, "timestamp"),
        "attributes": attributes,
        "value": F.col("value").cast("string"),
    }
    return records_df.select(
        *(fields[name].alias(name) for name in DataType.fromDDL(schema).names)
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. The broker sets the publish time."""
    headers = F.map_entries(F.col("attributes").cast("map<string,binary>"))
    return messages_df.select("value", headers.alias("headers"))


def _format_and_folder(topic: str) -> tuple[str, str]:
    return "json" if topic.startswith(JSON_SCHEME) else "parquet", topic.removeprefix(
        JSON_SCHEME
    )


def _require_ids(messages_df: DataFrame) -> DataFrame:
    """Fail the job if it uses a null ID, which would make all messages look like duplicates."""
    id_columns = (
        name for name in ("delivery_id", "message_id") if name in messages_df.columns
    )
    return messages_df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"The job needs a {name}"))
            for name in id_columns
        }
    )


def create_topic(spark: SparkSession, topic: str) -> None:
    """Create a file topic's directory so it is readable while empty. Kafka topics are broker-managed."""
    if not is_kafka(topic):
        jvm.make_folder(spark, _format_and_folder(topic)[1])


def read_message_stream(
    spark: SparkSession,
    topic: str,
    schema: str = schemas.MESSAGE,
    batch_limit: int | None = None,
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest message.

    ``batch_limit`` caps the number of files or Kafka records per micro-batch.
    """
    if is_kafka(topic):
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        reader = spark.readStream.format("kafka").options(
            **kafka_options(topic, "subscribe")
        )
        return from_kafka(
            reader.load(startingOffsets="earliest", **limit_options), schema
        )
    file_format, path = _format_and_folder(topic)
    if jvm.is_file(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    stream_df = spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **limit_options
    )
    return _require_ids(stream_df)


def read_message_batch(
    spark: SparkSession, topic: str, schema: str = schemas.MESSAGE
) -> DataFrame:
    """Read all messages currently in the topic as a batch DataFrame."""
    if is_kafka(topic):
        reader = spark.read.format("kafka").options(**kafka_options(topic, "subscribe"))
        return from_kafka(reader.load(), schema)
    file_format, path = _format_and_folder(topic)
    return _require_ids(
        spark.read.load(path, file_format, schema, recursiveFileLookup=True)
    )


def lines_to_messages(
    lines_df: DataFrame,
    time_attribute: str | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """Convert each non-empty line to a message, keeping whitespace-only and duplicate lines.

    If ``time_attribute`` is set, a non-null ``event_time`` is stored in an attribute of that name.
    """
    attributes = F.create_map().cast("map<string,string>")
    if time_attribute is not None:
        if event_time is None:
            raise ValueError("A time attribute needs an event time")
        event_time_map = F.create_map(
            F.lit(time_attribute), clock.to_time_attribute(event_time)
        )
        attributes = F.when(event_time.isNotNull(), event_time_map).otherwise(
            attributes
        )
    return lines_df.filter(F.col("value") != "").select(
        "value",
        F.current_timestamp().alias("publish_time"),
        attributes.alias("attributes"),
    )


def _add_delivery_metadata(messages_df: DataFrame) -> DataFrame:
    """Add any missing columns that a broker would assign: the IDs and the receive time.

    IDs increase from a random offset, so publishers don't need to coordinate.
    """
    generated_id = F.lit(secrets.randbits(62)) + F.monotonically_increasing_id()
    defaults = {
        "message_id": generated_id,
        "delivery_id": generated_id,
        "receive_time": F.col("publish_time"),
    }
    return messages_df.withColumns(
        {k: v for k, v in defaults.items() if k not in messages_df.columns}
    )


def publish_messages(messages_df: DataFrame, topic: str) -> None:
    """Publish messages with at-least-once semantics: a rerun sends duplicates but loses nothing."""
    if is_kafka(topic):
        to_kafka(messages_df).write.format("kafka").options(
            **kafka_options(topic, "topic")
        ).save()
    else:
        # Write to a unique subdirectory so that concurrent writers don't share a staging area.
        file_format, folder = _format_and_folder(topic)
        _add_delivery_metadata(messages_df).write.save(
            f"{folder}/{uuid.uuid4().hex}", file_format
        )
