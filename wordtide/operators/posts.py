"""Parse raw JSON messages from the ``value`` column into posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.functions.arrays import evaluate_once
from wordtide.functions.json_members import (
    get_integer_field,
    is_object,
    get_string_field,
)
from wordtide.functions.text import SPACE_CHARACTERS


def message_field(path: str) -> Column:
    """Extract a string field from the message, for use as an extra field in ``parse_posts``."""
    return get_string_field(F.col("body"), path)


def created_at() -> Column:
    """Parse the post's self-reported creation time, for use as an extra field in ``parse_posts``."""
    return clock.parse_created_at(message_field("created_at"))


def parse_messages(messages: DataFrame, **fields: Column) -> DataFrame:
    """Add ``text``, ``lang`` and the given fields to every message, with null for missing values.

    The JSON must be strictly valid and have no duplicate keys. Trailing content is ignored.
    """
    parsed = messages.withColumn("body", evaluate_once(F.try_parse_json("value")))
    output_fields = {
        "text": message_field("text"),
        "lang": message_field("lang"),
        **fields,
    }
    record = F.struct(*(value.alias(name) for name, value in output_fields.items()))
    return parsed.select(*messages.columns, F.inline(F.array(record)))


def is_post() -> Column:
    """Check whether a parsed message is a post: it has ``text`` and any non-null ``lang``."""
    return F.col("text").isNotNull() & F.col("lang").isNotNull()


def parse_posts(messages: DataFrame, **fields: Column) -> DataFrame:
    """Return only the posts, replacing ``value`` with ``text``, ``lang`` and the given fields."""
    return parse_messages(messages, **fields).filter(is_post()).drop("value")


def post_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that ``parse_posts`` keeps."""
    return parse_messages(messages).filter(is_post()).select(*messages.columns)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that ``parse_posts`` drops, with the first applicable ``reason``."""
    value = F.col("value")
    reason = (
        F.when(
            message_field("text").isNotNull(),
            F.when(message_field("lang").isNull(), "no_lang"),
        )
        .when(is_object(F.col("body")), "no_text")
        .when(value.rlike(f"[^{SPACE_CHARACTERS}]"), "malformed")
        .otherwise("empty")
    )
    rejected = parse_messages(messages, reason=reason).filter(~is_post())
    return rejected.select(*messages.columns, "reason")


def parse_archive_changes(messages: DataFrame) -> DataFrame:
    """Parse messages into change records for the post archive.

    A row with a ``post_id`` is a version of that post, with typed columns. A row with a
    ``deleted_id`` is a delete event for that post. One message can be both.
    """
    parsed = parse_messages(
        messages.select("delivery_id", "publish_time", "value"),
        post_id=message_field("id_str"),
        created_at=created_at(),
        screen_name=message_field("user.screen_name"),
        followers=get_integer_field(F.col("body"), "user.followers_count"),
        reply_to=message_field("in_reply_to_status_id_str"),
        deleted_id=message_field("delete.status.id_str"),
    )
    changes = parsed.withColumn("post_id", F.when(is_post(), F.col("post_id"))).drop(
        "value"
    )
    return changes.filter(
        F.col("post_id").isNotNull() | F.col("deleted_id").isNotNull()
    )
