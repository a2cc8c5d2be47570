"""Feeding the streaming jobs in batches, and interrupting them."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.awkward import at, post_json
from wordtide.plans import streams
from wordtide.streaming.runner import Subscription


class Interrupted(Exception):
    pass


def write_batches(topic: Path, table: str, *batches: list[tuple]) -> str:
    """Add one file per batch, with rising modification times so that they are read in order."""
    topic.mkdir(exist_ok=True)
    for batch in batches:
        number = len(list(topic.iterdir()))
        awkward.write_rows(topic / f"{number}.parquet", table, batch)
        os.utime(topic / f"{number}.parquet", (1_700_000_000 + number,) * 2)
    return str(topic)


def write_post_batches(topic: Path, *batches: list[tuple[int, str]]) -> str:
    """Send posts, given by second and text, that are received as soon as they are published."""
    rows = (
        [(t, t, 1, at(t), at(t), {}, post_json(text)) for t, text in batch]
        for batch in batches
    )
    return write_batches(topic, "post_messages", *rows)


def split_into_thirds(rows: list[tuple]) -> list[list[tuple]]:
    size = len(rows) // 3 + 1
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def fail_after(call_number, function):
    calls = []

    def failing(*arguments):
        function(*arguments)
        calls.append(arguments)
        if len(calls) == call_number:
            raise Interrupted

    return failing


def patch_topic_reader(patch, topic_of):
    """Make the queries read another folder in place of their topic, one file at a time."""

    def subscribe(topic, checkpoint):
        return Subscription(topic_of[Path(topic).stem], checkpoint, batch_limit=1)

    patch.setattr(streams, "Subscription", subscribe)


def inject_failure_and_restart(patch, sabotage):
    """Make every job fail once, by way of a wrapper around its batches, and then start again."""
    start = Subscription.start
    failed = set()

    def start_twice(subscription, stream, handle):
        if subscription not in failed:
            failed.add(subscription)
            with pytest.raises(StreamingQueryException, match=Interrupted.__name__):
                start(subscription, stream, sabotage(handle)).awaitTermination()
        return start(subscription, stream, handle)

    patch.setattr(Subscription, "start", start_twice)
