"""Jobs that store compact sketches of the feed, so queries need not scan the raw posts.

Each job expects all posts for the hours it covers and overwrites those partitions, so reruns are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordtide.operators import sketches
from wordtide.scaling.joins import Lookup
from wordtide.sources.tables import (
    Layout,
    Table,
    partition_by_local_hour,
    partition_by_hour,
    ensure_table,
)

VOCABULARY_SKETCH_LAYOUT = Layout(
    "period_start timestamp_ntz, tag string, occurrences bigint, sketch binary",
    partition_by_local_hour("period_start"),
)
TOKEN_SKETCH_LAYOUT = Layout(
    "window_start timestamp, page int, counters map<int,bigint>, tokens bigint",
    partition_by_hour("window_start"),
)


def store_vocabulary_sketches(posts: DataFrame, tags: Lookup, table: str) -> Table:
    """Store sketches for ``sketches.vocabulary_sizes``: at most 16 KB per ten minutes and tag."""
    target = ensure_table(
        posts.sparkSession, table, VOCABULARY_SKETCH_LAYOUT, adopt=True
    )
    target.replace(sketches.vocabulary_sketches(posts, tags))
    return target


def store_token_sketches(posts: DataFrame, table: str) -> Table:
    """Store sketches for ``sketches.estimate_term_counts``: a fixed number of counters per hour."""
    target = ensure_table(posts.sparkSession, table, TOKEN_SKETCH_LAYOUT, adopt=True)
    target.replace(sketches.token_sketches(posts))
    return target
