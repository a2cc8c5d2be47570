"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

The counters are sharded so that all counters for a key are in the same shard. A block updates very
few counters, so its sketch is shuffled in sparse form: a 32-bit address that selects one counter in
each row, and the amount to add. Each shard merges the blocks' sketches and returns to every block
the minimum counter for each of its addresses. Up to ``MAX_ESTIMATE``, the estimate is never below
the true count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.blocks import WordBlock, map_blocks
from wordtide.llm.shards import (
    REPLIED,
    SENT,
    query_shards,
    group_by_shard,
    gather,
    build_replies,
    scatter,
)
from wordtide.llm.vectorized import unique_hashes, flatten_column, mix64, release_memory

# Counters are 32-bit floats, which are exact up to this value and saturate instead of overflowing.
MAX_ESTIMATE = 2**24


@dataclass(frozen=True)
class SketchShape:
    """Sketch dimensions. The defaults overestimate about 1 in 400 keys that occur only once."""

    depth: int = 4
    width_per_key: float = 4.0


def estimate_counts(
    blocks: DataFrame,
    key_fn: Callable[[WordBlock], np.ndarray],
    num_shards: int,
    shape: SketchShape,
) -> DataFrame:
    """Build a sketch of all blocks' keys and return the shard replies for ``lookup_estimates``."""

    def sketch_block(block: WordBlock) -> pa.Table:
        keys, counts = np.unique(key_fn(block), return_counts=True)
        sparse_sketch = {
            "address": keys.astype(np.int32),
            "amount": counts.astype(np.int32),
        }
        return scatter(block.id, keys, num_shards, **sparse_sketch)

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        release_memory()
        addresses = flatten_column(sketches, "address").astype(np.int64)
        increments = flatten_column(sketches, "amount").astype(np.float32)
        width = int(shape.width_per_key * len(addresses)) + 1
        counters = np.empty(width, dtype=np.float32)
        estimates = np.full(len(addresses), MAX_ESTIMATE, dtype=np.float32)
        for row in range(shape.depth):
            columns = (mix64(addresses + (row << 32)) & 0xFFFFFFFF) * width >> 32
            counters.fill(0)
            np.add.at(counters, columns, increments)
            np.minimum(estimates, counters[columns], out=estimates)
        return build_replies(
            sketches, like="address", estimate=estimates.astype(np.int32)
        )

    def estimate_per_shard(sketches: DataFrame) -> DataFrame:
        return group_by_shard(sketches, num_shards).applyInArrow(
            merge_sketches, f"{REPLIED}, estimate array<int>"
        )

    requests = map_blocks(
        blocks, sketch_block, f"{SENT}, address array<int>, amount array<int>"
    )
    return query_shards(requests, num_shards, estimate_per_shard)


def lookup_estimates(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the estimated corpus-wide count of each key that a block added to the sketch."""
    return gather(replies, "estimate")[unique_hashes(keys)[1]]
