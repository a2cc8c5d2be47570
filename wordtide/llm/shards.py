"""Scatter-gather shuffle of hashed keys as arrays, with one row per text block and key shard.

One row per n-gram would produce shuffle files several times the size of the corpus. Instead, each
block pre-aggregates and sorts its keys, then sends one slice to each shard. Shards reply in request
order, so replies do not need to include keys. Shards are equal-width hash ranges, and even a hot
key is sent only once per block.

With very many shards, slices would shrink to single keys. A block therefore emits at most
``FAN_OUT`` slices, each covering a range of shards, and a second shuffle pools the slices from many
blocks and splits them by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.blocks import TASKS_PER_GROUP, bounded_task_count
from wordtide.llm.vectorized import (
    to_list_array,
    flatten_column,
    lengths_to_offsets,
    is_run_start,
)

KEYS_PER_SHARD = 2_000_000
FAN_OUT = 4096

# Leading columns of the ``scatter`` and ``build_replies`` output schemas. When a slice covers a
# range of shards, ``onward`` holds each key's destination shard.
SENT = "shard int, block bigint, onward array<int>"
REPLIED = "shard int, block bigint"


def choose_shard_count(spark: SparkSession, keys: int) -> int:
    """Return enough shards for each to fit in task memory, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, keys // KEYS_PER_SHARD + 1)


def _shards_per_slice(num_shards: int) -> int:
    return math.ceil(num_shards / FAN_OUT)


def _build_slices(
    sender_id: int, shard: np.ndarray, columns: dict[str, np.ndarray | None]
) -> pa.Table:
    starts = np.flatnonzero(is_run_start(shard))
    offsets = np.append(starts, len(shard))
    null_lists = pa.nulls(len(starts), pa.list_(pa.int32()))
    list_columns = {
        name: null_lists if values is None else to_list_array(values, offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {
            "shard": shard[starts],
            "block": np.full(len(starts), sender_id),
            **list_columns,
        }
    )


def scatter(
    block: int, sorted_keys: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.Table:
    """Split columns aligned with ``sorted_keys`` into one row per shard or shard range."""
    shard_ids = (((sorted_keys >> 32) + 2**31) * num_shards >> 32).astype(np.int32)
    range_width = _shards_per_slice(num_shards)
    return _build_slices(
        block,
        shard_ids // range_width,
        {"onward": shard_ids if range_width > 1 else None, **columns},
    )


def build_replies(requests: pa.Table, like: str, **columns: np.ndarray) -> pa.Table:
    """Split a shard's results, aligned with the request column ``like``, into a row per sender."""
    offsets = lengths_to_offsets(pc.list_value_length(requests[like]).to_numpy())
    slices = {name: to_list_array(values, offsets) for name, values in columns.items()}
    return pa.table({"shard": requests["shard"], "block": requests["block"], **slices})


def gather(replies: pa.Table, column: str) -> np.ndarray:
    """Concatenate the replies to one sender, aligned with the keys it scattered."""
    return flatten_column(replies.select(["shard", column]).sort_by("shard"), column)


def _assign_pools(requests_df: DataFrame, num_shards: int, load: int) -> DataFrame:
    """Repartition slices by ``pool``, a salted shard range with about one shard's worth of keys."""
    pools_per_range = _shards_per_slice(num_shards) * load
    pool_id = F.col("shard").cast("bigint") * pools_per_range + F.pmod(
        F.xxhash64("block"), F.lit(pools_per_range)
    )
    num_partitions = bounded_task_count(
        requests_df, TASKS_PER_GROUP * num_shards * load
    )
    return requests_df.withColumn("pool", pool_id).repartition(num_partitions, "pool")


def route_to_shards(
    requests_df: DataFrame, num_shards: int, load: int = 1
) -> DataFrame:
    """Convert scattered rows into rows that each target a single shard.

    ``load`` is the number of keys each shard receives, as a multiple of its nominal capacity.
    """
    direct_df = requests_df.drop("onward")
    if _shards_per_slice(num_shards) == 1:
        return direct_df
    payload_columns = direct_df.drop("shard", "block").columns

    def split_by_shard(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("block")
        order = np.argsort(flatten_column(pool, "onward"), kind="stable")
        columns = {name: flatten_column(pool, name)[order] for name in payload_columns}
        return _build_slices(
            pool["pool"][0].as_py(), flatten_column(pool, "onward")[order], columns
        )

    return (
        _assign_pools(requests_df, num_shards, load)
        .groupBy("pool")
        .applyInArrow(split_by_shard, direct_df.schema)
    )


def query_shards(
    requests_df: DataFrame,
    num_shards: int,
    answer: Callable[[DataFrame], DataFrame],
    load: int = 1,
) -> DataFrame:
    """Apply ``answer`` to the output of ``route_to_shards`` and route replies back to the blocks."""
    replies_df = answer(route_to_shards(requests_df, num_shards, load))
    if _shards_per_slice(num_shards) == 1:
        return replies_df
    payload_columns = replies_df.drop("shard", "block").columns

    def route_to_blocks(pool: pa.Table, pool_replies: pa.Table) -> pa.Table:
        pool = pool.sort_by("block")
        inverse_order = np.argsort(
            np.argsort(flatten_column(pool, "onward"), kind="stable")
        )
        columns = {
            name: gather(pool_replies, name)[inverse_order] for name in payload_columns
        }
        return build_replies(pool, like="onward", **columns)

    pools = _assign_pools(requests_df, num_shards, load).groupBy("pool")
    return pools.cogroup(replies_df.groupBy("block")).applyInArrow(
        route_to_blocks, replies_df.schema
    )


def group_by_shard(routed_df: DataFrame, num_shards: int) -> GroupedData:
    """Group by shard, one shard per task where possible. Hash partitioning would cause skew."""
    return routed_df.repartitionById(
        bounded_task_count(routed_df, num_shards), "shard"
    ).groupBy("shard")
