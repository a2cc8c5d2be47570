"""Many-to-one joins that broadcast when the measured size allows and use salting otherwise."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wordtide.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.wordtide.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 16
LOOKUP_REPLICAS = 16
SALTS_PER_PARTITION = 4

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, _NESTED_TYPES):
        payload_bytes = 4 * F.octet_length(F.to_json(field.name))
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + FIELD_OVERHEAD_BYTES


def within_broadcast_limit(df: DataFrame) -> Column:
    """Return an aggregate expression that is true if ``df`` is under the broadcast size limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    total_bytes = F.sum(sum(_field_bytes(field) for field in df.schema))
    return F.coalesce(total_bytes, F.lit(0)) < limit_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` once to check if it can be broadcast. Compressed file sizes would understate it."""
    return df.agg(within_broadcast_limit(df)).first()[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(df: DataFrame, *spread_by: str) -> Column:
    """Return a salt with a few buckets per shuffle partition, deterministic across retries."""
    return F.pmod(
        F.xxhash64(*spread_by), F.lit(SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for when both sides grow with the data and must not be broadcast.

    Spark's size estimates ignore ``explode``, so without the hint it may broadcast a table that is
    many times larger than estimated.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on measured size. Assumes unskewed join keys."""
    return F.broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with unique keys. For tables that grow with the data, use ``salted_join``."""

    table: DataFrame
    key: str
    small: bool

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> Lookup:
        return cls(table, key, fits_broadcast(table))

    def snapshot(self) -> Lookup:
        """Return a materialized copy that is unaffected by later changes to the source files."""
        return replace(self, table=materialize(self.table))

    def attach(self, df: DataFrame, on: Column, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns to ``df`` where ``on`` equals the lookup key.

        A table too large to broadcast is replicated and each row is hashed to one replica, so a
        hot key is spread over several tasks. ``df`` is read once and may be a streaming DataFrame.
        """
        lookup_df = self.table.withColumnRenamed(self.key, "_key")
        key_condition = on == F.col("_key")
        if self.small:
            return df.join(F.broadcast(lookup_df), key_condition, how).drop("_key")
        scalar_cols = [
            f.name for f in df.schema if not isinstance(f.dataType, _NESTED_TYPES)
        ]
        replica_condition = F.pmod(
            F.hash(*scalar_cols), F.lit(LOOKUP_REPLICAS)
        ) == F.col("_copy")
        replicated_df = lookup_df.withColumn(
            "_copy", F.explode(F.lit(list(range(LOOKUP_REPLICAS))))
        )
        return df.join(
            hint_shuffle_join(replicated_df), key_condition & replica_condition, how
        ).drop("_key", "_copy")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    *keys: str,
    spread_by: str,
    small: bool,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``left_df`` to a ``right_df`` that has few rows per key but may be as large.

    ``right_df`` is broadcast if it was measured to be ``small``. Otherwise ``left_df`` is salted
    by ``spread_by``, and each right row is replicated only for the salts that occur with its key:
    many for a hot key, one for a rare key. ``left_df`` is read twice, so materialize it first.
    """
    if small:
        return left_df.join(F.broadcast(right_df), list(keys), how)
    salted_df = left_df.withColumn("_salt", salt_column(left_df, spread_by))
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(hint_shuffle_join(right_df), list(keys))
    )
    return salted_df.join(hint_shuffle_join(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )
