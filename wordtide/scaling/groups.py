"""Per-group totals and top-k rows that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.scaling.joins import salt_column, hint_shuffle_join


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, keeping their names."""
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sum_exprs)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a group's final task receives at
    most ``k`` rows per input partition. This optimization applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order, 1).drop("rank")


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the group sum of ``value`` to each row, equivalent to a window sum over ``keys``.

    Groups are salted by ``spread_by`` and pre-aggregated, so the window processes only one row per
    salt bucket. ``df`` is read twice, so materialize it first.
    """
    salted_df = df.withColumn("_salt", salt_column(df, spread_by))
    salted_keys = [*keys, "_salt"]
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(F.sum(value).alias(output_col))
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in salted_keys),
            F.sum(output_col).over(Window.partitionBy(*keys)).alias(output_col),
        )
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in salted_keys]
    return salted_df.join(hint_shuffle_join(totals_df), join_condition, "left").select(
        *df.columns, output_col
    )


def with_share(
    df: DataFrame, keys: Sequence[str], count_col: str, *, spread_by: str
) -> DataFrame:
    """Add ``share``: each row's ``count_col`` as a fraction of its group total."""
    totals_df = with_group_total(
        df, keys, F.col(count_col), "share", spread_by=spread_by
    )
    return totals_df.withColumn("share", F.col(count_col) / F.col("share"))
