"""Row numbers, lag values and running aggregates over a global sort order.

An unpartitioned window would move all rows to one task. Instead, the data is range-partitioned,
each partition is processed independently, and only a prefix aggregate is carried to the next.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scratch import materialize

# monotonically_increasing_id() stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An integer aggregate, with functions to merge partial results in Python and in Spark."""

    aggregate: Column
    merge: Callable[[int, int], int]
    merge_columns: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        F.sum(value), operator.add, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min(value), min, F.least)


def _range_partition(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort into range partitions, materializing so that the sampled boundaries stay stable."""
    row_offset = F.monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return materialize(
        rows.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_place": row_offset}
        )
    )


def _partition_prefix_aggregates(
    partitioned_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> dict[str, Column]:
    """Compute each aggregate over all preceding partitions; null in the first partition."""
    agg_exprs = [agg.aggregate.alias(name) for name, agg in aggregates.items()]
    partition_totals = {
        row["_range"]: row
        for row in partitioned_df.groupBy("_range").agg(*agg_exprs).collect()
    }
    prefix_cols = {}
    for name, agg in aggregates.items():
        acc, prefix_literals = None, []
        for partition_id in range(max(partition_totals, default=0) + 1):
            prefix_literals.append("null" if acc is None else str(acc))
            total = (
                partition_totals[partition_id][name]
                if partition_id in partition_totals
                else None
            )
            if total is not None:
                acc = total if acc is None else agg.merge(acc, total)
        prefix_array = F.expr(f"array({', '.join(prefix_literals)})").cast(
            "array<bigint>"
        )
        prefix_cols[name] = prefix_array[F.col("_range")]
    return prefix_cols


def with_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number using one shuffle. The result is cheap to read repeatedly."""
    partitioned_df = _range_partition(rows, order)
    partition_offset = _partition_prefix_aggregates(
        partitioned_df, {output_col: running_sum(F.lit(1))}
    )[output_col]
    row_number = F.coalesce(partition_offset, F.lit(0)) + F.col("_place") + 1
    return partitioned_df.select(*rows.columns, row_number.alias(output_col))


def with_lag(
    rows: DataFrame, order: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the previous row's ``value``; null for the first row."""
    numbered_df = with_row_number(rows, order, "_number")
    lagged_df = numbered_df.select(
        (F.col("_number") + 1).alias("_number"), value.alias(output_col)
    )
    return numbered_df.join(hint_shuffle_join(lagged_df), "_number", "left").drop(
        "_number"
    )


def with_running_aggregates(
    rows: DataFrame, order: Sequence[Column], **aggregates: RunningAggregate
) -> DataFrame:
    """Add cumulative aggregates up to and including each row. ``order`` should have no ties."""
    partitioned_df = _range_partition(rows, order)
    prefix_cols = _partition_prefix_aggregates(partitioned_df, aggregates)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.select(
        *rows.columns,
        *(
            agg.merge_columns(
                prefix_cols[name], agg.aggregate.over(running_window)
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )
