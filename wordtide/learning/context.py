"""Explode arrays into rows with access to neighbouring elements, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_with_context(
    rows: DataFrame, array_col: str, **columns: Column
) -> DataFrame:
    """Explode an array column into one row per non-null ``element``, with its zero-based ``pos``.

    Expressions in ``columns`` may use ``neighbour``. They are evaluated before the array is
    dropped, so a long array is not copied into every output row.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    return (
        rows.withColumnRenamed(array_col, "_sequence")
        .select("*", F.posexplode_outer("_sequence").alias("pos", "element"))
        .filter(F.col("element").isNotNull())
        .select(
            *other_cols,
            "pos",
            "element",
            *(col.alias(name) for name, col in columns.items()),
        )
    )


def neighbour(offset: int) -> Column:
    """Return the element ``offset`` positions after the current one, or null if out of bounds."""
    return F.get("_sequence", F.col("pos") + offset)
