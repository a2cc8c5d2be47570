"""Intermediate tables that checkpoint a job between passes, in storage shared by all executors.

A completed pass survives executor loss and its shuffle files are deleted immediately, so a job
only needs enough disk for its largest pass rather than for all passes combined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordtide import jvm
from wordtide.scratch import get_shared_dir

Store = Callable[[DataFrame], DataFrame]

MAX_BUCKETS = 100_000

_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: a row can be several megabytes, and readers decode a row group at a time.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(_FREE_SHUFFLES_SETTING)
    spark.conf.set(_FREE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(_FREE_SHUFFLES_SETTING, previous)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory as compressed Parquet and read them back."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back. The files are deleted on exit."""
    temp_dir = f"{get_shared_dir(spark)}/interim_{uuid.uuid4().hex}"

    def store(rows: DataFrame) -> DataFrame:
        return write_and_read(rows, f"{temp_dir}/{uuid.uuid4().hex}")

    try:
        yield store
    finally:
        jvm.remove_folder(spark, temp_dir)


def save_bucketed(rows: DataFrame, table: str, column: str, buckets: int) -> DataFrame:
    """Create and return a bucketed table that can be joined on ``column`` without a shuffle."""
    writer = rows.write.format("parquet").options(**_PARQUET_OPTIONS)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        writer.bucketBy(min(buckets, MAX_BUCKETS), column).saveAsTable(table)
    return rows.sparkSession.table(table)


@contextmanager
def interim_buckets(
    spark: SparkSession, prefix: str, column: str
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Yield a function that writes a DataFrame bucketed by ``column`` and reads it back.

    Bucketing metadata is only stored in the catalog, so each call creates a catalog table with a
    unique name starting with ``prefix``. The tables are dropped on exit.
    """
    tables = []

    def store(rows: DataFrame, buckets: int) -> DataFrame:
        tables.append(f"{prefix}_interim_{uuid.uuid4().hex}")
        # A union loses bucketing for columns that are still qualified by their table name.
        return save_bucketed(rows, tables[-1], column, buckets).toDF(*rows.columns)

    try:
        yield store
    finally:
        for table in tables:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table) PURGE", {"table": table})
