"""Schema-validated Parquet tables in the Spark catalog.

Parquet files can't be updated in place, so tables updated by batch jobs get an extra, derived
partition column, and each update overwrites only the affected partitions. An existing table
without that column is also accepted, but is rewritten in full on every update. For frequent,
small streaming updates, use ``sinks`` instead. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wordtide import jvm
from wordtide.functions import clock
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scratch import materialize, sql_string
from wordtide.sources.journal import BatchJournal

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

HOUR_COLUMN = "epoch_hour"
BUCKET_COLUMN = "bucket"

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class TableMismatchError(ValueError):
    """Raised when an existing table is incompatible with the job writing to it."""


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the expression that derives it."""

    column: str
    derive: Callable[[], Column]


def partition_by_hour(timestamp_column: str) -> Partitioning:
    return Partitioning(HOUR_COLUMN, lambda: clock.epoch_hour(F.col(timestamp_column)))


def partition_by_local_hour(local_time_column: str) -> Partitioning:
    return Partitioning(
        HOUR_COLUMN, lambda: clock.local_epoch_hour(F.col(local_time_column))
    )


def partition_by_hash(key: str, num_buckets: int = 8) -> Partitioning:
    return Partitioning(BUCKET_COLUMN, lambda: F.pmod(F.hash(key), F.lit(num_buckets)))


@dataclass(frozen=True)
class Layout:
    """A table's DDL schema and optional partitioning."""

    columns: str
    partitioning: Partitioning | None = None


@dataclass(frozen=True)
class Table:
    """A table validated by ``ensure_table``. Its methods hide the partition column."""

    spark: SparkSession
    name: str
    columns: Sequence[str]
    partitioning: Partitioning | None
    is_partitioned: bool

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Refresh and read the table, optionally filtered to the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(self._stored_partition().isin(list(partitions)))
        return df.select(*self.columns)

    def partitions(self) -> list[int]:
        """Return the table's existing partition values, sorted."""
        if not self.is_partitioned:
            return self.partitions_of(self.read())
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(int(row[0].rpartition("=")[2]) for row in partition_rows)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values derived from ``df``, sorted."""
        partition_rows = df.select(self.partitioning.derive()).distinct().collect()
        return sorted(row[0] for row in partition_rows)

    def append(self, df: DataFrame) -> None:
        # The staging directory is named after this setting. A fresh attempt ID keeps this append
        # from committing files left behind by an earlier one that was killed.
        conf = df.sparkSession.conf
        previous_attempt_id = conf.get(_ATTEMPT_SETTING, "0")
        conf.set(_ATTEMPT_SETTING, str(secrets.randbits(31)))
        try:
            self._arranged(df).write.insertInto(self.name)
        finally:
            conf.set(_ATTEMPT_SETTING, previous_attempt_id)
        # Streaming queries write through their own session, leaving this session's cache stale.
        self.spark.catalog.refreshTable(self.name)

    def append_once(
        self,
        df: DataFrame,
        journal: BatchJournal | None,
        keys: Sequence[str] | None = None,
    ) -> None:
        """Append a batch idempotently. Only a retry reads the table, to skip existing rows.

        Rows are matched on ``keys``, which defaults to all columns. Key columns must be non-null.
        """
        if journal and journal.notes(self.name):
            self.append_missing(df, keys or self.columns)
            return
        if journal:
            journal.note(self.name, "appending")
        self.append(df)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not yet in their partition, making reruns idempotent.

        Only stored rows within the input's range of the first key column are compared, so list a
        timestamp or increasing ID first.
        """
        df, affected_partitions = self._touched_by(df)
        if affected_partitions is None:
            df = materialize(df)
        if affected_partitions != []:
            min_key, max_key = (
                df.agg(agg_fn(keys[0])).scalar() for agg_fn in (F.min, F.max)
            )
            existing_df = self.read(affected_partitions).filter(
                F.col(keys[0]).between(min_key, max_key)
            )
            df = df.join(hint_shuffle_join(existing_df), list(keys), "left_anti")
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which is computed before any data is replaced."""
        if self.is_partitioned:
            self.replace(df, self.partitions())
        else:
            self._write_over(materialize(df))

    def replace(self, df: DataFrame, partitions: Collection[int] = ()) -> None:
        """Overwrite the given partitions, and every partition present in ``df``, with ``df``."""
        if not self.is_partitioned:
            df = materialize(df.select(*self.columns))
            replaced_partitions = [*partitions, *self.partitions_of(df)]
            retained_df = self.read().filter(
                ~self._stored_partition().isin(replaced_partitions)
            )
            self.overwrite(retained_df.unionByName(df))
            return
        partitions_to_clear = set(partitions).intersection(self.partitions())
        if partitions_to_clear:
            df = materialize(df)
            partitions_to_clear.difference_update(self.partitions_of(df))
        self._write_over(df)
        for partition in partitions_to_clear:
            self._clear(partition)

    def merge(
        self,
        changes_df: DataFrame,
        combine: CombineFn,
        journal: BatchJournal | None = None,
        *,
        deletes: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``combine(stored_df, changes_df)``.

        A ``journal`` makes retries idempotent even if ``combine`` is additive. Set ``deletes`` if
        ``combine`` can drop rows, so that partitions left empty are cleared.
        """
        changes_df, affected_partitions = self._touched_by(changes_df)
        merged_df = combine(self.snapshot(affected_partitions, journal), changes_df)
        if affected_partitions is None:
            self.overwrite(merged_df)
        else:
            self.replace(merged_df, affected_partitions if deletes else ())

    def snapshot(
        self, partitions: list[int] | None, journal: BatchJournal | None
    ) -> DataFrame:
        """Like ``read``, but return the rows as of before the journal's batch first modified them."""
        df = self.read(partitions)
        return journal.keep(self.name, df, empty=partitions == []) if journal else df

    def _touched_by(self, df: DataFrame) -> tuple[DataFrame, list[int] | None]:
        """Return ``df``, safe to re-read, and the existing partitions it affects (None means all)."""
        if not self.is_partitioned:
            return df, None
        existing_partitions = self.partitions()
        if not existing_partitions:
            return df, []
        df = materialize(df)
        return df, sorted(set(existing_partitions).intersection(self.partitions_of(df)))

    def _stored_partition(self) -> Column:
        if self.is_partitioned:
            return F.col(self.partitioning.column)
        return self.partitioning.derive()

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing, rebalancing so small partitions get one file and large ones split."""
        if not self.is_partitioned:
            return df.select(*self.columns)
        partition_col = self.partitioning.derive().alias(self.partitioning.column)
        return df.select(*self.columns, partition_col).hint(
            "rebalance", self.partitioning.column
        )

    def _write_over(self, df: DataFrame) -> None:
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def _clear(self, partition: int) -> None:
        nulls = ", ".join("NULL" for _ in self.columns)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self.partitioning.column} = {partition}) "
            f"SELECT {nulls} WHERE false"
        )


def ensure_table(
    spark: SparkSession, name: str, layout: Layout, *, adopt: bool = False
) -> Table:
    """Create the database and table if missing, and raise on any schema mismatch.

    This is stricter than Spark's appends, which accept reordered and narrower columns. Dropping a
    table created here deletes its data. A catalog without a metastore loses its tables between
    runs but leaves their files behind; these orphaned files are rejected unless ``adopt`` is set.
    """
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, layout, adopt)
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
    if "location" not in metadata:
        raise TableMismatchError(
            f"{name} is a view, and the job needs an ordinary table"
        )
    partition_columns = metadata.get("partition_columns", [])
    if partition_columns:
        _check_partitioning(
            name, layout, partition_columns, metadata.get("storage_properties", {})
        )
    schema = spark.table(name).drop(*partition_columns).schema
    check_columns(name, schema, layout.columns)
    if partition_columns and jvm.list_entry_names(spark, metadata["location"]):
        spark.catalog.recoverPartitions(name)
    return Table(
        spark, name, schema.names, layout.partitioning, bool(partition_columns)
    )


def default_table_location(spark: SparkSession, name: str) -> str:
    """Return the catalog's default location for a table, creating its database if missing."""
    database, _, table = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    database_info_df = spark.sql(
        f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}"
    )
    return f"{dict(database_info_df.collect())['Location']}/{table.strip('`').lower()}"


def _create_table(spark: SparkSession, name: str, layout: Layout, adopt: bool) -> None:
    clauses = []
    if layout.partitioning:
        clauses.append(f"PARTITIONED BY ({layout.partitioning.column} int)")
        clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
    location = default_table_location(spark, name)
    if jvm.list_entry_names(spark, location):
        if not adopt:
            raise TableMismatchError(
                f"{location} holds files of a forgotten table; adopt or remove it"
            )
        files_df = spark.read.format("binaryFile").load(
            location, recursiveFileLookup=True
        )
        for file_uri in files_df.inputFiles()[:1]:
            check_columns(
                name, spark.read.parquet(unquote(file_uri)).schema, layout.columns
            )
        clauses.append(f"LOCATION {sql_string(location)}")
    spark.sql(
        f"CREATE TABLE {name} ({layout.columns}) USING parquet {' '.join(clauses)}"
    )


def check_columns(name: str, actual_schema: StructType, expected_ddl: str) -> None:
    expected_schema = DataType.fromDDL(expected_ddl)
    if actual_schema.simpleString() != expected_schema.simpleString():
        raise TableMismatchError(
            f"{name} holds {actual_schema.simpleString()}, not {expected_schema.simpleString()}"
        )


def _check_partitioning(
    name: str, layout: Layout, partition_columns: list[str], options: dict[str, str]
) -> None:
    if layout.partitioning is None or partition_columns != [layout.partitioning.column]:
        raise TableMismatchError(
            f"{name} is partitioned by {partition_columns}, which the job doesn't fill"
        )
    if options.get("partitionOverwriteMode", "").lower() != "dynamic":
        raise TableMismatchError(
            f"{name} needs OPTIONS (partitionOverwriteMode 'dynamic'); "
            "without it, updating one partition would erase the others"
        )


def require_empty(name: str, df: DataFrame) -> None:
    if not df.isEmpty():
        raise TableMismatchError(f"{name} already holds rows")


def append_table(df: DataFrame, name: str, layout: Layout) -> Table:
    """Append to a table, creating it if missing."""
    table = ensure_table(df.sparkSession, name, layout)
    table.append(df)
    return table


def write_table(df: DataFrame, name: str, layout: Layout) -> Table:
    """Fill a table that is missing or empty, and refuse one that already holds rows."""
    table = ensure_table(df.sparkSession, name, layout)
    require_empty(name, table.read())
    table.append(df)
    return table
