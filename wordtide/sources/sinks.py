"""Merge-on-read tables with one row per key, where a micro-batch writes only its own rows.

Parquet files are immutable, so each batch writes its partial results as a new *part* and leaves
existing parts untouched. Readers query a view that merges the parts and exposes exactly the
declared columns. Redefining the view publishes a part atomically. Compaction is tiered: every
``FAN_IN`` parts are compacted into one, as are every ``FAN_IN`` compacted parts, so each row is
rewritten only a few times. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wordtide import jvm
from wordtide.scratch import create_literal_df, sql_string
from wordtide.sources.journal import COMPLETE_MARKER, BatchJournal
from wordtide.sources.tables import (
    HOUR_COLUMN,
    Layout,
    Partitioning,
    Table,
    TableMismatchError,
    check_columns,
    default_table_location,
    ensure_table,
)

log = logging.getLogger(__name__)

FAN_IN = 8
# Maximum batches per compacted part for time-keyed tables, since old windows rarely change.
MAX_TIMED_SPAN = FAN_IN**3

_FOLDER_PROPERTY = "wordtide.parts"


@dataclass(frozen=True)
class MergedLayout:
    """A table's DDL schema and the ``merge`` SQL that reduces ``parts`` to one row per key.

    The output of ``merge`` must be valid input for another merge. ``hours`` derives a row's hour
    partition, and ``visible`` is a predicate on ``merged`` that hides job-internal rows.
    """

    columns: str
    merge: str
    hours: Partitioning | None = None
    visible: str | None = None

    @property
    def names(self) -> list[str]:
        return DataType.fromDDL(self.columns).names

    def merged(self, df: DataFrame) -> DataFrame:
        query = f"WITH parts AS (SELECT * FROM {{rows}}) {self.merge}"
        return df.sparkSession.sql(query, rows=df).select(*self.names)

    def hours_of(self, df: DataFrame) -> list[int]:
        return sorted(
            row[0] for row in df.select(self.hours.derive()).distinct().collect()
        )


def sum_merge_sql(keys: str, *count_columns: str) -> str:
    """Build ``merge`` SQL that sums counts per key, dropping keys whose first count sums to zero."""
    sum_exprs = ", ".join(f"sum({name}) AS {name}" for name in count_columns)
    return f"SELECT * FROM (SELECT {keys}, {sum_exprs} FROM parts GROUP BY ALL) WHERE {count_columns[0]} != 0"


def negate_counts(df: DataFrame, count_column: str = "count") -> DataFrame:
    """Negate the count column, producing retractions that cancel the input rows when summed."""
    return df.withColumn(count_column, -F.col(count_column))


@dataclass(frozen=True)
class _Part:
    """A directory holding the merged rows of the writes numbered ``first`` through ``last``."""

    first: int
    last: int
    token: str

    @classmethod
    def parse(cls, name: str) -> _Part:
        first, last, token = name.split("-")
        return cls(int(first), int(last), token)

    def __str__(self) -> str:
        return f"{self.first}-{self.last}-{self.token}"


class MergedTable:
    """A merge-on-read view backed by a directory of Parquet parts."""

    def __init__(
        self, spark: SparkSession, name: str, layout: MergedLayout, folder: str
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.folder = folder
        self._written: set[_Part] = set()

    def read(
        self, hours: Collection[int] | None = None, *, since: int | None = None
    ) -> DataFrame:
        """Return merged rows, including hidden ones, optionally filtered by ``hours`` or ``since``."""
        parts = self._live_parts()
        df = self._rows_of(parts)
        if hours is not None:
            df = df.filter(F.col(HOUR_COLUMN).isin(list(hours)))
        if since is not None:
            df = df.filter(F.col(HOUR_COLUMN) >= since)
        df = df.select(*self.layout.names)
        return self.layout.merged(df) if len(parts) > 1 else df

    def add(self, df: DataFrame, journal: BatchJournal | None = None) -> None:
        """Merge in ``df``, which must have one row per key. A ``journal`` makes retries idempotent."""
        attempted_parts = journal.notes(self.name) if journal else []
        if not any(self._is_complete(_Part.parse(name)) for name in attempted_parts):
            sequence_number = (
                max((part.last for part in self._live_parts()), default=0) + 1
            )
            part = _Part(sequence_number, sequence_number, uuid.uuid4().hex)
            if journal:
                journal.note(self.name, str(part))
            self._write(df, part)
            self._compact(sequence_number)
        self.publish()

    def publish(self) -> None:
        """Create or update the view so that it reads the currently committed parts."""
        parts = self._live_parts()
        column_list = ", ".join(self.layout.names)
        if parts:
            escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.folder).replace(
                "`", "``"
            )
            parts_sql = f"SELECT {column_list} FROM parquet.`{escaped_folder}/{{{','.join(map(str, parts))}}}`"
        else:
            parts_sql = (
                f"SELECT inline(CAST(array() AS array<struct<{self.layout.columns}>>))"
            )
        merge_sql = self.layout.merge if len(parts) > 1 else "SELECT * FROM parts"
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        properties = f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {sql_string(self.folder)})"
        self.spark.sql(
            f"{command} VIEW {self.name} {properties if command == 'CREATE' else ''} AS "
            f"WITH parts AS ({parts_sql}), merged AS ({merge_sql}) "
            f"SELECT {column_list} FROM merged WHERE {self.layout.visible or 'true'}"
        )

    def check_stored_columns(self) -> None:
        for part in self._live_parts()[:1]:
            stored_df = self.spark.read.parquet(f"{self.folder}/{part}").drop(
                HOUR_COLUMN
            )
            check_columns(self.name, stored_df.schema, self.layout.columns)

    def _is_complete(self, part: _Part) -> bool:
        return jvm.exists(self.spark, f"{self.folder}/{part}/{COMPLETE_MARKER}")

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        part_names = (
            name
            for name in jvm.list_entry_names(self.spark, self.folder)
            if name[0].isdigit()
        )
        live_parts: list[_Part] = []
        for part in sorted(
            map(_Part.parse, part_names), key=lambda part: (part.first, -part.last)
        ):
            if (
                not live_parts or part.last > live_parts[-1].last
            ) and self._is_complete(part):
                live_parts.append(part)
        return live_parts

    def _rows_of(self, parts: list[_Part]) -> DataFrame:
        schema = f"{self.layout.columns}, {HOUR_COLUMN} int"
        if not parts:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _write(self, df: DataFrame, part: _Part) -> None:
        df = df.select(*self.layout.names).to(DataType.fromDDL(self.layout.columns))
        if self.layout.hours:
            # Sort by hour so that Parquet min/max statistics enable data skipping.
            df = df.withColumn(HOUR_COLUMN, self.layout.hours.derive())
            df = df.sortWithinPartitions(HOUR_COLUMN)
        df.write.parquet(f"{self.folder}/{part}")
        jvm.make_file(self.spark, f"{self.folder}/{part}/{COMPLETE_MARKER}")
        self._written.add(part)

    def _compact(self, sequence_number: int) -> None:
        span = 1
        while sequence_number % (span * FAN_IN) == 0 and not (
            self.layout.hours and span == MAX_TIMED_SPAN
        ):
            span *= FAN_IN
        if span == 1:
            return
        live_parts = self._live_parts()
        # Superseded parts are deleted one compaction later, giving in-flight readers time to finish.
        for superseded_part in self._written.difference(live_parts):
            jvm.remove_folder(self.spark, f"{self.folder}/{superseded_part}")
            self._written.remove(superseded_part)
        parts_to_compact = [
            part for part in live_parts if part.first > sequence_number - span
        ]
        compacted_part = _Part(
            parts_to_compact[0].first, sequence_number, uuid.uuid4().hex
        )
        self._write(
            self.layout.merged(self._rows_of(parts_to_compact).drop(HOUR_COLUMN)),
            compacted_part,
        )


@dataclass(frozen=True)
class PlainSink:
    """A sink backed by a regular table instead of a ``MergedTable``.

    If ``final`` is set, keys never recur and rows are appended. Otherwise, each merge rewrites
    the whole table, or only the affected hours if the table is partitioned.
    """

    table: Table
    layout: MergedLayout
    final: bool

    @property
    def name(self) -> str:
        return self.table.name

    def read(
        self, hours: Collection[int] | None = None, *, since: int | None = None
    ) -> DataFrame:
        df = self.table.read(hours)
        return df if since is None else df.filter(self.layout.hours.derive() >= since)

    def add(self, df: DataFrame, journal: BatchJournal | None = None) -> None:
        def combine(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return self.layout.merged(stored_df.unionByName(changes_df))

        df = df.select(*self.layout.names)
        if self.final:
            self.table.append_once(df, journal)
        else:
            # The changes may be derived from the table itself, so snapshot them for retries too.
            df = journal.keep(f"changes to {self.name}", df) if journal else df
            self.table.merge(df, combine, journal, deletes=True)


Sink = MergedTable | PlainSink


def open_sink(
    spark: SparkSession,
    name: str,
    layout: MergedLayout,
    *,
    adopt: bool = False,
    final: bool = False,
) -> Sink:
    """Open a sink, creating the database and table if missing. Raise on any schema mismatch.

    With ``final`` (append-only rows), a missing table is created as a regular table. A dropped
    view is recreated empty, unless ``adopt`` is set to reuse its orphaned parts.
    """
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType == "VIEW":
        folder = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _FOLDER_PROPERTY
        )
        if folder is None:
            raise TableMismatchError(f"{name} is a view that no job has made")
        check_columns(name, spark.table(name).schema, layout.columns)
        return MergedTable(spark, name, layout, folder)

    if not table_exists:
        location = default_table_location(spark, name)
        latest_generation = max(
            map(int, jvm.list_entry_names(spark, f"{location}.parts")), default=0
        )
        should_resume = adopt and latest_generation > 0
        if should_resume or not (
            final or adopt and jvm.list_entry_names(spark, location)
        ):
            if latest_generation and not adopt:
                log.warning(
                    "%s starts empty; earlier rows remain in %s.parts", name, location
                )
            table = MergedTable(
                spark,
                name,
                layout,
                f"{location}.parts/{latest_generation + (not should_resume)}",
            )
            jvm.make_folder(spark, table.folder)
            table.check_stored_columns()
            table.publish()
            return table
        ensure_table(spark, name, Layout(layout.columns), adopt=adopt)

    if layout.visible:
        raise TableMismatchError(
            f"{name} can't hide the job's own rows; let the job create it"
        )
    if not final:
        log.warning("%s is an ordinary table, which every update has to rewrite", name)
    return PlainSink(
        ensure_table(spark, name, Layout(layout.columns, layout.hours)), layout, final
    )
