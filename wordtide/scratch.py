"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wordtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results that are read repeatedly."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan via Arrow. A plain list would start Python workers."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class Workspace:
    """A unique directory and database under the shared directory, for the outputs of one run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._database = f"wordtide_{uuid.uuid4().hex}"
        self._folder = f"{get_shared_dir(spark)}/{self._database}"

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str) -> str:
        location = sql_string(self.path("tables"))
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
        )
        return f"{self._database}.{name}"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
