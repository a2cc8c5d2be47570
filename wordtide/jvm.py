"""Helpers for operations with no PySpark API. All direct JVM calls are isolated in this module."""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark resolves the path to, escaping special characters."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """List the immediate subdirectories of ``parent`` that contain ``file_name``."""
    fs, hadoop_path = _resolve_path(spark, parent)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    folders = sorted(status.getPath().toString() for status in statuses)
    return [folder for folder in folders if exists(spark, f"{folder}/{file_name}")]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty files matching a path or glob whose names start with "_" or "."."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.GlobPattern(hadoop_path.getName())
    hidden_glob = hadoop.Path(
        fs.makeQualified(hadoop_path).getParent() or hadoop_path, "[_.]*"
    )
    return sorted(
        status.getPath().toString()
        for status in fs.globStatus(hidden_glob) or []
        if status.isFile()
        and status.getLen()
        and pattern.matches(status.getPath().getName())
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check whether the pattern is a valid Java regex. Java's syntax differs from Python's."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Recreate the DataFrame from its RDD so that the optimizer has no size estimate for it."""
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, spark)
