"""Read and write plain UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import jvm


def repartition_to_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input DataFrame if it has fewer partitions than there are cores.

    Parsing and tokenizing cost far more than shuffling a small input. Large inputs are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line from a file, directory or glob, including blank lines.

    Returns the line as ``value`` and its file's modification time as ``written_at``.
    Spark can't read files whose names start with "_" or ".". Inside a directory they are treated
    as hidden, but a path that matches one raises ``ValueError`` to avoid a silent partial read.
    """
    hidden_files = jvm.list_hidden_files(spark, path)
    if skipped_files := [
        name for name in hidden_files if not name.endswith(("/_SUCCESS", ".crc"))
    ]:
        raise ValueError(
            f"Spark would skip these files; rename them: {', '.join(skipped_files)}"
        )
    written_at = F.col("_metadata.file_modification_time").alias("written_at")
    return repartition_to_cores(spark.read.text(path).select("value", written_at))


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write ``value`` as unordered text files. Fails if ``output_dir`` already exists."""
    lines.select("value").write.mode("errorifexists").text(output_dir)
