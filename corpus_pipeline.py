"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns,
regardless of name. Empty input yields empty output, and duplicate rows are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import decontamination, jaccard, line_runs, packing, quality
from wordtide.llm.queries import quality_labels, read_table
from wordtide.scratch import Workspace
from wordtide.sources.files import repartition_to_cores


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, temporarily renaming pass-through columns so it cannot overwrite them."""
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        transform(repartition_to_cores(docs.toDF(*temp_names), "doc_id"))
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the nearest-neighbour classifier rejects, and null or wordless texts."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        model = quality.train_quality_model(df, quality_labels(spark, sf_dir))
        return quality.score_quality(df, model).filter("predicted = 1")

    return _apply_preserving_columns(docs, filter_by_quality)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this empties.

    If an ``n_chars`` column exists, it is updated to the length of the remaining text.
    """
    deduped_df = _apply_preserving_columns(
        docs, partial(line_runs.remove_repeated_lines, drop_emptied=True)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by shingle similarity, keeping the smallest id in each group."""
    return _apply_preserving_columns(docs, jaccard.drop_near_copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return decontamination.flag_contamination(df, benchmark_df).filter(
            "NOT contaminated"
        )

    return _apply_preserving_columns(docs, decontaminate)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into sequences, and assign each a bucket, batch and slot."""
    return packing.pack_by_length(
        packing.tokenize(repartition_to_cores(docs, "doc_id"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared workspace."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs
