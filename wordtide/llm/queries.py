"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import (
    decontamination,
    embeddings,
    jaccard,
    katz,
    line_runs,
    packing,
    quality,
    substrings,
    warc,
)
from wordtide.llm.findings import total_span_length
from wordtide.scratch import Workspace
from wordtide.sources.files import repartition_to_cores


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return repartition_to_cores(documents.select("doc_id", "text"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to WARC with deduplicated payloads, then summarize the records read back."""
    archive_dir = Workspace(spark).path("archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.summarize_page_records(warc.read_archives(spark, archive_dir)).drop(
        "record_id", "archive"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a Katz backoff model trained on 90% of them."""
    texts = _read_texts(spark, data_dir)
    is_held_out = _in_fold(0, of=10)
    table_name = Workspace(spark).table("katz")
    is_train = is_held_out.eqNullSafe(False)
    model, scores = katz.train_and_score(
        texts.filter(is_train), texts.filter(~is_train), table_name
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and summarize the result."""
    deduplicated_df = substrings.remove_repeated_substrings(
        _read_texts(spark, data_dir)
    )
    return deduplicated_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    ).select(
        "doc_id",
        (F.size(F.coalesce("words", F.array())) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and count the lines removed."""
    return line_runs.remove_repeated_lines(_read_texts(spark, data_dir)).select(
        *("doc_id", "text"),
        F.size("removed_runs").cast("bigint").alias("n_removed_runs"),
        total_span_length(F.col("removed_runs")).alias("n_removed_lines"),
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate ``embeddings`` linked by a cosine similarity of at least 0.95."""
    return embeddings.group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def shingle_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``documents`` linked by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return jaccard.group_near_duplicates(_read_texts(spark, data_dir))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all ``documents`` and assign each sequence to a slot in a training batch."""
    return packing.pack_by_length(packing.tokenize(_read_texts(spark, data_dir)))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality ``labels`` for two thirds of the documents; the rest are held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return labels.select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a k-NN quality classifier trained on the labelled ones."""
    texts = _read_texts(spark, data_dir)
    model = quality.train_quality_model(texts, quality_labels(spark, data_dir))
    is_held_out = _in_fold(1, of=3).alias("held_out")
    return quality.score_quality(texts, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, verbatim or with substituted values."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.flag_contamination(*tables).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.matched_tokens"), F.lit(0)).alias(
            "matched_tokens"
        ),
        F.exists("matches", lambda match: match.changed_slots > 0).alias(
            "reparameterised"
        ),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )
