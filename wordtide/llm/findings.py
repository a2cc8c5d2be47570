"""Join per-document findings back to the source table and apply them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.arrays import bind
from wordtide.scaling.joins import fits_broadcast, hint_shuffle_join

DOCUMENT_KEY = ("doc_id", "text_hash")
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def with_document_key(documents: DataFrame, *, nameless: bool = False) -> DataFrame:
    """Select the document key and text, dropping rows with a null id unless ``nameless`` is set.

    ``text_hash`` distinguishes different texts that share an id.
    """
    return documents.filter(F.col("doc_id").isNotNull() | F.lit(nameless)).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )


def apply_findings(
    documents: DataFrame,
    findings: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join findings to documents, then call ``apply_fn`` with the result and finding struct.

    The struct is null for documents with no finding, and its column has a unique name to avoid
    collisions. ``findings`` must have one row per ``DOCUMENT_KEY`` and is read twice. If it is
    small enough to broadcast, the documents are not shuffled.
    """
    temp_col_name = f"finding_{uuid.uuid4().hex}"
    finding = F.col(temp_col_name)
    finding_structs = findings.select(F.struct("*").alias(temp_col_name))
    finding_structs = (
        F.broadcast(finding_structs)
        if fits_broadcast(findings)
        else hint_shuffle_join(finding_structs)
    )
    join_condition = F.col("doc_id").eqNullSafe(finding["doc_id"]) & (
        F.xxhash64("text") == finding["text_hash"]
    )
    return apply_fn(
        documents.join(finding_structs, join_condition, "left"), finding
    ).drop(temp_col_name)


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements in ``spans``, which are sorted, disjoint, half-open index ranges."""

    def slice_outside_spans(items: Column, spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(items))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
            )
        )

    int_spans = spans.cast("array<struct<start:int,end:int>>")
    return bind(
        items,
        lambda values: bind(
            int_spans, lambda ranges: slice_outside_spans(values, ranges)
        ),
    )
