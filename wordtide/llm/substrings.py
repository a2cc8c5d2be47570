"""Exact substring deduplication across documents, with a count-min sketch as a prefilter.

Most windows in a corpus occur only once. The sketch filters them out at a cost of four bytes each,
and the remaining candidates are grouped exactly by 128-bit fingerprint. The sketch never
underestimates, so there are no false negatives, and the exact pass discards false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.blocks import (
    BASES,
    WordBlock,
    corpus_size,
    map_blocks_with_responses,
    build_word_blocks,
)
from wordtide.llm.count_min import SketchShape, estimate_counts, lookup_estimates
from wordtide.llm.findings import (
    SPANS_TYPE,
    apply_findings,
    with_document_key,
    total_span_length,
    remove_spans,
)
from wordtide.llm.shards import (
    REPLIED,
    SENT,
    query_shards,
    group_by_shard,
    gather,
    build_replies,
    scatter,
    choose_shard_count,
)
from wordtide.llm.storage import interim_tables
from wordtide.llm.vectorized import (
    to_list_array,
    flatten_column,
    lengths_to_offsets,
    is_run_start,
)
from wordtide.scratch import materialize


@dataclass(frozen=True)
class _FingerprintGroups:
    """Sorted distinct fingerprints, the minimum ``doc_id`` of each, and each window's group index."""

    high: np.ndarray
    low: np.ndarray
    first_id: np.ndarray
    of_window: np.ndarray


def _group_by_fingerprint(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> _FingerprintGroups:
    order = np.lexsort((doc_ids, low, high))
    is_group_start = is_run_start(high[order], low[order])
    group_indices = np.empty(len(order), dtype=np.int64)
    group_indices[order] = np.cumsum(is_group_start) - 1
    first_indices = order[is_group_start]
    return _FingerprintGroups(
        high[first_indices], low[first_indices], doc_ids[first_indices], group_indices
    )


def _hash_windows(
    block: WordBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start offset and hash of every window."""
    doc_indices, starts = block.windows(np.maximum(block.lengths - width + 1, 0))
    return doc_indices, starts, block.sequence_hashes(starts, width)


def _find_candidate_windows(
    block: WordBlock, replies: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, _FingerprintGroups]:
    """Return the document indices, start offsets and groups of windows estimated to be repeated."""
    doc_indices, starts, high = _hash_windows(block, width)
    is_candidate = lookup_estimates(high, replies) > 1
    doc_indices = doc_indices[is_candidate]
    starts = starts[is_candidate]
    low = block.sequence_hashes(starts, width, BASES[1])
    doc_ids = block.documents.field("doc_id").to_numpy()[doc_indices]
    return doc_indices, starts, _group_by_fingerprint(high[is_candidate], low, doc_ids)


def _merge_windows_into_spans(
    block: WordBlock, doc_indices: np.ndarray, starts: np.ndarray, width: int
) -> pa.Table:
    """Merge overlapping or adjacent windows, returning one row per document that has any."""
    starts = starts - lengths_to_offsets(block.lengths)[doc_indices]
    is_span_start = is_run_start(doc_indices) | (np.diff(starts, prepend=0) > width)
    bounds = [starts[is_span_start], starts[np.roll(is_span_start, -1)] + width]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    span_offsets = np.flatnonzero(is_run_start(doc_indices[is_span_start]))
    documents = pa.Table.from_struct_array(
        block.documents.take(doc_indices[is_span_start][span_offsets])
    )
    return documents.append_column(
        "spans", to_list_array(spans, np.append(span_offsets, len(spans)))
    )


def find_repeated_spans(
    documents: DataFrame, width: int = 50, sketch: SketchShape = SketchShape()
) -> DataFrame:
    """Find spans covered by ``width``-word windows that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``text_hash`` and ``spans`` (sorted half-open ranges of word indices) for
    each document with at least one span. Repeats within a single document are ignored.
    """
    if width < 1:
        raise ValueError("A window has at least one word")

    def scatter_fingerprints(block: WordBlock, replies: pa.Table) -> pa.Table:
        groups = _find_candidate_windows(block, replies, width)[2]
        columns = {"high": groups.high, "low": groups.low, "first_id": groups.first_id}
        return scatter(block.id, groups.high, num_shards, **columns)

    def find_first_ids(requests: pa.Table) -> pa.Table:
        groups = _group_by_fingerprint(
            *(flatten_column(requests, name) for name in ("high", "low", "first_id"))
        )
        return build_replies(
            requests, like="high", first_id=groups.first_id[groups.of_window]
        )

    def handle_requests(routed_df: DataFrame) -> DataFrame:
        return group_by_shard(routed_df, num_shards).applyInArrow(
            find_first_ids, f"{REPLIED}, first_id array<long>"
        )

    def build_duplicate_spans(block: WordBlock, replies: pa.Table) -> pa.Table:
        doc_indices, starts, groups = _find_candidate_windows(block, replies, width)
        doc_ids = block.documents.field("doc_id").to_numpy()[doc_indices]
        is_duplicate = doc_ids > gather(replies, "first_id")[groups.of_window]
        return _merge_windows_into_spans(
            block, doc_indices[is_duplicate], starts[is_duplicate], width
        )

    spark = documents.sparkSession
    with interim_tables(spark) as store:
        blocks_df = store(
            build_word_blocks(with_document_key(documents), lower_case=False)
        )
        num_shards = choose_shard_count(spark, corpus_size(blocks_df))
        estimates_df = store(
            estimate_counts(
                blocks_df,
                lambda block: _hash_windows(block, width)[2],
                num_shards,
                sketch,
            )
        )
        request_schema = (
            f"{SENT}, high array<bigint>, low array<bigint>, first_id array<bigint>"
        )
        requests_df = map_blocks_with_responses(
            blocks_df, estimates_df, scatter_fingerprints, request_schema
        )
        first_ids_df = store(query_shards(requests_df, num_shards, handle_requests))
        replies_df = estimates_df.unionByName(first_ids_df, allowMissingColumns=True)
        output_schema = f"doc_id bigint, text_hash bigint, spans {SPANS_TYPE}"
        return materialize(
            map_blocks_with_responses(
                blocks_df, replies_df, build_duplicate_spans, output_schema
            ).distinct()
        )


def remove_repeated_substrings(
    documents: DataFrame, width: int = 50, sketch: SketchShape = SketchShape()
) -> DataFrame:
    """Remove the spans from ``find_repeated_spans``, and their trailing whitespace, from ``text``.

    Returns every input row with ``removed_spans`` and the removed word count ``n_removed``, which
    replace any existing columns with those names. Duplicates are detected on the original text,
    not on the text left after removal. Null, empty and short texts are unchanged. Rows with a null
    ``doc_id`` are also unchanged and are excluded from matching. Rows with the same ``doc_id`` are
    not deduplicated against each other.
    """

    def apply_removals(df: DataFrame, finding: Column) -> DataFrame:
        spans = F.coalesce(finding["spans"], F.array().cast(SPANS_TYPE))
        remaining_words = remove_spans(
            F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), spans
        )
        text = F.when(finding.isNull(), F.col("text")).otherwise(
            F.array_join(remaining_words, "")
        )
        removal_columns = {
            "removed_spans": spans,
            "n_removed": total_span_length(spans),
        }
        return df.withColumns({"text": text, **removal_columns})

    return apply_findings(
        documents, find_repeated_spans(documents, width, sketch), apply_removals
    )
