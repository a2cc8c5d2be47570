"""Near-duplicate detection by Jaccard similarity of word shingles, using an exact PartEnum join.

1. A count-min sketch gives an upper bound on each shingle's document frequency. This orders the
   signatures and prunes most documents, which have too many unique shingles to match any other.
2. Identical sets are deduplicated. Sets that share a signature form a bucket.
3. Each bucket's members are compared with its most typical member, the pivot. This connects a
   cluster of near duplicates of any size with a linear number of comparisons.
4. The remaining candidates share a pivot but are not yet in the same group. They are verified using
   their differences from that pivot, in bounded-size tiles that return groups rather than pairs.

The groups match those of an all-pairs comparison. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import permutations
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.blocks import (
    WordBlock,
    corpus_size,
    map_blocks_with_responses,
    build_word_blocks,
)
from wordtide.llm.count_min import SketchShape, estimate_counts, lookup_estimates
from wordtide.llm.partenum import signatures
from wordtide.llm.shards import choose_shard_count
from wordtide.llm.storage import Store, interim_tables
from wordtide.llm.vectorized import (
    to_list_array,
    unique_hashes,
    label_components,
    flatten_column,
    lengths_to_offsets,
    is_run_start,
    release_memory,
)
from wordtide.scaling.graphs import connected_components
from wordtide.scaling.groups import first_per_group, with_group_total
from wordtide.scaling.joins import (
    broadcast_if_small,
    fits_broadcast,
    salted_join,
    hint_shuffle_join,
)
from wordtide.scratch import materialize

Counts = TypeVar("Counts", Column, np.ndarray)

# These limit the memory used by a tile (a pair of parts) and do not affect results.
SETS_PER_PART = 1024
SHINGLES_PER_PART = 500_000
COLUMNS_PER_PRODUCT = 2048

# Building sets takes more memory per word than counting does, so blocks and shards are smaller.
MEMORY_LOAD = 2

ROUNDING_ALLOWANCE = 1e-9

_SETS = (
    "set_id bigint, doc_id bigint, size bigint, typicality double, digest binary, "
    "shingles array<bigint>, holders array<int>"
)


def _hash_shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each document's distinct shingles, sorted."""
    counts = np.maximum(block.lengths - width + 1, np.minimum(block.lengths, 1))
    doc_indices, starts = block.windows(counts)
    hashes = block.sequence_hashes(
        starts, np.minimum(block.lengths, width)[doc_indices]
    )
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    is_distinct = is_run_start(doc_indices, hashes)
    return doc_indices[is_distinct], hashes[is_distinct]


def _build_shingle_sets(
    texts: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Build one row per document, with a digest and shingles only for those that may match."""

    def build_sets(block: WordBlock, responses: pa.Table) -> pa.Table:
        doc_indices, shingles = _hash_shingles(block, width)
        doc_freqs = lookup_estimates(shingles, responses)
        num_docs = len(block.lengths)
        sizes = np.bincount(doc_indices, minlength=num_docs)
        shared_counts = np.bincount(doc_indices[doc_freqs > 1], minlength=num_docs)
        is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
        digests = [
            xxhash.xxh3_128_digest(doc_shingles) if needs_digest else None
            for doc_shingles, needs_digest in zip(
                np.split(shingles, np.cumsum(sizes)), is_candidate
            )
        ]
        mask = is_candidate[doc_indices]
        offsets = lengths_to_offsets(sizes * is_candidate)
        return pa.table(
            {
                "set_id": block.id + np.arange(num_docs),
                "doc_id": block.documents.field("doc_id"),
                "size": sizes,
                "typicality": np.bincount(doc_indices, np.log(doc_freqs), num_docs)
                / np.maximum(sizes, 1),
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(shingles[mask], offsets),
                "holders": to_list_array(doc_freqs[mask], offsets),
            }
        )

    with interim_tables(texts.sparkSession) as temp_store:
        blocks = temp_store(build_word_blocks(texts, lower_case=True, load=MEMORY_LOAD))
        num_shards = choose_shard_count(
            texts.sparkSession, MEMORY_LOAD * corpus_size(blocks)
        )
        estimates = temp_store(
            estimate_counts(
                blocks,
                lambda block: _hash_shingles(block, width)[1],
                num_shards,
                SketchShape(),
            )
        )
        return store(map_blocks_with_responses(blocks, estimates, build_sets, _SETS))


def _pivots(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Pair each ``set_id`` with every ``pivot`` that it shares a signature with."""
    metadata_cols = ["set_id", "typicality"]

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_signatures = [
                signatures(
                    shingles.values.to_numpy(), doc_freqs.values.to_numpy(), percent
                )
                for shingles, doc_freqs in zip(batch["shingles"], batch["holders"])
            ]
            signature_array = pa.array(set_signatures, pa.list_(pa.int64()))
            yield batch.select(metadata_cols).append_column("buckets", signature_array)

    schema = f"{sets.select(*metadata_cols).schema.toDDL()}, buckets array<bigint>"
    signatures_df = store(
        sets.select(*metadata_cols, "shingles", "holders").mapInArrow(
            compute_signatures, schema
        )
    )
    members = signatures_df.select(*metadata_cols, F.explode("buckets").alias("bucket"))
    # Near duplicates share hundreds of signatures, so deduplicate buckets with identical members.
    # A retried task may break pivot ties differently, so the pivot must not be a shuffle key.
    buckets = store(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("set_id").alias("first"),
            F.bit_xor(F.xxhash64("set_id")).alias("membership"),
            F.max_by("set_id", "typicality").alias("pivot"),
        )
        .filter(F.col("members") > 1)
        .groupBy("first", "members", "membership")
        .agg(F.min("bucket").alias("bucket"), F.min("pivot").alias("pivot"))
        .select("bucket", "pivot")
    )
    can_broadcast = fits_broadcast(buckets)
    members = salted_join(
        members, buckets, "bucket", spread_by="set_id", small=can_broadcast
    )
    return members.filter("set_id != pivot").select("set_id", "pivot").distinct()


def _compare_with_pivots(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set-pivot pair's symmetric difference (``different``) and ``linked`` flag.

    A pivot may be a hot key. Its rows need not be co-located, so Spark can split the skewed join.
    """
    member_sets = sets.select("set_id", "doc_id", "size", "shingles")
    pivot_sets = member_sets.toDF(
        "pivot", "pivot_doc_id", "pivot_size", "pivot_shingles"
    )
    set_differences = (
        F.array_except(*cols) for cols in permutations(["shingles", "pivot_shingles"])
    )
    size_sum = F.col("size") + F.col("pivot_size")
    diff_size = F.size("different")
    return (
        pairs.join(hint_shuffle_join(member_sets), "set_id")
        .join(hint_shuffle_join(pivot_sets), "pivot")
        .withColumn("different", F.concat(*set_differences))
        .select(
            *("set_id", "doc_id", "size", "pivot", "pivot_doc_id", "different"),
            _jaccard_similarity(size_sum, diff_size).alias("similarity"),
            _is_similar(size_sum, diff_size, percent).alias("linked"),
        )
    )


def _jaccard_similarity(size_sum: Counts, diff_size: Counts) -> Counts:
    return (size_sum - diff_size) / (size_sum + diff_size)


def _is_similar(size_sum: Counts, diff_size: Counts, percent: int) -> Counts:
    return 100 * (size_sum - diff_size) >= percent * (size_sum + diff_size)


def _assign_components(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``group``, the smallest id in its connected component."""
    edges = links.select(F.least(*links.columns), F.greatest(*links.columns)).toDF(
        "a", "b"
    )
    return connected_components(edges.filter("a < b")).toDF("doc_id", "group")


def _into_tiles(members: DataFrame, percent: int, store: Store) -> DataFrame:
    """Split each pivot's members into parts, and replicate each part to every tile that needs it.

    A large group gets dedicated parts. A pair of parts is pruned if it contains only one group, or
    if their similarities to the pivot are far apart (Jaccard distance obeys the triangle inequality).
    """
    row_load = F.greatest(
        F.lit(SHINGLES_PER_PART // SETS_PER_PART), F.size("different")
    )
    weighted = with_group_total(
        members, ["pivot", "group"], row_load, "load", spread_by="set_id"
    )
    large_group_id = F.when(F.col("load") > SHINGLES_PER_PART, F.col("group"))
    batched = store(weighted.withColumn("lot", large_group_id).drop("load"))
    batched = with_group_total(
        batched, ["pivot", "lot"], row_load, "load", spread_by="set_id"
    )
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("load") / SHINGLES_PER_PART))
    partitioned = store(
        batched.withColumn("part", F.xxhash64("pivot", "lot", salt)).drop("lot", "load")
    )

    range_aggs = (
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in ("group", "similarity")
        for agg_func in (F.min, F.max)
    )
    parts = partitioned.groupBy("pivot", "part").agg(*range_aggs)
    max_distance = 1 - percent / 100 + ROUNDING_ALLOWANCE
    tiles = (
        parts.alias("a")
        .join(hint_shuffle_join(parts.alias("b")), "pivot")
        .filter(
            "a.part <= b.part AND (a.min_group != b.max_group OR a.max_group != b.min_group)"
        )
        .filter(F.col("a.min_similarity") - F.col("b.max_similarity") <= max_distance)
        .filter(F.col("b.min_similarity") - F.col("a.max_similarity") <= max_distance)
        .select(F.col("a.part").alias("low"), F.col("b.part").alias("high"))
        .withColumn("part", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    return partitioned.select("part", "doc_id", "size", "different").join(
        hint_shuffle_join(tiles), "part"
    )


def _shared_shingles(
    tile: pa.Table, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrix row and column indices for the ``different`` shingles found in multiple rows."""
    shingle_ids = unique_hashes(flatten_column(tile, "different"))[1]
    is_repeated = np.bincount(shingle_ids) > 1
    mask = is_repeated[shingle_ids]
    row_indices = np.repeat(np.arange(len(tile), dtype=np.int32), lengths)
    return (
        row_indices[mask],
        (np.cumsum(is_repeated, dtype=np.int32) - 1)[shingle_ids[mask]],
    )


def _verify_tile(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of the linked pairs between a tile's two parts."""
    release_memory()
    parts = tile["part"].to_numpy()
    rows = np.arange(len(tile), dtype=np.int32)
    left, right = (rows[parts == tile[side][0].as_py()] for side in ("low", "high"))
    lengths = pc.list_value_length(tile["different"]).to_numpy().astype(np.int64)
    row_indices, col_indices = _shared_shingles(tile, lengths)

    # A shingle is in two sets' symmetric difference if exactly one differs from the pivot on it.
    diff_sizes = lengths[left, None] + lengths[right]
    chunk_ids, col_indices = np.divmod(col_indices, COLUMNS_PER_PRODUCT)
    matrix = np.empty((len(tile), COLUMNS_PER_PRODUCT), dtype=np.float32)
    for chunk_id in np.unique(chunk_ids):
        matrix.fill(0)
        matrix[
            row_indices[chunk_ids == chunk_id], col_indices[chunk_ids == chunk_id]
        ] = 1
        diff_sizes -= (2 * (matrix[left] @ matrix[right].T)).astype(np.int32)
    del matrix

    sizes = tile["size"].to_numpy()
    similarity = np.zeros(diff_sizes.shape)
    for row, size_sums in enumerate(size + sizes[right] for size in sizes[left]):
        is_linked = _is_similar(size_sums, diff_sizes[row], percent)
        similarity[row] = is_linked * _jaccard_similarity(size_sums, diff_sizes[row])
    link_mask = similarity > 0
    pairs = np.broadcast_arrays(left[:, None], right)
    return pairs[0][link_mask], pairs[1][link_mask], similarity[link_mask]


@dataclass(frozen=True)
class _Candidates:
    """All shingle sets, each exact duplicate's ``original``, and the set-to-pivot comparisons."""

    sets: DataFrame
    copies: DataFrame
    compared: DataFrame


def _find_candidates(
    documents: DataFrame, width: int, percent: int, store: Store
) -> _Candidates:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sets = _build_shingle_sets(texts, width, percent, store)
    candidate_sets = sets.filter(F.col("digest").isNotNull())
    distinct_sets = store(
        first_per_group(candidate_sets, ["digest"], [F.col("doc_id"), F.col("set_id")])
    )
    originals = distinct_sets.select("digest", F.col("doc_id").alias("original"))
    doc_digests = candidate_sets.select("digest", "doc_id")
    can_broadcast = fits_broadcast(originals)
    duplicates = salted_join(
        doc_digests, originals, "digest", spread_by="doc_id", small=can_broadcast
    )
    comparisons = store(
        _compare_with_pivots(
            _pivots(distinct_sets, percent, store), distinct_sets, percent
        )
    )
    return _Candidates(sets, duplicates.select("doc_id", "original"), comparisons)


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return similar pairs as ``doc_id`` < ``other_id`` with their exact Jaccard ``similarity``.

    Documents with identical sets are paired only with the first of them, which represents them all.
    A large cluster yields very many pairs, so prefer ``group_near_duplicates`` if groups are enough.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, similarity = _verify_tile(tile, percent)
        ids = tile["doc_id"].to_numpy()
        return pa.table({"a": ids[left], "b": ids[right], "similarity": similarity})

    with interim_tables(documents.sparkSession) as store:
        candidates = _find_candidates(documents, width, percent, store)
        return materialize(
            _into_tiles(
                candidates.compared.withColumn("group", F.col("set_id")), percent, store
            )
            .groupBy("low", "high")
            .applyInArrow(find_tile_pairs, "a bigint, b bigint, similarity double")
            .union(
                candidates.compared.filter("linked").select(
                    "doc_id", "pivot_doc_id", "similarity"
                )
            )
            .union(candidates.copies.withColumn("similarity", F.lit(1.0)))
            .filter("a != b")
            .groupBy(
                F.least("a", "b").alias("doc_id"),
                F.greatest("a", "b").alias("other_id"),
            )
            .agg(F.max("similarity").alias("similarity"))
        )


def group_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    A document's set is its distinct ``width``-word shingles with A-Z lower-cased, or the whole word
    sequence if it is shorter. Two documents are linked if their intersection is at least ``percent``
    of their union, and groups are the connected components. Null and wordless texts match nothing.
    Rows with a null ``doc_id`` are dropped. Rows sharing an id are all returned, in the same group.
    """

    def find_tile_components(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        roots = ids[label_components(len(tile), *_verify_tile(tile, percent)[:2])]
        return pa.table({"doc_id": ids, "root": roots}).filter(pa.array(ids != roots))

    with interim_tables(documents.sparkSession) as store:
        candidates = _find_candidates(documents, width, percent, store)
        pivot_groups = store(
            _assign_components(
                candidates.compared.filter("linked").select("doc_id", "pivot_doc_id")
            )
        )
        members = candidates.compared.join(
            broadcast_if_small(pivot_groups), "doc_id", "left"
        )
        tile_links = (
            _into_tiles(
                members.withColumn("group", F.coalesce("group", "doc_id")),
                percent,
                store,
            )
            .groupBy("low", "high")
            .applyInArrow(find_tile_components, "doc_id bigint, root bigint")
        )
        groups = store(
            _assign_components(
                pivot_groups.union(tile_links.distinct()).union(candidates.copies)
            )
        )
        return materialize(
            candidates.sets.join(broadcast_if_small(groups), "doc_id", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("group", "doc_id").alias("component_id"),
            )
        )


def drop_near_copies(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Drop near duplicates, keeping the rows with the smallest ``doc_id`` in each group.

    All columns are preserved. Rows with a null id are kept, as are all rows sharing a retained id.
    """
    groups = group_near_duplicates(documents, width, percent)
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
