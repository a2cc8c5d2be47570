"""Distributional similarity search for terms that occur in the same contexts as a frequent term.

Each term is represented by its positive pointwise mutual information (PPMI) with neighbouring
tokens (Levy, Goldberg and Dagan, 2015), feature-hashed into a low-dimensional vector. This only
requires count aggregations, so the vocabulary does not have to fit on one machine.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.learning.context import explode_with_context, neighbour
from wordtide.operators.trends import filter_trend_terms
from wordtide.scaling.groups import top_k, with_group_total
from wordtide.scaling.joins import Lookup, fits_broadcast, salted_join
from wordtide.scratch import materialize

CONTEXT_OFFSETS = (-2, -1, 1, 2)
# Smoothing exponent for context frequencies; reduces the bias of PMI towards rare contexts.
CONTEXT_SMOOTHING = 0.75

# About 64 MB of sparse vectors.
MAX_ENTRIES_PER_PART = 4_000_000
# Similarities are rounded to nine decimals.
SIMILARITY_SCALE = 10**9


def term_vectors(
    posts: DataFrame, tags: Lookup, *, min_count: int, dimensions: int
) -> DataFrame:
    """Return each lower-cased noun or adjective with its ``count`` and sparse context ``vector``.

    Texts are deduplicated first, since duplicates add no information about word usage.
    """
    texts = (
        posts.select("text")
        .distinct()
        .select(text.tokens(F.col("text")).alias("tokens"))
    )
    contexts = [
        F.concat(F.lit(f"{n} "), F.lower(neighbour(n))) for n in CONTEXT_OFFSETS
    ]
    # The empty context marks the occurrence itself, so term counts come from the same pass.
    tokens = explode_with_context(
        texts, "tokens", contexts=F.array(F.lit(""), *contexts)
    )
    counts = materialize(
        filter_trend_terms(tokens.withColumnRenamed("element", "token"), tags)
        .select(F.lower("term").alias("term"), F.explode("contexts").alias("context"))
        .dropna()
        .groupBy("term", "context")
        .agg(F.count("*").alias("together"))
    )
    pair_count = F.col("together")
    terms = counts.filter((F.col("context") == "") & (pair_count >= min_count))
    terms = terms.select("term", pair_count.alias("count"))
    pairs = counts.filter(F.col("context") != "")
    pairs = materialize(
        with_group_total(pairs, ["context"], pair_count, "seen", spread_by="term")
    )

    smoothed_count = F.pow("seen", CONTEXT_SMOOTHING)
    smoothed_total = pairs.agg(
        F.sum(smoothed_count * pair_count / F.col("seen"))
    ).scalar()
    p_context_given_term = pair_count / (F.col("count") * len(CONTEXT_OFFSETS))
    # Unweighted PMI favours contexts that occur only once or with only one term.
    pmi_weight = F.log1p(pair_count) * F.log(F.col("seen") / pair_count)
    context_hash = F.xxhash64("context")
    shared_contexts = pairs.filter(F.col("seen") > pair_count)
    return (
        salted_join(
            shared_contexts,
            terms,
            "term",
            spread_by="context",
            small=fits_broadcast(terms),
        )
        .withColumn(
            "information", F.log(p_context_given_term * smoothed_total / smoothed_count)
        )
        .filter(F.col("information") > 0)
        .groupBy("term", "count", F.pmod(context_hash, F.lit(dimensions)).alias("axis"))
        .agg(
            F.sum(F.signum(context_hash) * F.col("information") * pmi_weight).alias(
                "value"
            )
        )
        .groupBy("term", "count")
        .agg(F.collect_list(F.struct("axis", "value")).alias("vector"))
    )


def _into_tiles(vectors: DataFrame, probes: int, part_entries: int) -> DataFrame:
    """Hash-partition the vectors into parts and assign a ``tile`` to each pair, self-pairs included.

    Every pair of vectors belongs to exactly one tile. Each vector stores its ``buckets`` in an
    array, one for each of its ``probes`` largest-magnitude axes, so it is replicated once per part
    regardless of bucket count or skew. The number of parts is the minimum that uses all cores and
    limits each part to about ``part_entries`` entries.
    """

    def to_weighted_axis(entry: Column) -> Column:
        signed_axis = 2 * entry["axis"] + (entry["value"] > 0).cast("int")
        return F.struct(
            F.abs(entry["value"]).alias("weight"), signed_axis.alias("half_axis")
        )

    entries = F.sort_array(F.transform("vector", to_weighted_axis), asc=False)
    top_axes = F.slice(entries["half_axis"], 1, probes)
    vectors = vectors.filter(F.col("term").isNotNull() & (F.size("vector") > 0))
    total_entries = vectors.agg(F.sum(F.size("vector") + probes)).first()[0] or 0
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_parts = math.ceil(max(math.sqrt(2 * num_cores), total_entries / part_entries))
    low = F.least("part", "other")
    high = F.greatest("part", "other")
    return (
        vectors.select("term", "vector.axis", "vector.value", top_axes.alias("buckets"))
        .withColumn("part", F.pmod(F.xxhash64("term"), F.lit(num_parts)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1))))
        .withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(num_parts * (num_parts + 1) // 2, "tile")
    )


def _make_tile_search(nearest: int, bucket_size: int) -> Callable[[pa.Table], pa.Table]:
    """Build a per-tile search for each term's top ``nearest`` neighbours that share a bucket.

    The helpers are nested so they are pickled by value and executors do not need this package.
    """

    def group_blocks_by_bucket(
        tile: pa.Table, part: int
    ) -> dict[int, list[np.ndarray]]:
        row_indices = pc.list_parent_indices(tile["buckets"]).to_numpy()
        in_part = tile["part"].to_numpy()[row_indices] == part
        buckets = pc.list_flatten(tile["buckets"]).to_numpy()[in_part]
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        return {
            bucket_id: np.split(rows, range(bucket_size, len(rows), bucket_size))
            for bucket_id, rows in zip(
                bucket_ids, np.split(row_indices[in_part][order], starts[1:])
            )
        }

    def iter_block_pairs(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        part, other_part = (tile[name][0].as_py() for name in ("part", "other"))
        other_blocks = group_blocks_by_bucket(tile, other_part)
        for bucket, blocks in group_blocks_by_bucket(tile, part).items():
            if part == other_part:
                yield from itertools.combinations_with_replacement(blocks, 2)
            else:
                yield from itertools.product(blocks, other_blocks.get(bucket, []))

    def make_cosine_similarity(
        tile: pa.Table,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sizes = pc.list_value_length(tile["axis"]).to_numpy()
        ends = np.cumsum(sizes)
        axes = pc.list_flatten(tile["axis"]).combine_chunks().dictionary_encode()
        columns, values = (
            axes.indices.to_numpy(),
            pc.list_flatten(tile["value"]).to_numpy(),
        )
        norms = np.sqrt(np.add.reduceat(values**2, ends - sizes)).clip(min=1e-300)
        values = values / np.repeat(norms, sizes)

        def get_entry_indices(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = np.repeat(np.arange(len(block)), sizes[block])
            return (
                rows,
                np.arange(len(rows)) + (ends[block] - np.cumsum(sizes[block]))[rows],
            )

        def cosine_similarity(*blocks: np.ndarray) -> np.ndarray:
            entries = [get_entry_indices(block) for block in blocks]
            axis_masks = np.zeros((2, len(axes.dictionary)), dtype=bool)
            for mask, (_, entry_indices) in zip(axis_masks, entries):
                mask[columns[entry_indices]] = True
            # Axes used by only one block don't affect the dot product. Map them to column 0 and drop it.
            is_shared = axis_masks.all(axis=0)
            column_map = np.cumsum(is_shared) * is_shared
            left, right = (
                np.zeros((len(block), is_shared.sum() + 1)) for block in blocks
            )
            for matrix, (rows, entry_indices) in zip((left, right), entries):
                matrix[rows, column_map[columns[entry_indices]]] = values[entry_indices]
            return left[:, 1:] @ right[:, 1:].T

        return cosine_similarity

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("term", "descending")]).combine_chunks()
        cosine_similarity = make_cosine_similarity(tile)
        num_rows = len(tile)
        # Encode each match as score * num_rows + row, so ties go to the alphabetically first term.
        top_matches = np.zeros((num_rows, nearest), dtype=np.int64)

        def update_top_matches(
            queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray
        ) -> None:
            matches = scores * num_rows + candidates
            has_better_match = matches.max(axis=1) > top_matches[queries, 0]
            queries = queries[has_better_match]
            matches = matches[has_better_match]
            if len(candidates) > nearest:
                matches = np.partition(matches, -nearest)[:, -nearest:]
            merged = np.sort(np.hstack([top_matches[queries], matches]))
            # Deduplicate matches, since two terms are compared once per shared bucket.
            merged[:, :-1][np.diff(merged) % num_rows == 0] = 0
            top_matches[queries] = np.sort(merged)[:, -nearest:]

        for left, right in iter_block_pairs(tile):
            scores = np.rint(cosine_similarity(left, right) * SIMILARITY_SCALE).astype(
                np.int64
            )
            if left is right:
                np.fill_diagonal(scores, 0)
            else:
                update_top_matches(right, left, scores.T)
            update_top_matches(left, right, scores)

        rows, slots = np.nonzero(top_matches >= num_rows)
        scores, neighbour_rows = np.divmod(top_matches[rows, slots], num_rows)
        terms = [tile["term"].take(rows), tile["term"].take(neighbour_rows)]
        return pa.table(
            [*terms, scores / SIMILARITY_SCALE], ["term", "related_term", "similarity"]
        )

    return search_tile


def nearest_terms(
    vectors: DataFrame,
    nearest: int = 10,
    probes: int = 16,
    bucket_size: int = 1024,
    part_entries: int = MAX_ENTRIES_PER_PART,
) -> DataFrame:
    """Return the top ``nearest`` neighbours of each ``term_vectors`` row by cosine ``similarity``.

    Similar vectors have the same dominant axes, so all pairs that share a bucket are compared,
    which is quadratic in the size of the bucket. Each task holds two parts of about
    ``part_entries`` vector entries and compares ``bucket_size`` vectors from each at a time;
    neither setting affects the result. Similarities are exact, but neighbours that share no bucket
    are missed; increasing ``probes`` improves recall. The input is scanned more than once.
    """
    candidates = (
        _into_tiles(vectors, probes, part_entries)
        .groupBy("tile")
        .applyInArrow(
            _make_tile_search(nearest, bucket_size),
            "term string, related_term string, similarity double",
        )
    )
    ranked = top_k(
        candidates, ["term"], [F.desc("similarity"), F.asc("related_term")], nearest
    )
    return ranked.select("term", "rank", "related_term", "similarity")


def related_terms(
    posts: DataFrame,
    tags: Lookup,
    *,
    nearest: int = 10,
    min_count: int = 3,
    dimensions: int = 2048,
) -> DataFrame:
    """Return the ``nearest_terms`` of each noun or adjective with ``min_count`` or more uses."""
    vectors = term_vectors(posts, tags, min_count=min_count, dimensions=dimensions)
    return nearest_terms(materialize(vectors), nearest)
