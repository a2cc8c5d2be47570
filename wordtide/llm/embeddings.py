"""Find near-duplicate vectors by counting collisions in sorted random projections.

This implements query-aware LSH (Huang et al., 2015). Unit vectors are projected onto many random
directions and sorted along each. A vector collides with a query on a projection if it falls in a
window centred on the query. Candidate pairs with enough collisions are verified by exact cosine
similarity, so there are no false positives.

A window contains a fixed fraction of all vectors, so searching the whole dataset would be
quadratic. Instead, several hash tables (``cuts``) each partition the vectors into buckets
(``cells``) using random hyperplanes, and each bucket is searched independently. A pair is reported
only by the first hash table in which it shares a bucket. The number of hash tables and the
collision threshold are both calibrated to the target recall.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.storage import Store, interim_tables
from wordtide.llm.vectorized import to_list_array, label_components, flatten_column
from wordtide.scaling.graphs import connected_components
from wordtide.scaling.joins import broadcast_if_small, salted_join, hint_shuffle_join
from wordtide.scratch import materialize

# Window half-width, as a multiple of the maximum distance between near-duplicates.
WINDOW_RADII = 1.5
HASH_TABLES_PER_PASS = 4


@dataclass(frozen=True)
class LshParams:
    """LSH parameters for finding pairs with a cosine similarity of at least ``threshold``."""

    threshold: float
    projections: int
    half_window: float
    min_collisions: int
    planes: int
    cuts: int
    seed: int

    def directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id, dimensions])
        return rng.standard_normal((dimensions, count))


def calibrate(
    threshold: float, recall: float, cells: float, projections: int = 32, seed: int = 0
) -> LshParams:
    """Choose LSH parameters that find a pair at the threshold with probability at least ``recall``.

    The false negative budget is split evenly between bucketing and collision counting. More similar
    pairs have higher recall.
    """
    miss_budget = (1 - recall) / 2
    collision_prob = math.erf(WINDOW_RADII / math.sqrt(2))
    binomial_pmf = (
        math.comb(projections, n)
        * collision_prob**n
        * (1 - collision_prob) ** (projections - n)
        for n in range(projections)
    )
    min_collisions = sum(
        cdf <= miss_budget for cdf in itertools.accumulate(binomial_pmf)
    )
    num_planes = math.ceil(math.log2(max(cells, 1)))
    same_bucket_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_tables = (
        math.ceil(math.log(miss_budget) / math.log(1 - same_bucket_prob))
        if num_planes
        else 1
    )
    half_window = WINDOW_RADII * math.sqrt(2 - 2 * threshold)
    return LshParams(
        threshold,
        projections,
        half_window,
        min_collisions,
        num_planes,
        num_tables,
        seed,
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query and point, count the projections where the point is in the query's window.

    Both arrays hold one row of projections per vector.
    """
    counts = np.zeros((len(queries), len(points)), np.min_scalar_type(queries.shape[1]))
    rank_type = np.min_scalar_type(2 * len(points))
    for centres, positions in zip(queries.T, points.T):
        order = np.argsort(positions)
        ranks = np.argsort(order).astype(rank_type)
        start = np.searchsorted(positions[order], centres - half_window, "left").astype(
            rank_type
        )
        end = np.searchsorted(positions[order], centres + half_window, "right").astype(
            rank_type
        )
        # Unsigned subtraction wraps ranks before the window around to large values.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two so that squaring cannot overflow."""
    vectors = (
        flatten_column(rows, "embedding").astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_lsh_buckets(vectors: DataFrame, params: LshParams) -> DataFrame:
    """Add ``cells``: the vector's bucket id in each hash table, with one sign bit per hyperplane."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                sign_bits = (
                    _to_scaled_matrix(rows)
                    @ params.directions(0, dim, params.cuts * params.planes)
                    > 0
                )
                sign_bits = sign_bits.reshape(len(rows) * params.cuts, params.planes)
                bucket_ids = sign_bits @ (1 << np.arange(params.planes))
                offsets = np.arange(len(rows) + 1) * params.cuts
                yield rows.append_column("cells", to_list_array(bucket_ids, offsets))

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, cells array<bigint>"
    )


def _find_linked_pairs(
    tile: pa.Table, params: LshParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of near-duplicate pairs that share no bucket in an earlier hash table."""
    table_index, low, high = (tile[name][0].as_py() for name in ("cut", "low", "high"))
    vectors = _to_scaled_matrix(tile)
    norms = np.linalg.norm(vectors, axis=1)
    directions = params.directions(1, vectors.shape[1], params.projections)
    projected = vectors @ directions / norms[:, None]
    left, right = (
        np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
    )
    collisions = count_collisions(projected[left], projected[right], params.half_window)
    is_candidate = collisions >= params.min_collisions
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[np.ix_(row_mask, col_mask)]
    for bucket_ids in (
        flatten_column(tile, "cells").reshape(len(tile), -1).T[:table_index]
    ):
        is_candidate &= bucket_ids[left, None] != bucket_ids[right]
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    left_idx, right_idx = np.nonzero(is_candidate & (cosines >= params.threshold))
    return left[left_idx], right[right_idx]


def _search_hash_tables(
    bucketed: DataFrame, table_indices: range, params: LshParams, part_size: int
) -> DataFrame:
    """Search the given hash tables and return ``links`` counts per vector and component ``root``.

    Oversized buckets are split into parts, and each pair of parts forms a tile that is processed
    independently. A tile returns a link count and a root per vector rather than the pairs.
    """

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        left, right = _find_linked_pairs(tile, params)
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), dtype=np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = ids[label_components(len(tile), left, right)]
        return pa.table({"vec_id": ids, "root": roots, "links": link_counts}).filter(
            pa.array(link_counts > 0)
        )

    bucket_keys = ["cut", "cell", "dimensions"]
    exploded = bucketed.withColumn(
        "cut", F.explode(F.lit(list(table_indices)))
    ).withColumns(
        {"cell": F.col("cells")[F.col("cut")], "dimensions": F.size("embedding")}
    )
    part_counts = exploded.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    oversized_buckets = broadcast_if_small(materialize(part_counts.filter("parts > 1")))
    return (
        exploded.join(oversized_buckets, bucket_keys, "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .groupBy(*bucket_keys, "low", "high")
        .applyInArrow(summarise_tile, "vec_id bigint, root bigint, links bigint")
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _deduplicate_vectors(
    vectors: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors with ``copies`` counts, and each duplicate's ``original``."""
    valid_vectors = vectors.filter(_is_valid_vector(F.col("embedding")))
    aggs = [F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")]
    distinct_vectors = store(valid_vectors.groupBy("embedding").agg(*aggs))
    duplicated = distinct_vectors.filter("copies > 1").withColumnRenamed(
        "vec_id", "original"
    )
    duplicate_mapping = salted_join(
        valid_vectors, duplicated, "embedding", spread_by="vec_id", small=False
    )
    return distinct_vectors, duplicate_mapping.drop("embedding")


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    cell_size: int = 768,
) -> DataFrame:
    """Cluster ``embedding`` vectors by linking pairs with cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with its number of direct links, ``n_links``, the smallest id in
    its connected component, ``component_id``, and whether it is that representative, ``kept``.
    ``cell_size`` bounds the average number of vectors per LSH bucket.

    Vectors that are null, empty or all zeros, or contain a null, infinity or NaN, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped. For duplicate ids, the
    lexicographically greatest vector is used.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with interim_tables(embeddings.sparkSession) as store:
        vectors = store(
            embeddings.filter(F.col("vec_id").isNotNull())
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.max("embedding").alias("embedding"))
        )
        distinct_vectors, duplicate_mapping = _deduplicate_vectors(vectors, store)
        params = calibrate(threshold, recall, distinct_vectors.count() / cell_size)
        bucketed = store(_with_lsh_buckets(distinct_vectors, params))
        table_indices = range(params.cuts)
        pass_results = [
            store(
                _search_hash_tables(
                    bucketed,
                    table_indices[start : start + HASH_TABLES_PER_PASS],
                    params,
                    2 * cell_size,
                )
            )
            for start in table_indices[::HASH_TABLES_PER_PASS]
        ]
        matches = functools.reduce(DataFrame.unionByName, pass_results)

        edges = (
            matches.filter("root < vec_id")
            .select("root", "vec_id")
            .distinct()
            .toDF("a", "b")
        )
        components = store(
            matches.groupBy(F.col("vec_id").alias("node"))
            .agg(F.sum("links").alias("links"))
            .join(hint_shuffle_join(connected_components(edges)), "node")
            .withColumnRenamed("node", "original")
        )
        assignments = vectors.select("vec_id").join(
            hint_shuffle_join(duplicate_mapping), "vec_id", "left"
        )
        assignments = store(
            assignments.withColumn("original", F.coalesce("original", "vec_id"))
        )
        assignments = salted_join(
            assignments,
            components,
            "original",
            spread_by="vec_id",
            small=False,
            how="left",
        )
        component_id = F.coalesce("component", "original")
        return materialize(
            assignments.fillna({"links": 0, "copies": 1}).select(
                "vec_id",
                (F.col("links") + F.col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )
