"""Distributed suffix array and longest common prefix (LCP) construction over many sequences.

The input has one row per symbol. ``position`` is a consecutive index across all sequences,
``start`` and ``end`` are the half-open bounds of the sequence containing the symbol, and
``symbol`` is a non-negative integer. Suffixes do not cross sequence boundaries.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordtide.llm.storage import Store
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scaling.ordering import with_row_number

_END_SENTINEL = -1


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def _suffix_length() -> Column:
    return F.col("end") - F.col("position")


def with_sparse_ranks(keys: DataFrame, rank_col: str) -> DataFrame:
    """Add order-preserving IDs to distinct rows, allowing gaps to avoid a single-partition sort."""
    return keys.orderBy(*keys.columns).withColumn(
        rank_col, F.monotonically_increasing_id()
    )


def _run_prefix_doubling(symbols: DataFrame, store: Store) -> DataFrame:
    """Compute ``names``, the ranks of each suffix's prefixes of length 1, 2, 4... up to its end.

    Ranks preserve prefix order, so sorting by ``names`` sorts the suffixes. Each prefix is ranked
    by the ranks of its two halves, and a sequence is finished once the prefix length reaches its
    own. Only distinct pairs are sorted; Spark handles skew from frequent pairs in the join back.
    """
    sequence_length = F.col("end") - F.col("start")
    max_length = symbols.agg(F.max(sequence_length)).first()[0] or 0

    def with_second_half(df: DataFrame, prefix_length: int) -> DataFrame:
        second_half = F.lead("first_half", prefix_length, _END_SENTINEL).over(
            _sequence_window()
        )
        return store(df.withColumn("second_half", second_half))

    prefix_length, finished_dfs = 1, []
    active = with_second_half(
        symbols.select(
            *("position", "start", "end"),
            F.lag("symbol").over(_sequence_window()).alias("before"),
            F.array("symbol").alias("names"),
            F.col("symbol").alias("first_half"),
        ),
        prefix_length,
    )
    while prefix_length < max_length:
        finished_dfs.append(active.filter(sequence_length <= prefix_length))
        active = active.filter(sequence_length > prefix_length)
        pair_cols = ["first_half", "second_half"]
        pair_ranks = with_sparse_ranks(active.select(*pair_cols).distinct(), "whole")
        extended_ranks = F.array_append("names", F.col("whole"))
        prefix_ranks = F.when(
            _suffix_length() > prefix_length, extended_ranks
        ).otherwise(F.col("names"))
        reranked = (
            active.join(hint_shuffle_join(pair_ranks), pair_cols)
            .withColumn("names", prefix_ranks)
            .drop(*pair_cols)
        )
        prefix_length *= 2
        active = with_second_half(
            reranked.withColumnRenamed("whole", "first_half"), prefix_length
        )
    suffixes = functools.reduce(DataFrame.unionByName, finished_dfs, active)
    return suffixes.select("position", "end", "before", "names")


def _compute_lcp_bounds(ranked: DataFrame) -> DataFrame:
    """Bound each suffix's LCP with its predecessor in rank order to within a factor of two."""
    suffix_struct = F.struct(
        "position", "before", "names", _suffix_length().alias("remaining")
    )
    previous = ranked.select(
        (F.col("rank") + 1).alias("rank"), suffix_struct.alias("previous")
    )
    rank_matches = F.zip_with(
        "names", "previous.names", lambda left, right: left == right
    )
    matched_levels = F.coalesce(
        F.array_size(F.filter(rank_matches, lambda is_match: is_match)), F.lit(0)
    )
    exclusive_bound = F.pow(2, matched_levels).cast("bigint")
    min_length = F.least(_suffix_length(), "previous.remaining")
    return ranked.join(hint_shuffle_join(previous), "rank", "left").select(
        *("position", "end", "rank"),
        F.col("previous.position").alias("neighbour"),
        F.coalesce(F.col("before") == F.col("previous.before"), F.lit(False)).alias(
            "continues"
        ),
        F.least(F.shiftright(exclusive_bound, 1), min_length).alias("at_least"),
        F.least(exclusive_bound - 1, min_length).alias("at_most"),
    )


def build_suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Return each suffix's ``position``, 1-based ``rank`` and ``lcp`` with its predecessor.

    Ties are broken by position. Symbols are compared only for irreducible LCP values, where the
    match cannot be extended to the left; any other match ends where the previous position's does.
    This takes O(n log n) comparisons in the worst case (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    sort_cols = [F.col("names"), F.col("position")]
    ranked = with_row_number(_run_prefix_doubling(symbols, store), sort_cols, "rank")
    bounds = store(_compute_lcp_bounds(ranked))

    offset = F.explode(F.sequence("at_least", F.col("at_most") - 1))
    probes = bounds.filter("NOT continues AND at_least < at_most").withColumn(
        "offset", offset
    )
    for side in ("position", "neighbour"):
        symbol_lookup = hint_shuffle_join(
            symbols.select("position", "symbol").toDF("probed", f"at_{side}")
        )
        probes = probes.withColumn("probed", F.col(side) + F.col("offset")).join(
            symbol_lookup, "probed"
        )
    mismatch_offset = F.when(
        F.col("at_position") != F.col("at_neighbour"), F.col("offset")
    )
    exact_lcps = probes.groupBy("position").agg(
        F.min(F.coalesce(mismatch_offset, "at_most")).alias("lcp")
    )

    match_end = F.max(F.col("position") + F.coalesce("lcp", "at_least")).over(
        _sequence_window()
    )
    return bounds.join(hint_shuffle_join(exact_lcps), "position", "left").select(
        "position", "rank", (match_end - F.col("position")).alias("lcp")
    )
