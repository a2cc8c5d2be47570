"""Iterative graph algorithms using joins and aggregations, checkpointed to truncate lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide import jvm
from wordtide.scaling.baskets import symmetrize_pairs
from wordtide.scaling.joins import fits_broadcast, salted_join, within_broadcast_limit
from wordtide.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            state = materialize(state)
    return state


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges with columns ``a``, ``b`` and ``weight``.

    Returns each ``node`` with its ``strength`` (the sum of its edge weights) and its ``rank``.
    """
    directed_edges = materialize(symmetrize_pairs(edges, "node", "neighbour"))
    nodes = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    num_nodes, small = nodes.agg(F.count("*"), within_broadcast_limit(nodes)).first()
    uniform_rank = 1 / max(num_nodes, 1)
    if small:
        # A broadcast join preserves this partitioning, so all iterations reuse one shuffle.
        directed_edges = directed_edges.repartition("neighbour")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = ranks.select(
            "node", (F.col("rank") / F.col("strength")).alias("offer")
        )
        incoming_rank = F.sum(F.col("offer") * F.col("weight"))
        return (
            salted_join(
                directed_edges,
                contributions,
                "node",
                spread_by="neighbour",
                small=small,
            )
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                ((1 - damping) * uniform_rank + damping * incoming_rank).alias("rank"),
            )
        )

    return _iterate(
        nodes.withColumn("rank", F.lit(uniform_rank)), update_ranks, iterations
    )


def propagate_values(basket_items: DataFrame, iterations: int) -> DataFrame:
    """Iteratively set each item's value to the weighted mean of its co-occurring items.

    ``basket_items`` has one row per ``basket`` and ``item``, with the basket's ``weight`` and
    ``size`` (at least 2). Items with a ``seed`` keep that value; the rest start at 0 and are
    returned with their final ``value``. A basket contributes its total minus the item's own value,
    so the cost is linear and no item pairs are generated.
    """
    basket_window = Window.partitionBy("basket")
    unseeded_items = materialize(
        basket_items.withColumn(
            "seeded", F.coalesce(F.sum("seed").over(basket_window), F.lit(0.0))
        )
        .filter(F.col("seed").isNull())
        .drop("seed")
    )
    initial_values = materialize(
        unseeded_items.select("item").distinct().withColumn("value", F.lit(0.0))
    )
    small = fits_broadcast(initial_values)
    if small:
        unseeded_items = unseeded_items.repartition("basket")

    def update_values(values: DataFrame) -> DataFrame:
        neighbour_sum = (
            F.col("seeded") + F.sum("value").over(basket_window) - F.col("value")
        )
        strength = F.sum(F.col("weight") * (F.col("size") - 1))
        return (
            salted_join(unseeded_items, values, "item", spread_by="basket", small=small)
            .withColumn("others", neighbour_sum)
            .groupBy("item")
            .agg((F.sum(F.col("weight") * F.col("others")) / strength).alias("value"))
        )

    return _iterate(initial_values, update_values, iterations)


def _checkpoint_iteration(state: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative self-join and drop its size estimate.

    A checkpoint inherits its plan's size estimate, and each self-join squares it. After about
    twenty iterations the estimate has millions of digits and query planning takes minutes.
    """
    return jvm.without_size_estimate(materialize(state))


def find_roots(parent_edges: DataFrame, *, small: bool) -> DataFrame:
    """Follow ``node`` to ``parent`` edges to find each node's ``root`` and depth (``steps``).

    A root is a parent that never appears as a ``node``. Pointer jumping doubles the distance
    covered in each iteration, so a chain of a million replies takes twenty iterations. If an
    iteration resolves no new nodes, the rest are in or below a cycle; they have no root and are
    dropped. ``small`` indicates whether the edges were measured to fit the broadcast limit.
    """
    pointers = materialize(
        parent_edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("steps"),
            F.lit(False).alias("settled"),
        )
    )
    target_cols = [
        F.col("node").alias("root"),
        F.struct("root", "steps", "settled").alias("onward"),
    ]
    updated_cols = [
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
        F.coalesce("onward.settled", F.lit(True)).alias("settled"),
    ]
    num_unresolved = None
    while True:
        targets = pointers.select(*target_cols)
        joined_df = salted_join(
            pointers, targets, "root", spread_by="node", small=small, how="left"
        )
        pointers = _checkpoint_iteration(joined_df.select("node", *updated_cols))
        prev_num_unresolved = num_unresolved
        num_unresolved = pointers.filter("NOT settled").count()
        if num_unresolved in (0, prev_num_unresolved):
            return pointers.filter("settled").drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a`` < ``b`` with the minimum node of its ``component``.

    Each node with a smaller neighbour takes the smallest one as its parent. The resulting trees
    are contracted into their roots, and the process repeats on the contracted graph. The recursion
    depth is logarithmic in the component size, regardless of its diameter.
    """
    edges = materialize(edges.select("a", "b"))
    non_root_labels = _contract_components(edges, fits_broadcast(edges))
    root_labels = non_root_labels.select(F.col("root").alias("node"), "root").distinct()
    return non_root_labels.unionByName(root_labels).withColumnRenamed(
        "root", "component"
    )


def _contract_components(edges: DataFrame, small: bool) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component."""
    parent_edges = edges.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("parent")
    )
    roots = find_roots(parent_edges, small=small).select("node", "root")
    contracted_edges = _checkpoint_iteration(
        _replace_with_roots(
            _replace_with_roots(edges, "a", "b", roots, small), "b", "a", roots, small
        )
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    if contracted_edges.isEmpty():
        return roots
    contracted_roots = _contract_components(contracted_edges, small)
    return _checkpoint_iteration(
        _replace_with_roots(roots, "root", "node", contracted_roots, small).unionByName(
            contracted_roots
        )
    )


def _replace_with_roots(
    df: DataFrame, node_col: str, spread_by: str, roots: DataFrame, small: bool
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    roots = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    joined_df = salted_join(
        df, roots, node_col, spread_by=spread_by, small=small, how="left"
    )
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )
