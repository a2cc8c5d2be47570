"""Exact co-occurrence counts for items in baskets, such as nouns in posts.

A basket is a row whose ``items`` is a sorted array of distinct values. A basket of n items has
n(n-1)/2 pairs, so a single long post can dominate the cost. Baskets are therefore deduplicated
first, and long baskets are never naively exploded into pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.scaling.groups import sum_by, with_group_total
from wordtide.scaling.joins import (
    fits_broadcast,
    salted_join,
    get_shuffle_partitions,
    hint_shuffle_join,
)
from wordtide.scaling.ordering import with_row_number
from wordtide.scratch import materialize

# Neither affects results: SHORT_BASKET selects the algorithm, TILE_SIZE sets the unit of work.
SHORT_BASKET = 32
TILE_SIZE = 256


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct ``items``, with a ``basket`` ID and row count as ``weight``."""
    distinct_baskets = baskets.groupBy("items").agg(F.count("*").alias("weight"))
    return materialize(
        distinct_baskets.withColumn("basket", F.monotonically_increasing_id())
    )


def members(baskets: DataFrame) -> DataFrame:
    """Explode to one row per basket and ``item``, with the basket's ``weight`` and ``size``."""
    sized_baskets = baskets.withColumn("size", F.size("items"))
    return sized_baskets.select(
        "basket", "weight", "size", F.explode("items").alias("item")
    )


def _item_support(baskets: DataFrame, min_support: int) -> DataFrame:
    support = members(baskets).groupBy("item").agg(F.sum("weight").alias("support"))
    return support.filter(F.col("support") >= min_support)


def assign_item_ids(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return each ``item`` meeting ``min_support``, with its ``support`` and ID (``number``)."""
    support = _item_support(baskets, min_support)
    return materialize(support.withColumn("number", F.monotonically_increasing_id()))


def with_support(
    baskets: DataFrame, min_support: int, item_ids: DataFrame | None = None
) -> DataFrame:
    """Convert ``items`` to structs of ``item`` and ``support`` (the total weight of its baskets).

    Items below ``min_support`` are pruned. No pair containing them can meet that threshold, so
    this reduces the work in ``frequent_pairs`` without changing its result. If ``item_ids`` from
    ``assign_item_ids`` is given, items are encoded as IDs instead, which are much cheaper to
    shuffle. Use ``decode_item_pairs`` to restore the structs.
    """
    if item_ids is None:
        support = materialize(_item_support(baskets, min_support))
        item_expr = F.struct("item", "support")
    else:
        support = item_ids.filter(F.col("support") >= min_support).drop("support")
        item_expr = "number"
    basket_items = members(baskets)
    pruned_baskets = (
        salted_join(
            basket_items,
            support,
            "item",
            spread_by="basket",
            small=fits_broadcast(support),
        )
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list(item_expr)).alias("items"))
        .filter(F.size("items") > 1)
    )
    if item_ids is not None:
        # Adds no shuffle; only stops AQE from coalescing partitions that later explode into pairs.
        pruned_baskets = pruned_baskets.repartition(
            get_shuffle_partitions(pruned_baskets), "basket", "weight"
        )
    return materialize(pruned_baskets)


def decode_item_pairs(pairs: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Decode distinct ID pairs into pairs ``a`` < ``b`` of ``item`` and ``support`` structs.

    The ID table grows with the data, so it is not broadcast. Skew is bounded because even the most
    frequent item is paired at most once with each other item.
    """
    item_struct = F.struct("item", "support").alias("_entry")
    for side in "ab":
        item_lookup = hint_shuffle_join(
            item_ids.select(F.col("number").alias(side), item_struct)
        )
        pairs = (
            pairs.join(item_lookup, side)
            .withColumn(side, F.col("_entry"))
            .drop("_entry")
        )
    return pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def _explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (left_col, right_col)]
    return (
        df.select(*other_cols, right_col, F.explode(left_col).alias("a"))
        .select(*other_cols, "a", F.explode(right_col).alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def tiled_pairs(baskets: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` in each basket, for callers that need individual pairs.

    Baskets are split into tiles that are shuffled before being exploded, which distributes the
    work for a long basket across the cluster. Other columns are preserved.
    """
    other_cols = [name for name in baskets.columns if name != "items"]

    def explode_tile_offsets(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(tile_size)))

    tiles = (
        baskets.filter(F.size("items") > 1)
        .withColumn("left", explode_tile_offsets(F.lit(1)))
        .withColumn("right", explode_tile_offsets(F.col("left")))
        .select(
            *other_cols,
            *(
                F.slice("items", F.col(side), tile_size).alias(side)
                for side in ("left", "right")
            ),
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small until exploded.
    return _explode_pairs(
        tiles.repartition(get_shuffle_partitions(tiles), *tiles.columns),
        "left",
        "right",
    )


def frequent_pairs(
    baskets: DataFrame, min_support: int, max_short_size: int = SHORT_BASKET
) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose total basket ``weight`` is at least ``min_support``.

    Expects the output of ``deduplicate_baskets``. An item is *scarce* if the total weight of its
    long baskets is below the threshold. A pair with a scarce item can only qualify if it also
    occurs in a short basket, so long baskets are not exploded for these items. They are only
    probed for the candidate pairs generated from the short baskets.
    """
    short_baskets = baskets.filter(F.size("items") <= max_short_size).select(
        "items", "weight"
    )
    candidate_pairs = materialize(
        sum_by(_explode_pairs(short_baskets, "items", "items"), "a", "b")
    )

    long_basket_items = members(baskets.filter(F.size("items") > max_short_size))
    long_basket_items = with_group_total(
        long_basket_items, ["item"], F.col("weight"), "total", spread_by="basket"
    )
    long_basket_items = materialize(
        long_basket_items.withColumn("scarce", F.col("total") < min_support)
    )

    # Near-duplicates often differ only in scarce items, so deduplicate again after pruning those.
    pruned_baskets = (
        long_basket_items.filter(~F.col("scarce"))
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    long_basket_pairs = tiled_pairs(sum_by(pruned_baskets.drop("basket"), "items"))

    pair_dfs = (
        candidate_pairs,
        long_basket_pairs,
        _probe_long_baskets(long_basket_items, candidate_pairs).drop("basket"),
    )
    pairs = sum_by(reduce(DataFrame.unionByName, pair_dfs), "a", "b")
    return pairs.filter(F.col("weight") >= min_support)


def _probe_long_baskets(
    long_basket_items: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return one row per long basket and candidate pair in it that contains a scarce item."""
    scarce_items = long_basket_items.filter("scarce").select("item", "basket", "weight")
    basket_partners = long_basket_items.select("basket", F.col("item").alias("partner"))
    broadcast_all = fits_broadcast(long_basket_items)
    broadcast_scarce = broadcast_all or fits_broadcast(scarce_items)
    directed_pairs = symmetrize_pairs(
        candidate_pairs.select("a", "b"), "item", "partner"
    )
    probes = salted_join(
        directed_pairs,
        scarce_items,
        "item",
        spread_by="partner",
        small=broadcast_scarce,
    )
    return (
        salted_join(
            probes,
            basket_partners,
            "basket",
            "partner",
            spread_by="item",
            small=broadcast_all,
        )
        .select(
            "basket",
            "weight",
            F.least("item", "partner").alias("a"),
            F.greatest("item", "partner").alias("b"),
        )
        .distinct()
    )


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each pair ``a``, ``b`` in both directions, as ``src_col`` and ``dst_col``."""
    directions = (
        F.struct(F.col(src).alias(src_col), F.col(dst).alias(dst_col))
        for src, dst in (("a", "b"), ("b", "a"))
    )
    return pairs.select("*", F.inline(F.array(*directions))).drop("a", "b")


def partner_counts(baskets: DataFrame) -> DataFrame:
    """Count the distinct items that co-occur with each ``item``, as ``partners``.

    Expects the output of ``deduplicate_baskets``. Items are indexed and each basket is encoded as
    a sparse bitmap of 64-bit words. An item's partners are the union of its baskets' bitmaps.
    """
    basket_items = members(baskets).select("basket", "item")
    item_ids = with_row_number(
        basket_items.select("item").distinct(), [F.col("item")], "number"
    )
    word_index = F.shiftright("number", 6).alias("word")
    # Replicate the bitmap for each 64-bit word's items to distribute a long basket across tasks.
    slices = (
        salted_join(
            basket_items,
            item_ids,
            "item",
            spread_by="basket",
            small=fits_broadcast(item_ids),
        )
        .repartition("basket")
        .groupBy("basket", word_index)
        .agg(
            F.bit_or(F.expr("shiftleft(1L, int(number % 64))")).alias("bits"),
            F.sort_array(F.collect_list("item")).alias("items"),
        )
        .groupBy("basket")
        .agg(
            F.collect_list(F.struct("word", "bits")).alias("bitmap"),
            F.collect_list("items").alias("slices"),
        )
        .select("bitmap", F.explode("slices").alias("items"), "basket")
        .repartition(get_shuffle_partitions(baskets), "basket", "items")
    )
    return (
        slices.select("bitmap", F.explode("items").alias("item"))
        .select("item", F.inline("bitmap"))
        .groupBy("item", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("item")
        .agg((F.sum(F.bit_count("bits")) - 1).alias("partners"))
    )
