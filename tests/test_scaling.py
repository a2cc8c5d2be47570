"""Test the skew-tolerant primitives against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import LARGE_DATA_CONF, assert_rows
from wordtide.scaling import baskets, graphs, groups, ordering
from wordtide.scaling.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    fits_broadcast,
    salted_join,
)
from wordtide.scratch import create_literal_df


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(8000).withColumn("key", F.expr("if(id % 2 = 0, 0, id % 1000)"))


def test_fits_broadcast_uses_measured_size(spark, settings):
    df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(df)
    settings({BROADCAST_LIMIT_SETTING: "50000"})
    assert not fits_broadcast(df)
    assert fits_broadcast(df.limit(10))


def test_hot_key_is_split_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    results = [
        Lookup.measured(lookup_df, "key").attach(skewed, F.col("key")),
        salted_join(skewed, lookup_df, "key", spread_by="id", small=False),
        groups.with_group_total(skewed, ["key"], F.lit(1), "found", spread_by="id"),
    ]
    for result in results:
        assert result.filter("found > 0").count() == 8000
        assert largest_partition_share(result.filter("found > 0")) < 0.3


def test_group_totals_treat_null_as_a_key(spark):
    df = create_literal_df(
        spark, [(None, 1), (None, 3), ("a", 2)], "key string, n bigint"
    )
    expected = [(None, 1, 0.25), (None, 3, 0.75), ("a", 2, 1.0)]
    assert_rows(groups.with_share(df, ["key"], "n", spread_by="n"), expected)


def test_ordering_propagates_values_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    values = [None] * 40 + [
        rng.choice([None, rng.randrange(-50, 500)]) for _ in range(160)
    ]
    df = create_literal_df(
        spark, enumerate(values), "id bigint, value bigint"
    ).repartition(3)
    order, value = [F.asc("id")], F.col("value")

    def cumulative(merge):
        return accumulate(
            values,
            lambda acc, x: acc if x is None else x if acc is None else merge(acc, x),
        )

    result = ordering.with_running_aggregates(
        df, order, total=ordering.running_sum(value), least=ordering.running_min(value)
    )
    assert_rows(
        result, list(zip(range(200), values, cumulative(int.__add__), cumulative(min)))
    )
    numbered_df = ordering.with_row_number(df, order, "number")
    assert_rows(numbered_df, list(zip(range(200), values, range(1, 201))))
    lagged_df = ordering.with_lag(df, order, value, "previous")
    assert_rows(lagged_df, list(zip(range(200), values, [None, *values])))


@pytest.fixture(scope="module")
def item_sets():
    rng = random.Random(1)
    sets = [
        sorted(set(rng.choices(range(150), k=rng.randrange(6)))) for _ in range(900)
    ]
    sets += [sorted(rng.sample(range(150), size)) for size in (20, 40, 70, 90)]
    return sets + sets[-3:-1] + sets[:30]


def merged(spark, sets):
    return baskets.deduplicate_baskets(
        create_literal_df(spark, zip(sets), "items array<bigint>")
    )


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_frequent_pairs_are_exact(spark, item_sets, min_shared):
    counts = Counter(pair for items in item_sets for pair in combinations(items, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_shared]
    assert_rows(
        baskets.frequent_pairs(merged(spark, item_sets), min_shared, 5), expected
    )


def test_infrequent_items_are_pruned_before_pair_generation(spark):
    pruned_df = baskets.with_support(
        merged(spark, [[1, 2, 7], [1, 2], [1, 2], [1, 8, 9]]), 3
    )
    actual_df = pruned_df.select("weight", "items.item", "items.support")
    assert_rows(actual_df, [(1, [1, 2], [4, 3]), (2, [1, 2], [4, 3])])


@pytest.mark.parametrize("changed", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_item_id_encoding_preserves_pair_counts(spark, item_sets, settings, changed):
    settings(changed)
    counts = Counter(pair for items in item_sets for pair in combinations(items, 2))
    support = Counter(item for items in item_sets for item in items)
    expected = [
        (a, b, support[a], support[b], n) for (a, b), n in counts.items() if n >= 3
    ]
    baskets_df = merged(spark, item_sets)
    item_ids = baskets.assign_item_ids(baskets_df, 3)
    pairs = baskets.frequent_pairs(baskets.with_support(baskets_df, 3, item_ids), 3, 5)
    decoded_df = baskets.decode_item_pairs(pairs, item_ids)
    assert_rows(
        decoded_df.select("a.item", "b.item", "a.support", "b.support", "weight"),
        expected,
    )


def test_oversized_basket_is_probed_instead_of_expanded(spark):
    """Expanding the basket would generate five billion pairs, so the test would never finish."""
    sets = [
        list(range(100_000)),
        [1, 2, 3],
        [1, 2],
        [2, 99_999, 100_000],
        [99_999, 100_000],
    ]
    assert_rows(baskets.frequent_pairs(merged(spark, sets), 3), [(1, 2, 3)])


def test_near_duplicate_large_baskets_are_expanded_once(spark):
    """Expanding each basket separately would generate a billion pairs."""
    items = F.array_append(
        F.sequence(F.lit(0), F.lit(1999)).cast("array<bigint>"), F.col("id")
    )
    near_duplicates = baskets.deduplicate_baskets(
        spark.range(2000, 2500).select(items.alias("items"))
    )
    weights = baskets.frequent_pairs(near_duplicates, 3).groupBy("weight").count()
    assert_rows(weights, [(500, 2000 * 1999 // 2)])


def test_tiled_pairs_emit_each_pair_once(spark):
    sets = [[], [1], list(range(4)), list(range(11))]
    pairs = baskets.tiled_pairs(
        create_literal_df(spark, zip(sets), "items array<bigint>"), 4
    )
    assert_rows(pairs, [pair for items in sets for pair in combinations(items, 2)])


def test_partner_counts_are_exact(spark, item_sets):
    partners = defaultdict(set)
    for items in item_sets:
        for item in items:
            partners[item].update(items)
    expected = [(item, len(others) - 1) for item, others in partners.items()]
    assert_rows(baskets.partner_counts(merged(spark, item_sets)), expected)


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (200, 200)]
    edges = create_literal_df(spark, chain + cycles, "node bigint, parent bigint")
    assert_rows(
        graphs.find_roots(edges, small=True), [(node, 0, node) for node in range(1, 70)]
    )


def test_connected_components_of_randomly_ordered_chains(spark):
    nodes = random.Random(2).sample(range(150), 150)
    chains = [nodes[:120], nodes[120:148], nodes[148:]]
    edges = [sorted(pair) for chain in chains for pair in zip(chain, chain[1:])]
    components = graphs.connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(components, [(node, min(chain)) for chain in chains for node in chain])

    # A size estimate that compounds across iterations would stall query planning on longer chains.
    size_estimate = (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(size_estimate)) < 2**100
