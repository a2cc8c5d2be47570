"""Check that estimates stay within their error bounds and samples are unbiased and deterministic."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, run_sql
from wordtide.operators import samples, sketches
from wordtide.plans import annotation_sql, estimates, estimates_sql, words_sql
from wordtide.sources.data_folder import DataFolder


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def pair_estimated_with_exact(df, statement, data_dir, key_length):
    """Return (estimated, exact) values paired by key, asserting that both have the same keys."""
    estimated, exact = (
        sorted(rows, key=lambda row: row[:key_length])
        for rows in (collect_rows(df), run_sql(statement, data_dir)[1])
    )
    assert [row[:key_length] for row in estimated] == [
        row[:key_length] for row in exact
    ]
    return [
        (approx_row[key_length:], exact_row[key_length:])
        for approx_row, exact_row in zip(estimated, exact)
    ]


def test_vocabulary_sizes(spark, data_dir):
    df = estimates.approx_vocabulary_size(spark, data_dir)
    for approx, exact in pair_estimated_with_exact(
        df, estimates_sql.EXACT_VOCABULARY_SIZE, data_dir, 3
    ):
        assert approx[0] == exact[0]
        assert abs(approx[1] - exact[1]) <= max(0.05 * exact[1], 2)


def test_noun_reach(spark, data_dir):
    df = estimates.approx_noun_reach(spark, data_dir)
    for approx, exact in pair_estimated_with_exact(
        df, estimates_sql.EXACT_NOUN_REACH, data_dir, 2
    ):
        assert 1 <= approx[1] <= approx[0] == exact[0]
        assert abs(approx[1] - exact[1]) <= max(0.05 * exact[1], 1)


def test_term_lookup(spark, data_dir):
    df = estimates.approx_term_lookup(spark, data_dir)
    pairs = pair_estimated_with_exact(df, estimates_sql.EXACT_TERM_LOOKUP, data_dir, 2)
    assert all(
        exact[0] <= approx[0] <= approx[1] == exact[1] for approx, exact in pairs
    )
    n_within_bound = sum(
        approx[0] - exact[0] <= math.ceil(0.0001 * exact[1]) for approx, exact in pairs
    )
    assert n_within_bound >= 0.99 * len(pairs)


def test_delivery_lag(spark, data_dir):
    df = estimates.approx_delivery_lag(spark, data_dir)
    pairs = pair_estimated_with_exact(
        df, estimates_sql.SORTED_DELIVERY_LAGS, data_dir, 2
    )
    for (count, *quantiles), (lags,) in pairs:
        assert count == len(lags)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert lags[min_rank - 1] <= value <= lags[max_rank - 1]


def assert_frequent_words(df, exact_counts):
    total = sum(exact_counts.values())
    reported = collect_rows(df)
    assert {w for w, count in exact_counts.items() if count >= 0.001 * total} <= {
        r[0] for r in reported
    }
    for word, estimate, total_words in reported:
        assert total_words == total
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.0002 * total


def test_frequent_words(spark, data_dir):
    exact_counts = dict(run_sql(words_sql.DOCUMENT_WORD_COUNTS, data_dir)[1])
    assert_frequent_words(
        estimates.approx_frequent_words(spark, data_dir), exact_counts
    )


def test_frequent_words_finds_word_at_threshold_in_high_cardinality_input(spark):
    unique_word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    value = (
        F.when(F.col("id") % 1000 == 0, "Often").otherwise(unique_word).alias("value")
    )
    (row,) = sketches.frequent_words(
        spark.range(0, 400_000, 1, 5).select(value)
    ).collect()
    assert (row.word, row.total_words) == ("Often", 400_000)
    assert abs(row.estimate - 400) <= 80


def test_frequent_words_is_empty_when_input_has_no_words(spark):
    assert sketches.frequent_words(
        spark.range(3).select(F.lit("1 2").alias("value"))
    ).isEmpty()


def test_samples_are_unbiased_and_independent_of_partitioning(spark, data_root):
    data = DataFolder(spark, str(data_root / "sf0.01"))
    deliveries_df = data.table("post_messages")
    sample = collect_rows(samples.sample_trend_posts(deliveries_df, data.tags()))
    repartitioned_sample = collect_rows(
        samples.sample_trend_posts(deliveries_df.repartition(5), data.tags())
    )
    assert_same_rows(repartitioned_sample, sample)

    texts = {
        row[0]: row[2] for row in run_sql(annotation_sql.PARSE_POSTS, data.folder)[1]
    }
    ids_by_noun = {}
    for delivery_id, noun in sorted(
        set(run_sql(annotation_sql.NOUN_TERMS, data.folder)[1])
    ):
        ids_by_noun.setdefault(noun, []).append(delivery_id)
    top_nouns = sorted(ids_by_noun, key=lambda noun: (-len(ids_by_noun[noun]), noun))[
        :100
    ]
    assert sorted(row[0] for row in set(sample)) == sorted(top_nouns * 5)
    assert all(
        (len(ids_by_noun[noun]), texts[post_id]) == (n, text)
        for noun, post_id, n, text in sample
    )
    n_in_first_half = sum(
        ids_by_noun[noun].index(post_id) < n / 2 for noun, post_id, n, _ in sample
    )
    assert 0.4 < n_in_first_half / len(sample) < 0.6
