"""Approximate aggregations using mergeable sketches, for when exact results would be too large."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.functions.clock import DAY, HOUR, MINUTE, TREND_ZONE
from wordtide.operators.annotate import filter_noun_tokens, tokenize
from wordtide.operators.trends import filter_trend_terms
from wordtide.operators.windows import select_with_window_start
from wordtide.operators.words import extract_words
from wordtide.scaling.joins import Lookup, hint_shuffle_join
from wordtide.scratch import materialize

VOCABULARY_GRAINS = {"ten_minutes": 10 * MINUTE, "hour": HOUR, "day": DAY}

# A HyperLogLog sketch with 2**bits registers has a standard error of about 1.04 / 2**(bits / 2).
VOCABULARY_SKETCH_BITS = 14
REACH_SKETCH_BITS = 13

# Count-min sketch (Cormode and Muthukrishnan, 2005). The probability of overestimating by more
# than e / width (here 0.000083) of the total token count is at most e ** -depth (here 0.7%).
COUNT_MIN_DEPTH = 5
COUNT_MIN_PAGES = 256
COUNT_MIN_PAGE_WIDTH = 128

# The error of a frequent-items sketch with m counters is at most this factor times N / m.
FREQUENT_ITEMS_ERROR = 3.5
SKETCH_MERGE_GROUPS = 256


def vocabulary_sketches(
    posts: DataFrame, tags: Lookup, zone: str = TREND_ZONE
) -> DataFrame:
    """Compute exact ``occurrences`` and an HLL ``sketch`` of terms per 10-minute window and tag."""
    tokens = tokenize(
        select_with_window_start(posts, VOCABULARY_GRAINS["ten_minutes"], "text")
    )
    return (
        filter_trend_terms(tokens, tags)
        .groupBy("window_start", "tag")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("term", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
        .select(
            clock.to_local_time(F.col("window_start"), zone).alias("period_start"),
            "tag",
            "occurrences",
            "sketch",
        )
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Roll up ``vocabulary_sketches`` into ``distinct_terms`` per ten minutes, hour and day."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            clock.period_start(F.col("period_start"), size).alias("period_start"),
        )
        for grain, size in VOCABULARY_GRAINS.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "tag", "occurrences", "sketch")
        .groupBy("grain", "period_start", "tag")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def noun_reach(posts: DataFrame, tags: Lookup, size: timedelta = HOUR) -> DataFrame:
    """Return the exact ``count`` and approximate distinct ``accounts`` per window and noun."""
    documents = select_with_window_start(
        posts.dropna(subset="account_id"), size, "account_id", "text"
    )
    approx_accounts = F.hll_sketch_estimate(
        F.hll_sketch_agg("account_id", REACH_SKETCH_BITS)
    )
    return (
        filter_noun_tokens(tokenize(documents), tags)
        .groupBy("window_start", "noun")
        .agg(F.count("*").alias("count"), approx_accounts.alias("accounts"))
        .withColumn("accounts", F.least(F.greatest("accounts", F.lit(1)), "count"))
    )


def frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find the words that make up at least ``share`` of the text, using bounded memory.

    Each ``estimate`` is within ``error * total_words`` of the true count, so words up to twice
    that margin below the threshold may also be returned. Each task holds one fixed-size sketch,
    and the sketches are merged in two stages so that no single task receives them all.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share")
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / error)
    max_candidates = math.ceil(2 / (share - error))
    sketch = F.expr(f"approx_top_k_accumulate(word, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        extract_words(lines.select("value"))
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("words"))
        # Group by a constant: a global aggregate can emit an empty sketch, which Spark can't merge.
        .groupBy(F.lit(True))
        .agg(F.expr(merge_sql).alias("sketch"), F.sum("words").alias("total_words"))
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "total_words",
        )
        .filter(F.col("count") >= (share - error) * F.col("total_words"))
        .select(
            F.col("item").alias("word"), F.col("count").alias("estimate"), "total_words"
        )
    )


def _counter_positions(term: Column) -> Column:
    """Explode a term into the ``page`` and ``slot`` of its counter in each row of the sketch."""

    def position_in_row(row: int) -> Column:
        term_hash = F.xxhash64(F.lit(row), term)
        page = row * COUNT_MIN_PAGES + F.pmod(
            F.shiftright(term_hash, 32), F.lit(COUNT_MIN_PAGES)
        )
        slot = F.pmod(term_hash, F.lit(COUNT_MIN_PAGE_WIDTH))
        return F.struct(page.cast("int").alias("page"), slot.cast("int").alias("slot"))

    return F.inline(F.array(*map(position_in_row, range(COUNT_MIN_DEPTH))))


def token_sketches(posts: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Build a count-min sketch of each window's lowercased tokens, as a fixed number of pages.

    Each page holds its non-zero ``counters`` and the window's total number of ``tokens``. Empty
    pages are included, so a lookup that joins on ``page`` matches every window.
    """
    tokens = tokenize(select_with_window_start(posts, size, "text")).withColumn(
        "token", F.lower("token")
    )
    positions = tokens.select("window_start", _counter_positions(F.col("token")))
    non_empty_pages = materialize(
        positions.groupBy("window_start", "page", "slot")
        .count()
        .groupBy("window_start", "page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "counters"
            ),
            F.sum("count").alias("total"),
        )
    )
    last_page = COUNT_MIN_DEPTH * COUNT_MIN_PAGES - 1
    all_pages = (
        non_empty_pages.groupBy("window_start")
        .agg(F.expr(f"sum(total) div {COUNT_MIN_DEPTH}").alias("tokens"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(last_page))))
    )
    pages = all_pages.join(
        hint_shuffle_join(non_empty_pages), ["window_start", "page"], "left"
    )
    return pages.select("window_start", "page", "counters", "tokens")


def estimate_term_counts(sketches: DataFrame, terms: DataFrame) -> DataFrame:
    """Return an upper-bound ``estimate`` of each distinct ``term``'s count in every window."""
    lookup_keys = (
        terms.select("term")
        .dropna()
        .distinct()
        .select("term", _counter_positions(F.col("term")))
    )
    counter = F.coalesce(F.try_element_at("counters", "slot"), F.lit(0))
    return (
        sketches.join(hint_shuffle_join(lookup_keys), "page")
        .groupBy("window_start", "term")
        .agg(F.min(counter).alias("estimate"), F.max("tokens").alias("tokens"))
    )
