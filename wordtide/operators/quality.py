"""Quality checks for results and rule-based annotators: diffs, coverage and confusion matrices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.functions.tags import LINK_PREFIX, NUM, PUNCT, guess_tag
from wordtide.operators.annotate import (
    tag_tokens,
    explode_item_counts,
    aggregate_document_sentiment,
)
from wordtide.operators.lexicons import labelled_tokens
from wordtide.operators.words import whole_word_pattern
from wordtide.scaling.groups import sum_by
from wordtide.scaling.joins import Lookup
from wordtide.scratch import create_literal_df, materialize

PATTERNS_PER_PASS = 200
UNKNOWN_LANGUAGE = "unknown"


class CheckFailed(AssertionError):
    """Raised when a strict data quality check finds violations."""


def require_none(violations: DataFrame, message: str, max_examples: int = 20) -> None:
    """Raise ``CheckFailed`` with the first few rows if ``violations`` is not empty."""
    sample_rows = violations.take(max_examples + 1)
    if sample_rows:
        details = "; ".join(str(row.asDict()) for row in sample_rows[:max_examples])
        raise CheckFailed(
            f"{message}: {details}{'; and more' if len(sample_rows) > max_examples else ''}"
        )


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its ``expected_count`` and ``actual_count``.

    The comparison is null-safe and ignores row order. Both inputs are counted in one aggregation,
    so even a heavily duplicated row is shuffled only once per task.
    """
    flagged_inputs = [
        df.withColumns(
            {
                "expected_count": F.lit(is_expected),
                "actual_count": F.lit(1 - is_expected),
            }
        )
        for df, is_expected in ((expected, 1), (actual, 0))
    ]
    return sum_by(flagged_inputs[0].unionByName(flagged_inputs[1]), *expected.columns)


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``compare_rows`` rows whose counts differ, with ``status`` missing or surplus."""
    count_diff = F.col("expected_count") - F.col("actual_count")
    status = F.when(count_diff > 0, "missing").otherwise("surplus")
    return (
        compare_rows(expected, actual)
        .filter(count_diff != 0)
        .withColumn("status", status)
    )


def verify_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row of either input with ``status`` matched, missing or unexpected."""
    status = (
        F.when(F.col("actual_count") == 0, "missing")
        .when(F.col("expected_count") == 0, "unexpected")
        .otherwise("matched")
    )
    return compare_rows(expected, actual).select(
        *expected.columns, status.alias("status")
    )


def empty_line_metric() -> Column:
    """Return an aggregate that counts ``empty_lines`` in ``count_words_and_blanks`` output."""
    blank_count = F.sum(F.when(F.col("word").isNull(), F.col("count")))
    return F.coalesce(blank_count, F.lit(0)).alias("empty_lines")


def match_metrics(is_match: Column) -> list[Column]:
    """Return aggregates over word counts for the number of matched and unmatched distinct words."""
    return [
        F.count_if(is_match).alias("matched_words"),
        F.count_if(~is_match).alias("unmatched_words"),
    ]


def filter_coverage(
    counts: DataFrame, patterns: DataFrame, patterns_per_pass: int = PATTERNS_PER_PASS
) -> DataFrame:
    """Report whether each saved filter is ``valid`` and how many words and occurrences it matches.

    Patterns are inlined in the query plan as literals, a bounded number per pass over the
    vocabulary. Each regex is then compiled once per task, whereas joining words to patterns would
    recompile it for every row.
    """
    spark = counts.sparkSession
    counts = materialize(counts)
    vocabulary_size = counts.agg(F.count("*")).scalar()
    chunk_results = [
        _count_pattern_matches(counts, chunk)
        for chunk in _iter_valid_pattern_chunks(patterns, patterns_per_pass)
    ]
    empty_df = create_literal_df(
        spark, [], "pattern string, matched_words long, matched_occurrences long"
    )
    return patterns.join(
        reduce(DataFrame.unionByName, chunk_results or [empty_df]), "pattern", "left"
    ).select(
        "pattern_id",
        F.col("matched_words").isNotNull().alias("valid"),
        "matched_words",
        (vocabulary_size - F.col("matched_words")).alias("unmatched_words"),
        "matched_occurrences",
    )


def _iter_valid_pattern_chunks(
    patterns: DataFrame, chunk_size: int
) -> Iterator[dict[str, str]]:
    """Yield chunks that map each distinct valid pattern to its anchored regex."""
    distinct_patterns = (
        row.pattern for row in patterns.select("pattern").distinct().toLocalIterator()
    )
    anchored_pairs = (
        (pattern, whole_word_pattern(patterns.sparkSession, pattern))
        for pattern in distinct_patterns
    )
    valid_pairs = (pair for pair in anchored_pairs if pair[1] is not None)
    while chunk := dict(islice(valid_pairs, chunk_size)):
        yield chunk


def _count_pattern_matches(counts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    matched_patterns = F.array(
        *(
            F.when(F.col("word").rlike(regex), pattern)
            for pattern, regex in patterns.items()
        )
    )
    matches = counts.select(
        F.explode(matched_patterns).alias("pattern"), "count"
    ).dropna(subset="pattern")
    # Add a null-count row per pattern so that patterns with no matches stay in the result.
    all_patterns = create_literal_df(
        counts.sparkSession, zip(patterns), "pattern string"
    )
    return (
        matches.unionByName(all_patterns, allowMissingColumns=True)
        .groupBy("pattern")
        .agg(
            F.count("count").alias("matched_words"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("matched_occurrences"),
        )
    )


def unknown_terms(posts: DataFrame, tags: Lookup) -> DataFrame:
    """Return out-of-vocabulary terms with a guessed tag, usage counts and most common spelling.

    Numbers, punctuation and links are excluded because they need no lexicon entry.
    """
    distinct_terms = F.array_distinct(F.transform("items", F.lower))
    item_counts = explode_item_counts(
        posts.select(text.tokens(F.col("text")).alias("items")), distinct_terms
    )
    most_common_form = F.min(F.struct(-F.col("uses"), "item"))["item"]
    terms = (
        sum_by(item_counts, "item")
        .groupBy(F.lower("item").alias("term"))
        .agg(
            F.sum("uses").alias("occurrences"),
            F.sum("posts").alias("posts"),
            most_common_form.alias("usual_form"),
        )
    )
    return (
        tags.attach(terms, F.col("term"))
        .filter(F.col("tag").isNull() & ~F.col("term").startswith(LINK_PREFIX))
        .withColumn("guessed_tag", guess_tag(F.col("term")))
        .filter(~F.col("guessed_tag").isin(NUM, PUNCT))
        .select("term", "guessed_tag", "occurrences", "posts", "usual_form")
    )


def _language_or_unknown() -> Column:
    return F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def tagger_confusion(sentences: DataFrame, tags: Lookup) -> DataFrame:
    """Build a per-language confusion matrix of rule-based tags against labelled ``true_tag``."""
    true_tag = F.col("tag").alias("true_tag")
    labelled = labelled_tokens(sentences).select(
        _language_or_unknown(), true_tag, "token"
    )
    confusion_counts = (
        tag_tokens(labelled, tags)
        .groupBy("lang", "true_tag", F.col("tag").alias("predicted_tag"))
        .agg(F.count("*").alias("tokens"))
    )
    # Each partition has at most one row per predicted tag, so a plain window is safe from skew.
    total = F.sum("tokens").over(Window.partitionBy("lang", "true_tag"))
    return confusion_counts.withColumn("share", F.col("tokens") / total)


def sentiment_confusion(rated_texts: DataFrame, weights: Lookup) -> DataFrame:
    """Build a per-language confusion matrix of lexicon sentiment sign against labelled ``rating``."""
    rated = rated_texts.dropna(subset="rating").select(
        "text_id", _language_or_unknown(), "rating", "text"
    )
    predicted_rating = F.signum("weight_sum").cast("int").alias("predicted_rating")
    return (
        aggregate_document_sentiment(rated, weights)
        .groupBy("lang", "rating", predicted_rating)
        .agg(
            F.count("*").alias("texts"),
            F.count_if(F.col("matches") == 0).alias("unmatched_texts"),
        )
    )
