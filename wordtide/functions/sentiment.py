"""Sentiment metrics based on word weights from -100 to 100.

All metrics derive from the integer columns ``matches``, ``weight_sum`` and ``abs_weight_sum``.
Integer sums are exact and order-independent, so posts can be aggregated by window, noun or thread
before the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WEIGHT = 100


def weight_aggregates(weight: Column) -> list[Column]:
    """Return aggregates over token weights. ``weight`` is null for tokens not in the lexicon."""
    weight_or_zero = F.coalesce(weight.cast("bigint"), F.lit(0))
    return [
        F.count(weight).alias("matches"),
        F.sum(weight_or_zero).alias("weight_sum"),
        F.sum(F.abs(weight_or_zero)).alias("abs_weight_sum"),
    ]


def sentiment_aggregates() -> list[Column]:
    """Return aggregates over posts: total, positive and negative counts, and weight sums."""
    return [
        F.count("*").alias("posts"),
        F.count_if(F.col("weight_sum") > 0).alias("positive_posts"),
        F.count_if(F.col("weight_sum") < 0).alias("negative_posts"),
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("abs_weight_sum").alias("abs_weight_sum"),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def polarity() -> Column:
    """Return the ratio of net to absolute weight of the matched words, from -1 to 1."""
    return _safe_divide(F.col("weight_sum"), F.col("abs_weight_sum")).alias("polarity")


def score() -> Column:
    """Return the mean weight of the matched words, scaled to the range -1 to 1."""
    return _safe_divide(F.col("weight_sum"), FULL_WEIGHT * F.col("matches")).alias(
        "score"
    )


def magnitude() -> Column:
    """Return the total sentiment strength regardless of sign, not normalised by text length."""
    return (F.col("abs_weight_sum") / FULL_WEIGHT).alias("magnitude")
