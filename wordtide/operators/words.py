"""Word count operators for lines of text. A line is a row with the string column ``value``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import jvm
from wordtide.functions import text

# Default filter pattern for the verified word count.
DEFAULT_FILTER = "Flourish|stomach"
COUNT_SEPARATOR = ": "


def extract_words(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence."""
    return lines.withColumn("word", F.explode(text.words(F.col("value")))).drop("value")


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the exact ``count`` of each distinct value, pre-aggregated before the shuffle."""
    return df.groupBy(*columns).count()


def count_words(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` of each ``word``, optionally grouped by ``keys``."""
    return count_values(extract_words(lines), *keys, "word")


def count_words_and_blanks(lines: DataFrame) -> DataFrame:
    """Like ``count_words``, plus a row with a null ``word`` that counts the blank lines, if any.

    Counting blank lines in the same aggregation keeps the result exact. A metric observed on the
    scan would double-count lines when partitions are recomputed after an executor is lost.
    """
    value = F.col("value")
    blank_marker = F.array(F.lit(None).cast("string"))
    words = F.when(text.is_blank(value), blank_marker).otherwise(text.words(value))
    return count_values(lines.select(F.explode(words).alias("word")), "word")


def whole_word_pattern(spark: SparkSession, pattern: str | None) -> str | None:
    """Anchor a Java regex to match a whole word. Return None if it is None or invalid."""
    if pattern is None or not jvm.is_valid_pattern(spark, pattern):
        return None
    # A pattern may end inside \Q quoting or a (?x) comment, which would swallow the anchor.
    candidates = (rf"\A(?:{pattern}{terminator})\z" for terminator in ("", r"\E", "\n"))
    return next(
        (regex for regex in candidates if jvm.is_valid_pattern(spark, regex)), None
    )


def word_filter(spark: SparkSession, pattern: str) -> Column:
    """Build a predicate that is true when ``word`` fully matches the pattern."""
    anchored = whole_word_pattern(spark, pattern)
    if anchored is None:
        raise ValueError(f"Not a valid Java regular expression: {pattern!r}")
    return F.col("word").rlike(anchored)


def filter_words(counts: DataFrame, pattern: str = DEFAULT_FILTER) -> DataFrame:
    """Keep rows whose ``word`` fully matches the pattern: "stomach" does not match "stomachs"."""
    return counts.filter(word_filter(counts.sparkSession, pattern))


def format_counts(counts: DataFrame) -> DataFrame:
    """Format counts as lines such as "good: 12"."""
    line = F.concat("word", F.lit(COUNT_SEPARATOR), F.col("count").cast("string"))
    return counts.select(line.alias("value"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse lines produced by ``format_counts`` back into ``word`` and ``count``."""
    return lines.select(
        F.substring_index("value", COUNT_SEPARATOR, 1).alias("word"),
        F.substring_index("value", COUNT_SEPARATOR, -1).cast("bigint").alias("count"),
    )
