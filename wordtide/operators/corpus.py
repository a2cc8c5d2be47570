"""Word statistics over a collection of files.

Input lines have a ``file_path``, a ``line_no``, a unique ``line_id`` and a ``value``. File sizes
can be heavily skewed, so these operators never partition by file alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.functions.arrays import collect_in_order
from wordtide.operators.words import DEFAULT_FILTER, extract_words, word_filter
from wordtide.scaling.groups import top_k, with_group_total, with_share
from wordtide.scaling.joins import (
    broadcast_if_small,
    fits_broadcast,
    salted_join,
    hint_shuffle_join,
)
from wordtide.scaling.ordering import (
    running_sum,
    with_lag,
    with_row_number,
    with_running_aggregates,
)
from wordtide.scratch import materialize

LINES_PER_INDEX_SEGMENT = 65536


def _line_sort_order() -> list[Column]:
    return [F.asc("file_path"), F.asc("line_no"), F.asc("line_id")]


def file_metrics(lines: DataFrame) -> DataFrame:
    """Count ``lines``, ``empty_lines``, ``words`` and ``distinct_words`` per file in one scan."""
    exploded = lines.withColumn("blank", text.is_blank(F.col("value"))).select(
        "file_path",
        "blank",
        F.posexplode_outer(text.words(F.col("value"))).alias("pos", "word"),
    )
    return exploded.groupBy("file_path").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("lines"),
        F.count_if("blank").alias("empty_lines"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
    )


def frequency_ranks(counts: DataFrame) -> DataFrame:
    """Add each word's frequency ``rank`` and ``coverage``, the cumulative share of occurrences."""
    ranked = with_running_aggregates(
        counts,
        [F.desc("count"), F.asc("word")],
        rank=running_sum(F.lit(1)),
        covered=running_sum(F.col("count")),
    )
    total = ranked.agg(F.sum("count")).scalar()
    return ranked.select(
        "word", "count", "rank", (F.col("covered") / total).alias("coverage")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count (``word``, ``next_word``) bigrams within files, with each one's ``share`` per ``word``.

    Bigrams within a line are counted map-side. Only the first and last word of each line go
    through the sort that finds bigrams spanning a line break.
    """
    value = F.col("value")
    within_line_bigrams = (
        lines.select(text.words(value).alias("words"))
        .select("words", F.posexplode_outer("words").alias("pos", "word"))
        .select("word", F.get("words", F.col("pos") + 1).alias("next_word"))
        .dropna()
    )
    boundary_words = lines.filter(text.has_word(value)).select(
        "file_path",
        "line_no",
        "line_id",
        text.first_word(value).alias("next_word"),
        text.last_word(value).alias("word"),
    )
    cross_line_bigrams = (
        with_lag(
            boundary_words,
            _line_sort_order(),
            F.struct("file_path", "word"),
            "previous",
        )
        .filter(F.col("previous.file_path") == F.col("file_path"))
        .select("previous.word", "next_word")
    )
    counts = materialize(
        within_line_bigrams.unionByName(cross_line_bigrams)
        .groupBy("word", "next_word")
        .count()
    )
    return with_share(counts, ["word"], "count", spread_by="next_word")


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """Return each file's ``top`` lowercased words by TF-IDF.

    The score is count * ln(total files / files containing the word).
    """
    # Keep a null-word row for files without words so they count toward the total number of files.
    file_words = lines.select(
        "file_path", F.explode_outer(text.words(F.col("value"))).alias("word")
    )
    counts = materialize(
        file_words.groupBy("file_path", F.lower("word").alias("word")).count()
    )
    total_files = counts.agg(F.count_distinct("file_path")).scalar()
    scored = with_group_total(
        counts.dropna(subset="word"), ["word"], F.lit(1), "files", spread_by="file_path"
    ).withColumn("score", F.col("count") * F.log(total_files / F.col("files")))
    sort_order = [F.round("score", 6).desc(), F.asc("word")]
    top_keywords = top_k(scored, ["file_path"], sort_order, top)
    return top_keywords.select("file_path", "rank", "word", "count", "score")


def _take_last(words: Column, count: int) -> Column:
    return F.slice(words, F.greatest(F.size(words) - count + 1, F.lit(1)), count)


def concordance(
    lines: DataFrame, pattern: str = DEFAULT_FILTER, width: int = 5
) -> DataFrame:
    """Return every occurrence of a matching word with ``width`` words of context on each side.

    Context can span lines but not files. Lines containing words are numbered consecutively, so
    a match that needs n more words finds them within n row numbers using an equi-join.
    """
    lines_with_words = lines.filter(text.has_word(F.col("value")))
    numbered_lines = with_row_number(
        lines_with_words.select("line_id", "file_path", "line_no", "value"),
        _line_sort_order(),
        "number",
    )

    words = text.words(F.col("value"))
    context_start = F.greatest(F.col("pos") - width, F.lit(0))
    matches = materialize(
        numbered_lines.withColumn("words", words)
        .select("*", F.posexplode_outer("words").alias("pos", "word"))
        .filter(word_filter(lines.sparkSession, pattern))
        .withColumn(
            "left", F.slice("words", context_start + 1, F.col("pos") - context_start)
        )
        .withColumn("right", F.slice("words", F.col("pos") + 2, width))
        .drop("value", "words")
    )

    row_num = F.col("number")
    match_row_num = F.col("hit")
    context_keys = matches.groupBy("file_path", row_num.alias("hit")).agg(
        F.min(row_num - width + F.size("left")).alias("first"),
        F.max(row_num + width - F.size("right")).alias("last"),
    )
    context_keys = context_keys.select(
        "file_path",
        match_row_num,
        F.explode(F.sequence("first", "last")).alias("number"),
    )
    context_words = (
        numbered_lines.join(broadcast_if_small(context_keys), ["file_path", "number"])
        .withColumn("words", words)
        .groupBy(match_row_num.alias("number"))
        .agg(
            collect_in_order(
                _take_last(F.col("words"), width), row_num, row_num < match_row_num
            ).alias("above"),
            collect_in_order(
                F.slice("words", 1, width), row_num, row_num > match_row_num
            ).alias("below"),
        )
    )
    left_context = _take_last(F.concat(F.flatten("above"), "left"), width)
    right_context = F.slice(F.concat("right", F.flatten("below")), 1, width)
    return matches.join(hint_shuffle_join(context_words), "number").select(
        "line_id",
        "pos",
        "file_path",
        "line_no",
        "word",
        F.array_join(left_context, " ").alias("left_context"),
        F.array_join(right_context, " ").alias("right_context"),
    )


def build_index_segments(
    lines: DataFrame, segment_lines: int = LINES_PER_INDEX_SEGMENT
) -> DataFrame:
    """Build an inverted index with one row per ``word``, ``file_path`` and ``segment``.

    Each row has a ``count``, ``line_nos`` and ``files``, the number of files containing the word.
    Posting lists are split into segments so that row size stays bounded for large files.
    """
    segment = F.expr(f"line_no div {segment_lines}").alias("segment")
    segments = materialize(
        extract_words(lines)
        .groupBy("word", "file_path", segment)
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_set("line_no")).alias("line_nos"),
        )
    )
    file_counts = materialize(
        segments.groupBy("word").agg(F.count_distinct("file_path").alias("files"))
    )
    hashed_segments = segments.withColumn("place", F.xxhash64("file_path", "segment"))
    joined = salted_join(
        hashed_segments,
        file_counts,
        "word",
        spread_by="place",
        small=fits_broadcast(file_counts),
    )
    return joined.drop("place")


def merge_index_segments(segments: DataFrame) -> DataFrame:
    """Merge index segments into one row per word and file, with sorted ``line_nos``."""
    line_nos = F.flatten(collect_in_order(F.col("line_nos"), F.col("segment")))
    return segments.groupBy("word", "file_path").agg(
        F.sum("count").alias("count"),
        line_nos.alias("line_nos"),
        F.max("files").alias("files"),
    )
