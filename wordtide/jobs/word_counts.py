"""Basic, verified and windowed word counts over text files, plus an inverted index."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import corpus, quality, words
from wordtide.operators.windows import (
    TimestampMode,
    windowed_word_counts,
    to_word_count_rows,
)
from wordtide.scratch import create_literal_df, materialize
from wordtide.sources.files import read_lines, write_lines
from wordtide.sources.sinks import Sink, open_sink
from wordtide.sources.tables import Layout, Table, require_empty, write_table
from wordtide.streaming.runner import Subscription
from wordtide.streaming.words import start_windowed_word_count, windowed_words_layout

log = logging.getLogger(__name__)

DEFAULT_OUTPUT_NAME = "counts.txt"
# Default expected counts for verified_word_count, corresponding to the default filter.
DEFAULT_EXPECTED_COUNTS = (("Flourish", 3), ("stomach", 1))

WORD_INDEX_LAYOUT = Layout(
    "word string, file_path string, segment bigint, count bigint, line_nos array<bigint>, "
    "files bigint"
)


@dataclass(frozen=True)
class WordCountResult:
    """The output path of a word count and the number of blank input lines."""

    output: str
    empty_lines: int


@dataclass(frozen=True)
class VerificationResult:
    """Each ``word`` and ``count`` with its verification ``status``, plus the run's metrics."""

    rows: DataFrame
    matched_words: int
    unmatched_words: int
    empty_lines: int


def word_count(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    *,
    staging: str | None = None,
) -> WordCountResult:
    """Count the words in a file, directory or glob and write them as "word: count" lines.

    If no ``output`` directory is given, results are written to ``counts.txt`` under ``staging``.
    """
    if not output and not staging:
        raise ValueError("Name an output folder or a staging location")
    output = output or f"{staging.rstrip('/')}/{DEFAULT_OUTPUT_NAME}"
    counts = materialize(words.count_words_and_blanks(read_lines(spark, input_path)))
    write_lines(words.format_counts(counts.dropna(subset="word")), output)
    result = WordCountResult(output, counts.agg(quality.empty_line_metric()).first()[0])
    log.info(
        "Counted the words of %s; %d lines were blank", input_path, result.empty_lines
    )
    return result


def verified_word_count(
    spark: SparkSession,
    input_path: str,
    pattern: str = words.DEFAULT_FILTER,
    expected: DataFrame | Iterable[tuple[str, int]] = DEFAULT_EXPECTED_COUNTS,
    *,
    strict: bool = True,
) -> VerificationResult:
    """Count words, filter them by ``pattern``, and compare the result with the expected counts.

    With ``strict`` (the default), any difference raises ``CheckFailed`` and is listed in the
    error message. Duplicate rows in ``expected`` also count as differences.
    """
    is_match = words.word_filter(spark, pattern)
    if not isinstance(expected, DataFrame):
        expected = create_literal_df(spark, expected, "word string, count bigint")
    counts = materialize(words.count_words_and_blanks(read_lines(spark, input_path)))
    metrics = counts.agg(
        *quality.match_metrics(is_match), quality.empty_line_metric()
    ).first()
    log.info("Checked the words of %s: %s", input_path, metrics.asDict())
    expected_and_actual = expected.select("word", "count"), counts.filter(is_match)
    if strict:
        diff_df = quality.diff_rows(*expected_and_actual).replace(
            "surplus", "unexpected", "status"
        )
        quality.require_none(diff_df, "Word counts differ")
    return VerificationResult(
        quality.verify_rows(*expected_and_actual), **metrics.asDict()
    )


def windowed_word_count(
    spark: SparkSession,
    source: str | DataFrame | Subscription,
    table: str,
    *,
    window_minutes: float = 1,
    event_time: Column | None = None,
    stamp: TimestampMode = "earliest",
    allowed_delay: timedelta | None = None,
    last_run: bool = False,
) -> Sink:
    """Count words per window into a table of ``word``, ``count`` and ``window_timestamp``.

    A path or a DataFrame of lines is batch input: lines are windowed by ``event_time`` (default
    ``written_at``), and the table must be missing or empty. A ``Subscription`` is streaming input:
    lines are windowed by publish time and added to the table while the query runs. With
    ``allowed_delay``, the latest windows stay open unless ``last_run`` marks the end of the feed.
    """
    size = timedelta(minutes=window_minutes)
    if isinstance(source, Subscription):
        if event_time is not None:
            raise ValueError("A topic's lines are timed by their publication")
        options = {"size": size, "stamp": stamp, "allowed_delay": allowed_delay}
        start_query = partial(
            start_windowed_word_count, spark, source, table, **options
        )
        if last_run and allowed_delay is not None:
            source.finish(spark, start_query)
        else:
            start_query().awaitTermination()
        return open_sink(
            spark, table, windowed_words_layout(size), final=allowed_delay is not None
        )
    lines = read_lines(spark, source) if isinstance(source, str) else source
    time_col = F.col("written_at") if event_time is None else event_time
    target = open_sink(spark, table, windowed_words_layout(size), final=True)
    require_empty(table, target.read())
    target.add(
        to_word_count_rows(windowed_word_counts(lines, time_col, size), size, stamp)
    )
    return target


def build_word_index(lines: DataFrame, table: str) -> Table:
    """Write an inverted index of word occurrences to a table that must be missing or empty.

    Rows are sorted by word so that lookups can skip most files using Parquet statistics.
    """
    segments = corpus.build_index_segments(lines).orderBy(
        "word", "file_path", "segment"
    )
    return write_table(segments, table, WORD_INDEX_LAYOUT)


def look_up_word(index: Table, word: str) -> DataFrame:
    """Return the files and line numbers in which the word occurs."""
    return corpus.merge_index_segments(index.read().filter(F.col("word") == word))
