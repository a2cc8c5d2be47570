"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Lines are trimmed before comparison, and blank lines are skipped. A unique line cannot be part of a
repeated run, so only the segments of repeated lines between unique lines are indexed. All
occurrences of a run are adjacent in the suffix array: they form an interval in which the longest
common prefix (LCP) is at least the run's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.arrays import bind
from wordtide.llm.findings import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    apply_findings,
    with_document_key,
    remove_spans,
)
from wordtide.llm.storage import Store, interim_tables
from wordtide.llm.suffix_array import build_suffix_array, with_sparse_ranks
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scaling.ordering import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from wordtide.scratch import materialize


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _build_line_sequences(documents: DataFrame, store: Store) -> DataFrame:
    """Encode repeated lines as sequences for ``build_suffix_array``, ordered by document and line."""
    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    lines = store(
        with_document_key(documents)
        .select(*DOCUMENT_KEY, F.posexplode(non_blank_lines).alias("line", "content"))
        .select(
            *DOCUMENT_KEY,
            "line",
            F.length("content").alias("chars"),
            F.xxhash64("content").alias("high"),
            F.xxhash64(F.lit(1), "content").alias("low"),
        )
    )
    repeated_hashes = (
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    segment_window = Window.partitionBy(*DOCUMENT_KEY, "stretch")
    segments = (
        lines.join(
            hint_shuffle_join(with_sparse_ranks(repeated_hashes, "symbol")),
            ["high", "low"],
        )
        .drop("high", "low")
        .distinct()
        .withColumn("stretch", F.col("line") - F.row_number().over(document_window))
        .withColumn("behind", F.col("line") - F.min("line").over(segment_window))
        .withColumn("ahead", F.max("line").over(segment_window) - F.col("line"))
    )
    sort_cols = [F.col(name) for name in (*DOCUMENT_KEY, "line")]
    return store(
        with_row_number(segments, sort_cols, "position").select(
            *(*DOCUMENT_KEY, "line", "chars", "symbol", "position"),
            (F.col("position") - F.col("behind")).alias("start"),
            (F.col("position") + F.col("ahead") + 1).alias("end"),
        )
    )


def _find_duplicate_runs(
    suffixes: DataFrame,
    min_lines: int,
    min_chars: int,
    min_shared_chars: int,
    store: Store,
) -> DataFrame:
    """Return all but the first occurrence of each run, with its ``line`` and ``length`` in lines."""

    def interval_start(depth: int) -> RunningAggregate:
        return RunningAggregate(
            F.max(F.when(F.col("lcp") < depth, F.col("rank"))), max, F.greatest
        )

    def build_membership(
        depth: int, start: Column, prefix_length: Column, is_long: Column
    ) -> Column:
        interval_lcp = F.when(F.col("rank") > start, prefix_length).alias("shared")
        return F.struct(
            F.lit(depth).alias("depth"),
            start.alias("interval"),
            interval_lcp,
            is_long.alias("is_long"),
        )

    interval_starts = {
        "of_run": interval_start(min_lines),
        "of_line": interval_start(1),
    }
    line_interval = F.when(
        F.col("chars") >= min(min_chars, min_shared_chars), F.col("of_line")
    )
    intervals = F.array(
        build_membership(min_lines, F.col("of_run"), F.col("lcp"), F.lit(True)),
        build_membership(1, line_interval, F.lit(1), F.col("chars") >= min_chars),
    )
    members = store(
        with_running_aggregates(suffixes, [F.col("rank")], **interval_starts)
        .select(*DOCUMENT_KEY, "line", "position", F.inline(intervals))
        .filter(F.col("interval").isNotNull())
    )
    in_multiple_documents = F.greatest(
        *(F.min(name) != F.max(name) for name in DOCUMENT_KEY)
    )
    runs = (
        members.groupBy("depth", "interval")
        .agg(
            F.min("position").alias("first"),
            F.when(F.bool_or("is_long") | in_multiple_documents, F.min("shared")).alias(
                "length"
            ),
        )
        .filter(F.col("length").isNotNull())
    )
    # Materializing the runs forces a new shuffle, so Spark can split a join skewed by a common run.
    return members.join(hint_shuffle_join(store(runs)), ["depth", "interval"]).filter(
        "position > first"
    )


def _merge_overlaps(duplicate_runs: DataFrame) -> DataFrame:
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line", "length")
    end = F.col("line") + F.col("length")
    prev_max_end = F.max(end).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.withColumn("apart", F.col("line") > prev_max_end)
        .withColumn("run", F.count_if("apart").over(document_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.struct(F.min("line"), F.max(end)).alias("span"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def repeated_line_runs(
    documents: DataFrame,
    min_lines: int = 2,
    min_chars: int = 200,
    min_shared_chars: int = 10,
) -> DataFrame:
    """Find the maximal spans of lines that duplicate earlier ones, for each document that has any.

    A line is a duplicate if it is in a run of at least ``min_lines`` lines that also starts at an
    earlier position. A single line that occurs earlier is also a duplicate if it has at least
    ``min_chars`` characters, or at least ``min_shared_chars`` and appears in multiple documents.
    This catches footers and notices, but not closing braces or short lines repeated within one
    text. Earlier means in a smaller ``doc_id`` or further up in the same text. Returns ``doc_id``,
    ``text_hash`` and ``spans``, the sorted half-open ranges over the document's non-blank lines.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    with interim_tables(documents.sparkSession) as store:
        symbols = _build_line_sequences(documents, store)
        line_positions = symbols.select(*DOCUMENT_KEY, "line", "chars", "position")
        suffixes = build_suffix_array(symbols, store).join(
            hint_shuffle_join(line_positions), "position"
        )
        duplicate_runs = _find_duplicate_runs(
            suffixes, min_lines, min_chars, min_shared_chars, store
        )
        return materialize(_merge_overlaps(duplicate_runs))


def _remove_runs(lines: Column, runs: Column) -> Column:
    """Remove the runs from an array of lines, including any blank lines inside them."""

    def to_original_spans(non_blank_indices: Column) -> Column:
        def to_span(run: Column) -> Column:
            start = non_blank_indices[run.start.cast("int")]
            end = non_blank_indices[run.end.cast("int") - 1] + 1
            return F.struct(start.alias("start"), end.alias("end"))

        return F.transform(runs, to_span)

    line_indices = F.transform(
        lines, lambda line, index: F.when(_trim_line(line) != "", index)
    )
    return remove_spans(lines, bind(F.array_compact(line_indices), to_original_spans))


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 2,
    min_chars: int = 200,
    min_shared_chars: int = 10,
    *,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the ``repeated_line_runs`` from ``text``, and list them in ``removed_runs``.

    An existing ``removed_runs`` column is overwritten; all other columns are preserved. With
    ``drop_emptied``, documents that lose all their lines are dropped. Null and blank texts are left
    unchanged, as are rows with a null ``doc_id``, which are excluded from matching. Rows with the
    same id and text count as one document and get the same result.
    """

    def apply_removals(df: DataFrame, findings: Column) -> DataFrame:
        runs = F.coalesce(findings["spans"], F.array().cast(SPANS_TYPE))
        lines = F.split("text", "\n")
        if drop_emptied:
            non_blank_count = F.size(
                F.filter(lines, lambda line: _trim_line(line) != "")
            )
            first_run = F.get(runs, 0)
            df = df.filter(
                findings.isNull()
                | (first_run["end"] - first_run["start"] < non_blank_count)
            )
        deduplicated_text = F.array_join(
            bind(lines, lambda values: _remove_runs(values, runs)), "\n"
        )
        text = F.when(findings.isNull(), F.col("text")).otherwise(deduplicated_text)
        return df.withColumns({"text": text, "removed_runs": runs})

    repeated_runs = repeated_line_runs(
        documents, min_lines, min_chars, min_shared_chars
    )
    return apply_findings(documents, repeated_runs, apply_removals)
