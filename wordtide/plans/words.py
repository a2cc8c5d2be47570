"""Word count and corpus statistics queries over text files and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import clock
from wordtide.jobs import word_counts
from wordtide.operators import corpus, quality, words
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder


def with_minute_window(df: DataFrame) -> DataFrame:
    """Add ``window_start`` to stored word counts: ``window_timestamp`` truncated to the minute."""
    window_start = clock.window_start(F.col("window_timestamp"), clock.MINUTE)
    return df.withColumn("window_start", window_start)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).texts("text_lines")


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.count_words(DataFolder(spark, data_dir).document_lines())


def filtered_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words that match the default filter; other words are dropped before the shuffle."""
    return words.filter_words(words.count_words(_read_lines(spark, data_dir)))


def windowed_word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per minute of ``written_at`` and load them into a schema-validated table."""
    table = Workspace(spark).table("word_counts")
    output_table = word_counts.windowed_word_count(
        spark, _read_lines(spark, data_dir), table
    )
    return with_minute_window(output_table.read())


def file_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's line count, blank line count, word count and vocabulary size."""
    return corpus.file_metrics(_read_lines(spark, data_dir))


def filter_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct matched and unmatched words for each saved filter pattern."""
    patterns = DataFolder(spark, data_dir).table("filter_patterns")
    return quality.filter_coverage(
        words.count_words(_read_lines(spark, data_dir)), patterns
    )


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the documents by frequency, with their cumulative share of the text."""
    return corpus.frequency_ranks(document_word_counts(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in the files, including those that span line breaks."""
    return corpus.count_bigrams(_read_lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive keywords for each file."""
    return corpus.file_keywords(_read_lines(spark, data_dir))


def word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match of the default filter, with five words of context on each side."""
    return corpus.concordance(DataFolder(spark, data_dir).table("text_lines"))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an inverted index from words to files and lines, and return its merged segments."""
    table = Workspace(spark).table("word_index")
    index = word_counts.build_word_index(_read_lines(spark, data_dir), table)
    return corpus.merge_index_segments(index.read())
