"""Word segmentation for text that is written without spaces.

Each gap between two characters is classified independently, using the surrounding characters and
their scripts as features (Neubig, Nakata and Mori, 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.arrays import collect_in_order, split_into_runs, start_positions
from wordtide.functions.text import UNSPACED_CHARACTERS, split_characters
from wordtide.learning.classifier import Classifier, RetrievalMetrics, clues
from wordtide.learning.context import explode_with_context, neighbour
from wordtide.operators.annotate import document_keys

BREAK, NO_BREAK = "break", "none"
CONTEXT_RADIUS = 3

SCRIPT_PATTERNS = {
    "h": r"\p{IsHiragana}",
    "k": r"[\p{IsKatakana}ー]",
    "c": r"\p{IsHan}",
    "A": r"\p{Lu}",
    "a": r"\p{L}",
    "9": r"\p{N}",
}


def _script_code(character: Column) -> Column:
    matches = (
        F.when(character.rlike(pattern), code)
        for code, pattern in SCRIPT_PATTERNS.items()
    )
    return F.coalesce(*matches, F.lit("."))


def _featurize_gaps(documents: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per character (``element``), with features (``clues``) for the gap before it."""
    characters = F.transform(
        split_characters(F.col("text")),
        lambda c: F.struct(c.alias("letter"), _script_code(c).alias("script")),
    )
    context_cols = {
        f"_at{offset}": neighbour(offset)
        for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS)
    }
    features = {
        f"{field}{start}+{length}": F.concat(
            *(f"_at{start + i}.{field}" for i in range(length))
        )
        for field in ("letter", "script")
        for length in (1, 2, 3)
        for start in range(-CONTEXT_RADIUS, CONTEXT_RADIUS - length + 1)
    }
    sequences = documents.withColumn("text", characters)
    gaps = explode_with_context(sequences, "text", **context_cols, **columns)
    return gaps.withColumn("clues", clues(**features)).drop(*context_cols)


def _break_positions(words: Column) -> Column:
    return F.array_remove(start_positions(F.transform(words, F.length)), 0)


def unspaced_sentences(sentences: DataFrame) -> DataFrame:
    """Return each labelled sentence's non-empty ``words`` and their concatenation as ``text``."""
    words = F.filter("tokens.token", lambda token: token != "")
    return (
        sentences.select("sentence_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("text", F.array_join("words", ""))
    )


def train_word_segmenter(sentences: DataFrame) -> Classifier:
    """Train a word boundary classifier on the output of ``unspaced_sentences``."""
    char_positions = F.flatten(
        F.transform("words", lambda word: F.sequence(F.lit(1), F.length(word)))
    )
    label = F.when(F.get("place_in_word", "pos") == 1, BREAK).otherwise(NO_BREAK)
    examples = _featurize_gaps(
        sentences.select("text", char_positions.alias("place_in_word")), label=label
    )
    return Classifier.train(examples.filter(F.col("pos") > 0), penalty=0.2)


def _segment_documents(
    documents: DataFrame, segmenter: Classifier, may_break: Column
) -> DataFrame:
    is_word_start = F.col("may_break") & F.col("predicted").eqNullSafe(BREAK)
    characters = collect_in_order(
        F.struct("element.letter", is_word_start.alias("opens")), F.col("pos")
    )
    runs = split_into_runs(characters, lambda _, character: character["opens"])
    return (
        segmenter.predict(_featurize_gaps(documents, may_break=may_break))
        .groupBy(*document_keys(documents))
        .agg(
            F.transform(runs, lambda run: F.array_join(run["letter"], "")).alias(
                "words"
            )
        )
    )


def split_words(documents: DataFrame, segmenter: Classifier) -> DataFrame:
    """Segment each non-empty ``text`` into ``words`` that concatenate to the original text."""
    return _segment_documents(documents, segmenter, F.lit(True))


def insert_spaces(documents: DataFrame, segmenter: Classifier) -> DataFrame:
    """Insert spaces between words in unspaced scripts, leaving all other text unchanged.

    ``documents`` is scanned twice, so materialize it first.
    """
    unspaced_pattern = f"[{UNSPACED_CHARACTERS}]"
    needs_spaces = F.col("text").rlike(unspaced_pattern).eqNullSafe(True)
    adjacent_to_unspaced = F.concat(
        neighbour(-1)["letter"], neighbour(0)["letter"]
    ).rlike(unspaced_pattern)
    segmented_df = _segment_documents(
        documents.filter(needs_spaces), segmenter, adjacent_to_unspaced
    )
    spaced_df = segmented_df.withColumn("text", F.array_join("words", " ")).drop(
        "words"
    )
    return documents.filter(~needs_spaces).unionByName(spaced_df)


def evaluate_word_breaks(
    df: DataFrame, label_col: str, prediction_col: str
) -> RetrievalMetrics:
    """Compare the internal word boundaries of two segmentations, micro-averaged over all rows."""
    expected = _break_positions(F.col(label_col))
    predicted = _break_positions(F.col(prediction_col))
    break_sets = (expected, predicted, F.array_intersect(expected, predicted))
    return RetrievalMetrics(
        *df.agg(*(F.coalesce(F.sum(F.size(s)), F.lit(0)) for s in break_sets)).first()
    )
