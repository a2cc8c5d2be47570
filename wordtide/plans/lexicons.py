"""Queries for lexicon maintenance: validation, coverage and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs import lexicons
from wordtide.operators import quality
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder

LEXICONS = ("tag_lexicon", "sentiment_lexicon", "gazetteer")


def validate_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries in the three lexicons that are ignored, rejected or can never match."""
    data = DataFolder(spark, data_dir)
    return lexicons.validate_lexicons({name: data.table(name) for name in LEXICONS})


def merge_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge curator edits into the stored tag lexicon and return it with one tag per term."""
    data = DataFolder(spark, data_dir)
    table = Workspace(spark).table("tag_lexicon")
    return lexicons.merge_edits(
        data.table("lexicon_edits"), table, base=data.table("tag_lexicon")
    )


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary words in posts, whose tags come from fallback heuristics."""
    data = DataFolder(spark, data_dir)
    return quality.unknown_terms(data.posts(), data.tags())


def induce_tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a tag lexicon from the labelled sentences, store it and read it back."""
    sentences = DataFolder(spark, data_dir).table("tagged_sentences")
    return lexicons.induce_lexicon(
        sentences, Workspace(spark).table("induced_lexicon")
    ).read()


def tagger_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-language confusion matrix of the rule-based tagger against manual tags."""
    data = DataFolder(spark, data_dir)
    return quality.tagger_confusion(data.table("tagged_sentences"), data.tags())


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-language confusion matrix of lexicon sentiment against human ratings."""
    data = DataFolder(spark, data_dir)
    return quality.sentiment_confusion(data.texts("rated_texts"), data.weights())
