"""Queries that train and apply a model. Held-out metrics are reported through ``logging``."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE
from wordtide.jobs import training
from wordtide.learning import forecast, similarity, tagging, topics, word_breaks
from wordtide.plans.streams import StreamRun
from wordtide.plans.trends import noun_counts
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder
from wordtide.streaming.learned_trends import start_learned_term_trends

log = logging.getLogger(__name__)


def _read_tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).texts("tagged_sentences")


def _model_folder(spark: SparkSession) -> str:
    return Workspace(spark).path("model")


def learned_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a part-of-speech tagger and return held-out tokens with true and predicted tags."""
    return training.fit_tagger(
        _read_tagged_sentences(spark, data_dir), _model_folder(spark)
    ).predictions


def learned_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity recogniser and return held-out tokens with true and predicted labels."""
    sentences = _read_tagged_sentences(spark, data_dir)
    return training.fit_entity_recogniser(sentences, _model_folder(spark)).predictions


def learned_word_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word segmenter and apply it to the held-out Japanese sentences."""
    return training.fit_word_breaker(
        _read_tagged_sentences(spark, data_dir), _model_folder(spark)
    ).predictions


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier and predict ratings for the held-out and unrated texts."""
    texts = DataFolder(spark, data_dir).texts("rated_texts")
    return training.fit_rater(texts, _model_folder(spark)).predictions


def learned_term_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream term trends using a word segmenter and a tagger trained with no held-out split."""
    sentences = _read_tagged_sentences(spark, data_dir)
    unspaced_df = sentences.filter(F.col("lang") == training.UNSPACED_LANGUAGE)
    run = StreamRun(spark, data_dir, "post_messages")
    # Training leaves executors idle between iterations, so fit both models concurrently.
    with ThreadPoolExecutor(1) as pool:
        tagger_future = pool.submit(
            inheritable_thread_target(spark)(tagging.train_tagger), sentences
        )
        segmenter = word_breaks.train_word_segmenter(
            word_breaks.unspaced_sentences(unspaced_df)
        )
    return run.trends_of(start_learned_term_trends, segmenter, tagger_future.result())


def forecast_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five-minute counts of the top 100 nouns for held-out and future windows."""
    result = forecast.forecast_counts(
        noun_counts(spark, data_dir, 5 * MINUTE), 5 * MINUTE
    )
    log.info(
        "Held-out forecast error: %s, against %s naively",
        result.error,
        result.naive_error,
    )
    return result.rows


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topics labelled by their top nouns, with their share of posts per 10-minute window."""
    data = DataFolder(spark, data_dir)
    return topics.discover_topics(data.posts(), data.tags())


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar terms for each noun or adjective with at least 3 occurrences."""
    data = DataFolder(spark, data_dir)
    return similarity.related_terms(data.posts(), data.tags())
