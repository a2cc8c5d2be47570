"""Jobs that train a model, save it, and evaluate the saved copy on a held-out test set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.learning import ratings, tagging, word_breaks
from wordtide.learning.classifier import (
    Classifier,
    RetrievalMetrics,
    accuracy,
    is_held_out,
)
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scratch import materialize

log = logging.getLogger(__name__)

UNSPACED_LANGUAGE = "ja"


@dataclass(frozen=True)
class TrainingResult:
    """A model reloaded from storage, with its held-out predictions and evaluation metric.

    ``quality`` is an accuracy (None if no row has a ground-truth label) or a ``RetrievalMetrics``.
    """

    model: Classifier
    predictions: DataFrame
    quality: float | RetrievalMetrics | None


def _save_and_reload(spark: SparkSession, model: Classifier, folder: str) -> Classifier:
    model.save(spark, folder)
    return Classifier.load(spark, folder)


def _train_test_split(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    return sentences.filter(~is_held_out("sentence_id")), sentences.filter(
        is_held_out("sentence_id")
    )


def _report_quality(metric_name: str, result: TrainingResult) -> TrainingResult:
    log.info("Held-out %s: %s", metric_name, result.quality)
    return result


def fit_tagger(sentences: DataFrame, folder: str) -> TrainingResult:
    """Train a part-of-speech tagger and tag the held-out sentences."""
    train_df, test_df = _train_test_split(sentences)
    model = _save_and_reload(
        sentences.sparkSession, tagging.train_tagger(train_df), folder
    )
    pred_df = tagging.predict_tags(test_df, model).withColumnRenamed("tag", "true_tag")
    pred_df = materialize(
        pred_df.select("sentence_id", "pos", "token", "true_tag", "predicted_tag")
    )
    quality = accuracy(pred_df, "true_tag", "predicted_tag")
    return _report_quality("tag accuracy", TrainingResult(model, pred_df, quality))


def fit_entity_recogniser(sentences: DataFrame, folder: str) -> TrainingResult:
    """Train a named entity recogniser and label the held-out sentences."""
    train_df, test_df = _train_test_split(sentences)
    model = _save_and_reload(
        sentences.sparkSession, tagging.train_entity_recogniser(train_df), folder
    )
    pred_df = tagging.predict_entities(test_df, model).withColumnRenamed(
        "entity", "true_entity"
    )
    columns = ["sentence_id", "pos", "token", "true_entity", "predicted_entity"]
    pred_df = materialize(pred_df.select(*columns))
    quality = tagging.evaluate_spans(pred_df, "true_entity", "predicted_entity")
    return _report_quality("entity spans", TrainingResult(model, pred_df, quality))


def fit_word_breaker(
    sentences: DataFrame, folder: str, lang: str = UNSPACED_LANGUAGE
) -> TrainingResult:
    """Train a word segmenter for one language and segment the held-out sentences."""
    lang_sentences = sentences.filter(F.col("lang") == lang)
    train_df, test_df = _train_test_split(
        word_breaks.unspaced_sentences(lang_sentences)
    )
    model = _save_and_reload(
        sentences.sparkSession, word_breaks.train_word_segmenter(train_df), folder
    )
    segmented = word_breaks.split_words(test_df.select("sentence_id", "text"), model)
    segmented = segmented.withColumnRenamed("words", "predicted_tokens")
    pred_df = materialize(test_df.join(hint_shuffle_join(segmented), "sentence_id"))
    quality = word_breaks.evaluate_word_breaks(pred_df, "words", "predicted_tokens")
    return _report_quality(
        "word breaks", TrainingResult(model, pred_df.drop("words"), quality)
    )


def fit_rater(texts: DataFrame, folder: str) -> TrainingResult:
    """Train a sentiment classifier and predict ratings for all texts outside the training set."""
    is_rated = F.col("rating").isin(*ratings.RATINGS).eqNullSafe(True)
    is_training = is_rated & ~is_held_out("text_id")
    model = _save_and_reload(
        texts.sparkSession,
        ratings.train_rating_classifier(texts.filter(is_training)),
        folder,
    )
    pred_df = ratings.predict_ratings(texts.filter(~is_training), model)
    pred_df = materialize(
        pred_df.select("text_id", "rating", "predicted_rating", "polarity")
    )
    quality = accuracy(pred_df, "rating", "predicted_rating")
    return _report_quality("rating accuracy", TrainingResult(model, pred_df, quality))
