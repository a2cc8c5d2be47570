"""Sentiment classification as negative (-1), neutral (0) or positive (1), from labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.functions.arrays import bind
from wordtide.learning.classifier import Classifier

RATINGS = (-1, 0, 1)
UNSPACED_NGRAM_LENGTHS = (3, 4)


def _rating_features() -> Column:
    """Build lower-cased unigrams, bigrams (for negation) and unspaced-script character n-grams."""
    lower_text = F.lower(F.coalesce("text", F.lit("")))

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.concat_ws(" ", F.get(tokens, i - 1), token)
        )
        return F.concat(tokens, bigrams)

    char_ngrams = (
        F.regexp_extract_all(
            lower_text, F.lit(f"(?=([{text.UNSPACED_CHARACTERS}]{{{length}}}))"), 1
        )
        for length in UNSPACED_NGRAM_LENGTHS
    )
    # Always include the empty-string feature, so even blank texts have a feature to train on.
    return F.concat(
        F.array(F.lit("")), bind(text.tokens(lower_text), append_bigrams), *char_ngrams
    )


def train_rating_classifier(texts: DataFrame) -> Classifier:
    """Train a classifier on ``text``, using only rows whose ``rating`` is in ``RATINGS``."""
    labelled_df = texts.filter(F.col("rating").isin(*RATINGS))
    label = F.col("rating").cast("string")
    examples = labelled_df.select(
        _rating_features().alias("clues"), label.alias("label")
    )
    return Classifier.train(examples, penalty=1.0)


def predict_ratings(texts: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``predicted_rating`` and ``polarity``, defined as P(rating = 1) - P(rating = -1)."""
    return classifier.predict(texts.withColumn("clues", _rating_features())).select(
        *texts.columns,
        F.coalesce(F.col("predicted").cast("int"), F.lit(0)).alias("predicted_rating"),
        (classifier.probability("1") - classifier.probability("-1")).alias("polarity"),
    )
