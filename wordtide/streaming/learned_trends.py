"""Noun and adjective trends computed with trained models instead of the rule-based lexicon."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import text
from wordtide.functions.clock import TREND_WINDOW, TREND_ZONE
from wordtide.functions.tags import is_trend_term
from wordtide.learning.classifier import Classifier
from wordtide.learning.tagging import predict_tags
from wordtide.learning.word_breaks import insert_spaces
from wordtide.operators.posts import parse_posts
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.streaming.runner import Subscription


def learned_term_trends(
    posts_df: DataFrame,
    breaker: Classifier,
    tagger: Classifier,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> DataFrame:
    """Like ``term_trends``, but with word segmentation of unspaced text and context-aware POS tagging."""
    segmented_df = insert_spaces(
        materialize(select_with_window_start(posts_df, size, "delivery_id", "text")),
        breaker,
    )
    tokens = F.arrays_zip(text.tokens(F.col("text")).alias("token"))
    tagged_df = predict_tags(
        segmented_df.select("window_start", tokens.alias("tokens")), tagger
    )
    tag = F.col("predicted_tag")
    token = F.col("token")
    # Require a letter or digit: the training data has no emoji, so the tagger would guess from context.
    terms_df = tagged_df.filter(
        is_trend_term(tag, token) & token.rlike(r"[\p{L}\p{N}]")
    )
    return with_local_date(
        terms_df.groupBy("window_start", tag.alias("tag"), token.alias("term")).count(),
        zone,
    )


def start_learned_term_trends(
    spark: SparkSession,
    subscription: Subscription,
    breaker: Classifier,
    tagger: Classifier,
    noun_table: str,
    adj_table: str,
) -> StreamingQuery:
    """Start a stream that adds each batch's ``learned_term_trends`` to the noun and adjective tables."""
    trend_tables = subscription.trend_tables(spark, noun_table, adj_table)

    def process_batch(messages_df: DataFrame, journal: BatchJournal) -> None:
        trend_tables.add(
            learned_term_trends(parse_posts(messages_df), breaker, tagger), journal
        )

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )
