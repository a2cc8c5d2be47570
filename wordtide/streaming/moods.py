"""Streaming sentiment aggregates per language and per named entity.

The tables store each ratio's numerator and denominator so that late posts can update a window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import sentiment as measures
from wordtide.functions.clock import MINUTE, TREND_WINDOW, TREND_ZONE
from wordtide.operators.annotate import aggregate_document_sentiment
from wordtide.operators.entities import entities
from wordtide.operators.lexicons import Gazetteer
from wordtide.operators.posts import parse_posts
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.scaling.joins import Lookup
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout
from wordtide.sources.tables import partition_by_local_hour, partition_by_hour
from wordtide.streaming.runner import Subscription

_SENTIMENT_AGGREGATES_SQL = """
    coalesce(try_divide(sum(weight_sum), sum(abs_weight_sum)), 0D) AS polarity,
    sum(weight_sum) AS weight_sum, sum(abs_weight_sum) AS abs_weight_sum
"""

WINDOW_SENTIMENT = MergedLayout(
    "date timestamp_ntz, lang string, posts bigint, positive_posts bigint, negative_posts bigint, "
    "polarity double, magnitude double, weight_sum bigint, abs_weight_sum bigint",
    f"""
    SELECT date, lang, sum(posts) AS posts,
        sum(positive_posts) AS positive_posts, sum(negative_posts) AS negative_posts,
        sum(abs_weight_sum) / {measures.FULL_WEIGHT} AS magnitude, {_SENTIMENT_AGGREGATES_SQL}
    FROM parts GROUP BY ALL
    """,
    partition_by_local_hour("date"),
)

# Use a decimal because, unlike a sum of doubles, its sum does not depend on row order.
SALIENCE_SUM_TYPE = "decimal(38,18)"
ENTITY_TRENDS = MergedLayout(
    "window_start timestamp, name string, type string, mentions bigint, posts bigint, "
    f"mean_salience double, polarity double, salience_sum {SALIENCE_SUM_TYPE}, "
    "weight_sum bigint, abs_weight_sum bigint",
    f"""
    SELECT window_start, name, type, sum(mentions) AS mentions, sum(posts) AS posts,
        double(sum(salience_sum)) / sum(posts) AS mean_salience,
        sum(salience_sum) AS salience_sum, {_SENTIMENT_AGGREGATES_SQL}
    FROM parts GROUP BY ALL
    """,
    partition_by_hour("window_start"),
)


def start_sentiment_by_window(
    spark: SparkSession,
    subscription: Subscription,
    weights: Lookup,
    table: str,
    *,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> StreamingQuery:
    """Aggregate positive and negative post counts and overall sentiment per window and language."""
    sink, weights = (
        subscription.sink(spark, table, WINDOW_SENTIMENT),
        weights.snapshot(),
    )

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        posts_df = select_with_window_start(
            parse_posts(batch_df), size, "delivery_id", "lang", "text"
        )
        grouped = aggregate_document_sentiment(posts_df, weights).groupBy(
            "window_start", "lang"
        )
        sink.add(
            WINDOW_SENTIMENT.merged(
                with_local_date(grouped.agg(*measures.sentiment_aggregates()), zone)
            ),
            journal,
        )

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )


def start_entity_trends(
    spark: SparkSession,
    subscription: Subscription,
    gazetteer: Gazetteer,
    weights: Lookup,
    table: str,
    *,
    size: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Aggregate mentions, posts, mean salience and post polarity per window and entity."""
    sink = subscription.sink(spark, table, ENTITY_TRENDS)
    gazetteer, weights = gazetteer.snapshot(), weights.snapshot()

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        posts_df = select_with_window_start(
            parse_posts(batch_df), size, "delivery_id", "text"
        )
        entities_df = entities(posts_df, gazetteer, weights).select(
            *("window_start", "name", "type", "mentions"),
            F.lit(1).alias("posts"),
            F.col("salience").cast(SALIENCE_SUM_TYPE).alias("salience_sum"),
            "weight_sum",
            "abs_weight_sum",
        )
        sink.add(ENTITY_TRENDS.merged(entities_df), journal)

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )
