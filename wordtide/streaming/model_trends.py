"""Noun and adjective trends tagged by a user-supplied language model or service."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import TREND_WINDOW, TREND_ZONE
from wordtide.functions.tags import is_trend_term
from wordtide.operators.external import Model, annotate_with_model
from wordtide.operators.posts import parse_posts
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.sources.journal import BatchJournal
from wordtide.sources.tables import Layout
from wordtide.streaming.runner import Subscription

FAILED_POSTS = Layout(
    "delivery_id bigint, publish_time timestamp, lang string, text string, error string"
)


def start_model_trends(
    spark: SparkSession,
    subscription: Subscription,
    open_model: Callable[[], Model],
    noun_table: str,
    adj_table: str,
    failed_table: str,
    *,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
    **call_options: Any,
) -> StreamingQuery:
    """Count model-tagged nouns and adjectives, and write failed posts to a dead-letter table.

    ``open_model`` and ``call_options``, such as the timeout, are passed to ``annotate_with_model``.
    A batch's annotations are persisted before any table is written. Each post is therefore
    annotated once for all three tables, which stay consistent after a restart even if the model is
    nondeterministic.
    """
    trend_tables = subscription.trend_tables(spark, noun_table, adj_table)
    dead_letter_table = subscription.table(spark, failed_table, FAILED_POSTS)

    def process_batch(batch_df: DataFrame, journal: BatchJournal) -> None:
        posts_df = parse_posts(batch_df).withColumn("asked", F.col("text"))
        has_failed = F.col("error").isNotNull()
        terms = F.filter(
            "tokens",
            lambda t: is_trend_term(t["tag"], t["token"]) & t["token"].isNotNull(),
        )
        annotated_df = annotate_with_model(posts_df, open_model, **call_options)
        annotated_df = annotated_df.withColumn(
            "text", F.when(has_failed, F.col("asked"))
        )
        annotated_df = journal.keep(
            "answers",
            annotated_df.select(*dead_letter_table.columns, terms.alias("terms")),
        )

        terms_df = select_with_window_start(annotated_df, size, "terms").select(
            "window_start", F.inline("terms")
        )
        counts_df = terms_df.groupBy(
            "window_start", "tag", F.col("token").alias("term")
        ).count()
        trend_tables.add(with_local_date(counts_df, zone), journal)
        dead_letter_table.append_once(
            annotated_df.filter(has_failed), journal, ["delivery_id"]
        )

    return subscription.consume(
        spark, ["delivery_id", "publish_time", "value"], process_batch
    )
