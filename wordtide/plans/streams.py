"""Queries that run a streaming job to completion on a stored topic and return its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import TREND_WINDOW
from wordtide.jobs.messages import replay_lines
from wordtide.jobs.word_counts import windowed_word_count
from wordtide.operators.external import open_surface_model
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.plans.words import with_minute_window
from wordtide.scratch import Workspace
from wordtide.sources.data_folder import DataFolder
from wordtide.sources.trend_tables import union_trends
from wordtide.streaming import archive, episodes, moods, nouns, trends, words
from wordtide.streaming.late_posts import LatePostRouter
from wordtide.streaming.ledger import TrendLedger
from wordtide.streaming.model_trends import start_model_trends
from wordtide.streaming.runner import Subscription


class StreamRun:
    """A streaming job run that reads a data folder table as its topic and writes to new tables."""

    def __init__(self, spark: SparkSession, data_dir: str, topic: str):
        self.spark = spark
        self.data = DataFolder(spark, data_dir)
        self.work = Workspace(spark)
        self.subscription = Subscription(
            self.data.path(topic), self.work.path("checkpoint")
        )

    def output_of(
        self, start: Callable[..., StreamingQuery], *lookups: object
    ) -> DataFrame:
        """Run a job to the end of the topic and return its output table."""
        table = self.work.table("output")
        start(self.spark, self.subscription, *lookups, table).awaitTermination()
        return self.spark.table(table)

    def trends_of(
        self, start: Callable[..., StreamingQuery], *taggers: object
    ) -> DataFrame:
        """Run a job to the end of the topic and union its noun and adjective tables."""
        tables = self.work.table("nouns"), self.work.table("adjectives")
        start(self.spark, self.subscription, *taggers, *tables).awaitTermination()
        return union_trends(*map(self.spark.table, tables))


def term_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: count nouns and adjectives per 30-second window, including late posts."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.trends_of(trends.start_term_trends, run.data.tags())


def watermarked_term_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a two-minute watermark, appending each window once it closes."""
    run = StreamRun(spark, data_dir, "post_messages")
    tables = run.work.table("nouns"), run.work.table("adjectives")
    start_query = partial(
        trends.start_term_trends, spark, run.subscription, run.data.tags(), *tables
    )
    run.subscription.finish(
        spark, partial(start_query, allowed_delay=timedelta(minutes=2))
    )
    return union_trends(*map(spark.table, tables))


def trend_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append-only trend counts: rows for each closed window, plus deltas for late posts."""
    run = StreamRun(spark, data_dir, "post_messages")
    tables = run.work.table("nouns"), run.work.table("adjectives")
    ledger = TrendLedger(spark, run.subscription, run.data.tags(), *tables)
    ledger.start().awaitTermination()
    ledger.append_pending()
    return ledger.read()


def external_model_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends and failure counts per window for a pluggable model (the built-in example)."""
    run = StreamRun(spark, data_dir, "post_messages")
    failed_table = run.work.table("failed_posts")
    counts = run.trends_of(
        partial(start_model_trends, failed_table=failed_table), open_surface_model
    )
    failure_counts = (
        with_local_date(
            select_with_window_start(spark.table(failed_table), TREND_WINDOW)
        )
        .groupBy("date")
        .count()
    )
    return counts.unionByName(
        failure_counts.withColumns({"tag": F.lit("FAILED"), "term": F.lit("")})
    )


def sliding_noun_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nouns over five-minute windows that slide every minute."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.output_of(trends.start_sliding_noun_trends, run.data.tags())


def late_post_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time noun counts alongside the counts from posts routed to the late-post table."""
    run = StreamRun(spark, data_dir, "post_messages")
    tables = run.work.table("nouns"), run.work.table("late_posts")
    router = LatePostRouter(spark, run.subscription, run.data.tags(), *tables)
    router.start().awaitTermination()
    router.close_open_windows()
    return router.summary()


def sentiment_by_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment per language and 30-second window."""
    run = StreamRun(spark, data_dir, "post_messages")
    output_df = run.output_of(moods.start_sentiment_by_window, run.data.weights())
    return output_df.drop("weight_sum", "abs_weight_sum")


def entity_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entity mentions and their sentiment per five-minute window."""
    run = StreamRun(spark, data_dir, "post_messages")
    output_df = run.output_of(
        moods.start_entity_trends, run.data.gazetteer(), run.data.weights()
    )
    return output_df.drop("salience_sum", "weight_sum", "abs_weight_sum")


def noun_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for nouns whose count spikes above their trailing 30-minute baseline."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.output_of(nouns.start_burst_alerts, run.data.tags())


def new_nouns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each noun's first-seen time, its first post and when it reached 10 posts."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.output_of(nouns.start_noun_register, run.data.tags()).drop("first_posts")


def decayed_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nouns by exponentially decayed mention count (10-minute half-life)."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.output_of(nouns.start_leaderboard, run.data.tags())


def hashtag_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag into episodes, splitting on inactivity gaps over two minutes."""
    return StreamRun(spark, data_dir, "post_messages").output_of(
        episodes.start_hashtag_episodes
    )


def post_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts into the archive and return its state after all edits and deletes."""
    run = StreamRun(spark, data_dir, "post_messages")
    return run.output_of(archive.start_post_archive).drop("delivery_id")


def windowed_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line topic per one-minute window of publish time."""
    run = StreamRun(spark, data_dir, "line_messages")
    return with_minute_window(
        windowed_word_count(spark, run.subscription, run.work.table("words")).read()
    )


def event_time_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line topic per one-minute window of publisher-supplied event time."""
    return StreamRun(spark, data_dir, "line_messages").output_of(
        words.start_event_time_word_count
    )


def running_word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word totals for the line topic, deduplicating redelivered messages."""
    return StreamRun(spark, data_dir, "line_messages").output_of(
        words.start_running_word_totals
    )


def replay_files_through_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the file lines to a new topic and count its words per 10-minute window."""
    workspace = Workspace(spark)
    subscription = Subscription(workspace.path("topic"), workspace.path("checkpoint"))
    lines = DataFolder(spark, data_dir).table("text_lines")
    return replay_lines(
        spark, lines, subscription, workspace.table("word_counts")
    ).read()
