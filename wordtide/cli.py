"""Command-line interface for running jobs: ``python -m wordtide JOB --help``.

An input table is read as a Parquet path if its name contains a slash, otherwise from the catalog.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import plans, schemas
from wordtide.functions.clock import TREND_WINDOW, TREND_ZONE, synthetic_time_before
from wordtide.jobs import lexicons, messages, training, trends, word_counts
from wordtide.learning.classifier import Classifier
from wordtide.operators.lexicons import gazetteer_lookup, tag_lookup, weight_lookup
from wordtide.operators.quality import CheckFailed
from wordtide.operators.words import DEFAULT_FILTER
from wordtide.session import build_session
from wordtide.sources.tables import Layout, append_table
from wordtide.sources.topics import read_message_batch
from wordtide.sources.trend_tables import TrendTables
from wordtide.streaming import archive, episodes, moods, nouns, words
from wordtide.streaming.late_posts import LatePostRouter
from wordtide.streaming.learned_trends import start_learned_term_trends
from wordtide.streaming.ledger import TrendLedger
from wordtide.streaming.model_trends import start_model_trends
from wordtide.streaming.runner import Subscription
from wordtide.streaming.trends import start_sliding_noun_trends, start_term_trends

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]
Option = tuple[str, dict]

LOOKUPS = {
    "tag_lexicon": tag_lookup,
    "sentiment_lexicon": weight_lookup,
    "gazetteer": gazetteer_lookup,
}

# Streaming jobs with a single output table, as name -> (start function, required lexicons).
STREAMS = {
    "sliding-nouns": (start_sliding_noun_trends, ["tag_lexicon"]),
    "burst-alerts": (nouns.start_burst_alerts, ["tag_lexicon"]),
    "new-nouns": (nouns.start_noun_register, ["tag_lexicon"]),
    "leaderboard": (nouns.start_leaderboard, ["tag_lexicon"]),
    "sentiment": (moods.start_sentiment_by_window, ["sentiment_lexicon"]),
    "entities": (moods.start_entity_trends, ["gazetteer", "sentiment_lexicon"]),
    "hashtag-episodes": (episodes.start_hashtag_episodes, []),
    "archive": (archive.start_post_archive, []),
    "event-time-words": (words.start_event_time_word_count, []),
    "word-totals": (words.start_running_word_totals, []),
}

MODEL_TRAINERS = {
    "tagger": training.fit_tagger,
    "entities": training.fit_entity_recogniser,
    "word-breaks": training.fit_word_breaker,
    "sentiment": training.fit_rater,
}

_JOBS: list[tuple[Job, Sequence[Option]]] = []


def _register_job(*options: Option) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def decorator(job: Job) -> Job:
        _JOBS.append((job, options))
        return job

    return decorator


def _option(name: str, **kwargs: object) -> Option:
    return name, kwargs


def _required_options(*names: str) -> list[Option]:
    return [_option(name, required=True) for name in names]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _expected_count(text: str) -> tuple[str, int]:
    word, _, count = text.rpartition("=")
    return word, int(count)


def _parse_event_time(expression: str | None) -> Column | None:
    if expression == "spread":
        return synthetic_time_before(F.current_timestamp(), F.col("value"))
    return F.expr(expression) if expression else None


def _read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(name) if "/" in name else spark.table(name)


def _subscription(args: Arguments, topic: str) -> Subscription:
    if not args.checkpoint:
        raise ValueError("A streaming job needs --checkpoint")
    return Subscription(
        topic, args.checkpoint, args.every, args.batch_limit, args.adopt_tables
    )


def _open_trend_tables(spark: SparkSession, args: Arguments) -> TrendTables:
    return TrendTables(spark, args.noun_table, args.adj_table, adopt=True)


_STREAMING_OPTIONS = [
    _option(
        "--checkpoint", help="shared folder in which a streaming job keeps its place"
    ),
    _option(
        "--every",
        type=_seconds,
        help="run on at this interval in seconds; else run once",
    ),
    _option(
        "--batch-limit", type=int, help="most files or Kafka records per micro-batch"
    ),
    _option(
        "--adopt-tables",
        action="store_true",
        help="go on with files of forgotten tables",
    ),
]
_LAST_RUN_OPTION = _option(
    "--last-run", action="store_true", help="the feed has ended; close all windows"
)
_ALLOWED_DELAY_OPTION = _option(
    "--allowed-delay", type=_seconds, help="drop rows later than this many seconds"
)
_TREND_OUTPUT_OPTIONS = [
    *_required_options("--noun-table", "--adj-table"),
    _option(
        "--window", type=_seconds, default=TREND_WINDOW, help="window length in seconds"
    ),
    _option("--zone", default=TREND_ZONE),
]
_TREND_OPTIONS = [
    *_required_options("--topic", "--tag-lexicon"),
    *_TREND_OUTPUT_OPTIONS,
]


@_register_job(*_required_options("--input"), _option("--output"), _option("--staging"))
def word_count(spark: SparkSession, args: Arguments) -> None:
    """Count the words in text files and write 'word: count' lines."""
    result = word_counts.word_count(
        spark, args.input, args.output, staging=args.staging
    )
    print(f"output={result.output} empty_lines={result.empty_lines}")


@_register_job(
    *_required_options("--input"),
    _option("--pattern", default=DEFAULT_FILTER),
    _option(
        "--expect",
        type=_expected_count,
        nargs="*",
        default=word_counts.DEFAULT_EXPECTED_COUNTS,
    ),
)
def verify(spark: SparkSession, args: Arguments) -> None:
    """Fail unless the words that match a pattern have the counts given as WORD=COUNT."""
    result = word_counts.verified_word_count(
        spark, args.input, args.pattern, args.expect
    )
    print(
        f"matched_words={result.matched_words} unmatched_words={result.unmatched_words} "
        f"empty_lines={result.empty_lines}"
    )


@_register_job(
    *_required_options("--input", "--table"),
    _option(
        "--unbounded",
        action="store_true",
        help="the input is a topic rather than files",
    ),
    _option("--window-minutes", type=float, default=1),
    _option(
        "--event-time",
        help="SQL that times a line, or 'spread' over the last two hours",
    ),
    _option("--stamp", choices=["earliest", "start", "end"], default="earliest"),
    _ALLOWED_DELAY_OPTION,
    _LAST_RUN_OPTION,
    *_STREAMING_OPTIONS,
)
def windowed_word_count(spark: SparkSession, args: Arguments) -> None:
    """Count words per window from text files or a topic and write the counts to a table."""
    word_counts.windowed_word_count(
        spark,
        _subscription(args, args.input) if args.unbounded else args.input,
        args.table,
        window_minutes=args.window_minutes,
        event_time=_parse_event_time(args.event_time),
        stamp=args.stamp,
        allowed_delay=args.allowed_delay,
        last_run=args.last_run,
    )


@_register_job(*_required_options("--input", "--topic"), _option("--time-attribute"))
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish every non-empty line of text files to a topic."""
    messages.publish_lines(
        spark, args.input, args.topic, time_attribute=args.time_attribute
    )


@_register_job(
    *_required_options("--topic", "--table"), _option("--input"), *_STREAMING_OPTIONS
)
def replay(spark: SparkSession, args: Arguments) -> None:
    """Publish the input text files, if any, to a topic and count the topic's words."""
    messages.replay_lines(
        spark, args.input, _subscription(args, args.topic), args.table
    )


@_register_job(
    *_TREND_OPTIONS, _ALLOWED_DELAY_OPTION, _LAST_RUN_OPTION, *_STREAMING_OPTIONS
)
def term_trends(spark: SparkSession, args: Arguments) -> None:
    """Count nouns and adjectives in a topic of JSON posts and write them to two tables."""
    subscription = _subscription(args, args.topic)
    start_query = partial(
        start_term_trends,
        spark,
        subscription,
        tag_lookup(_read_table(spark, args.tag_lexicon)),
        args.noun_table,
        args.adj_table,
        size=args.window,
        zone=args.zone,
        allowed_delay=args.allowed_delay,
    )
    if args.last_run and args.allowed_delay is not None:
        subscription.finish(spark, start_query)
    else:
        start_query().awaitTermination()


@_register_job(*_TREND_OPTIONS, _LAST_RUN_OPTION, *_STREAMING_OPTIONS)
def trend_ledger(spark: SparkSession, args: Arguments) -> None:
    """Write trends to append-only tables, with additional rows for late posts."""
    ledger = TrendLedger(
        spark,
        _subscription(args, args.topic),
        tag_lookup(_read_table(spark, args.tag_lexicon)),
        args.noun_table,
        args.adj_table,
        size=args.window,
        zone=args.zone,
    )
    ledger.start().awaitTermination()
    if args.last_run:
        ledger.append_pending()


@_register_job(
    *_required_options("--topic", "--failed-table"),
    _option(
        "--model", required=True, help="MODULE:FUNCTION that opens your model in a task"
    ),
    _option(
        "--timeout",
        type=float,
        default=60,
        help="seconds after which a call is given up",
    ),
    _option(
        "--concurrency", type=int, default=1, help="calls that each task makes at once"
    ),
    *_TREND_OUTPUT_OPTIONS,
    *_STREAMING_OPTIONS,
)
def model_trends(spark: SparkSession, args: Arguments) -> None:
    """Run the trend job with a custom model or service, writing failures to a dead-letter table."""
    start_model_trends(
        spark,
        _subscription(args, args.topic),
        pkgutil.resolve_name(args.model),
        args.noun_table,
        args.adj_table,
        args.failed_table,
        size=args.window,
        zone=args.zone,
        timeout_seconds=args.timeout,
        concurrency=args.concurrency,
    ).awaitTermination()


@_register_job(
    _option("name", choices=STREAMS),
    *_required_options("--topic", "--table"),
    *(_option(f"--{name.replace('_', '-')}") for name in LOOKUPS),
    *_STREAMING_OPTIONS,
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run one of the additional streaming jobs by name."""
    start_query, required_lexicons = STREAMS[args.name]
    if missing := [name for name in required_lexicons if not getattr(args, name)]:
        raise ValueError(f"{args.name} needs a {' and a '.join(missing)}")
    lookups = [
        LOOKUPS[name](_read_table(spark, getattr(args, name)))
        for name in required_lexicons
    ]
    start_query(
        spark, _subscription(args, args.topic), *lookups, args.table
    ).awaitTermination()


@_register_job(
    *_required_options("--topic", "--tag-lexicon", "--table", "--late-table"),
    _LAST_RUN_OPTION,
    *_STREAMING_OPTIONS,
)
def route_late_posts(spark: SparkSession, args: Arguments) -> None:
    """Publish noun counts once per window and route late posts to a separate table."""
    tags = tag_lookup(_read_table(spark, args.tag_lexicon))
    subscription = _subscription(args, args.topic)
    router = LatePostRouter(spark, subscription, tags, args.table, args.late_table)
    router.start().awaitTermination()
    if args.last_run:
        router.close_open_windows()


@_register_job(
    *_required_options(
        "--topic", "--word-breaks", "--tagger", "--noun-table", "--adj-table"
    ),
    *_STREAMING_OPTIONS,
)
def learned_term_trends(spark: SparkSession, args: Arguments) -> None:
    """Run the trend job with word-break and tagger models saved by 'train' instead of a lexicon."""
    models = (
        Classifier.load(spark, model_dir)
        for model_dir in (args.word_breaks, args.tagger)
    )
    start_learned_term_trends(
        spark, _subscription(args, args.topic), *models, args.noun_table, args.adj_table
    ).awaitTermination()


@_register_job(
    *_required_options(
        "--topic", "--tag-lexicon", "--edits", "--noun-table", "--adj-table"
    )
)
def retag(spark: SparkSession, args: Arguments) -> None:
    """Correct the trend tables to reflect edits to the lexicon they were computed with."""
    corrections_df = trends.retag_trends(
        read_message_batch(spark, args.topic),
        _read_table(spark, args.tag_lexicon),
        _read_table(spark, args.edits),
        _open_trend_tables(spark, args),
    )
    print(f"corrections={corrections_df.count()}")


@_register_job(*_TREND_OPTIONS)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the trend tables for the days that a stored topic covers."""
    trends.backfill_trends(
        read_message_batch(spark, args.topic, schemas.DELIVERY),
        tag_lookup(_read_table(spark, args.tag_lexicon)),
        _open_trend_tables(spark, args),
        size=args.window,
        zone=args.zone,
    )


@_register_job(
    *_required_options("--noun-table", "--adj-table", "--table"),
    _option(
        "--since", type=datetime.fromisoformat, help="date of the earliest new window"
    ),
)
def roll_up(spark: SparkSession, args: Arguments) -> None:
    """Update the hourly and daily totals from the trend tables."""
    trends.roll_up_trends(_open_trend_tables(spark, args), args.table, args.since)


@_register_job(*_required_options("--topic", "--table"))
def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine a topic's messages that are not valid posts, with the rejection reason."""
    messages.quarantine_messages(
        read_message_batch(spark, args.topic, schemas.DELIVERY), args.table
    )


@_register_job(_option("lexicons", nargs="+"), _option("--strict", action="store_true"))
def validate(spark: SparkSession, args: Arguments) -> None:
    """Count data quality issues in lexicons; with --strict, fail on duplicates and conflicts."""
    tables = {name: _read_table(spark, name) for name in args.lexicons}
    problems_df = lexicons.validate_lexicons(tables, strict=args.strict)
    problems_df.groupBy("lexicon", "problem").count().show(truncate=False)


@_register_job(
    *_required_options("--edits", "--table"),
    _option("--base", help="lexicon to start from"),
)
def merge_edits(spark: SparkSession, args: Arguments) -> None:
    """Merge curators' edits into a stored tag lexicon."""
    base_df = _read_table(spark, args.base) if args.base else None
    lexicons.merge_edits(_read_table(spark, args.edits), args.table, base=base_df)


@_register_job(
    _option("model", choices=MODEL_TRAINERS),
    *_required_options("--examples", "--output"),
)
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model, save it and report its evaluation metrics on held-out examples."""
    print(
        MODEL_TRAINERS[args.model](
            _read_table(spark, args.examples), args.output
        ).quality
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


@_register_job()
def list_queries(spark: SparkSession, args: Arguments) -> None:
    """List the predefined queries and their descriptions."""
    for name, function in _discover_queries().items():
        print(f"{name}: {function.__doc__}")


@_register_job(
    _option("name"),
    *_required_options("--data"),
    _option("--output", help="new folder for the result"),
    _option(
        "--append-to", help="table to which the result is added; created if missing"
    ),
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    queries = _discover_queries()
    if args.name not in queries:
        raise ValueError(f"There is no query {args.name!r}; see list-queries")
    result_df = queries[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    elif args.append_to:
        append_table(
            result_df, args.append_to, Layout(result_df.schema.toNullable().toDDL())
        )
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="wordtide", description="Text and trend analytics."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job, options in _JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("wordtide").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(), args)
    except (CheckFailed, ValueError) as error:
        print(f"wordtide: {error}", file=sys.stderr)
        return 1
    return 0
