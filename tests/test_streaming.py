"""Test that streaming results are independent of batch size, arrival order and restarts."""

import time
from datetime import timedelta
from functools import partial

import pytest

from tests import awkward
from tests.awkward import at, post_json
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    compare_queries_concurrently,
    iter_queries_with_sql,
)
from tests.feeds import (
    fail_after,
    patch_topic_reader,
    inject_failure_and_restart,
    write_batches,
    write_post_batches,
    split_into_thirds,
)
from wordtide.operators.lexicons import tag_lookup
from wordtide.plans import streams, streams_sql
from wordtide.scratch import create_literal_df
from wordtide.sources.data_folder import DataFolder
from wordtide.sources.sinks import MergedTable
from wordtide.sources.tables import Table
from wordtide.streaming.episodes import start_hashtag_episodes
from wordtide.streaming.late_posts import LatePostRouter
from wordtide.streaming.ledger import TrendLedger
from wordtide.streaming.model_trends import start_model_trends
from wordtide.streaming.nouns import start_burst_alerts
from wordtide.streaming.runner import Subscription
from wordtide.streaming.trends import start_term_trends
from wordtide.streaming.words import start_windowed_word_count

# The first three depend on arrival order by design, and the last publishes its own topic.
TESTED_SEPARATELY = (
    streams.watermarked_term_trends_stream,
    streams.late_post_routing_stream,
    streams.trend_ledger_stream,
    streams.replay_files_through_topic,
)
ORDER_INDEPENDENT_QUERIES = [
    query
    for query, _ in iter_queries_with_sql()
    if query.__module__ == streams.__name__ and query not in TESTED_SEPARATELY
]


@pytest.fixture(scope="module")
def tags(spark, awkward_dir):
    return DataFolder(spark, awkward_dir).tags()


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the rows of every part that a MergedTable writes, including compactions."""
    parts, original_write = [], MergedTable._write

    def write_spy(table, df, part):
        original_write(table, df, part)
        parts.append(table._rows_of([part]).collect())

    monkeypatch.setattr(MergedTable, "_write", write_spy)
    return parts


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """Run three batches, newest posts first, failing between the second's write and commit."""
    first, middle, last = split_into_thirds(awkward.deliveries())
    batches = {
        "post_messages": [last + middle[::2], first[::2], first[1::2] + middle[1::2]],
        "line_messages": split_into_thirds(awkward.line_messages()),
    }
    topics = {
        name: write_batches(tmp_path_factory.mktemp(name), name, *batches[name])
        for name in batches
    }
    with pytest.MonkeyPatch.context() as patch:
        patch_topic_reader(patch, topics)
        inject_failure_and_restart(patch, lambda handler: fail_after(2, handler))
        return compare_queries_concurrently(request, spark, awkward_dir)


@pytest.mark.parametrize(
    "query", ORDER_INDEPENDENT_QUERIES, ids=lambda query: query.__name__
)
def test_result_is_independent_of_arrival_order_and_batch_retries(
    interrupted_runs, query
):
    interrupted_runs[query].result()


@pytest.mark.parametrize(
    ("name", "stop_after"),
    [
        ("late_post_routing_stream", 4),
        ("trend_ledger_stream", 3),
        ("trend_ledger_stream", 6),
    ],
)
def test_failure_between_appends_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name, stop_after
):
    topic = write_batches(
        tmp_path, "post_messages", *split_into_thirds(awkward.deliveries())
    )
    patch_topic_reader(monkeypatch, {"post_messages": topic})
    monkeypatch.setattr(Table, "append", fail_after(stop_after, Table.append))
    inject_failure_and_restart(monkeypatch, lambda handler: handler)
    result = getattr(streams, name)(spark, awkward_dir)
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


def test_watermark_drops_no_windows_without_late_posts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sorted_deliveries = sorted(awkward.deliveries(), key=lambda delivery: delivery[3])
    topic = write_batches(
        tmp_path, "post_messages", *split_into_thirds(sorted_deliveries)
    )
    patch_topic_reader(monkeypatch, {"post_messages": topic})
    monkeypatch.setattr(Table, "append", fail_after(5, Table.append))
    inject_failure_and_restart(monkeypatch, lambda handler: handler)
    result = streams.watermarked_term_trends_stream(spark, awkward_dir)
    assert_matches_sql(result, streams_sql.TERM_TRENDS_STREAM, awkward_dir)


def test_replay_recovers_from_mid_batch_failure(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(MergedTable, "_write", fail_after(1, MergedTable._write))
    inject_failure_and_restart(monkeypatch, lambda handler: handler)
    result = streams.replay_files_through_topic(spark, awkward_dir)
    assert_matches_sql(result, streams_sql.REPLAY_FILES_THROUGH_TOPIC, awkward_dir)


def test_recovers_from_failure_between_trend_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = awkward.deliveries()
    topic = write_batches(tmp_path, "post_messages", rows[::2], [], rows[1::2])
    patch_topic_reader(monkeypatch, {"post_messages": topic})
    monkeypatch.setattr(MergedTable, "add", fail_after(1, MergedTable.add))
    inject_failure_and_restart(monkeypatch, lambda handler: handler)
    result = streams.term_trends_stream(spark, awkward_dir)
    assert_matches_sql(result, streams_sql.TERM_TRENDS_STREAM, awkward_dir)


def test_watermark_emits_windows_once_and_drops_late_rows(spark, work, tmp_path):
    batches = [
        [(1, "a"), (29, "a")],
        [(65, "b")],
        [(66, "b")],
        [(3, "late"), (95, "open")],
    ]
    rows = (
        [(0, at(second), None, word) for second, word in batch] for batch in batches
    )
    topic = write_batches(tmp_path / "topic", "line_messages", *rows)
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    options = {"size": timedelta(seconds=30), "allowed_delay": timedelta(0)}
    start_query = partial(
        start_windowed_word_count, spark, subscription, work.table("words"), **options
    )
    start_query().awaitTermination()
    closed_window_rows = [("a", 2, at(1)), ("b", 2, at(65))]
    assert_rows(spark.table(work.table("words")), closed_window_rows)
    files_before = set(spark.table(work.table("words")).inputFiles())
    subscription.finish(spark, start_query)
    assert_rows(
        spark.table(work.table("words")), [*closed_window_rows, ("open", 1, at(95))]
    )
    assert files_before < set(spark.table(work.table("words")).inputFiles())


def test_write_amplification_is_bounded_for_many_batches_in_one_hour(
    spark, work, tmp_path, written
):
    batches = ([(n, at(5 * n), None, f"tea milk {'o' * (n + 1)}")] for n in range(20))
    topic = write_batches(tmp_path, "line_messages", *batches)
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    start_windowed_word_count(
        spark, subscription, work.table("words")
    ).awaitTermination()
    assert sum(map(len, written)) <= 2 * 20 * 3
    words_df = spark.table(work.table("words"))
    assert words_df.count() == 24 and len(words_df.inputFiles()) == 2 + 4
    assert_rows(
        words_df.filter("word = 'tea'"), [("tea", 12, at(0)), ("tea", 8, at(60))]
    )


def test_missing_table_starts_empty_unless_resumed_or_adopted(spark, work, tmp_path):
    def run_word_count(checkpoint, *new_lines, **options):
        topic = write_batches(
            tmp_path, "line_messages", *([(0, at(0), None, line)] for line in new_lines)
        )
        subscription = Subscription(topic, work.path(checkpoint), **options)
        start_windowed_word_count(
            spark, subscription, work.table("words")
        ).awaitTermination()
        (row,) = spark.table(work.table("words")).collect()
        spark.sql(f"DROP VIEW {work.table('words')}")
        return row["count"]

    assert run_word_count("first", "tea") == 1
    assert run_word_count("second") == 1
    assert run_word_count("second", "tea") == 2
    assert run_word_count("third", adopt_tables=True) == 4


def test_overwriting_lexicon_does_not_affect_running_query(spark, work, tmp_path):
    def write_lexicon(tag):
        lexicon_df = create_literal_df(spark, [("tea", tag)], "term string, tag string")
        lexicon_df.write.parquet(work.path("lexicon"), mode="overwrite")

    write_lexicon("ADJ")
    subscription = Subscription(
        str(tmp_path), work.path("checkpoint"), timedelta(milliseconds=50)
    )
    lookup = tag_lookup(spark.read.parquet(work.path("lexicon")))
    query = start_term_trends(
        spark, subscription, lookup, work.table("nouns"), work.table("adjs")
    )
    try:
        for second in (1, 2):
            write_post_batches(tmp_path, [(second, "tea")])
            query.processAllAvailable()
            write_lexicon("NOUN")
    finally:
        query.stop()
    assert_rows(spark.table(work.table("adjs")).drop("date"), [("tea", 2)])


def test_late_post_updates_only_affected_alerts(spark, tags, work, tmp_path, written):
    posts = [(0, "cup"), *((3600 * hour, "tea milk " * 5) for hour in (1, 2, 3))]
    topic = write_post_batches(
        tmp_path, posts, [(3000, "tea " * 4), (3300, "tea " * 4)]
    )
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    start_burst_alerts(
        spark, subscription, tags, work.table("alerts")
    ).awaitTermination()
    assert [(row.noun, row["count"]) for row in written[-1] if row.noun] == [
        ("tea", -5)
    ]
    assert spark.table(work.table("alerts")).count() == 5


def test_late_post_updates_only_adjacent_episodes(spark, work, tmp_path, written):
    posts = [(second, "#tea #milk") for second in (0, 200, 4000, 9000)]
    topic = write_post_batches(tmp_path, posts, [(100, "#tea")])
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    start_hashtag_episodes(
        spark, subscription, work.table("episodes")
    ).awaitTermination()
    changes = sorted((row.hashtag, row.posts) for row in written[-1])
    assert changes == [("tea", -1), ("tea", -1), ("tea", 3)]
    assert spark.table(work.table("episodes")).count() == 7


def test_model_trends_handles_model_errors_and_timeouts(
    spark, work, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"

    def fake_model(text):
        with call_log.open("a") as log_file:
            log_file.write(f"{text}\n")
        time.sleep(60 * (text == "hang"))
        pairs = (word.split("/") for word in text.split())
        return {"tokens": [{"token": token, "tag": tag} for token, tag in pairs]}

    batches = [
        [(1, "hot/ADJ tea/NOUN #/NOUN is/VERB"), (2, "hang")],
        [
            (31, "tea/NOUN httpd/NOUN"),
            (3, "tea/NOUN Tea/NOUN #/ADJ"),
            (32, "tea/NOUN untagged"),
        ],
    ]
    topic = write_post_batches(tmp_path / "topic", *batches)
    monkeypatch.setattr(MergedTable, "add", fail_after(3, MergedTable.add))
    inject_failure_and_restart(monkeypatch, lambda handler: handler)
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    table_names = [work.table(name) for name in ("nouns", "adjs", "failed")]
    options = {"timeout_seconds": 2, "attempts": 1}
    start_model_trends(
        spark, subscription, lambda: fake_model, *table_names, **options
    ).awaitTermination()

    nouns_df, adjectives_df, failed_df = map(spark.table, table_names)
    first_window, second_window = (at(start) + timedelta(hours=9) for start in (0, 30))
    assert_rows(
        nouns_df,
        [(first_window, "tea", 2), (first_window, "Tea", 1), (second_window, "tea", 1)],
    )
    assert_rows(adjectives_df, [(first_window, "hot", 1), (first_window, "#", 1)])
    errors = [
        (row.text, row.error.partition("(")[0])
        for row in failed_df.orderBy("text").collect()
    ]
    assert errors == [("hang", "TimeoutError"), ("tea/NOUN untagged", "ValueError")]
    assert len(call_log.read_text().splitlines()) == 5


def test_ledger_appends_rows_when_due(spark, tags, work, tmp_path):
    subscription = Subscription(str(tmp_path), work.path("checkpoint"))
    ledger = TrendLedger(
        spark, subscription, tags, work.table("nouns"), work.table("adjs")
    )

    def process_batch(*times):
        rows = [
            (received, received, 1, at(sent), at(received), {}, post_json("tea"))
            for sent, received in times
        ]
        write_batches(tmp_path, "post_messages", rows)
        ledger.start().awaitTermination()
        return ledger.read().select("due_at", "count")

    assert_rows(process_batch((1, 2), (61, 28), (3, 29)), [])
    assert_rows(process_batch((4, 30)), [(at(30), 2)])
    files_before = set(ledger.read().inputFiles())
    assert_rows(process_batch((5, 6)), [(at(30), 2)])
    for _ in range(2):
        ledger.append_pending()
    assert_rows(
        ledger.read().select("due_at", "count"), [(at(30), 2), (at(60), 2), (at(90), 1)]
    )
    assert files_before < set(ledger.read().inputFiles())


def test_running_query_processes_new_messages_and_deletes_old_journals(
    spark, work, tmp_path
):
    topic = write_batches(tmp_path / "topic", "line_messages")
    subscription = Subscription(
        topic, str(tmp_path / "checkpoint"), timedelta(milliseconds=50)
    )
    query = start_windowed_word_count(spark, subscription, work.table("words"))
    try:
        for second in (5, 2):
            write_batches(
                tmp_path / "topic", "line_messages", [(second, at(second), None, "a")]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(spark.table(work.table("words")), [("a", 2, at(2))])
    assert [path.name for path in (tmp_path / "checkpoint" / "journal").iterdir()] == [
        "1"
    ]


def test_late_posts_do_not_change_published_counts(spark, tags, work, tmp_path):
    subscription = Subscription(str(tmp_path), work.path("checkpoint"))
    router = LatePostRouter(
        spark, subscription, tags, work.table("trends"), work.table("late")
    )

    def process_batch(*times):
        rows = [
            (received, received, 1, at(sent), at(received), {}, post_json("tea"))
            for sent, received in times
        ]
        write_batches(tmp_path, "post_messages", rows)
        router.start().awaitTermination()
        return sorted(row["count"] for row in router.trends.read().collect())

    assert process_batch((1, 2), (29, 39)) == []
    assert process_batch((2, 40), (31, 41)) == [2]
    assert process_batch((3, 4)) == [2]
    late_rows = [
        (received, received, 1, at(sent), at(received), [], post_json("tea"))
        for sent, received in ((2, 40), (3, 4))
    ]
    assert_rows(spark.table(work.table("late")), late_rows)
    assert spark.table(work.table("trends")).columns == ["date", "noun", "count"]

    router.close_open_windows()
    assert process_batch((32, 42), (61, 62)) == [1, 2]
    assert router.late_posts.read().count() == 3
