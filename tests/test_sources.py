from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from wordtide import schemas
from wordtide.scratch import create_literal_df, get_shared_dir
from wordtide.sources import topics
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, open_sink, sum_merge_sql
from wordtide.sources.tables import (
    Layout,
    TableMismatchError,
    append_table,
    partition_by_hour,
    ensure_table,
    write_table,
)

LAYOUT = Layout("word string, count bigint, at timestamp", partition_by_hour("at"))
COUNTS_LAYOUT = MergedLayout(
    LAYOUT.columns, sum_merge_sql("word, at", "count"), LAYOUT.partitioning
)
EARLY = datetime(2024, 1, 1, 1)
LATE = datetime(2024, 1, 1, 2)
ROWS = [("a", 1, EARLY), ("b", 2, LATE)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, LAYOUT.columns)


@pytest.fixture(params=["created by the job", "created by hand without partitions"])
def table(request, spark, work, frame):
    name = work.table("words")
    if "by hand" in request.param:
        spark.sql(f"CREATE TABLE {name} ({LAYOUT.columns}) USING parquet")
    return append_table(frame(*ROWS), name, LAYOUT)


def test_append_creates_database_and_table_and_accumulates_rows(spark, frame):
    for _ in range(2):
        table = append_table(frame(*ROWS), "made_on_demand.words", LAYOUT)
    assert_rows(table.read(), ROWS * 2)


@pytest.mark.parametrize(
    "definition",
    [
        "(term string, count bigint, at timestamp) USING parquet",
        "(word string, count int, at timestamp) USING parquet",
        "(count bigint, word string, at timestamp) USING parquet",
        "(word string, count bigint, at timestamp, extra int) USING parquet",
        "(word string, count bigint, at timestamp) USING parquet PARTITIONED BY (other int)",
        "(word string, count bigint, at timestamp) USING parquet PARTITIONED BY (epoch_hour int)",
    ],
)
def test_ensure_table_rejects_schema_mismatch(spark, work, definition):
    spark.sql(f"CREATE TABLE {work.table('words')} {definition}")
    with pytest.raises(TableMismatchError):
        ensure_table(spark, work.table("words"), LAYOUT)


def test_write_table_requires_empty_table(spark, work, frame):
    ensure_table(spark, work.table("words"), LAYOUT)
    write_table(frame(*ROWS), work.table("words"), LAYOUT)
    with pytest.raises(TableMismatchError, match="already holds rows"):
        write_table(frame(*ROWS), work.table("words"), LAYOUT)


def test_dropped_table_is_recreated_empty(spark, work, frame):
    name = append_table(frame(*ROWS), work.table("words"), LAYOUT).name
    spark.sql(f"DROP TABLE {name}")
    assert ensure_table(spark, name, LAYOUT, adopt=True).read().isEmpty()


def test_orphaned_files_are_adopted_only_on_request(spark, work, frame):
    name = work.table("words")
    frame(ROWS[0]).write.parquet(work.path("tables/words/epoch_hour=473353"))
    with pytest.raises(TableMismatchError, match="adopt or remove"):
        ensure_table(spark, name, LAYOUT)
    with pytest.raises(TableMismatchError, match="not struct<term"):
        ensure_table(
            spark,
            name,
            Layout("term string, at timestamp", partition_by_hour("at")),
            adopt=True,
        )
    assert_rows(ensure_table(spark, name, LAYOUT, adopt=True).read(), ROWS[:1])


def test_temporary_files_from_aborted_append_are_not_committed(spark, work, frame):
    table = ensure_table(spark, work.table("words"), LAYOUT)
    stale_task_dir = (
        "tables/words/_temporary/0/task_202401010000_0001_m_000000/epoch_hour=473353"
    )
    frame(ROWS[0]).write.parquet(work.path(stale_task_dir))
    table.append(frame(*ROWS))
    assert_rows(table.read(), ROWS)


def test_append_missing_skips_existing_keys(table, frame):
    table.append_missing(frame(("a", 9, EARLY), ("c", 3, EARLY)), ["word"])
    assert_rows(table.read(), [*ROWS, ("c", 3, EARLY)])


def test_replace_overwrites_or_clears_only_target_partitions(table, frame):
    table.replace(frame(("c", 3, LATE)))
    assert_rows(table.read(), [ROWS[0], ("c", 3, LATE)])
    table.replace(frame(), table.partitions()[:1])
    assert_rows(table.read(), [("c", 3, LATE)])


def test_append_once_is_idempotent_per_batch(spark, work, table, frame):
    for batch in ("first", "first", "second"):
        table.append_once(frame(("c", 3, LATE)), BatchJournal(spark, work.path(batch)))
    assert_rows(table.read(), [*ROWS, ("c", 3, LATE), ("c", 3, LATE)])


@pytest.mark.parametrize("existing", [None, LAYOUT, Layout(LAYOUT.columns)])
def test_sink_add_is_idempotent_per_batch(spark, work, frame, existing):
    if existing:
        ensure_table(spark, work.table("words"), existing)
    sink = open_sink(spark, work.table("words"), COUNTS_LAYOUT)
    sink.add(frame(*ROWS))
    new_hour_row = ("c", 1, datetime(2024, 1, 1, 3))
    for batch in ("first", "first", "second"):
        sink.add(
            frame(("a", 10, EARLY), new_hour_row), BatchJournal(spark, work.path(batch))
        )
    assert_rows(sink.read(), [("a", 21, EARLY), ROWS[1], ("c", 2, new_hour_row[2])])
    assert_rows(sink.read(COUNTS_LAYOUT.hours_of(frame(ROWS[1]))), ROWS[1:])


def test_upsert_does_not_rewrite_other_partitions(spark, work, frame):
    table = append_table(frame(*ROWS), work.table("words"), LAYOUT)
    files_before = set(table.read().inputFiles())
    open_sink(spark, table.name, COUNTS_LAYOUT).add(frame(("a", 1, EARLY)))
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_sink_exposes_declared_schema_and_hides_uncommitted_parts(
    spark, tmp_path, frame
):
    spark.sql(f"CREATE DATABASE oddly_placed LOCATION '{tmp_path}/a b,c'")
    sink = open_sink(spark, "oddly_placed.words", COUNTS_LAYOUT)
    assert (
        spark.table(sink.name).dtypes == frame().dtypes
        and spark.table(sink.name).isEmpty()
    )
    frame(*ROWS).write.parquet(f"{sink.folder}/1-1-killed")
    for _ in range(2):
        sink.add(frame(*ROWS))
    assert spark.table(sink.name).dtypes == frame().dtypes
    assert_rows(spark.table(sink.name), [("a", 2, EARLY), ("b", 4, LATE)])
    with pytest.raises(TableMismatchError):
        open_sink(
            spark,
            sink.name,
            MergedLayout("word string, count int", sum_merge_sql("word", "count")),
        )


def test_rejects_externally_created_view(spark, work):
    spark.sql(
        f"CREATE VIEW {work.table('words')} AS SELECT 'a' word, 1L count, now() at"
    )
    with pytest.raises(TableMismatchError):
        open_sink(spark, work.table("words"), COUNTS_LAYOUT)
    with pytest.raises(TableMismatchError):
        ensure_table(spark, work.table("words"), LAYOUT)


def test_journal_discards_only_files_from_its_own_run(spark, tmp_path: Path, frame):
    journal_dir = tmp_path / "journal"
    journal = BatchJournal(spark, str(journal_dir))
    journal.keep("step", frame(*ROWS))
    BatchJournal(spark, str(journal_dir)).discard()
    assert journal_dir.exists()
    journal.discard()
    assert not journal_dir.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("scheme", ["", "json:"])
def test_publishing_skips_only_empty_lines_and_keeps_earlier_messages(
    spark, work, scheme
):
    topic = scheme + work.path("lines")
    rows = [("a", datetime(2024, 1, 1, 0, 0, 0, 999)), ("", EARLY), (" ", None)]
    lines_df = create_literal_df(spark, rows, "value string, at timestamp")
    topics.publish_messages(topics.lines_to_messages(lines_df, "t", F.col("at")), topic)
    topics.publish_messages(topics.lines_to_messages(lines_df), topic)
    published_df = topics.read_message_batch(spark, topic).dropna(subset="publish_time")
    expected = [("a", [("t", "1704067200000")]), (" ", []), ("a", []), (" ", [])]
    assert_rows(published_df.select("value", "attributes"), expected)
    deliveries = topics.read_message_batch(spark, topic, schemas.DELIVERY).collect()
    assert len({row.message_id for row in deliveries}) == 4
    assert all(row.receive_time == row.publish_time for row in deliveries)


def test_read_fails_when_external_messages_lack_required_ids(spark, work):
    create_literal_df(spark, [("a", EARLY, None)], schemas.MESSAGE).write.parquet(
        work.path("topic")
    )
    with pytest.raises(PySparkException, match="needs a message_id"):
        topics.read_message_batch(
            spark, work.path("topic"), schemas.BROKER_MESSAGE
        ).collect()


def test_messages_round_trip_through_kafka_records(spark):
    rows = [("café", EARLY, {"t": "1"}), ("logged", EARLY, {"receive_ms": "5000"})]
    messages_df = create_literal_df(spark, rows, schemas.MESSAGE)
    records_df = topics.to_kafka(messages_df).select(
        F.lit(b"17").alias("key"),
        F.col("value").cast("binary"),
        F.lit(3).alias("partition"),
        F.lit(2).cast("bigint").alias("offset"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        F.concat("headers", "headers").alias("headers"),
    )
    publish_time = datetime(1970, 1, 1)
    receive_time = datetime(1970, 1, 1, 0, 0, 5)
    assert_rows(
        topics.from_kafka(records_df, schemas.DELIVERY),
        [
            (131075, 131075, 17, publish_time, publish_time, [("t", "1")], "café"),
            (
                131075,
                131075,
                17,
                publish_time,
                receive_time,
                [("receive_ms", "5000")],
                "logged",
            ),
        ],
    )
    assert (
        topics.kafka_options("kafka://a:1,b:2/posts", "subscribe")["subscribe"]
        == "posts"
    )
    with pytest.raises(ValueError):
        topics.kafka_options("kafka://a:1", "subscribe")
