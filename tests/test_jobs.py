"""End-to-end tests for the batch jobs and the CLI."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from wordtide import cli
from wordtide.jobs import lexicons, messages, trends, word_counts
from wordtide.operators import quality, words
from wordtide.operators.corpus import merge_index_segments, build_index_segments
from wordtide.operators.lexicons import tag_lookup
from wordtide.operators.quality import CheckFailed
from wordtide.operators.trends import term_trends
from wordtide.plans import feed_sql, lexicons_sql, trends_sql, words_sql
from wordtide.scratch import create_literal_df, materialize
from wordtide.sources.data_folder import DataFolder
from wordtide.sources.files import read_lines
from wordtide.sources.tables import TableMismatchError
from wordtide.sources.trend_tables import TrendTables
from wordtide.streaming.runner import Subscription
from wordtide.streaming.words import start_running_word_totals


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "input files"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(b"tea for two\r\n\r\ntwo for tea\r\n")
    (input_dir / "b.txt").write_bytes(b"Tea two\n \t\nteapot")
    (input_dir / "c.log").write_bytes(b"unwanted")
    return f"{input_dir}/*.txt"


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def tables(spark, work):
    return TrendTables(spark, work.table("nouns"), work.table("adjectives"))


def test_word_count_writes_counts_to_staging_location(spark, files, tmp_path):
    result = word_counts.word_count(spark, files, staging=str(tmp_path))
    assert result == word_counts.WordCountResult(
        f"{tmp_path}/counts.txt", empty_lines=2
    )
    lines = ["tea: 2", "for: 2", "two: 3", "Tea: 1", "teapot: 1"]
    assert_rows(spark.read.text(result.output), list(zip(lines)))
    with pytest.raises(AnalysisException, match="already exists"):
        word_counts.word_count(spark, files, result.output)


def test_word_count_requires_output_or_staging_path(spark, files):
    with pytest.raises(ValueError, match="staging"):
        word_counts.word_count(spark, files)


def test_verified_word_count_reports_metrics_and_mismatches(spark, files):
    result = word_counts.verified_word_count(
        spark, files, "tea|two", [("two", 3), ("tea", 2)]
    )
    assert (result.matched_words, result.unmatched_words, result.empty_lines) == (
        2,
        3,
        2,
    )
    with pytest.raises(CheckFailed, match="'word': 'tea', 'count': 5, [^}]*'missing'"):
        word_counts.verified_word_count(
            spark, files, "tea|two", [("two", 3), ("tea", 5)]
        )
    with pytest.raises(CheckFailed, match="'expected_count': 2, 'actual_count': 1"):
        word_counts.verified_word_count(spark, files, "tea", [("tea", 2)] * 2)


def test_read_lines_reports_hidden_files_spark_would_skip(spark, tmp_path):
    for name in ("a.txt", "_b.txt", "_SUCCESS", ".old.crc"):
        (tmp_path / name).write_text("tea")
    for path in ("*.txt", "_b.txt", "*"):
        with pytest.raises(ValueError, match=r"rename them: [^,]*/_b\.txt$"):
            read_lines(spark, f"{tmp_path}/{path}")
    assert read_lines(spark, f"{tmp_path}/a*").count() == 1


def test_running_word_totals_aggregate_published_lines(spark, files, work):
    for _ in range(2):
        messages.publish_lines(spark, files, work.path("topic"))
    subscription = Subscription(work.path("topic"), work.path("checkpoint"))
    start_running_word_totals(
        spark, subscription, work.table("totals")
    ).awaitTermination()
    totals = spark.table(work.table("totals")).filter("word = 'two'")
    assert_rows(totals.select("count", "messages"), [(6, 6)])


def test_filter_coverage_uses_java_regex_syntax_across_multiple_passes(spark):
    counts = create_literal_df(
        spark, [("tea", 2), ("teas", 3), ("aa", 5)], "word string, count bigint"
    )
    patterns = [
        r"\Qtea",
        "(?x) tea s # plural",
        r"(a)\1",
        "t[a-z]*+",
        "a)(b",
        "(?P<n>a)",
    ]
    coverage = quality.filter_coverage(
        counts,
        create_literal_df(spark, enumerate(patterns), "pattern_id int, pattern string"),
        3,
    )
    valid = [
        (0, True, 1, 2, 2),
        (1, True, 1, 2, 3),
        (2, True, 1, 2, 5),
        (3, True, 2, 1, 5),
    ]
    assert_rows(
        coverage, [*valid, (4, False, None, None, None), (5, False, None, None, None)]
    )
    assert_rows(words.filter_words(counts, "tea|a"), [("tea", 2)])


@pytest.mark.parametrize(
    ("stamp", "expected"),
    [
        ("earliest", datetime(1970, 1, 1, 0, 3, 20)),
        ("start", datetime(1970, 1, 1, 0, 2)),
        ("end", datetime(1970, 1, 1, 0, 3, 59, 999000)),
    ],
)
def test_windowed_word_count_applies_timestamp_options(
    spark, files, work, stamp, expected
):
    options = {
        "window_minutes": 2,
        "event_time": F.timestamp_seconds(F.lit(200)),
        "stamp": stamp,
    }
    table = word_counts.windowed_word_count(
        spark, files, work.table("words"), **options
    )
    assert_rows(table.read().filter("word = 'two'"), [("two", 3, expected)])
    with pytest.raises(TableMismatchError, match="already holds rows"):
        word_counts.windowed_word_count(spark, files, table.name, **options)
    assert spark.table(table.name).columns == ["word", "count", "window_timestamp"]
    spark.sql(f"DROP TABLE {table.name}")
    table = word_counts.windowed_word_count(spark, files, table.name, **options)
    assert_rows(table.read().filter("word = 'two'"), [("two", 3, expected)])


def test_index_segments_merge_and_support_word_lookup(data, work):
    segments = build_index_segments(data.table("text_lines"), segment_lines=7)
    assert_matches_sql(
        merge_index_segments(segments), words_sql.WORD_FILE_INDEX, data.folder
    )
    index = word_counts.build_word_index(
        data.table("text_lines"), work.table("word_index")
    )
    assert_rows(
        word_counts.look_up_word(index, "moon"), [("moon", "old.txt", 1, [1], 1)]
    )


def test_strict_reconciliation_accepts_redeliveries_and_rejects_duplicate_publishes(
    spark,
):
    lines = create_literal_df(spark, zip(["a", "", "a"]), "value string")
    topic = create_literal_df(
        spark, zip([1, 1, 2, 3], "aaaa"), "message_id bigint, value string"
    )
    assert messages.reconcile_lines(
        lines, topic.filter("message_id < 3"), strict=True
    ).isEmpty()
    with pytest.raises(CheckFailed, match="surplus"):
        messages.reconcile_lines(lines, topic, strict=True)


def test_strict_validation_fails_on_conflicts_only(data):
    lexicon = data.table("tag_lexicon")
    lexicons.validate_lexicons(
        {"tags": lexicon.filter("term in ('bad', 'Tea')")}, strict=True
    )
    with pytest.raises(CheckFailed, match="both"):
        lexicons.validate_lexicons({"tags": lexicon}, strict=True)


def test_quarantine_rerun_appends_only_new_messages(data, work):
    deliveries = data.table("post_messages")
    for batch_df in (deliveries.filter("delivery_id % 2 = 0"), deliveries, deliveries):
        table = messages.quarantine_messages(batch_df, work.table("quarantine"))
    assert_matches_sql(table.read(), feed_sql.QUARANTINE_BAD_MESSAGES, data.folder)


def test_merge_edits_handles_out_of_order_and_duplicate_edits(data, work):
    edits = data.table("lexicon_edits")
    base = data.table("tag_lexicon")
    for predicate in ("edit_id in (3, 4)", "edit_id not in (3, 4)", "true"):
        merged = lexicons.merge_edits(
            edits.filter(predicate), work.table("lexicon"), base=base
        )
    assert_matches_sql(merged, lexicons_sql.MERGE_LEXICON_EDITS, data.folder)


def test_backfill_fully_overwrites_only_affected_days(spark, data, tables):
    same_day = datetime(2024, 3, 9, 1)
    other_day = datetime(2024, 3, 8, 23)
    existing_rows = [(same_day, "ADJ", "stale", 1), (other_day, "NOUN", "kept", 1)]
    schema = "date timestamp_ntz, tag string, term string, count bigint"
    tables.replace(create_literal_df(spark, existing_rows, schema))
    for _ in range(2):
        trends.backfill_trends(data.table("post_messages"), data.tags(), tables)
    assert_rows(tables.read().filter("term = 'kept'"), existing_rows[1:])
    backfilled_df = tables.read().filter("term != 'kept'")
    assert_matches_sql(backfilled_df, trends_sql.TREND_BACKFILL, data.folder)


def test_retag_is_idempotent_and_matches_full_recompute(data, work, tables):
    base = data.table("tag_lexicon")
    edits = data.table("lexicon_edits")
    new_tags = tag_lookup(lexicons.merge_edits(edits, work.table("lexicon"), base=base))
    tables.replace(term_trends(data.posts(), data.tags()))
    for _ in range(2):
        trends.retag_trends(data.table("post_messages"), base, edits, tables)
    assert_rows(tables.read(), collect_rows(term_trends(data.posts(), new_tags)))


def test_rollup_adds_new_windows_without_double_counting(data, work, tables):
    all_windows = materialize(term_trends(data.posts(), data.tags()))
    tables.replace(all_windows.filter("date < timestamp_ntz '2024-03-10 01:25:00'"))
    trends.roll_up_trends(tables, work.table("rollup"))
    tables.replace(all_windows)
    for _ in range(2):
        rollup = trends.roll_up_trends(
            tables, work.table("rollup"), datetime(2024, 3, 10, 1, 25)
        )
    assert_matches_sql(rollup.read(), trends_sql.TREND_ROLLUP, data.folder)


def test_cli_reports_failed_verification(spark, files, capsys):
    verify_args = ["verify", "--input", files, "--pattern", "tea", "--expect"]
    assert cli.main([*verify_args, "tea=2"], spark) == 0
    assert "matched_words=1 unmatched_words=4 empty_lines=2" in capsys.readouterr().out
    assert cli.main([*verify_args, "tea=3"], spark) == 1
    assert "unexpected" in capsys.readouterr().err


def test_cli_replays_files_and_resumes_without_input(spark, files, work):
    replay_args = [
        "replay",
        "--topic",
        work.path("topic"),
        "--table",
        work.table("words"),
    ]
    replay_args += ["--checkpoint", work.path("checkpoint")]
    for input_args in ([], ["--input", files], []):
        assert cli.main([*replay_args, *input_args], spark) == 0
    assert_rows(spark.table(work.table("words")).agg(F.sum("count")), [(9,)])


def run_job(spark, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*args, *flags], spark)


def test_cli_runs_term_trends_and_maintenance_jobs(spark, data, work, tables):
    table_names = {
        "noun_table": work.table("nouns"),
        "adj_table": work.table("adjectives"),
    }
    inputs = {
        "topic": data.path("post_messages"),
        "tag_lexicon": data.path("tag_lexicon"),
        **table_names,
    }

    assert (
        run_job(spark, "term-trends", checkpoint=work.path("checkpoint"), **inputs) == 0
    )
    assert_matches_sql(tables.read(), trends_sql.TERM_TRENDS, data.folder)
    assert run_job(spark, "roll-up", table=work.table("rollup"), **table_names) == 0
    rollup = spark.table(work.table("rollup")).drop("epoch_day")
    assert_matches_sql(rollup, trends_sql.TREND_ROLLUP, data.folder)
    assert run_job(spark, "retag", edits=data.path("lexicon_edits"), **inputs) == 0
    assert_rows(
        tables.read().filter("term = 'tea'").select("tag").distinct(), [("ADJ",)]
    )
    assert run_job(spark, "backfill", **inputs) == 0
    assert_matches_sql(tables.read(), trends_sql.TREND_BACKFILL, data.folder)


def test_cli_runs_watermarked_ledger_and_model_trends(spark, data, work):
    def run_and_sum_nouns(job, *flags, **options):
        noun_table = work.table(f"nouns_{len(flags)}")
        outputs = {
            "noun_table": noun_table,
            "adj_table": f"{noun_table}_adj",
            "checkpoint": work.path(noun_table),
        }
        options["topic"] = data.path("post_messages")
        assert run_job(spark, job, *flags, **outputs, **options) == 0
        return spark.table(noun_table).agg(F.sum("count")).first()[0]

    lexicon_options = {"tag_lexicon": data.path("tag_lexicon")}
    watermarked_total = run_and_sum_nouns(
        "term-trends", "--last-run", "--allowed-delay=60", **lexicon_options
    )
    assert watermarked_total == run_and_sum_nouns(
        "trend-ledger", "--last-run", **lexicon_options
    )
    model = "wordtide.operators.external:open_surface_model"
    assert (
        run_and_sum_nouns(
            "model-trends", model=model, failed_table=work.table("failed")
        )
        > 0
    )


def test_cli_passes_required_lexicons_to_stream(spark, data, work):
    options = {
        "topic": data.path("post_messages"),
        "table": work.table("entities"),
        "checkpoint": work.path("checkpoint"),
        "gazetteer": data.path("gazetteer"),
    }
    assert run_job(spark, "stream", "entities", **options) == 1
    options["sentiment_lexicon"] = data.path("sentiment_lexicon")
    assert run_job(spark, "stream", "entities", **options) == 0
    assert not spark.table(work.table("entities")).filter("name = 'New York'").isEmpty()


def test_cli_merge_edits_fixes_invalid_lexicon(spark, data, work):
    invalid_path = data.path("tag_lexicon")
    merged_table = work.table("lexicon")
    assert run_job(spark, "validate", "--strict", invalid_path) == 1
    edits = data.path("lexicon_edits")
    assert (
        run_job(
            spark, "merge-edits", edits=edits, base=invalid_path, table=merged_table
        )
        == 0
    )
    assert run_job(spark, "validate", "--strict", merged_table) == 0


def test_cli_lists_and_runs_built_in_queries(spark, data, work, capsys):
    assert cli.main(["list-queries"], spark) == 0
    assert "file_line_metrics: Each file's lines" in capsys.readouterr().out
    options = ["--data", data.folder, "--output", work.path("result")]
    assert cli.main(["query", "unheard_of", *options], spark) == 1
    assert cli.main(["query", "file_line_metrics", *options], spark) == 0
    output_df = spark.read.parquet(work.path("result"))
    assert_matches_sql(output_df, words_sql.FILE_LINE_METRICS, data.folder)
    options[2:] = ["--append-to", work.table("log")]
    for _ in range(2):
        assert cli.main(["query", "file_line_metrics", *options], spark) == 0
    assert_rows(spark.table(work.table("log")), 2 * collect_rows(output_df))
