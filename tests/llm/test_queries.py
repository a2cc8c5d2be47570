"""The ready-made corpus queries and the pipeline, on the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from wordtide.llm import packing, queries, queries_sql
from wordtide.scratch import materialize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def find_contaminated_ids(spark, data_dir, documents_df):
    passages = [
        row.text.lower()
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = ((row.doc_id, (row.text or "").lower()) for row in documents_df.collect())
    return {
        doc_id for doc_id, text in texts if any(passage in text for passage in passages)
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.without_repeated_passages, queries_sql.WITHOUT_REPEATED_PASSAGES),
        (queries.shingle_near_copies, queries_sql.SHINGLE_NEAR_COPIES),
        (queries.language_model_scores, queries_sql.SINGLE_WORD_SCORES),
    ],
    ids=["passages", "shingles", "scores"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(statement)
        assert_rows(
            query(spark, data_dir).select(*expected.columns), expected.fetchall()
        )


def test_quality_recall_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall = dict(held_out_df.groupBy("quality").agg(accuracy).collect())
    assert recall[0] >= 0.9 and recall[1] >= 0.98


def test_flags_only_documents_with_benchmark_passages(spark, data_dir):
    contaminated_ids = find_contaminated_ids(
        spark, data_dir, queries.read_table(spark, data_dir, "documents")
    )
    flagged_df = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert contaminated_ids and collect_doc_ids(flagged_df) == contaminated_ids


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir):
    # Inject a synthetic one-line text and a near-duplicate that line deduplication cannot catch.
    documents_df = queries.read_table(spark, data_dir, "documents")
    labeled_df = documents_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    words = (
        labeled_df.filter("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    injected = [
        (-2, " ".join(words[::-1])),
        (-1, " ".join(words[:3:-1])),
        (None, "No id here."),
    ]
    injected_df = create_documents_df(
        spark,
        [*injected, injected[0], *enumerate(EDGE_CASE_TEXTS, -20)],
        "score",
        "matches",
    )
    stage_dfs = [documents_df.unionByName(injected_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    input_df, filtered_df, line_deduped_df, near_deduped_df, clean_df, packed_df = (
        stage_dfs
    )

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert (
        collect_doc_ids(input_df)
        > collect_doc_ids(filtered_df)
        > collect_doc_ids(line_deduped_df)
        > collect_doc_ids(near_deduped_df)
        > collect_doc_ids(clean_df)
        == collect_doc_ids(packed_df)
    )
    assert (
        len(
            collect_doc_ids(labeled_df.filter("quality = 1"))
            - collect_doc_ids(filtered_df)
        )
        <= 3
    )
    assert (
        len(
            collect_doc_ids(labeled_df.filter("quality = 0"))
            & collect_doc_ids(filtered_df)
        )
        <= 3
    )
    multiline_df = line_deduped_df.filter(F.col("text").contains("\n"))
    assert multiline_df.groupBy("text").count().filter("count > 1").isEmpty()
    assert line_deduped_df.filter("n_chars != length(text)").isEmpty()
    assert -1 in collect_doc_ids(line_deduped_df) - collect_doc_ids(near_deduped_df)
    assert [row.score for row in clean_df.filter("doc_id = -2").collect()] == [
        "score"
    ] * 2
    assert not find_contaminated_ids(spark, data_dir, clean_df)
    assert len(collect_doc_ids(clean_df)) > 0.95 * len(collect_doc_ids(near_deduped_df))


def test_packed_sequences_preserve_all_tokens(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [(1, "a short text"), (2, "one two three " * 2000), (3, None)]
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        row.doc_id: row.token_ids for row in packing.tokenize(documents_df).collect()
    }
    for packed_df in (
        queries.length_bucket_batches(spark, str(tmp_path)),
        corpus_pipeline.pack_batches(spark, documents_df, str(tmp_path)),
    ):
        tokens_by_doc = {}
        for row in packed_df.orderBy("start").collect():
            tokens_by_doc.setdefault(row.doc_id, []).extend(row.token_ids)
        assert tokens_by_doc == expected
        batches = packing.build_padded_batches(packed_df, pad_id=0).collect()
        assert sum(sum(row.lengths) for row in batches) == sum(
            map(len, expected.values())
        )


def test_pipeline_returns_no_batches_for_empty_input(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "batch_id" in batches_df.columns and batches_df.isEmpty()
