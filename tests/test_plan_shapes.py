"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from wordtide.operators import annotate, entities, trends
from wordtide.operators.posts import parse_posts
from wordtide.plans import annotation as annotation_queries
from wordtide.plans import trends as trend_queries
from wordtide.sources.data_folder import DataFolder


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_term_trends_parse_once_prune_columns_and_shuffle_once(data, plan_of):
    plan = plan_of(
        trends.term_trends(parse_posts(data.table("post_messages")), data.tags())
    )
    assert plan.count("parseJson") == plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<publish_time:timestamp,value:string>" in plan
    assert len(re.findall(r"Exchange hashpartitioning\((?!term)", plan)) == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_full_annotation_scans_and_shuffles_documents_once(data, plan_of):
    documents = data.table("documents")
    plan = plan_of(
        entities.annotate(documents, data.tags(), data.weights(), data.gazetteer())
    )
    assert (
        plan.count("documents.parquet")
        == plan.count("Exchange hashpartitioning(doc_id")
        == 1
    )
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_full_annotation_projects_structs_before_aggregation(data, plan_of):
    documents = data.table("documents")
    plan = plan_of(
        entities.annotate(documents, data.tags(), data.weights(), data.gazetteer())
    )
    for struct_prefix in ("struct(token,", "struct(pos,"):
        (plan_node,) = (line for line in plan.splitlines() if struct_prefix in line)
        assert "Project" in plan_node


@pytest.fixture(scope="module")
def many_files(data, tmp_path_factory):
    """Write each table as more files than there are cores, so no query repartitions its input."""
    folder = DataFolder(data.spark, str(tmp_path_factory.mktemp("many_files")))
    for name in (
        "documents",
        "post_messages",
        "tag_lexicon",
        "sentiment_lexicon",
        "gazetteer",
    ):
        data.table(name).repartition(4).write.parquet(folder.path(name))
    return folder.folder


@pytest.mark.parametrize(
    "name", ["annotate_documents", "analyze_posts", "terms_by_tag"]
)
def test_texts_are_shuffled_before_tokenization(spark, many_files, plan_of, name):
    plan = plan_of(getattr(annotation_queries, name)(spark, many_files))
    (exchange,) = re.finditer(r"Exchange hashpartitioning\((doc|delivery)_id", plan)
    assert plan.index("regexp_extract_all") < exchange.start()


@pytest.mark.parametrize("name", ["noun_terms", "adjective_terms"])
def test_term_queries_do_not_shuffle_posts(spark, many_files, plan_of, name):
    plan = plan_of(getattr(annotation_queries, name)(spark, many_files))
    assert not re.search(r"Exchange hashpartitioning\((?!term)", plan)


def test_oversized_lexicon_is_not_broadcast(data, plan_of, as_if_large):
    tokens = annotate.tokenize(data.table("documents"))
    assert "Broadcast" not in plan_of(annotate.tag_tokens(tokens, data.tags()))


def test_top_terms_apply_window_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(trend_queries.top_terms_per_window(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
