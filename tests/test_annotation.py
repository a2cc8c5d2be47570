"""Parsing and annotation tests using synthetic posts and hand-computed expected values."""

from datetime import datetime

import pytest

from tests.awkward import INVALID_POSTS, post_json
from tests.comparison import assert_rows
from wordtide.operators import annotate, entities, external, lexicons, posts, trends
from wordtide.scratch import create_literal_df


@pytest.fixture(scope="module")
def tags(spark):
    rows = [("good", "ADJ"), ("bad", "ADJ"), ("in", "ADP"), ("#", "NOUN")]
    return lexicons.tag_lookup(
        create_literal_df(spark, rows, "term string, tag string")
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("good", 50), ("bad", -100)]
    return lexicons.weight_lookup(
        create_literal_df(spark, rows, "term string, weight int")
    )


@pytest.fixture(scope="module")
def gazetteer(spark):
    rows = [
        ("new", "New", "OTHER"),
        ("new york", "NY", "LOCATION"),
        ("york", "York", "LOCATION"),
    ]
    gazetteer_df = create_literal_df(
        spark, rows, "phrase string, name string, type string"
    )
    return lexicons.gazetteer_lookup(gazetteer_df)


def documents(spark, *texts):
    return create_literal_df(spark, enumerate(texts), "id int, text string")


def test_parse_posts_requires_json_object_with_text_and_lang(spark):
    valid_posts = [
        post_json("a"),
        ' {"text":"","lang":"ja"}',
        post_json("\U0001f53a") + " x",
    ]
    messages_df = create_literal_df(
        spark, zip(valid_posts + INVALID_POSTS), "value string"
    )
    assert_rows(posts.parse_posts(messages_df), [("a", "en"), ("", "ja"), ("🔺", "en")])
    assert_rows(
        posts.rejected_messages(messages_df).select("value"), list(zip(INVALID_POSTS))
    )


def test_rejected_messages_report_first_failure_reason(spark):
    cases = [
        (None, "empty"),
        (" \n", "empty"),
        ("[1]", "malformed"),
        ('{"text":"a"', "malformed"),
        ("{}", "no_text"),
        ('{"text":5}', "no_text"),
        ('{"text":"a","lang":1}', "no_lang"),
    ]
    messages_df = create_literal_df(spark, cases, "value string, reason string").drop(
        "reason"
    )
    assert_rows(posts.rejected_messages(messages_df), cases)


def test_analysis_records(spark, tags, weights):
    texts_df = documents(spark, "good tea in New York", "bad tea, good tea", "", None)
    assert_rows(
        annotate.analyze(texts_df, tags, weights),
        [
            (0, ["tea", "New", "York"], ["good"], [], 1.0),
            (1, ["tea", "tea"], ["bad", "good"], [], -1 / 3),
            (2, [], [], [], 0.0),
            (3, [], [], [], 0.0),
        ],
    )
    assert_rows(
        annotate.sentiment(texts_df.filter("id in (1, 3)"), weights),
        [(1, 2, -1 / 3, -0.25, 1.5), (3, 0, 0.0, 0.0, 0.0)],
    )


def test_noise_is_removed_from_nouns_only(spark):
    tokens_by_tag = [
        ("NOUN", ["#", "#tag", "httpd", "HTTPD", "cat", "cat"]),
        ("ADJ", ["#", "httpish"]),
    ]
    rows = [(tag, token) for tag, tokens in tokens_by_tag for token in tokens]
    tagged_df = create_literal_df(spark, rows, "tag string, token string")
    assert_rows(
        annotate.noun_terms(tagged_df), [("#tag",), ("HTTPD",), ("cat",), ("cat",)]
    )
    assert_rows(annotate.adjective_terms(tagged_df), [("#",), ("httpish",)])


def test_entities_use_longest_match_per_position_and_allow_overlaps(spark, gazetteer):
    entities_df = entities.entities(
        documents(spark, "NEW\nYork is new", "nothing"), gazetteer
    )
    one_third = 1 / 3
    expected = [("NY", "LOCATION"), ("York", "LOCATION"), ("New", "OTHER")]
    assert_rows(entities_df, [(0, *entity, 1, one_third) for entity in expected])


def test_full_annotation_merges_duplicate_ids_and_keeps_null_ids(
    spark, tags, weights, gazetteer
):
    def make_tokens(*token_tuples):
        return [
            dict(zip(("token", "tag", "begin_offset"), token)) for token in token_tuples
        ]

    rows = [
        (1, "good York"),
        (1, "  New York"),
        (None, "bad"),
        (2, None),
        (3, ""),
        (3, " \n"),
    ]
    texts_df = create_literal_df(spark, rows, "id int, text string")
    merged_tokens = make_tokens(
        ("New", "NOUN", 2), ("good", "ADJ", 0), ("York", "NOUN", 5), ("York", "NOUN", 6)
    )
    # Both texts have "York" as their second token, and only one match is counted per position.
    expected_entities = [
        {"name": name, "type": "LOCATION", "mentions": 1} for name in ("NY", "York")
    ]
    assert_rows(
        entities.annotate(texts_df, tags, weights, gazetteer),
        [
            (1, merged_tokens, 1.0, 0.5, 0.5, expected_entities),
            (None, make_tokens(("bad", "ADJ", 0)), -1.0, -1.0, 1.0, []),
            (2, [], 0.0, 0.0, 0.0, []),
            (3, [], 0.0, 0.0, 0.0, []),
        ],
    )


def test_trends_across_midnight_in_seoul(spark, tags):
    rows = [
        (datetime(2024, 1, 1, 14, 59, 31), "good phone phone # http://x.test"),
        (datetime(2024, 1, 1, 14, 59, 59, 999000), "good Phone httpd HTTPD"),
        (datetime(2024, 1, 1, 15), "bad phone"),
    ]
    first_window = datetime(2024, 1, 1, 23, 59, 30)
    second_window = datetime(2024, 1, 2)
    assert_rows(
        trends.term_trends(
            create_literal_df(spark, rows, "publish_time timestamp, text string"), tags
        ),
        [
            (first_window, "NOUN", "phone", 2),
            (first_window, "NOUN", "Phone", 1),
            (first_window, "NOUN", "HTTPD", 1),
            (first_window, "ADJ", "good", 2),
            (second_window, "NOUN", "phone", 1),
            (second_window, "ADJ", "bad", 1),
        ],
    )


def test_external_annotation_isolates_per_row_failures(spark):
    def open_model():
        calls = []

        def model(text):
            calls.append(text)
            if text == "down" or (text == "flaky" and calls.count(text) < 3):
                raise ConnectionError(f"attempt {calls.count(text)}")
            if text == "refused":
                raise ValueError(f"attempt {calls.count(text)}")
            return (
                {"score": "high"}
                if text == "misshapen"
                else {"score": calls.count(text)}
            )

        return model

    texts_df = documents(
        spark, "fine", "fine", "flaky", None, "down", "refused", "misshapen"
    )
    annotated_df = external.annotate_with_model(
        texts_df.coalesce(1), open_model, backoff_seconds=0
    )
    rows = annotated_df.orderBy("id").collect()
    assert [row.score for row in rows] == [1, 1, 3, 1, None, None, None]
    assert [row.error for row in rows[:4]] == [None] * 4
    assert (
        "attempt 3" in rows[4].error and "attempt 1" in rows[5].error and rows[6].error
    )


def test_example_model_matches_built_in_annotation_schema(
    spark, tags, weights, gazetteer
):
    texts_df = documents(spark, "🎉 joyful New York")
    annotated_df = external.annotate_with_model(
        texts_df, external.open_surface_model, concurrency=4
    )
    built_in_df = entities.annotate(texts_df, tags, weights, gazetteer)
    assert annotated_df.drop("error").dtypes == built_in_df.dtypes
    row = annotated_df.first()
    assert row.tokens == built_in_df.first().tokens
    assert (row.polarity, row.entities[0].name) == (1.0, "New York")
