"""Tests for noun co-occurrence, using synthetic posts and hand-computed expected results."""

import pytest

from tests.comparison import assert_rows
from wordtide.operators import lexicons, relations
from wordtide.scaling.baskets import frequent_pairs
from wordtide.scratch import create_literal_df


@pytest.fixture
def cooccurrence(spark):
    tags = lexicons.tag_lookup(
        create_literal_df(spark, [("good", "ADJ")], "term string, tag string")
    )

    def compute_cooccurrence(rows):
        posts = create_literal_df(spark, rows, "delivery_id bigint, text string")
        return relations.noun_cooccurrence(posts, tags)

    return compute_cooccurrence


def test_pairs_are_counted_on_integer_encoded_nouns(cooccurrence, monkeypatch):
    items_dtypes = []

    def frequent_pairs_spy(baskets, min_shared):
        items_dtypes.append(dict(baskets.dtypes)["items"])
        return frequent_pairs(baskets, min_shared)

    monkeypatch.setattr(relations, "frequent_pairs", frequent_pairs_spy)
    pairs = [("Tea", "tea"), ("Tea", "été"), ("tea", "été")]
    actual_df = cooccurrence(enumerate(["été tea good Tea"] * 3))
    assert_rows(actual_df, [(*pair, 3, 3, 3, 1.0) for pair in pairs])
    assert items_dtypes == ["array<bigint>"]


def test_groups_rows_by_delivery_id_and_counts_empty_posts(cooccurrence):
    rows = [
        (1, "tea"),
        (1, "milk"),
        (2, "tea milk"),
        (2, "tea milk"),
        (None, "milk tea"),
    ]
    rows += [(None, "cake"), (3, "tea"), (4, None), (5, "")]
    assert_rows(cooccurrence(rows), [("milk", "tea", 3, 3, 4, 1.5)])
    assert_rows(cooccurrence([]), [])
