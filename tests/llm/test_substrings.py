import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_rows, assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    random_words,
    extract_words,
)
from wordtide.llm import blocks, shards
from wordtide.llm.count_min import SketchShape, estimate_counts, lookup_estimates
from wordtide.llm.substrings import remove_repeated_substrings
from wordtide.llm.vectorized import unique_hashes
from wordtide.scratch import materialize


def brute_force(documents, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in documents if None not in row):
        words = extract_words(text)
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in documents:
        words, removed_indices = extract_words(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + width])] < doc_id:
                removed_indices.update(range(start, start + width))
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(removed_indices)


def corpus(width):
    rng = random.Random(1)
    passages = [
        random_words(rng, size) for size in (width - 1, width, width + 1, 3 * width)
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            word
            for _ in range(rng.randint(1, 4))
            for word in rng.choice(
                [*passages, random_words(rng, rng.randint(0, 2 * width))]
            )
        )
        for _ in range(120)
    ]
    long_text = " ".join(random_words(rng, 60_000))
    documents = make_documents(
        [*texts, "la " * 4 * width, "la " * 2 * width, long_text, long_text[999:]]
    )
    return [*documents, *documents[:5], (None, texts[0]), (documents[7][0], texts[8])]


@pytest.mark.parametrize(
    ("width", "sketch"),
    [(50, SketchShape()), (3, SketchShape(depth=2, width_per_key=0.001))],
)
def test_matches_brute_force_regardless_of_sketch_overestimation(
    spark, monkeypatch, width, sketch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    documents = corpus(width)
    result = remove_repeated_substrings(
        create_documents_df(spark, documents), width, sketch
    ).collect()
    actual = [(row.doc_id, extract_words(row.text), row.n_removed) for row in result]
    assert_same_rows(actual, list(brute_force(documents, width)))


def test_slicing_by_shard_range_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 20_000)
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    documents = corpus(50)
    result_df = remove_repeated_substrings(
        create_documents_df(spark, documents)
    ).select("doc_id", "n_removed")
    assert_rows(
        result_df,
        [(doc_id, n_removed) for doc_id, _, n_removed in brute_force(documents, 50)],
    )


def test_preserves_other_columns_and_whitespace_of_kept_words(spark, as_if_large):
    documents = [(1, "a b c"), (2, "x\n\ny  a b\tc z "), (3, None), (4, " a b ")]
    result_df = remove_repeated_substrings(
        create_documents_df(spark, documents, "spans", "n_removed"), width=3
    )
    assert_rows(
        result_df.select("doc_id", "text", "spans", "n_removed"),
        [(1, "a b c", "spans", 0), (2, "x\n\ny  z ", "spans", 3)]
        + [(3, None, "spans", 0), (4, " a b ", "spans", 0)],
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()


def test_sketch_never_underestimates_and_rarely_overestimates_singletons(spark):
    rng = random.Random(2)
    documents = [(n, " ".join(random_words(rng, 300, 100_000))) for n in range(100)]
    blocks_df = materialize(
        blocks.build_word_blocks(
            create_documents_df(spark, documents), lower_case=False
        )
    )
    responses_df = estimate_counts(
        blocks_df, lambda block: block.words, 3, SketchShape()
    )

    def build_estimates_table(block, responses):
        return pa.table(
            {"key": block.words, "estimate": lookup_estimates(block.words, responses)}
        )

    schema = "key long, estimate int"
    rows = blocks.map_blocks_with_responses(
        blocks_df, materialize(responses_df), build_estimates_table, schema
    ).collect()
    counts = Counter(row.key for row in rows)
    assert len(rows) == 30_000
    assert all(row.estimate >= counts[row.key] for row in rows)
    assert np.mean([row.estimate > 1 for row in rows if counts[row.key] == 1]) < 0.01


@given(st.lists(st.integers(-4, 4) | st.integers(-(2**63), 2**63 - 1)))
def test_unique_hashes_matches_numpy(values):
    values = np.array(values, dtype=np.int64)
    assert all(
        map(
            np.array_equal,
            unique_hashes(values),
            np.unique(values, return_inverse=True),
        )
    )
