import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    random_words,
    reference_connected_components,
    extract_words,
)
from wordtide.llm import blocks, jaccard
from wordtide.llm.partenum import signatures


def shingle_sets(documents, width):
    sets = []
    for doc_id, text in documents:
        words = extract_words(text, lower_case=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        if doc_id is not None:
            sets.append(
                (doc_id, {tuple(words[start : start + width]) for start in starts})
            )
    return sorted(sets, key=lambda row: row[0])


def brute_force(documents, width, percent):
    sets = shingle_sets(documents, width)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    component_ids = reference_connected_components(edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in sets
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return words


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, prefixes and a shared passage, with many near-threshold pairs."""
    rng = random.Random(3)
    passage, texts = random_words(rng, 60), []
    for size in (3, 6, 12, 30, 60, 110, 135, 260, 900):
        variants = [random_words(rng, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 22)
                )
            )
        texts += variants + [
            variants[0][: size * tenths // 10] for tenths in range(4, 10)
        ]
    texts += [passage + random_words(rng, rng.randint(1, 25)) for _ in range(40)]
    long_text = random_words(rng, 30_000)
    texts += [long_text, apply_random_edits(rng, long_text, 200)]
    documents = make_documents(
        rng.choice([str, str.upper])(" ".join(words)) for words in texts
    )
    return [*documents, *documents[100:105], (None, documents[0][1])]


@pytest.mark.parametrize(("width", "percent", "large"), [(5, 75, False), (2, 90, True)])
def test_groups_match_brute_force(spark, request, monkeypatch, width, percent, large):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard, "SETS_PER_PART", 8)
    monkeypatch.setattr(jaccard, "COLUMNS_PER_PRODUCT", 16)
    documents = make_near_duplicate_corpus()
    groups_df = jaccard.group_near_duplicates(
        create_documents_df(spark, documents, "size", "bucket"), width, percent
    )
    assert_rows(groups_df, brute_force(documents, width, percent))


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_PART", 8)
    documents = make_near_duplicate_corpus()
    canonical_ids = {}
    expected = set()
    for doc_id, shingles in shingle_sets(documents, 5):
        if (
            shingles
            and (canonical_id := canonical_ids.setdefault(frozenset(shingles), doc_id))
            != doc_id
        ):
            expected.add((canonical_id, doc_id, 1.0))
    for (a, id_a), (b, id_b) in itertools.combinations(canonical_ids.items(), 2):
        if (overlap := len(a & b)) >= 0.75 * (union := len(a) + len(b) - overlap):
            expected.add((id_a, id_b, overlap / union))
    assert_rows(
        jaccard.find_similar_pairs(create_documents_df(spark, documents)),
        list(expected),
    )


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    original = random_words(rng, 150)
    documents = [
        (n, " ".join(apply_random_edits(rng, original, n % 3))) for n in range(1500)
    ]
    row_counts = []

    def record_row_count(step):
        def wrapper(*args):
            df = step(*args)
            row_counts.append(df.count())
            return df

        return wrapper

    monkeypatch.setattr(jaccard, "SETS_PER_PART", 16)
    for name in ("_pivots", "_into_tiles"):
        monkeypatch.setattr(jaccard, name, record_row_count(getattr(jaccard, name)))
    deduped_df = jaccard.drop_near_copies(
        create_documents_df(spark, [*documents, (None, "no id")], "component_id")
    )
    assert_rows(
        deduped_df, [(*documents[0], "component_id"), (None, "no id", "component_id")]
    )
    assert sum(row_counts) < 5 * len(documents)


def test_empty_input_returns_empty_output(spark):
    assert jaccard.group_near_duplicates(create_documents_df(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(30, 100),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0),
)
def test_sets_at_threshold_share_a_signature(
    overlap, percent, split_ratio, consecutive, seed
):
    rng = np.random.default_rng(seed)
    num_differences = overlap * (100 - percent) // percent
    elements = rng.integers(-(2**63), 2**63, overlap + num_differences)
    if consecutive:
        # Worst case: consecutive values fill the cells evenly, so each difference breaks the most signatures.
        elements = rng.permutation(overlap + num_differences)
    doc_freqs = np.r_[
        rng.integers(2, 5, overlap), rng.integers(1, 5, num_differences)
    ].astype(np.int32)
    split_index = overlap + round(split_ratio * num_differences)
    indices_a = np.r_[:split_index]
    indices_b = np.r_[:overlap, split_index : overlap + num_differences]
    signature_sets = [
        set(signatures(elements[indices], doc_freqs[indices], percent))
        for indices in (indices_a, indices_b)
    ]
    assert signature_sets[0] & signature_sets[1]
