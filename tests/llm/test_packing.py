import itertools
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import LARGE_DATA_CONF
from tests.llm.corpora import create_documents_df, make_documents, random_words
from wordtide.llm.packing import (
    optimal_bucket_bounds,
    pack_by_length,
    build_padded_batches,
    tokenize,
)
from wordtide.scratch import create_literal_df, get_shared_dir


def padded_total(histogram, bounds):
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    bounds = optimal_bucket_bounds(histogram, num_buckets)
    lengths = sorted(histogram)
    candidates = itertools.combinations(
        lengths[:-1], max(min(num_buckets, len(lengths)) - 1, 0)
    )
    min_total = min(
        padded_total(histogram, [*inner_bounds, *lengths[-1:]])
        for inner_bounds in candidates
    )
    assert len(bounds) <= num_buckets and bounds == sorted(set(bounds))
    assert padded_total(histogram, bounds) == min_total


def test_batches_are_full_and_within_budget_with_skewed_lengths(spark, as_if_large):
    rng = random.Random(12)
    sizes = [(n, rng.choice([17, rng.randint(0, 200)])) for n in range(2000)]
    sizes += [*sizes[:9], (None, 30), (-1, None), (-2, 64), (-3, 128), (-4, 50_000)]
    schema = "doc_id long, n_tokens int, start int"
    tokenized_df = create_literal_df(spark, [(*row, 1) for row in sizes], schema)
    rows = pack_by_length(
        tokenized_df, max_length=64, token_budget=500, buckets=5
    ).collect()

    assert Counter((row.doc_id, row.start, row.n_tokens) for row in rows) == Counter(
        (doc_id, start, min(64, (size or 0) - start))
        for doc_id, size in sizes
        for start in range(0, size or 1, 64)
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in rows)
    bounds = optimal_bucket_bounds(
        Counter(row.n_tokens for row in rows if row.n_tokens), 5
    )
    batches = defaultdict(list)
    for row in (row for row in rows if row.n_tokens):
        tightest_bound = min(bound for bound in bounds if bound >= row.n_tokens)
        assert row.padded_length == bounds[row.bucket] == tightest_bound
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 500
        assert len(slots) == 500 // length or (batch_id + 1, length) not in batches


def test_padded_batches_decode_to_original_texts(spark):
    rng = random.Random(13)
    texts = [" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(50)]
    documents = make_documents(
        [*texts, "<|endoftext|>", "long " * 20_000, "a" * 9000 + "\n" * 5000]
    )
    packed_df = pack_by_length(
        tokenize(create_documents_df(spark, documents, "n_tokens")), 100, 400, buckets=3
    )
    batches_by_id = {
        row.batch_id: row
        for row in build_padded_batches(packed_df, pad_id=-1).collect()
    }
    tokens = defaultdict(list)
    for row in packed_df.filter("n_tokens > 0").orderBy("start").collect():
        batch = batches_by_id[row.batch_id]
        assert (batch.doc_ids[row.slot], batch.lengths[row.slot]) == (
            row.doc_id,
            row.n_tokens,
        )
        padded = batch.input_ids[row.slot]
        assert padded[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
        tokens[row.doc_id] += padded[: row.n_tokens]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert all(
        tokenizer.decode(tokens[doc_id]) == (text or "") for doc_id, text in documents
    )


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_DATA_CONF], ids=["small", "large"]
)
def test_token_ids_are_stored_once_and_compactly(spark, settings, session_settings):
    settings(session_settings)
    rng = random.Random(14)
    doc_ids = [*range(200), 7, 7, None, None]
    rows = [(doc_id, 1000, rng.choices(range(5000), k=1000)) for doc_id in doc_ids]
    tokenized_df = create_literal_df(
        spark, rows, "doc_id long, n_tokens long, token_ids array<int>"
    )
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.rglob("*"))
    packed_df = pack_by_length(tokenized_df)
    bytes_written = sum(
        path.stat().st_size for path in set(shared_dir.rglob("*")) - existing_paths
    )
    assert bytes_written < 3 * 1000 * len(rows)

    packed_rows = packed_df.collect()
    assert len({(row.batch_id, row.slot) for row in packed_rows}) == len(rows)
    assert Counter((row.doc_id, *row.token_ids) for row in packed_rows) == Counter(
        (doc_id, *tokens) for doc_id, _, tokens in rows
    )


def test_empty_input_returns_empty_output(spark):
    assert pack_by_length(tokenize(create_documents_df(spark, []))).isEmpty()
