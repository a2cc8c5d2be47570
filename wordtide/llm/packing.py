"""Tokenization and length-bucketed batching under a token budget.

Every sequence is padded to the upper bound of its bucket. The bounds that minimize padding are
found by dynamic programming over the exact length histogram, which has at most ``max_length`` rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.arrays import collect_in_order
from wordtide.llm.storage import write_and_read
from wordtide.llm.vectorized import split_batches
from wordtide.scaling.joins import broadcast_if_small
from wordtide.scaling.ordering import with_row_number
from wordtide.scratch import Workspace, create_literal_df

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_BYTES = 2 * 1024 * 1024

# Pre-tokenization pattern expected by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so very long runs are encoded in chunks.
MAX_RUN_LENGTH = 2048
_LONG_RUN_PATTERN = re.compile(rf"\S{{{MAX_RUN_LENGTH}}}|\s{{{MAX_RUN_LENGTH}}}")


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    tokens, start = [], 0
    for end in range(MAX_RUN_LENGTH, len(text), MAX_RUN_LENGTH):
        if _LONG_RUN_PATTERN.match(text, end - MAX_RUN_LENGTH):
            tokens += encoding.encode_ordinary(text[start:end])
            start = end
    tail_tokens = encoding.encode_ordinary(text[start:])
    return tokens + tail_tokens if tokens else tail_tokens


def tokenize(
    documents: DataFrame, vocabulary: str | None = None, *, ids: bool = True
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and, if ``ids`` is true, ``token_ids``.

    ``vocabulary`` is the path to a tiktoken rank file and defaults to the one in ``TOKENIZER_DIR``.
    It is read on the driver and broadcast to the executors. Null text produces no tokens.
    """
    if vocabulary is None:
        vocabulary = os.path.join(
            os.environ[VOCABULARY_DIR_ENV_VAR], DEFAULT_VOCABULARY
        )
    with open(vocabulary, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = None
        for batch in split_batches(batches, "text", PIECE_BYTES):
            encoding = encoding or tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=broadcast_ranks.value,
                special_tokens={},
            )
            texts = batch["text"].fill_null("").to_pylist()
            encoded = [_encode(encoding, text) for text in texts]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(map(len, encoded)),
            }
            if ids:
                columns["token_ids"] = pa.array(encoded, pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    texts_df = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = f"{texts_df.select('doc_id').schema.toDDL()}, n_tokens bigint"
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, token_ids array<int>" if ids else schema
    )


def optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper bounds that minimize total padding."""
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[b, n]: minimum token count, including padding, for the n shortest lengths in b buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    bucket_starts = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], bucket_starts[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    bounds, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = bucket_starts[bucket, end]
    return bounds[::-1]


def _split_long_documents(tokenized: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    columns = [
        F.least(total_tokens - F.col("start"), F.lit(max_length)).alias("n_tokens")
    ]
    if "token_ids" in tokenized.columns:
        slice_start = F.col("start").cast("int") + 1
        columns.append(F.slice("token_ids", slice_start, max_length).alias("token_ids"))
    return tokenized.withColumn("start", F.explode(starts)).select(
        "doc_id", "start", *columns
    )


def _plan_buckets(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> Iterator[tuple]:
    """Yield (length, bucket, bound, batch size, sequence offset, batch offset) for each length."""
    nonempty_counts = {
        length: count for length, count in histogram.items() if length > 0
    }
    seq_offset, batch_offset, lower = histogram.get(0, 0), 0, 0
    for bucket, bound in enumerate(optimal_bucket_bounds(nonempty_counts, buckets)):
        lengths = [length for length in nonempty_counts if lower < length <= bound]
        batch_size, count = token_budget // bound, sum(
            nonempty_counts[length] for length in lengths
        )
        yield from (
            (length, bucket, bound, batch_size, seq_offset, batch_offset)
            for length in lengths
        )
        seq_offset, batch_offset, lower = (
            seq_offset + count,
            batch_offset + (count + batch_size - 1) // batch_size,
            bound,
        )


def pack_by_length(
    tokenized: DataFrame,
    max_length: int = 4096,
    token_budget: int = 65_536,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Assign the output of ``tokenize`` to batches of at most ``token_budget`` padded tokens.

    Documents longer than ``max_length`` are split into several sequences rather than truncated.
    Returns one row per sequence with ``doc_id``, the token offset ``start``, ``n_tokens``,
    ``token_ids`` (if present), ``bucket``, ``padded_length``, ``batch_id`` and ``slot``, its
    position in the batch. Batch IDs are consecutive, and every batch but the last in each bucket
    is full. ``seed`` determines which sequences are batched together.

    A document with no tokens produces one row with a null bucket and batch. Duplicate rows and
    rows with a null ID are packed like any others.

    The sequences are written once to a new subdirectory of the shared directory. It backs the
    result and is not cleaned up. Batch assignments are computed from the lengths alone and then
    joined back to the sequences.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and buckets at least 1"
        )
    sequences_df = _split_long_documents(tokenized, max_length)
    # doc_id may be duplicated or null, so add a surrogate key and write it out to keep it stable.
    keyed_df = sequences_df.withColumn("sequence", F.monotonically_increasing_id())
    stored_df = write_and_read(
        keyed_df, Workspace(tokenized.sparkSession).path("sequences")
    )
    histogram = dict(stored_df.groupBy("n_tokens").count().collect())
    plan_df = create_literal_df(
        tokenized.sparkSession,
        _plan_buckets(histogram, buckets, token_budget),
        "n_tokens bigint, bucket int, padded_length bigint, size bigint, "
        "sequences_before bigint, batches_before bigint",
    )
    # Sorting by a hash spreads a skewed bucket across as many tasks as it needs.
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "start")
    sort_keys = [
        F.col("bucket"),
        shuffle_key,
        F.col("doc_id"),
        F.col("start"),
        F.col("n_tokens"),
    ]
    bucketed_df = stored_df.join(F.broadcast(plan_df), "n_tokens", "left")
    lengths_df = bucketed_df.select("sequence", "bucket", "doc_id", "start", "n_tokens")
    row_numbers_df = with_row_number(lengths_df, sort_keys, "number").select(
        "sequence", "number"
    )
    index_in_bucket = F.col("number") - 1 - F.col("sequences_before")
    return bucketed_df.join(broadcast_if_small(row_numbers_df), "sequence").select(
        *sequences_df.columns,
        *("bucket", "padded_length"),
        (
            F.col("batches_before")
            + F.call_function("div", index_in_bucket, F.col("size"))
        ).alias("batch_id"),
        (index_in_bucket % F.col("size")).alias("slot"),
    )


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate packed sequences, which must include ``token_ids``, into one row per ``batch_id``.

    ``input_ids`` is the padded token matrix; ``doc_ids`` and ``lengths`` align with its rows.
    """
    pad_length = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    columns = {
        "doc_ids": F.col("doc_id"),
        "lengths": F.col("n_tokens"),
        "input_ids": F.concat("token_ids", F.array_repeat(F.lit(pad_id), pad_length)),
    }
    agg_exprs = (
        collect_in_order(value, F.col("slot")).alias(name)
        for name, value in columns.items()
    )
    return (
        packed.filter(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(*agg_exprs)
    )
