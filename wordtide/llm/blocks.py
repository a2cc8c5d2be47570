"""Tokenize a corpus once and store it in blocks of a few megabytes for repeated passes.

A word is a run of characters other than the space and U+0009 to U+000D, and is represented by a
64-bit hash. Documents never span blocks, so a block exceeds ``BLOCK_BYTES`` by at most one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.vectorized import (
    to_list_array,
    split_batches,
    mix64,
    lengths_to_offsets,
    release_memory,
)
from wordtide.scaling.joins import get_shuffle_partitions

BLOCK_BYTES = 8 * 1024 * 1024

# With more tasks than large groups, hash partitioning rarely sends several to one Python worker.
# Such collisions cause stragglers and can fill the worker's socket in both directions, stalling it.
TASKS_PER_GROUP = 3
MAX_TASKS_PER_SHUFFLE_PARTITION = 16

# Odd multipliers for two independent polynomial hashes of word sequences.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class WordBlock:
    """A block of documents with their word counts and a flat, dictionary-encoded word array.

    ``codes`` are indices into ``vocabulary``, the block's word hashes. ``id`` plus a document's
    index is unique across the corpus.
    """

    id: int
    documents: pa.StructArray
    lengths: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @property
    def words(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    def windows(self, window_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return document indices and ``words`` offsets of each document's first ``window_counts`` words."""
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        skipped_words = lengths_to_offsets(self.lengths - window_counts)
        return doc_indices, np.arange(len(doc_indices)) + skipped_words[doc_indices]

    def sequence_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, base: int = BASES[0]
    ) -> np.ndarray:
        """Return a rolling hash of each slice of ``words``, at a cost independent of ``widths``."""

        def compute_powers(multiplier: int) -> np.ndarray:
            return np.cumprod(
                np.full(len(self.codes), multiplier, dtype=np.uint64)
            ).view(np.int64)

        prefix_sums = lengths_to_offsets(self.words * compute_powers(base))
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * compute_powers(pow(base, -1, 2**64))[starts]
        )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text's word count and a flat array of all words. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    lengths = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return lengths, words.filter(is_word).dictionary_encode()


def hash_words(words: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def build_word_blocks(
    documents: DataFrame, *, lower_case: bool, load: int = 1
) -> DataFrame:
    """Encode ``text`` as one row per block, optionally lower-casing A-Z.

    Other columns are preserved in ``documents``. Block ids depend on the input partitioning, so
    materialize the result before using it. ``load`` divides the block size, for passes that need
    that many times the usual memory per word.
    """
    metadata = F.struct(*(name for name in documents.columns if name != "text"))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), metadata.alias("document"), "text"
    )

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", BLOCK_BYTES // load):
            texts = pc.ascii_lower(chunk["text"]) if lower_case else chunk["text"]
            lengths, words = split_words(texts)
            # Byte-shuffle the codes for better compression, as the high bytes are mostly zero.
            codes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            list_offsets = np.array([0, len(chunk)])
            yield pa.record_batch(
                {
                    "block": chunk["row"][:1],
                    "n_documents": [len(chunk)],
                    "n_words": [len(words)],
                    "documents": to_list_array(chunk["document"], list_offsets),
                    "lengths": to_list_array(lengths, list_offsets),
                    "vocabulary": [hash_words(words.dictionary).tobytes()],
                    "codes": [pa.compress(codes, "zstd", asbytes=True)],
                }
            )

    return rows.mapInArrow(
        encode_blocks,
        "block bigint, n_documents bigint, n_words bigint, "
        f"documents array<{rows.schema['document'].dataType.simpleString()}>, "
        "lengths array<bigint>, vocabulary binary, codes binary",
    )


def bounded_task_count(rows: DataFrame, requested_tasks: int) -> int:
    """Clamp the task count between 1 and a multiple of the session's shuffle partition count."""
    return max(
        1,
        min(
            requested_tasks,
            MAX_TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows),
        ),
    )


def corpus_size(blocks: DataFrame) -> int:
    """Return the word count plus the document count, an upper bound on windows of any width."""
    return blocks.agg(F.sum(F.col("n_words") + F.col("n_documents"))).first()[0] or 0


def _decode_block(rows: pa.Table | pa.RecordBatch, index: int) -> WordBlock:
    release_memory()
    row = {name: rows[name][index] for name in rows.column_names}
    byte_planes = pa.decompress(
        row["codes"].as_buffer(), 4 * row["n_words"].as_py(), "zstd"
    )
    codes = np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1).view(
        np.int32
    )
    vocabulary = np.frombuffer(row["vocabulary"].as_py(), np.int64)
    documents = row["documents"].values
    lengths = row["lengths"].values.to_numpy()
    return WordBlock(
        row["block"].as_py(), documents, lengths, vocabulary, codes.ravel()
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[WordBlock], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to every block."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from func(_decode_block(batch, index)).to_batches()

    return blocks.mapInArrow(process_batches, schema)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[WordBlock, pa.Table], pa.Table],
    schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Cogroup each block with its shard responses and apply a function to the pair.

    If both inputs are bucketed by block into ``buckets`` buckets, neither is shuffled.
    """

    def process_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(_decode_block(block, 0), block_responses)

    num_partitions = buckets or bounded_task_count(
        blocks, TASKS_PER_GROUP * blocks.count()
    )
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    return left.cogroup(right).applyInArrow(process_group, schema)
