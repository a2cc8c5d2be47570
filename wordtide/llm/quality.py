"""A k-nearest-neighbours classifier for text quality.

Each text is represented by three feature groups: hashed words, character-shape trigrams, and the
distance from each word bigram to its previous occurrence. Latent semantic analysis, fitted on the
training examples, reduces these to a low-dimensional embedding. A bounded number of training
embeddings is broadcast, and texts are compared with all of them in blocks. Scoring takes a single
pass over the texts and requires no shuffle.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wordtide.llm.blocks import hash_words, split_words
from wordtide.llm.storage import interim_tables
from wordtide.llm.vectorized import (
    to_list_array,
    unique_hashes,
    flatten_column,
    split_batches,
    mix64,
    lengths_to_offsets,
)
from wordtide.scaling.joins import hint_shuffle_join

MAX_BATCH_BYTES = 1024 * 1024
MAX_TEXTS_PER_BATCH = 512
TEXTS_PER_BLOCK = 128
TRAINING_TASKS = 4

# Byte classes used for the shape features. Any other byte is classed as a symbol.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1

NUM_WORD_FEATURES = 512
NUM_SHAPE_FEATURES = _NUM_BYTE_CLASSES**3
NUM_REPETITION_FEATURES = 8
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES + NUM_REPETITION_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """The feature mean (``origin``), components (``axes``), unit training embeddings and labels."""

    origin: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _count_matrix(
    text_indices: np.ndarray, feature_ids: np.ndarray, num_texts: int, size: int
) -> np.ndarray:
    return np.bincount(
        text_indices * size + feature_ids, minlength=num_texts * size
    ).reshape(num_texts, size)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the square root of relative term frequencies, a unit vector for any text length."""
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _count_shape_trigrams(texts: pa.Array) -> np.ndarray:
    """Count byte-class trigrams per text, with a paragraph break prepended to each text."""
    padded = pc.binary_join_element_wise("\n\n", texts.cast(pa.string()), "")
    byte_to_class = np.full(256, len(BYTE_CLASSES), dtype=np.int16)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    classes = byte_to_class[np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])]
    trigrams = (
        classes[:-2] * _NUM_BYTE_CLASSES + classes[1:-1]
    ) * _NUM_BYTE_CLASSES + classes[2:]
    counts = np.zeros((len(texts), NUM_SHAPE_FEATURES), dtype=np.int64)
    for text_index, (start, end) in enumerate(itertools.pairwise(offsets)):
        counts[text_index] = np.bincount(
            trigrams[start : end - 2], minlength=NUM_SHAPE_FEATURES
        )
    return counts


def _repetition_features(
    text_indices: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return each word's log-binned distance to its bigram's previous occurrence, or 0 if none."""
    prev_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )
    bigram_ids = unique_hashes(mix64(prev_hashes + text_indices) + word_hashes)[1]
    bigram_ids, positions = np.divmod(
        np.sort(bigram_ids * len(word_hashes) + np.arange(len(word_hashes))),
        len(word_hashes),
    )
    distances = np.zeros(len(word_hashes))
    distances[positions[1:]] = np.diff(positions) * (np.diff(bigram_ids) == 0)
    return np.minimum((np.frexp(distances)[1] + 1) // 2, NUM_REPETITION_FEATURES - 1)


def vectorize_texts(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` weights per text, all zero if it is null or has no words."""
    texts = texts.fill_null("")
    word_counts, words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    hashes = hash_words(words.dictionary)[words.indices.to_numpy()]
    feature_groups = [
        _count_matrix(
            text_indices, hashes % NUM_WORD_FEATURES, len(texts), NUM_WORD_FEATURES
        ),
        _count_shape_trigrams(texts),
        _count_matrix(
            text_indices,
            _repetition_features(text_indices, hashes),
            len(texts),
            NUM_REPETITION_FEATURES,
        ),
    ]
    return (
        np.hstack([_normalize_counts(counts) for counts in feature_groups])
        * (word_counts > 0)[:, None]
    )


def _limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by bytes and by row count, since even empty text takes a full feature row."""
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        for start in range(0, len(batch), MAX_TEXTS_PER_BATCH):
            yield batch.slice(start, MAX_TEXTS_PER_BATCH)


def _embed(
    features: np.ndarray, mean: np.ndarray, components: np.ndarray
) -> np.ndarray:
    latent = features @ components - mean @ components
    norms = np.linalg.norm(latent, axis=1, keepdims=True)
    return np.divide(latent, norms, out=np.zeros_like(latent), where=norms > 1e-6)


def knn_predict(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the mean label of each vector's ``k`` nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. If no similarity is positive, the result is
    the unweighted mean of all labels.
    """
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - k, 0)
    for start in range(0, len(vectors), TEXTS_PER_BLOCK):
        similarities = vectors[start : start + TEXTS_PER_BLOCK] @ examples.T
        nearest = np.flatnonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, [kth]]
        )
        text_indices, neighbour_indices = np.divmod(nearest, len(labels))
        weights = np.maximum(similarities[text_indices, neighbour_indices], 0)
        weight_sums = np.bincount(text_indices, weights)
        label_sums = np.bincount(text_indices, weights * labels[neighbour_indices])
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + len(similarities)],
            where=weight_sums > 0,
        )
    return scores


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _sample_training_features(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``terms`` for a deterministic sample of labelled texts."""
    non_blank_df = documents.select("doc_id", "text").filter(F.col("text").rlike(r"\S"))
    sampled_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(hint_shuffle_join(documents.select("doc_id")), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_size(batches):
            features = _matrix_to_list_array(vectorize_texts(batch["text"]))
            yield batch.drop_columns("text").append_column("terms", features)

    texts = non_blank_df.join(F.broadcast(sampled_labels_df), "doc_id").groupBy(
        "doc_id", "label"
    )
    texts = texts.agg(F.max("text").alias("text"))
    return texts.mapInArrow(
        extract_features, f"{texts.drop('text').schema.toDDL()}, terms array<float>"
    )


def _fit_latent_space(
    examples_df: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the top principal components of the training features."""

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((NUM_FEATURES + 1, NUM_FEATURES + 1))
        for batch in batches:
            features = np.column_stack(
                [
                    flatten_column(batch, "terms").reshape(-1, NUM_FEATURES),
                    np.ones(len(batch)),
                ]
            )
            moments += features.T @ features
        yield pa.record_batch({"products": _matrix_to_list_array(moments)})

    partial_sums_df = examples_df.coalesce(TRAINING_TASKS).mapInArrow(
        compute_moments, "products array<double>"
    )
    moments = (
        flatten_column(partial_sums_df.toArrow(), "products")
        .reshape(-1, NUM_FEATURES + 1, NUM_FEATURES + 1)
        .sum(axis=0)
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    return mean, np.ascontiguousarray(eigenvectors[:, -dimensions:])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
) -> QualityModel:
    """Train on at most ``max_examples`` documents that have a ``label`` of 0 or 1 in ``labels``.

    The inputs are joined on ``doc_id``. Other label values and texts without words are ignored,
    and multiple labels for a document are averaged. The model holds ``max_examples * dimensions``
    floats regardless of corpus size.
    """
    if max_examples < 1 or dimensions < 1:
        raise ValueError("max_examples and dimensions must be at least 1")
    with interim_tables(documents.sparkSession) as store:
        examples_df = store(_sample_training_features(documents, labels, max_examples))
        mean, components = _fit_latent_space(examples_df, dimensions)

        def embed_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                latent = _embed(
                    flatten_column(batch, "terms").reshape(-1, NUM_FEATURES),
                    mean,
                    components,
                )
                yield batch.set_column(
                    2, "terms", _matrix_to_list_array(latent.astype(np.float32))
                )

        embedded = (
            examples_df.mapInArrow(embed_batches, examples_df.schema)
            .toArrow()
            .sort_by("doc_id")
        )
    vectors = flatten_column(embedded, "terms").reshape(-1, components.shape[1])
    return QualityModel(mean, components, vectors, embedded["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Both depend only on ``text`` and replace any existing columns with those names. Text that is
    null or has no words scores 0. A model with no training examples scores all other texts 0.5.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    input_df = documents.drop("score", "predicted")
    broadcast_model = input_df.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(**broadcast_model.value)
        for batch in _limit_batch_size(batches):
            features = vectorize_texts(batch["text"])
            vectors = _embed(features, local_model.origin, local_model.axes).astype(
                np.float32
            )
            scores = knn_predict(
                vectors, local_model.examples, local_model.labels, neighbours
            ) * features.any(axis=1)
            scored = batch.append_column("score", pa.array(scores))
            yield scored.append_column(
                "predicted", pa.array((scores >= 0.5).astype(np.int32))
            )

    score_schema = DataType.fromDDL("score double, predicted int")
    return input_df.mapInArrow(
        score_batches, StructType([*input_df.schema, *score_schema])
    )
