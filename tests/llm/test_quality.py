import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    random_words,
)
from wordtide.llm.quality import (
    score_quality,
    vectorize_texts,
    train_quality_model,
    knn_predict,
)
from wordtide.scratch import create_literal_df, materialize

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_text(rng, is_high_quality):
    digits_to_letters = str.maketrans("0123456789", "aeioulnrst")
    words = [word.translate(digits_to_letters) for word in random_words(rng, 80)]
    if is_high_quality:
        return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:5] * 16)]
    )


def test_trains_on_bounded_sample_and_scores_from_text_only(spark):
    rng = random.Random(10)
    documents = [(n, generate_text(rng, n % 3 > 0)) for n in range(600)]
    labels = [(n, int(n % 3 > 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
    ]
    train_df = create_documents_df(spark, documents + documents[:50], "label", "terms")
    model = train_quality_model(
        train_df, create_literal_df(spark, labels, LABEL_SCHEMA), max_examples=200
    )
    assert model.examples.shape == (200, 48)

    edge_cases = [(None, text) for text in (*EDGE_CASE_TEXTS, "la di da. " * 200_000)]
    eval_df = materialize(
        create_documents_df(spark, documents[400:] + edge_cases, "score", "terms")
    )
    scored = score_quality(eval_df, model)
    assert scored.columns == ["doc_id", "text", "terms", "score", "predicted"]
    assert "Exchange" not in get_executed_plan(scored)
    scored = scored.collect()
    assert len(scored) == 200 + len(edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if row.doc_id is not None
    )
    assert [row.score for row in scored if not (row.text or "").strip()] == [0, 0, 0]


def test_empty_tables(spark):
    documents_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(
        documents_df, create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert dict(
        score_quality(documents_df, model).select("doc_id", "score").collect()
    ) == {1: 0.5, 2: 0}
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_knn_predict_matches_brute_force():
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((300, 8))
    examples = rng.standard_normal((90, 8))
    labels = rng.integers(0, 2, 90).astype(float)
    similarities = vectors @ examples.T
    nearest = np.argsort(-similarities)[:, :7]
    expected = np.average(
        labels[nearest], axis=1, weights=np.take_along_axis(similarities, nearest, 1)
    )
    assert knn_predict(vectors, examples, labels, 7) == pytest.approx(expected)


def test_knn_includes_ties_and_weights_dissimilar_examples_equally():
    examples = np.array([[1.0, 0]] * 4 + [[0, 1.0]])
    labels = np.array([1.0, 0, 0, 0, 1])
    assert knn_predict(
        np.array([[1.0, 0], [-1.0, 0]]), examples, labels, 1
    ).tolist() == [0.25, 0.4]


def test_vectorization_is_independent_of_adjacent_rows():
    texts = pa.array(["a b a b", *EDGE_CASE_TEXTS, "b a b", "X"])
    per_row_vectors = [vectorize_texts(texts[i : i + 1]) for i in range(len(texts))]
    assert np.array_equal(vectorize_texts(texts), np.vstack(per_row_vectors))
