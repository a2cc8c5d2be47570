"""Tests for trained models: held-out metrics, synthetic patterns and edge-case rows."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.awkward import at
from tests.comparison import assert_rows, collect_rows
from tests.feeds import fail_after, inject_failure_and_restart, write_post_batches
from wordtide.functions.clock import MINUTE
from wordtide.jobs import training
from wordtide.learning import forecast, similarity, tagging, topics, word_breaks
from wordtide.learning.classifier import Classifier, RetrievalMetrics, is_held_out
from wordtide.plans import models
from wordtide.scratch import Workspace, create_literal_df, materialize
from wordtide.sources.data_folder import DataFolder
from wordtide.streaming.learned_trends import (
    learned_term_trends,
    start_learned_term_trends,
)
from wordtide.streaming.runner import Subscription


@pytest.fixture(scope="module")
def data(spark, data_root):
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def tagger(spark, data):
    return training.fit_tagger(
        data.table("tagged_sentences"), Workspace(spark).path("model")
    )


@pytest.fixture(scope="module")
def breaker(spark, data):
    return training.fit_word_breaker(
        data.table("tagged_sentences"), Workspace(spark).path("model")
    )


def posts(spark, texts):
    rows = [(i, at(i), text) for i, text in enumerate(texts)]
    return create_literal_df(
        spark, rows, "delivery_id bigint, publish_time timestamp, text string"
    )


def assert_well_formed_spans(predictions):
    labels = {
        (row.sentence_id, row.pos): row.predicted_entity
        for row in predictions.collect()
    }
    for (sentence_id, pos), label in labels.items():
        assert (
            label == "O"
            or label[:2] == "B-"
            or labels[sentence_id, pos - 1][2:] == label[2:]
        )


def test_tagger_accuracy(tagger):
    labelled = [row for row in tagger.predictions.collect() if row.true_tag is not None]
    accuracy = sum(row.predicted_tag == row.true_tag for row in labelled) / len(
        labelled
    )
    assert tagger.quality == pytest.approx(accuracy) and accuracy >= 0.93


def test_word_break_f1_and_round_trip(breaker):
    assert breaker.quality.f1 >= 0.92
    for row in breaker.predictions.collect():
        assert all(row.predicted_tokens) and "".join(row.predicted_tokens) == row.text


def test_entity_span_f1(data, work):
    trained = training.fit_entity_recogniser(
        data.table("tagged_sentences"), work.path("model")
    )
    assert trained.quality.f1 >= 0.6
    assert_well_formed_spans(trained.predictions)


def test_rating_accuracy(data, work):
    trained = training.fit_rater(data.table("rated_texts"), work.path("model"))
    assert trained.quality >= 0.65
    assert trained.predictions.filter(
        "abs(polarity) > 1 or abs(predicted_rating) > 1"
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(awkward, work):
    sentences = awkward.table("tagged_sentences")
    relabelled_tokens = F.transform(
        "tokens", lambda token: token.withField("tag", F.lit("LEAK"))
    )
    relabelled_df = sentences.withColumn(
        "tokens",
        F.when(is_held_out("sentence_id"), relabelled_tokens).otherwise(
            F.col("tokens")
        ),
    )
    expected_df = training.fit_tagger(sentences, work.path("first")).predictions.drop(
        "true_tag"
    )
    actual_df = training.fit_tagger(
        relabelled_df, work.path("second")
    ).predictions.drop("true_tag")
    assert_rows(actual_df, collect_rows(expected_df))
    tokens = sentences.filter(is_held_out("sentence_id")).select(F.inline("tokens"))
    assert expected_df.count() == tokens.dropna(subset="token").count()


def test_models_handle_edge_case_rows(awkward, work):
    sentences = awkward.table("tagged_sentences")
    texts = awkward.table("rated_texts")
    assert_well_formed_spans(
        training.fit_entity_recogniser(sentences, work.path("a")).predictions
    )
    for row in training.fit_word_breaker(
        sentences, work.path("b")
    ).predictions.collect():
        assert "".join(row.predicted_tokens) == row.text
    predictions = training.fit_rater(texts, work.path("c")).predictions
    unseen_df = texts.filter("text_id % 5 = 0 or rating is null or rating = 7")
    assert_rows(
        predictions.select("text_id"), collect_rows(unseen_df.select("text_id"))
    )
    assert predictions.filter("polarity is null or predicted_rating is null").isEmpty()


@pytest.mark.parametrize(("label", "predicted"), [(None, None), ("only", "only")])
def test_classifier_handles_fewer_than_two_classes(spark, work, label, predicted):
    examples = create_literal_df(
        spark, [(["a"], label)], "clues array<string>, label string"
    )
    Classifier.train(examples, penalty=1).save(spark, work.path("model"))
    predictions = Classifier.load(spark, work.path("model")).predict(examples)
    assert_rows(predictions.select("predicted"), [(predicted,)])


def test_classifier_keeps_rare_features_in_large_vocabulary(spark):
    common_features = F.transform(
        F.sequence(F.lit(1), F.lit(300)), lambda n: F.concat_ws(" ", "id", n)
    )
    noise_df = spark.range(1000).select(
        common_features.alias("clues"), F.explode(F.lit(["a", "b"]))
    )
    rare_df = create_literal_df(
        spark, [(["x"], "a"), (["y"], "b")], "clues array<string>, label string"
    )
    model = Classifier.train(rare_df.union(noise_df), penalty=0.1)
    assert_rows(
        model.predict(rare_df).select("label", "predicted"), [("a", "a"), ("b", "b")]
    )


def test_predict_matches_fitted_model_without_scanning_all_coefficients(
    spark, monkeypatch
):
    rows = [([f"word{n}", f"ending{n % 7}"], "abc"[n % 3]) for n in range(60)]
    rows += [([], None), (["unseen"], None), (["word1", "word1"], None)]
    examples = create_literal_df(spark, rows, "clues array<string>, label string")
    classifier = Classifier.train(examples, penalty=0.1, iterations=3)
    expected = [
        row["_probabilities"] for row in classifier.model.transform(examples).collect()
    ]
    monkeypatch.setattr(
        LogisticRegressionModel, "transform", lambda *_: pytest.fail("full scan")
    )
    actual = [row.probabilities for row in classifier.predict(examples).collect()]
    np.testing.assert_allclose(
        actual, [vector.toArray() for vector in expected], rtol=1e-12
    )


def test_evaluate_spans_requires_matching_start_end_and_type(spark):
    true_labels = ["B-A", "I-A", "B-A", "O", "B-B", "I-B", "I-A"]
    predicted_labels = ["B-A", "I-A", "B-B", "O", "B-B", "O", "B-A"]
    rows = [
        (1, pos, *labels)
        for pos, labels in enumerate(zip(true_labels, predicted_labels))
    ]
    rows += [(2, 0, "B-A", "B-A"), (2, 1, None, "O")]
    tokens = create_literal_df(
        spark, rows, "sentence_id int, pos int, truth string, guess string"
    )
    assert tagging.evaluate_spans(tokens, "truth", "guess") == RetrievalMetrics(3, 4, 1)


def test_insert_spaces_only_changes_unsegmented_text(spark, breaker):
    texts = ["plain text", "", "まかペサホみつるそひカコムコ。 see http://x.test/AB1"]
    documents = posts(spark, texts).drop("publish_time")
    segmented = dict(collect_rows(word_breaks.insert_spaces(documents, breaker.model)))
    assert [segmented[0], segmented[1]] == texts[:2]
    assert segmented[2].replace(" ", "") == texts[2].replace(" ", "")
    assert {"ペサホ", "カコムコ", "http://x.test/AB1"} <= set(segmented[2].split())


def test_learned_trends_find_nouns_in_unsegmented_text(spark, breaker, tagger):
    texts = [
        "まかペサホみつるそひカコムコ。",
        "The holdiftish briskep is bad. 🎉 http://x.test",
        "",
    ]
    trends = learned_term_trends(posts(spark, texts), breaker.model, tagger.model)
    nouns = [("NOUN", noun, 1) for noun in ("ペサホ", "カコムコ", "briskep")]
    assert_rows(
        trends.drop("date"), [*nouns, ("ADJ", "holdiftish", 1), ("ADJ", "bad", 1)]
    )


def test_learned_trends_recover_after_restart(
    spark, breaker, tagger, work, tmp_path, monkeypatch
):
    text = "The holdiftish briskep is bad."
    topic = write_post_batches(tmp_path, [(1, text)], [(2, text)])
    inject_failure_and_restart(monkeypatch, lambda handler: fail_after(2, handler))
    subscription = Subscription(topic, work.path("checkpoint"), batch_limit=1)
    tables = work.table("nouns"), work.table("adjectives")
    query = start_learned_term_trends(
        spark, subscription, breaker.model, tagger.model, *tables
    )
    query.awaitTermination()
    assert_rows(spark.table(tables[0]).drop("date"), [("briskep", 2)])


def test_forecast_beats_naive_baseline(spark):
    rng = random.Random(0)
    rows = [
        (at(60 * minute), f"noun{level}", level + rng.randrange(10))
        for minute in range(40)
        for level in range(1, 60, 5)
    ]
    counts = create_literal_df(
        spark, rows, "window_start timestamp, noun string, count bigint"
    )
    result = forecast.forecast_counts(counts, MINUTE, top=10)
    assert result.error < 0.9 * result.naive_error
    assert_rows(
        result.rows.filter("count is null").select("window_start"), [(at(2400),)] * 10
    )
    assert forecast.forecast_counts(counts.limit(1), MINUTE).rows.count() == 1


TOPIC_WORDS = {
    "drinking": "tea milk juice cocoa cider water beer wine".split(),
    "parking": "car bus van truck tram taxi bike jeep".split(),
    "feeding": "cat dog cow hen pig goat duck horse".split(),
    "playing": "harp drum horn flute oboe tuba cello piano".split(),
}


def generate_topic_texts(texts_per_topic):
    rng = random.Random(0)
    verbs = (verb for verb in TOPIC_WORDS for _ in range(texts_per_topic))
    return [" ".join([verb, *rng.sample(TOPIC_WORDS[verb], 3)]) for verb in verbs]


def test_discover_topics_recovers_synthetic_topics_per_window(spark, awkward):
    topics_df = topics.discover_topics(
        posts(spark, generate_topic_texts(600)), awkward.tags(), topics=12
    )
    ranked = topics_df.orderBy("window_start", F.desc("share")).collect()
    for window, nouns in zip(
        sorted({row.window_start for row in ranked}), TOPIC_WORDS.values()
    ):
        rows = [row for row in ranked if row.window_start == window]
        assert sum(row.posts for row in rows) == 600
        assert set(rows[0].leading_nouns.split()) <= set(nouns)
    assert (
        topics.discover_topics(posts(spark, ["the"]), awkward.tags()).dtypes
        == topics_df.dtypes
    )


def test_discover_topics_finds_rare_noun_topic_in_large_vocabulary(spark, awkward):
    background_texts = [
        f"noun{n} noun{(n + step) % 21_000}" for n in range(21_000) for step in (1, 2)
    ]
    texts = [
        *background_texts,
        *(f"harp drum oboe extra{n}" for n in range(3)),
        "extra1",
    ]
    topics_df = topics.discover_topics(posts(spark, texts), awkward.tags(), topics=2)
    assigned_rows = topics_df.dropna(subset="topic").collect()
    assert sum(row.posts for row in assigned_rows) == 4
    assert all(row.leading_nouns.startswith("drum harp oboe") for row in assigned_rows)


def test_nearest_terms_have_high_recall_for_frequent_terms(data):
    vectors_df = similarity.term_vectors(
        data.posts(), data.tags(), min_count=3, dimensions=2048
    )
    vectors_df = materialize(vectors_df)
    rows = vectors_df.collect()
    matrix = np.zeros((len(rows), 2048))
    for dense, row in zip(matrix, rows):
        indices, values = zip(*row.vector)
        dense[list(indices)] = values / np.linalg.norm(values)
    cosines = matrix @ matrix.T - np.eye(len(rows))
    top10_cutoffs = dict(zip((row.term for row in rows), np.sort(cosines)[:, -10]))
    neighbours = similarity.nearest_terms(vectors_df, bucket_size=200).collect()
    true_positives = sum(
        row.similarity >= top10_cutoffs[row.term] - 1e-8 for row in neighbours
    )
    assert len({row.term for row in neighbours}) > max(1000, 0.99 * len(rows))
    assert true_positives >= 0.9 * np.minimum((cosines > 1e-8).sum(axis=1), 10).sum()


def test_nearest_terms_are_independent_of_bucket_size(spark):
    rng = random.Random(1)
    values = [
        [(axis, rng.uniform(-0.5, 1)) for axis in rng.sample(range(6), 3)]
        for _ in range(70)
    ]
    rows = [
        (f"term{n}", vector) for n, vector in enumerate([*values, *[values[0]] * 15])
    ]
    vectors = create_literal_df(
        spark, rows, "term string, vector array<struct<axis:long,value:double>>"
    )
    expected = similarity.nearest_terms(vectors, bucket_size=10**6).collect()
    assert len(expected) == 10 * len(rows)
    assert sorted(similarity.nearest_terms(vectors, bucket_size=3).collect()) == sorted(
        expected
    )


def test_large_buckets_do_not_increase_vector_replication(spark):
    vector = F.expr(
        "transform(sequence(0L, 15L), n -> struct(n AS axis, 1D + id AS value))"
    )

    def replication_factor(num_terms):
        vectors = spark.range(num_terms).select(
            F.hex("id").alias("term"), vector.alias("vector")
        )
        return similarity._into_tiles(vectors, 16, 10**6).count() / num_terms

    assert replication_factor(5000) == replication_factor(50) < 16


def test_partitioned_search_returns_exact_neighbours_within_shared_buckets(spark):
    matrix = np.random.default_rng(2).normal(size=(60, 8))
    matrix = np.vstack([matrix, matrix[[0] * 6], np.zeros((1, 8))])
    rows = [
        (f"term{n:02}", list(enumerate(values)))
        for n, values in enumerate(matrix.tolist())
    ]
    buckets = [
        {(axis, v[axis] > 0) for axis in np.argsort(abs(v))[-2:]} for v in matrix
    ]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)
    expected = []
    for i, cosines in enumerate((normalized @ normalized.T).round(9)):
        candidates = [
            n for n in np.flatnonzero(cosines > 0) if n != i and buckets[n] & buckets[i]
        ]
        top_k = sorted(candidates, key=(-cosines).item)[:4]
        expected += [(rows[i][0], rank, rows[n][0]) for rank, n in enumerate(top_k, 1)]
    vectors = create_literal_df(
        spark, rows, "term string, vector array<struct<axis:long,value:double>>"
    )
    actual_df = similarity.nearest_terms(
        vectors, 4, probes=2, bucket_size=2, part_entries=150
    )
    assert_rows(actual_df.drop("similarity"), expected)


def test_related_terms_match_brute_force_search(spark, awkward, as_if_large):
    posts_df = posts(spark, generate_topic_texts(100))
    related = similarity.related_terms(posts_df, awkward.tags(), nearest=7).collect()
    tea_neighbours = {row.related_term for row in related if row.term == "tea"}
    assert tea_neighbours == set(TOPIC_WORDS["drinking"]) - {"tea"}

    vectors_df = similarity.term_vectors(
        posts_df, awkward.tags(), min_count=3, dimensions=2048
    )
    vectors = {row.term: Counter(dict(row.vector)) for row in vectors_df.collect()}

    def dot(a, b):
        return sum(value * vectors[b][axis] for axis, value in vectors[a].items())

    for term, rank, _, score in related:
        others = (other for other in vectors if other != term)
        cosines = sorted(
            dot(term, o) / (dot(term, term) * dot(o, o)) ** 0.5 for o in others
        )
        assert score == pytest.approx(cosines[-rank])


MODEL_QUERIES = {
    models.learned_tagger: "sentence_id pos token true_tag predicted_tag",
    models.learned_entity_spans: "sentence_id pos token true_entity predicted_entity",
    models.learned_word_breaks: "sentence_id text predicted_tokens",
    models.learned_sentiment: "text_id rating predicted_rating polarity",
    models.learned_term_trends_stream: "date tag term count",
    models.forecast_noun_counts: "window_start noun count",
    models.discover_topics: "window_start topic leading_nouns posts share",
    models.related_terms: "term rank related_term similarity",
}


def test_model_queries_return_rows_with_expected_columns(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, data_dir).toArrow(), MODEL_QUERIES
        )
    for table, columns in zip(results, MODEL_QUERIES.values()):
        assert len(table) > 0 and set(columns.split()) <= set(table.column_names)
