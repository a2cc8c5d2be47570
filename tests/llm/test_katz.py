import math
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    get_executed_plan,
    extract_words,
)
from wordtide.llm import blocks, katz, shards, storage
from wordtide.scratch import materialize

START, END, UNKNOWN = object(), object(), object()


class ReferenceKatz:
    """Reference Katz model over word tuples; backoff weights are summed over the vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        self.discounts = []
        for length in range(order):
            counters = (
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            )
            frequencies = Counter(
                count for counts in counters for count in counts.values()
            )
            self.discounts.append(katz.good_turing_discounts(frequencies, 5))
        self.distributions = {}

    def events(self, text):
        tokens = (
            [START] * (self.order - 1) + extract_words(text, lower_case=True) + [END]
        )
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def distribution(self, context):
        if context not in self.distributions:
            lower_order = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
            counts = self.followers.get(context, {})
            discounted = {
                w: c * self.discounts[len(context)][min(c, 6) - 1]
                for w, c in counts.items()
            }
            total = sum(counts.values()) + (discounted == counts)
            unseen = {word: p for word, p in lower_order.items() if word not in counts}
            backoff = (1 - sum(discounted.values()) / total) / sum(unseen.values())
            self.distributions[context] = {
                word: backoff * p for word, p in unseen.items()
            }
            self.distributions[context] |= {
                word: count / total for word, count in discounted.items()
            }
        return self.distributions[context]

    def row(self, doc_id, text):
        counts = self.followers[()]
        events = list(self.events(text))
        smoothed_total = sum(counts.values()) + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[word] + 0.1) / smoothed_total) for _, word in events
        )
        probabilities = (
            self.distribution(h)[w if w in counts else UNKNOWN] for h, w in events
        )
        n_known = sum(word in counts for _, word in events)
        return (
            doc_id,
            len(events),
            n_known,
            base_score,
            sum(map(math.log10, probabilities)),
        )


def generate_markov_texts(seed, count):
    """Yield random texts in which most words depend on the previous word."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [0]
        for _ in range(rng.randint(0, 30)):
            next_word = (7 * words[-1] + rng.randint(1, 2)) % 30
            words.append(
                next_word if rng.random() < 0.7 else int(rng.paretovariate(0.4))
            )
        yield " ".join(rng.choice("wW") + str(word) for word in words)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 9), (2, 1), (4, 9)])
def test_scores_match_normalized_reference_model(
    spark, work, monkeypatch, order, fan_out
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(katz, "KEYS_PER_ROW", 64)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 20_000)
    train_docs = make_documents(generate_markov_texts(1, 150))
    train_docs += train_docs[:3]
    held_out_docs = list(enumerate(generate_markov_texts(2, 40), 10_000))
    documents = [
        *train_docs,
        *held_out_docs,
        (None, "</s> w1"),
        (20_000, "w1 w8 new " * 20_000),
    ]
    model_name = work.table("model")
    eval_df = create_documents_df(
        spark, documents[len(train_docs) :], "score", "document"
    )
    model, scores_df = katz.train_and_score(
        create_documents_df(spark, train_docs, "block"), eval_df, model_name, order
    )
    assert katz.load_katz(spark, model_name) == model

    reference = ReferenceKatz([text for _, text in train_docs], order)
    assert_rows(scores_df, [reference.row(*document) for document in documents])
    assert all(
        math.isclose(sum(dist.values()), 1) for dist in reference.distributions.values()
    )
    assert all(factors[0] < 1 for factors in model.discounts)
    if order > 1:
        held_out_scores = scores_df.filter("doc_id BETWEEN 10000 AND 19999").groupBy()
        score, base_score = held_out_scores.sum("score", "base_score").first()
        assert score > 0.9 * base_score


def test_discounted_mass_equals_singleton_ngram_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 55, 6: 40}
    factors = katz.good_turing_discounts(frequencies, 5)
    assert factors[0] == pytest.approx((0.6 - 0.24) / (1 - 0.24))
    discounted_mass = sum(
        (1 - d) * c * frequencies[c] for c, d in enumerate(factors, 1)
    )
    assert discounted_mass == pytest.approx(1000)
    assert (
        katz.good_turing_discounts({}, 2)
        == katz.good_turing_discounts({1: 9}, 2)
        == [1, 1, 1]
    )


def test_empty_tables(spark, work):
    model = katz.train_katz(create_documents_df(spark, []), work.table("empty"))
    assert katz.score_texts(create_documents_df(spark, []), model).isEmpty()
    assert_rows(
        katz.score_texts(create_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_lookup_shuffles_requests_but_not_model(spark, work):
    documents_df = create_documents_df(spark, [(1, "a b")])
    model = katz.train_katz(documents_df, work.table("small"), order=1)
    blocks_df = materialize(blocks.build_word_blocks(documents_df, lower_case=True))
    plan = get_executed_plan(katz._look_up(blocks_df, model, katz._ngram_table(1)))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of each intermediate DataFrame written between passes."""
    plans, write_and_read = [], storage.write_and_read

    def write_and_read_spy(df, path):
        plans.append(get_executed_plan(df))
        return write_and_read(df, path)

    monkeypatch.setattr(storage, "write_and_read", write_and_read_spy)
    return plans


def test_training_passes_do_not_shuffle(spark, work, written_plans):
    model_name = work.table("model")
    katz.train_katz(
        create_documents_df(spark, make_documents(generate_markov_texts(3, 20))),
        model_name,
        order=3,
    )
    pass_plans = [
        plan for plan in written_plans if "FlatMapCoGroupsInArrow [block" in plan
    ]
    assert len(pass_plans) == 2 and not any("Exchange" in plan for plan in pass_plans)
    remaining_tables = spark.catalog.listTables(model_name.partition(".")[0])
    assert len(remaining_tables) == 6 and not any(
        "interim" in table.name for table in remaining_tables
    )


def test_counting_coalesces_buckets_into_fewer_tasks(spark, work, written_plans):
    katz.train_katz(
        create_documents_df(spark, make_documents(generate_markov_texts(3, 20))),
        work.table("model"),
        order=1,
    )
    (count_plan,) = (plan for plan in written_plans if "FlatMapGroupsInArrow" in plan)
    assert "Coalesce" in count_plan and count_plan.count("Exchange") == 1


def test_training_keys_are_sent_to_shards_only_once(spark, work, monkeypatch):
    lookup_sizes, look_up = [], katz._look_up

    def look_up_spy(blocks_df, model, model_table):
        lookup_sizes.append(blocks.corpus_size(blocks_df))
        return look_up(blocks_df, model, model_table)

    monkeypatch.setattr(katz, "_look_up", look_up_spy)
    train_df = create_documents_df(spark, make_documents(generate_markov_texts(5, 20)))
    model_name = work.table("model")
    katz.train_and_score(
        train_df, create_documents_df(spark, [(99, "w0 w1")]), model_name
    )
    assert lookup_sizes == [3, 3, 3]
    assert spark.table(f"{model_name}_ngrams_2").columns == [
        "shard",
        "start",
        "key",
        "count",
    ]
    assert spark.table(f"{model_name}_contexts_2").columns[2:] == [
        "key",
        "total",
        "backoff",
    ]


@pytest.mark.parametrize("max_buckets", [1, storage.MAX_BUCKETS])
def test_training_includes_null_empty_and_duplicate_rows(
    spark, work, monkeypatch, max_buckets
):
    monkeypatch.setattr(katz, "MAX_BUCKETS", max_buckets)
    edge_cases = [
        (None, "w0 w1"),
        (None, None),
        (1, ""),
        (1, " \n"),
        (2, "w0 W0"),
        (2, "w0 W0"),
    ]
    train_docs = [*edge_cases, *enumerate(generate_markov_texts(4, 30), 3)]
    _, scores_df = katz.train_and_score(
        create_documents_df(spark, train_docs),
        create_documents_df(spark, edge_cases),
        work.table("odd"),
    )
    reference = ReferenceKatz([text for _, text in train_docs], 2)
    expected = [reference.row(*document) for document in train_docs + edge_cases]
    assert_rows(scores_df, expected)
