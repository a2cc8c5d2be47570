"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)             if h w was seen c > 0 times
             = backoff(h) * P(w | shorter h)   otherwise

``backoff(h)`` redistributes exactly the discounted probability mass to words not seen after ``h``,
so every distribution sums to one. Out-of-vocabulary words share one class, which receives the mass
discounted from unigrams. Nothing is pruned. Tokens are a text's words with A-Z lower-cased, followed
by an end token. N-grams are identified by 64-bit hashes.

The model is a set of tables bucketed by shard, and is never broadcast or collected. Each block of
text sends its distinct n-grams to the shards and applies the recursion to the responses. Blocks of
training text receive their responses during counting.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.blocks import (
    TASKS_PER_GROUP,
    WordBlock,
    corpus_size,
    map_blocks_with_responses,
    map_blocks,
    bounded_task_count,
    build_word_blocks,
)
from wordtide.llm.shards import (
    REPLIED,
    SENT,
    query_shards,
    group_by_shard,
    route_to_shards,
    gather,
    build_replies,
    scatter,
    choose_shard_count,
)
from wordtide.llm.storage import (
    MAX_BUCKETS,
    Store,
    interim_buckets,
    interim_tables,
    save_bucketed,
)
from wordtide.llm.vectorized import (
    to_list_array,
    unique_hashes,
    flatten_column,
    mix64,
    lengths_to_offsets,
)
from wordtide.scratch import create_literal_df, materialize

SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"
BASE_SMOOTHING = 0.1
KEYS_PER_ROW = 65_536

# Blocks are joined with their responses in this many batches, each of which frees its shuffle files.
INSTALMENTS = 2

_PARAMETERS = (
    "shards bigint, train_tokens bigint, vocabulary_size bigint, unigram_total bigint, "
    "unknown_probability double, discounts array<array<double>>"
)

# Schema template: row position columns, then the table's own columns, then the response columns.
_MERGED = "shard int, start bigint, {}, block bigint, answer array<bigint>"

# Sentinel word hash, used as both the end-of-text token and the start-of-text context.
_BOUNDARY = 1


@dataclass(frozen=True)
class _ModelTable:
    """A model table holding either the n-grams of one order or their contexts."""

    kind: str
    order: int

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.order}"

    @property
    def tally(self) -> str:
        """The name of the table's occurrence count column."""
        return "count" if self.kind == "ngrams" else "total"

    def index(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct keys for this table and each token's index into them."""
        if not self._holds_single_words:
            return unique_hashes(self._keys(block))
        unique_keys, key_indices = unique_hashes(np.append(block.vocabulary, _BOUNDARY))
        key_indices = np.insert(
            key_indices[block.codes], np.cumsum(block.lengths), key_indices[-1]
        )
        return unique_keys, (
            key_indices if self.kind == "ngrams" else np.roll(key_indices, 1)
        )

    def count(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct keys for this table and the token count of each."""
        if not self._holds_single_words:
            return np.unique(self._keys(block), return_counts=True)
        unique_keys, key_indices = self.index(block)
        return unique_keys, np.bincount(key_indices)

    @property
    def _holds_single_words(self) -> bool:
        return self.order == (1 if self.kind == "ngrams" else 2)

    def _keys(self, block: WordBlock) -> np.ndarray:
        tokens = np.insert(block.words, np.cumsum(block.lengths), _BOUNDARY)
        ngrams = contexts = tokens
        for _ in range(1, self.order):
            contexts = np.roll(ngrams, 1)
            contexts[lengths_to_offsets(block.lengths + 1)[:-1]] = _BOUNDARY
            ngrams = mix64(contexts) + tokens
        return ngrams if self.kind == "ngrams" else contexts


def _ngram_table(order: int) -> _ModelTable:
    return _ModelTable("ngrams", order)


def _context_table(order: int) -> _ModelTable:
    return _ModelTable("contexts", order)


class _LookupResults:
    """Model table values for each token of a block, with zero for missing keys."""

    def __init__(self, block: WordBlock, responses: pa.Table):
        self._block = block
        self._replies = responses
        self._places: dict[str, np.ndarray] = {}

    def get(self, part: _ModelTable, column: str) -> np.ndarray:
        if part.name not in self._places:
            self._places[part.name] = part.index(self._block)[1]
        part_mask = pc.equal(self._replies["part"], part.name)
        responses = self._replies.select(["shard", column]).filter(part_mask)
        return gather(responses, column)[self._places[part.name]]


@dataclass(frozen=True)
class KatzModel:
    """A trained model, consisting of its table name prefix and scalar parameters.

    ``discounts[n - 1][c - 1]`` is the factor for an n-gram seen c times. The last factor is 1 and
    applies to all higher counts.
    """

    name: str
    shards: int
    train_tokens: int
    vocabulary_size: int
    unigram_total: int
    unknown_probability: float
    discounts: Sequence[Sequence[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts - 1, mode="clip")

    def probabilities(self, lookups: _LookupResults, order: int) -> np.ndarray:
        """Return the probability of each token given the ``order - 1`` tokens before it."""
        counts = lookups.get(_ngram_table(order), "count")
        discounted = self.discount(order, counts) * counts
        if order == 1:
            return np.where(
                counts > 0, discounted / self.unigram_total, self.unknown_probability
            )
        totals = lookups.get(_context_table(order), "total")
        if counts.all():
            # Always true for training text, so its responses omit the backoff weights.
            return discounted / np.maximum(totals, 1)
        lower_order_probs = self.probabilities(lookups, order - 1)
        backoffs = np.where(
            totals > 0, lookups.get(_context_table(order), "backoff"), 1.0
        )
        return np.where(
            counts > 0, discounted / np.maximum(totals, 1), backoffs * lower_order_probs
        )


def good_turing_discounts(
    frequencies: Mapping[int, int], reliable_above: int
) -> list[float]:
    """Compute Katz discount factors for counts 1 to ``reliable_above + 1`` from counts of counts.

    A count is left undiscounted if sparse data gives no factor between 0 and 1.
    """
    singletons = frequencies.get(1, 0)
    cutoff_mass = (reliable_above + 1) * frequencies.get(reliable_above + 1, 0)

    def compute_discount(count: int) -> float:
        if cutoff_mass >= singletons or not frequencies.get(count):
            return 1.0
        turing_ratio = (
            (count + 1) * frequencies.get(count + 1, 0) / (count * frequencies[count])
        )
        discount = (turing_ratio - cutoff_mass / singletons) / (
            1 - cutoff_mass / singletons
        )
        return discount if 0 < discount <= 1 else 1.0

    return [*map(compute_discount, range(1, reliable_above + 1)), 1.0]


def _reserve_backoff_mass(seen: np.ndarray | int, freed: np.ndarray | float) -> tuple:
    """Return a context's denominator and the probability mass it reserves for unseen words.

    If discounting frees no mass, a pseudocount of one is added so that no word has zero probability.
    """
    pseudocount = freed == 0
    return seen + pseudocount, (freed + pseudocount) / (seen + pseudocount)


def _sum_by_key(
    unique_keys: np.ndarray, key_indices: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray]:
    sums = {
        name: np.zeros(len(unique_keys), values.dtype)
        for name, values in columns.items()
    }
    for name, values in columns.items():
        np.add.at(sums[name], key_indices, values)
    return {"key": unique_keys, **sums}


def _pack_table_rows(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Pack a shard's entries, sorted by ``key``, into rows of at most ``KEYS_PER_ROW`` keys."""
    starts = np.arange(0, len(columns["key"]), KEYS_PER_ROW)
    offsets = np.append(starts, len(columns["key"]))
    slices = {name: to_list_array(values, offsets) for name, values in columns.items()}
    shard = pa.repeat(requests["shard"][0], len(starts))
    return pa.table({"shard": shard, "start": starts, **slices})


def _build_entries_and_responses(
    part: _ModelTable,
    requests: pa.Table,
    key_indices: np.ndarray,
    **columns: np.ndarray,
) -> pa.Table:
    """Build a shard's table rows, then a response to each request, whose keys are at ``key_indices``.

    Responding while the keys are in memory avoids sending the training text's keys a second time.
    """
    responses = build_replies(
        requests, like="key", answer=columns[part.tally][key_indices]
    )
    return pa.concat_tables(
        [_pack_table_rows(requests, **columns), responses], promote_options="default"
    )


def _count_of_counts(ngrams: DataFrame, max_count: int) -> dict[int, int]:
    """Return the number of n-grams with each count, capping counts at ``max_count + 1``."""
    counts = ngrams.select(F.explode("count").alias("seen"))
    return dict(counts.groupBy(F.least("seen", F.lit(max_count + 1))).count().collect())


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    )


@dataclass
class _Corpus:
    """Stored text blocks and the responses they have received from the model tables so far."""

    blocks: DataFrame
    store: Store
    replies: list[DataFrame] = field(default_factory=list)

    @classmethod
    def of(cls, documents: DataFrame, store: Store) -> _Corpus:
        return cls(
            store(
                build_word_blocks(documents.select("doc_id", "text"), lower_case=True)
            ),
            store,
        )

    def scan(self) -> DataFrame:
        """Return the blocks for a pass that needs no responses."""
        return self.blocks

    def keep(self, responses: DataFrame) -> DataFrame:
        return self.store(responses)

    def receive(self, part: _ModelTable, responses: DataFrame) -> None:
        self.replies.append(self.keep(responses).withColumn("part", F.lit(part.name)))

    def look_up(self, model: KatzModel, parts: Sequence[_ModelTable]) -> None:
        for part in parts[len(self.replies) :]:
            self.receive(part, _look_up(self.blocks, model, part))

    def apply(
        self, func: Callable[[WordBlock, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        responses, results = _union_all(self.replies), []
        for batch_id in range(INSTALMENTS):
            in_batch = F.pmod(F.xxhash64("block"), F.lit(INSTALMENTS)) == batch_id
            batch_df = map_blocks_with_responses(
                self.blocks.filter(in_batch), responses.filter(in_batch), func, schema
            )
            results.append(self.store(batch_df))
        return _union_all(results)


@dataclass(kw_only=True)
class _BucketedCorpus(_Corpus):
    """A corpus bucketed for multiple passes: blocks are not reshuffled, and responses shuffle once."""

    store_bucketed: Callable[[DataFrame, int], DataFrame]
    buckets: int
    splits: int

    def scan(self) -> DataFrame:
        # Most buckets are empty and not worth a task. Sizes are skewed, so use twice the splits.
        return self.blocks.coalesce(2 * self.splits)

    def keep(self, responses: DataFrame) -> DataFrame:
        return self.store_bucketed(
            responses.repartition(self.buckets, "block"), self.buckets
        )

    def apply(
        self, func: Callable[[WordBlock, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        responses = _union_all(self.replies)
        return self.store(
            map_blocks_with_responses(
                self.blocks, responses, func, schema, self.buckets
            )
        )


@contextmanager
def _training_corpus(documents: DataFrame, name: str) -> Iterator[_Corpus]:
    """Yield a corpus with one bucket per task, or unbucketed if that exceeds Spark's bucket limit."""
    spark = documents.sparkSession
    with interim_buckets(spark, name, "block") as store_bucketed:
        # The number of blocks is only known once they are stored.
        with interim_tables(spark) as store:
            unbucketed = _Corpus.of(documents, store)
            blocks_per_batch = math.ceil(unbucketed.blocks.count() / INSTALMENTS)
            num_buckets = INSTALMENTS * bounded_task_count(
                documents, TASKS_PER_GROUP * blocks_per_batch
            )
            if num_buckets > MAX_BUCKETS:
                yield unbucketed
                return
            blocks = store_bucketed(unbucketed.blocks, num_buckets)
            num_splits = max(1, unbucketed.blocks.rdd.getNumPartitions())
        with interim_tables(spark) as store:
            yield _BucketedCorpus(
                blocks,
                store,
                store_bucketed=store_bucketed,
                buckets=num_buckets,
                splits=num_splits,
            )


def _save_and_respond(
    corpus: _Corpus,
    name: str,
    num_shards: int,
    part: _ModelTable,
    requests: DataFrame,
    merged: DataFrame,
) -> DataFrame:
    """Save the entries from ``_build_entries_and_responses`` and route its responses to the corpus."""
    with interim_tables(requests.sparkSession) as store:
        merged, is_response = store(merged), F.col("block").isNotNull()
        entries = merged.filter(~is_response).drop("block", "answer")
        table = save_bucketed(
            entries, f"{name}_{part.name}", "shard", TASKS_PER_GROUP * num_shards
        )
        responses = merged.filter(is_response).select(
            "shard", "block", F.col("answer").alias(part.tally)
        )
        # The responses are already computed, so only the requests' routing columns are needed.
        routes = requests.select("shard", "block", "onward")
        corpus.receive(part, query_shards(routes, num_shards, lambda _: responses))
    return table


def _count_ngrams(corpus: _Corpus, name: str, num_shards: int, order: int) -> DataFrame:
    """Count the n-grams of the given order and save the counts."""
    part = _ngram_table(order)

    def count_block(block: WordBlock) -> pa.Table:
        keys, counts = part.count(block)
        return scatter(block.id, keys, num_shards, key=keys, count=counts)

    def merge_counts(parts: pa.Table) -> pa.Table:
        keys, key_indices = unique_hashes(flatten_column(parts, "key"))
        sums = _sum_by_key(keys, key_indices, count=flatten_column(parts, "count"))
        return _build_entries_and_responses(part, parts, key_indices, **sums)

    counts_schema = "key array<bigint>, count array<bigint>"
    requests = map_blocks(corpus.scan(), count_block, f"{SENT}, {counts_schema}")
    merged = group_by_shard(
        route_to_shards(requests, num_shards), num_shards
    ).applyInArrow(merge_counts, _MERGED.format(counts_schema))
    return _save_and_respond(corpus, name, num_shards, part, requests, merged)


def _compute_backoff_weights(corpus: _Corpus, model: KatzModel) -> DataFrame:
    """Save the total and the backoff weight of each context of the model's highest order.

    The weight needs a sum over the distinct words seen after the context. Each of an n-gram's c
    occurrences adds 1/c of its term, so blocks can pre-aggregate independently even for hot contexts.
    """
    order = model.order
    num_shards = model.shards
    part = _context_table(model.order)

    def aggregate_block(block: WordBlock, responses: pa.Table) -> pa.Table:
        lookups = _LookupResults(block, responses)
        counts = lookups.get(_ngram_table(order), "count")
        sums = _sum_by_key(
            *part.index(block),
            seen=np.ones_like(counts),
            freed=1 - model.discount(order, counts),
            covered=model.probabilities(lookups, order - 1) / counts,
        )
        return scatter(block.id, sums["key"], num_shards, **sums)

    def compute_weights(parts: pa.Table) -> pa.Table:
        columns = {
            name: flatten_column(parts, name) for name in ("seen", "freed", "covered")
        }
        keys, key_indices = unique_hashes(flatten_column(parts, "key"))
        sums = _sum_by_key(keys, key_indices, **columns)
        totals, reserved_mass = _reserve_backoff_mass(sums["seen"], sums["freed"])
        backoffs = reserved_mass / (1 - sums["covered"])
        return _build_entries_and_responses(
            part, parts, key_indices, key=keys, total=totals, backoff=backoffs
        )

    partial_schema = "key array<bigint>, seen array<bigint>, freed array<double>, covered array<double>"
    weights_schema = "key array<bigint>, total array<bigint>, backoff array<double>"
    requests = corpus.apply(aggregate_block, f"{SENT}, {partial_schema}")
    grouped = group_by_shard(route_to_shards(requests, num_shards), num_shards)
    merged = grouped.applyInArrow(compute_weights, _MERGED.format(weights_schema))
    return _save_and_respond(corpus, model.name, num_shards, part, requests, merged)


def _look_up(blocks: DataFrame, model: KatzModel, part: _ModelTable) -> DataFrame:
    """Look up each block's distinct keys in one model table and return the responses.

    The table is not shuffled unless the corpus needs more shards than the model has. In that case
    it is replicated as many times as needed, and each block queries one replica.
    """
    table = blocks.sparkSession.table(f"{model.name}_{part.name}")
    value_schema = table.drop("shard", "start", "key").schema
    num_replicas = math.ceil(
        choose_shard_count(blocks.sparkSession, corpus_size(blocks)) / model.shards
    )

    def build_requests(block: WordBlock) -> pa.Table:
        keys, _ = part.count(block)
        return scatter(block.id, keys, model.shards, key=keys)

    def search_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("start")
        query_keys = flatten_column(requests, "key")
        stored_keys = flatten_column(entries, "key")
        key_indices = np.searchsorted(stored_keys, query_keys)
        key_indices[np.append(stored_keys, 0)[key_indices] != query_keys] = len(
            stored_keys
        )
        values = {
            name: np.append(flatten_column(entries, name), 0)[key_indices]
            for name in value_schema.names
        }
        return build_replies(requests, like="key", **values)

    def handle_requests(requests: DataFrame) -> DataFrame:
        sides = [requests.groupBy("shard"), table.groupBy("shard")]
        if num_replicas > 1:
            salted = requests.withColumn(
                "copy", F.pmod(F.hash("block"), F.lit(num_replicas))
            )
            replicated = table.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            keys = ["shard", "copy"]
            num_tasks = bounded_task_count(
                table, TASKS_PER_GROUP * model.shards * num_replicas
            )
            sides = [
                df.repartition(num_tasks, *keys).groupBy(keys)
                for df in (salted, replicated)
            ]
        return (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(search_shard, f"{REPLIED}, {value_schema.toDDL()}")
        )

    block_requests = map_blocks(blocks, build_requests, f"{SENT}, key array<bigint>")
    return query_shards(block_requests, model.shards, handle_requests, num_replicas)


def _model_tables(order: int) -> Iterator[_ModelTable]:
    """Yield a model's tables in dependency order: each context table needs all earlier tables."""
    yield _ngram_table(1)
    for n in range(2, order + 1):
        yield from (_ngram_table(n), _context_table(n))


def _train(corpus: _Corpus, name: str, order: int, reliable_above: int) -> KatzModel:
    if order < 1 or reliable_above < 1:
        raise ValueError("order and reliable_above must be at least 1")
    spark = corpus.blocks.sparkSession
    num_tokens = corpus_size(corpus.blocks)
    num_shards = choose_shard_count(spark, num_tokens)

    orders = range(1, order + 1)
    tables = [_count_ngrams(corpus, name, num_shards, n) for n in orders]
    frequencies = [_count_of_counts(table, reliable_above + 1) for table in tables]
    discounts = [
        good_turing_discounts(histogram, reliable_above) for histogram in frequencies
    ]
    freed = sum(
        (1 - d) * c * frequencies[0].get(c, 0) for c, d in enumerate(discounts[0], 1)
    )
    scalars = (
        name,
        num_shards,
        num_tokens,
        sum(frequencies[0].values()),
        *_reserve_backoff_mass(num_tokens, freed),
    )

    for n in orders[1:]:
        _compute_backoff_weights(corpus, KatzModel(*scalars, discounts[:n]))

    model = KatzModel(*scalars, discounts)
    parameters = create_literal_df(spark, [astuple(model)[1:]], _PARAMETERS)
    parameters.write.format("parquet").saveAsTable(f"{name}_parameters")
    return model


def _score(corpus: _Corpus, model: KatzModel) -> DataFrame:
    smoothed_total = model.train_tokens + BASE_SMOOTHING * (model.vocabulary_size + 1)

    def score_block(block: WordBlock, responses: pa.Table) -> pa.Table:
        lookups = _LookupResults(block, responses)
        counts = lookups.get(_ngram_table(1), "count")
        starts = lengths_to_offsets(block.lengths + 1)[:-1]
        per_token = {
            "n_known": np.minimum(counts, 1),
            "base_score": np.log10((counts + BASE_SMOOTHING) / smoothed_total),
            "score": np.log10(model.probabilities(lookups, model.order)),
        }
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        ids = block.documents.field("doc_id")
        return pa.table({"doc_id": ids, "n_tokens": block.lengths + 1, **sums})

    corpus.look_up(model, list(_model_tables(model.order)))
    doc_schema = corpus.blocks.schema["documents"].dataType.elementType
    return corpus.apply(score_block, f"{doc_schema.toDDL()}, {SCORES}")


def train_katz(
    documents: DataFrame, name: str, order: int = 2, reliable_above: int = 5
) -> KatzModel:
    """Count every n-gram of ``text`` up to ``order``, and save the model in new tables.

    The tables are ``<name>_ngrams_<n>``, ``<name>_contexts_<n>`` and, written last,
    ``<name>_parameters``. Counts up to ``reliable_above`` are discounted. Null texts are treated as
    empty, and rows are not deduplicated. A model trained on no rows has an empty vocabulary and
    gives every text probability 1. Tables named ``<name>_interim_*`` exist only during training.
    """
    with _training_corpus(documents, name) as corpus:
        return _train(corpus, name, order, reliable_above)


def load_katz(spark: SparkSession, name: str) -> KatzModel:
    """Load the model that ``train_katz`` saved under ``name``."""
    return KatzModel(name, **spark.table(f"{name}_parameters").first().asDict())


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return each input row's ``doc_id`` and ``score``, the log10 probability of its ``text``.

    Also returns ``n_tokens``, ``n_known`` (the number of tokens seen in training) and the baseline
    ``base_score``, the log10 probability under a unigram model with additive smoothing of
    ``BASE_SMOOTHING``. A null text is scored as an empty one, using only its end token.
    """
    with interim_tables(documents.sparkSession) as store:
        return materialize(_score(_Corpus.of(documents, store), model))


def train_and_score(
    training: DataFrame,
    held_out: DataFrame,
    name: str,
    order: int = 2,
    reliable_above: int = 5,
) -> tuple[KatzModel, DataFrame]:
    """Combine ``train_katz`` and ``score_texts``, tokenizing and looking up each text only once."""
    with _training_corpus(training, name) as corpus:
        model = _train(corpus, name, order, reliable_above)
        scores = materialize(_score(corpus, model))
    return model, scores.unionByName(score_texts(held_out, model))
