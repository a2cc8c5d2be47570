"""Gazetteer-based named entity recognition and full document annotation.

A *mention* is a token sequence that equals a gazetteer phrase when lowercased. Only the longest
match at each start position is kept; matches with different start positions may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import sentiment as measures
from wordtide.functions.arrays import bind, collect_in_order, partition_point, tally
from wordtide.functions.tags import ADJ
from wordtide.operators.annotate import (
    repartition_by_document,
    document_keys,
    tag_tokens,
    tokenize,
    add_sentiment_weights,
)
from wordtide.operators.lexicons import Gazetteer
from wordtide.scaling.baskets import tiled_pairs
from wordtide.scaling.groups import top_k
from wordtide.scaling.joins import Lookup


def match_phrases(
    documents: DataFrame, gazetteer: Gazetteer, *, offsets: bool = False
) -> DataFrame:
    """Return token rows with the ``length``, ``name`` and ``type`` of phrases starting there.

    Only the phrase lengths that the gazetteer lists for a token are tried, so most tokens need a
    single lookup. Each additional length adds a row with a null ``token``, so tags and sentiment
    can be computed from the same rows without double counting.
    """
    tokens = tokenize(
        documents, offsets=offsets, lookahead=gazetteer.longest, keep_empty=True
    )
    candidates = gazetteer.lengths_by_first_token.attach(
        tokens, F.lower("token")
    ).select(*tokens.columns, F.posexplode_outer("lengths").alias("attempt", "length"))
    ngram = F.slice("ahead", 1, F.col("length"))
    phrase = F.when(
        F.col("length") <= F.size("ahead"), F.lower(F.array_join(ngram, " "))
    )
    return (
        gazetteer.phrases.attach(candidates, phrase)
        .withColumn(
            "token", F.when(F.coalesce("attempt", F.lit(0)) == 0, F.col("token"))
        )
        .drop("ahead", "attempt")
    )


def _match() -> Column:
    """Return the match struct for a ``match_phrases`` row, or null if nothing matched."""
    match = F.struct("pos", "length", F.struct("name", "type").alias("entity"))
    return F.when(F.col("name").isNotNull(), match)


def collect_mentions(match: Column | None = None) -> Column:
    """Aggregate ``match_phrases`` rows into a ``mentions`` array.

    Each element is a struct of ``pos``, ``length`` and ``entity``. Pass ``match`` if the rows
    already have such a struct column.
    """
    matches = F.sort_array(F.collect_list(_match() if match is None else match))

    def keep_longest_per_start(sorted_matches: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda m, i: ~m["pos"].eqNullSafe(F.get(sorted_matches, i + 1)["pos"]),
        )

    return bind(matches, keep_longest_per_start).alias("mentions")


def _entity_list() -> Column:
    return F.transform(
        tally(F.col("mentions.entity")),
        lambda entry: entry["value"].withField("mentions", entry["count"]),
    )


def entities(
    documents: DataFrame, gazetteer: Gazetteer, weights: Lookup | None = None
) -> DataFrame:
    """Return ``name``, ``type``, ``mentions`` and ``salience`` per document and entity.

    Salience is the entity's share of the document's mentions. If ``weights`` is given, each row
    also includes its document's sentiment weight aggregates, computed in the same pass.
    """
    tokens = match_phrases(documents, gazetteer)
    is_relevant = F.col("name").isNotNull()
    weight_aggs = []
    if weights is not None:
        tokens = add_sentiment_weights(tokens, weights)
        weight_aggs = measures.weight_aggregates(F.col("weight"))
        is_relevant |= F.col("weight").isNotNull()
    doc_mentions = (
        tokens.filter(is_relevant)
        .groupBy(*document_keys(documents))
        .agg(collect_mentions(), *weight_aggs)
    )
    passthrough_cols = [name for name in doc_mentions.columns if name != "mentions"]
    return (
        doc_mentions.withColumn("total", F.size("mentions"))
        .select(*passthrough_cols, "total", F.inline(_entity_list()))
        .select(
            *passthrough_cols,
            "name",
            "type",
            "mentions",
            F.expr("mentions / total").alias("salience"),
        )
    )


def annotate(
    documents: DataFrame, tags: Lookup, weights: Lookup, gazetteer: Gazetteer
) -> DataFrame:
    """Return one row per document with tagged ``tokens`` and offsets, sentiment and ``entities``.

    Every step accepts any string, so no input text can fail the job. Null or empty text produces
    empty arrays and zeros.
    """
    keys = document_keys(documents)
    tokens = match_phrases(repartition_by_document(documents), gazetteer, offsets=True)
    tokens = add_sentiment_weights(tag_tokens(tokens, tags), weights)
    token_struct = F.when(
        F.col("token").isNotNull(), F.struct("token", "tag", "begin_offset")
    )
    return (
        # Build the structs in a projection to use codegen; an aggregate would interpret them.
        tokens.select(
            *keys,
            _match().alias("_match"),
            "weight",
            token_struct.alias("token"),
            "pos",
        )
        .groupBy(*keys)
        .agg(
            collect_in_order(F.col("token"), F.col("pos"), F.isnotnull("token")).alias(
                "tokens"
            ),
            collect_mentions(F.col("_match")),
            *measures.weight_aggregates(F.col("weight")),
        )
        .select(
            *keys,
            "tokens",
            measures.polarity(),
            measures.score(),
            measures.magnitude(),
            _entity_list().alias("entities"),
        )
    )


def _with_nearby_adjectives(mention: Column, reach: int) -> Column:
    """Return the mention's entity with a ``near`` array of adjectives within ``reach`` tokens.

    The row's ``adjectives`` column must be sorted by position.
    """
    adjectives = F.col("adjectives")
    start = mention["pos"]
    end = mention["pos"] + mention["length"]
    first_index = partition_point(adjectives, lambda word: word["pos"] < start - reach)
    nearby_adjectives = F.filter(
        F.slice(adjectives, first_index + 1, mention["length"] + 2 * reach),
        lambda word: (word["pos"] < start) | word["pos"].between(end, end + reach - 1),
    )
    return mention["entity"].withField("near", nearby_adjectives["adj"])


def entity_descriptors(
    documents: DataFrame,
    tags: Lookup,
    gazetteer: Gazetteer,
    *,
    reach: int = 5,
    top: int = 5,
) -> DataFrame:
    """Return each entity's ``top`` adjectives by frequency within ``reach`` tokens of a mention."""
    is_adjective = F.col("tag") == ADJ
    adjective = F.when(is_adjective, F.struct("pos", F.lower("token").alias("adj")))
    counts = (
        tag_tokens(match_phrases(documents, gazetteer), tags)
        .filter(is_adjective | F.col("name").isNotNull())
        .groupBy(*document_keys(documents))
        .agg(
            F.sort_array(F.collect_list(adjective)).alias("adjectives"),
            collect_mentions(),
        )
        .select(
            F.inline(
                F.transform(
                    "mentions", lambda mention: _with_nearby_adjectives(mention, reach)
                )
            )
        )
        .select("name", "type", F.explode("near").alias("adj"))
        .groupBy("name", "type", "adj")
        .count()
    )
    top_adjectives = top_k(
        counts, ["name", "type"], [F.desc("count"), F.asc("adj")], top
    )
    return top_adjectives.select("name", "type", "rank", "adj", "count")


def entity_comentions(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return post and account counts and first/last seen times for co-occurring entity pairs.

    Posts are pre-aggregated by account and entity set before pairs are generated, so duplicate
    posts add no pairing cost.
    """
    documents = posts.select("delivery_id", "account_id", "publish_time", "text")
    baskets = (
        match_phrases(documents, gazetteer)
        .filter(F.col("name").isNotNull())
        .groupBy(*document_keys(documents))
        .agg(collect_mentions())
        .withColumn("items", F.sort_array(F.array_distinct("mentions.entity")))
        .groupBy("items", "account_id")
        .agg(
            F.count("*").alias("posts"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    pair_cols = [
        F.col(side)[field].alias(f"{field}_{side}")
        for side in "ab"
        for field in ("name", "type")
    ]
    return (
        tiled_pairs(baskets)
        .groupBy(*pair_cols)
        .agg(
            F.sum("posts").alias("posts"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
