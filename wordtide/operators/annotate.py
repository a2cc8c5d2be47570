"""Tokenization, part-of-speech tagging and sentiment scoring for DataFrames of text.

A *document* is a row with a ``text`` column. Its other columns are passed through; for operators
that return one row per document they must form a unique key that Spark can group by.

Texts are exploded into tokens, joined to the lexicons and aggregated by document. Tokens are never
shuffled: only the original text or a few per-document aggregates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wordtide.functions import sentiment as measures
from wordtide.functions import text
from wordtide.functions.arrays import collect_in_order, evaluate_once
from wordtide.functions.tags import ADJ, NOUN, guess_tag, is_noun
from wordtide.scaling.joins import Lookup, get_shuffle_partitions


def document_keys(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "text"]


def repartition_by_document(documents: DataFrame) -> DataFrame:
    """Repartition by document key up front to avoid shuffling the much larger token lists later.

    Documents that are already partitioned this way are not shuffled again.
    """
    num_partitions = max(
        get_shuffle_partitions(documents),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    return documents.repartition(num_partitions, *document_keys(documents))


def tokenize(
    documents: DataFrame,
    *,
    offsets: bool = False,
    lookahead: int = 0,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per ``token``, in its original case, with its 0-based position ``pos``.

    ``offsets`` adds ``begin_offset`` in UTF-16 code units. ``lookahead`` adds ``ahead``, an array
    of up to that many tokens starting at the current one. With ``keep_empty``, a document without
    tokens yields one row with null token columns, so later aggregations still include it.
    """
    keys = document_keys(documents)
    array_cols = {"all_tokens": text.tokens(F.col("text"))}
    extra_cols = []
    if offsets:
        array_cols["all_offsets"] = text.token_offsets(F.col("text"))
        extra_cols.append(F.get("all_offsets", "pos").alias("begin_offset"))
    if lookahead:
        extra_cols.append(
            F.slice("all_tokens", F.col("pos") + 1, lookahead).alias("ahead")
        )
    # With a non-outer explode, Spark infers a filter for empty arrays, which would tokenize twice.
    exploded = documents.withColumns(array_cols).select(
        "*", F.posexplode_outer("all_tokens").alias("pos", "token")
    )
    tokens = exploded.select(*keys, "pos", "token", *extra_cols)
    return tokens if keep_empty else tokens.filter(F.col("token").isNotNull())


def tag_tokens(tokens: DataFrame, tags: Lookup) -> DataFrame:
    """Add a ``tag`` by looking up the lowercased ``token``, falling back to a heuristic guess.

    Tagging is context-free, so it works on aggregated token counts as well as individual tokens.
    """
    lower_token = F.col("_folded")
    fallback_tag = F.when(lower_token.isNotNull(), guess_tag(lower_token))
    joined = tags.attach(tokens.withColumn("_folded", F.lower("token")), lower_token)
    return joined.select(
        *tokens.columns, evaluate_once(F.coalesce("tag", fallback_tag)).alias("tag")
    )


def add_sentiment_weights(tokens: DataFrame, weights: Lookup) -> DataFrame:
    """Add the sentiment ``weight`` of each lowercased ``token``, or null if not in the lexicon."""
    return weights.attach(tokens, F.lower("token"))


def filter_noun_tokens(tokens: DataFrame, tags: Lookup) -> DataFrame:
    """Filter to nouns, excluding noise tokens, and rename ``token`` to ``noun``."""
    nouns = tag_tokens(tokens, tags).filter(is_noun(F.col("tag"), F.col("token")))
    return nouns.drop("tag").withColumnRenamed("token", "noun")


def distinct_nouns(documents: DataFrame, tags: Lookup) -> DataFrame:
    """Return one row per distinct ``noun`` in each document, without a shuffle."""
    token = F.explode(F.array_distinct(text.tokens(F.col("text"))))
    return filter_noun_tokens(documents.withColumn("token", token).drop("text"), tags)


def group_tokens_by_document(
    documents: DataFrame, tokens: DataFrame, condition: Column
) -> GroupedData:
    """Filter tokens by ``condition`` and group them by document.

    Spark sorts the input rows of list and set aggregations, so filtering first saves most of the
    work. Each document's first row is always kept so that the document appears in the result.
    """
    is_first = F.coalesce("pos", F.lit(0)) == 0
    return tokens.filter(is_first | condition).groupBy(*document_keys(documents))


def _term_list_aggregates() -> list[Column]:
    return [
        collect_in_order(F.col("token"), F.col("pos"), F.col("tag") == tag).alias(name)
        for name, tag in (("nouns", NOUN), ("adjs", ADJ))
    ]


def collect_terms(documents: DataFrame, tags: Lookup) -> DataFrame:
    """Collect each document's ``nouns`` and ``adjs`` in order, keeping duplicates and noise."""
    tagged = tag_tokens(
        tokenize(repartition_by_document(documents), keep_empty=True), tags
    )
    return group_tokens_by_document(
        documents, tagged, F.col("tag").isin(NOUN, ADJ)
    ).agg(*_term_list_aggregates())


def terms_by_tag(documents: DataFrame, tags: Lookup) -> DataFrame:
    """Return one row per document and ``tag`` (NOUN, ADJ) with a possibly empty ``terms`` array."""
    term_lists = collect_terms(documents, tags).withColumnsRenamed(
        {"nouns": NOUN, "adjs": ADJ}
    )
    return term_lists.unpivot(document_keys(documents), [NOUN, ADJ], "tag", "terms")


def _to_term_rows(tagged: DataFrame) -> DataFrame:
    return tagged.drop("pos", "tag").withColumnRenamed("token", "term")


def noun_terms(tagged: DataFrame) -> DataFrame:
    """Return the nouns among tagged tokens as ``term`` rows, excluding noise, without a shuffle."""
    return _to_term_rows(tagged.filter(is_noun(F.col("tag"), F.col("token"))))


def adjective_terms(tagged: DataFrame) -> DataFrame:
    """Return the adjectives among tagged tokens as ``term`` rows. No noise filter applies."""
    return _to_term_rows(tagged.filter(F.col("tag") == ADJ))


def aggregate_document_sentiment(documents: DataFrame, weights: Lookup) -> DataFrame:
    """Compute ``matches``, ``weight_sum`` and ``abs_weight_sum`` per document, 0 if no match."""
    weighted_tokens = add_sentiment_weights(
        tokenize(documents, keep_empty=True), weights
    )
    return weighted_tokens.groupBy(*document_keys(documents)).agg(
        *measures.weight_aggregates(F.col("weight"))
    )


def sentiment(documents: DataFrame, weights: Lookup) -> DataFrame:
    """Compute ``matches``, ``polarity``, ``score`` and ``magnitude`` per document."""
    return aggregate_document_sentiment(documents, weights).select(
        *document_keys(documents),
        "matches",
        measures.polarity(),
        measures.score(),
        measures.magnitude(),
    )


def analyze(documents: DataFrame, tags: Lookup, weights: Lookup) -> DataFrame:
    """Return one row per document with ``nouns``, ``adjs``, ``emoticons`` and ``polarity``.

    ``emoticons`` is a reserved field and is always empty; use ``trends.emoticon_trends`` to
    count emoticons.
    """
    tokens = tokenize(repartition_by_document(documents), keep_empty=True)
    tokens = add_sentiment_weights(tag_tokens(tokens, tags), weights)
    return (
        group_tokens_by_document(
            documents,
            tokens,
            F.col("tag").isin(NOUN, ADJ) | F.col("weight").isNotNull(),
        )
        .agg(*_term_list_aggregates(), *measures.weight_aggregates(F.col("weight")))
        .select(
            *document_keys(documents),
            "nouns",
            "adjs",
            F.array().cast("array<string>").alias("emoticons"),
            measures.polarity(),
        )
    )


def explode_item_counts(
    df: DataFrame, distinct_items: Column | None = None
) -> DataFrame:
    """Explode each post's ``items`` array into rows of ``item``, ``uses`` and ``posts``.

    Summing ``uses`` gives an item's occurrences, and summing ``posts`` gives the number of posts
    containing it. Items are deduplicated within each row, by default with ``array_distinct``,
    because counting distinct IDs would shuffle one row per post and item.
    """
    keys = [name for name in df.columns if name != "items"]
    if distinct_items is None:
        distinct_items = F.array_distinct("items")

    def build_count_struct(values: Column, uses: int, posts: int) -> Column:
        count_cols = F.lit(uses).alias("uses"), F.lit(posts).alias("posts")
        return F.struct(values.alias("values"), *count_cols)

    count_structs = F.array(
        build_count_struct(F.col("items"), 1, 0),
        build_count_struct(distinct_items, 0, 1),
    )
    item_lists = df.select(*keys, F.inline(count_structs))
    return item_lists.select(*keys, F.explode("values").alias("item"), "uses", "posts")
