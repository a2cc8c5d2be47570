"""Trend aggregations over posts, windowed by ``publish_time``.

Unless stated otherwise, every occurrence is counted, including those in duplicate deliveries, and
terms are not normalized.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import clock, text
from wordtide.functions import sentiment as measures
from wordtide.functions.arrays import bind, split_into_runs
from wordtide.functions.clock import HOUR, MINUTE, TREND_WINDOW, TREND_ZONE
from wordtide.functions.tags import NOUN, is_noun, is_trend_term
from wordtide.operators.annotate import (
    document_keys,
    filter_noun_tokens,
    group_tokens_by_document,
    tag_tokens,
    tokenize,
    explode_item_counts,
    add_sentiment_weights,
)
from wordtide.operators.windows import with_local_date, select_with_window_start
from wordtide.operators.words import count_values
from wordtide.scaling.groups import sum_by
from wordtide.scaling.joins import Lookup


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, grouped by the documents' non-text columns."""
    return count_values(tokenize(documents), *document_keys(documents), "token")


def filter_trend_terms(tokens: DataFrame, tags: Lookup) -> DataFrame:
    """Filter tokens to trend terms, replacing the ``token`` column with ``tag`` and ``term``."""
    terms = tag_tokens(tokens, tags).filter(is_trend_term(F.col("tag"), F.col("token")))
    token_index = tokens.columns.index("token")
    cols_before = tokens.columns[:token_index]
    cols_after = tokens.columns[token_index + 1 :]
    return terms.select(*cols_before, "tag", F.col("token").alias("term"), *cols_after)


def term_trends(
    posts: DataFrame,
    tags: Lookup,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> DataFrame:
    """Count nouns and adjectives per window, returning ``date``, ``tag``, ``term``, ``count``.

    Tokens are aggregated before tagging, so the lexicon lookup and fallback heuristics run once
    per window and distinct token instead of once per occurrence.
    """
    return with_local_date(
        filter_trend_terms(
            count_tokens(select_with_window_start(posts, size, "text")), tags
        ),
        zone,
    )


def noun_counts(posts: DataFrame, tags: Lookup, size: timedelta) -> DataFrame:
    """Count nouns per window, returning ``window_start``, ``noun``, ``count``."""
    return filter_noun_tokens(
        count_tokens(select_with_window_start(posts, size, "text")), tags
    )


def select_trends_for_tag(trends: DataFrame, tag: str) -> DataFrame:
    """Filter ``term_trends`` to one tag, renaming ``term`` to its table's ``noun`` or ``adj``."""
    return (
        trends.filter(F.col("tag") == tag)
        .drop("tag")
        .withColumnRenamed("term", tag.lower())
    )


def trends_by_language(
    posts: DataFrame,
    tags: Lookup,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> DataFrame:
    """Compute ``term_trends`` per ``lang``, after lowercasing the language and text."""
    lowercased = posts.withColumns({"lang": F.lower("lang"), "text": F.lower("text")})
    return with_local_date(
        filter_trend_terms(
            count_tokens(select_with_window_start(lowercased, size, "lang", "text")),
            tags,
        ),
        zone,
    )


def sliding_counts(counts: DataFrame, size: timedelta, slide: timedelta) -> DataFrame:
    """Roll up ``noun_counts`` per ``slide`` interval into sliding windows of ``size``.

    Exploding pre-aggregated counts into each window is much cheaper than exploding raw occurrences.
    """
    if size % slide or size < slide:
        raise ValueError(
            f"A window of {size} is not a whole number of steps of {slide}"
        )
    start = F.col("window_start")
    window_starts = F.array(
        *(clock.shift(start, -step * slide) for step in range(size // slide))
    )
    totals = sum_by(
        counts.withColumn("window_start", F.explode(window_starts)),
        "window_start",
        "noun",
    )
    return totals.select(
        start, clock.shift(start, size).alias("window_end"), "noun", "count"
    )


def hashtag_trends(posts: DataFrame, size: timedelta = 5 * MINUTE) -> DataFrame:
    """Count ``uses``, ``posts`` and distinct ``accounts`` per window and full hashtag."""
    with_hashtags = posts.withColumn("items", text.hashtags(F.col("text")))
    return (
        explode_item_counts(
            select_with_window_start(with_hashtags, size, "account_id", "items")
        )
        .groupBy("window_start", F.col("item").alias("hashtag"))
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("posts").alias("posts"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def emoticon_trends(
    posts: DataFrame, size: timedelta = TREND_WINDOW, zone: str = TREND_ZONE
) -> DataFrame:
    """Count emoji and text emoticons per window, returning ``date``, ``emoticon``, ``count``."""
    emoticons = posts.withColumn("emoticon", F.explode(text.emoticons(F.col("text"))))
    counts = count_values(
        select_with_window_start(emoticons, size, "emoticon"),
        "window_start",
        "emoticon",
    )
    return with_local_date(counts, zone)


def noun_phrase_trends(
    posts: DataFrame, tags: Lookup, size: timedelta = HOUR
) -> DataFrame:
    """Return the ``count`` and number of ``posts`` per window and lowercased noun phrase.

    A phrase is a run of nouns plus any adjectives directly before it, at least two tokens in total.
    """
    documents = select_with_window_start(posts, size, "delivery_id", "text")
    term = F.struct(
        "pos", (F.col("tag") == NOUN).alias("is_noun"), F.lower("term").alias("word")
    )
    term_lists = (
        filter_trend_terms(tokenize(documents), tags)
        .groupBy(*document_keys(documents))
        .agg(F.sort_array(F.collect_list(term)).alias("terms"))
    )
    phrases = term_lists.select(
        "window_start", bind(F.col("terms"), _extract_phrases).alias("items")
    )
    return (
        explode_item_counts(phrases)
        .groupBy("window_start", F.col("item").alias("phrase"))
        .agg(F.sum("uses").alias("count"), F.sum("posts").alias("posts"))
    )


def _extract_phrases(terms: Column) -> Column:
    def is_phrase_boundary(previous: Column, current: Column) -> Column:
        return (current["pos"] > previous["pos"] + 1) | (
            previous["is_noun"] & ~current["is_noun"]
        )

    def is_phrase(run: Column) -> Column:
        return (F.size(run) > 1) & F.array_contains(run["is_noun"], True)

    runs = F.filter(split_into_runs(terms, is_phrase_boundary), is_phrase)
    return F.transform(runs, lambda run: F.array_join(run["word"], " "))


def account_concentration(
    posts: DataFrame, tags: Lookup, size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the number of accounts, the most active account and its share per window and noun."""
    documents = select_with_window_start(
        posts.dropna(subset="account_id"), size, "account_id", "text"
    )
    nouns = filter_noun_tokens(tokenize(documents), tags)
    top_account = F.min(
        F.struct((-F.col("count")).alias("negated_count"), "account_id")
    )
    return (
        count_values(nouns, "window_start", "noun", "account_id")
        .groupBy("window_start", "noun")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("accounts"),
            top_account.alias("top"),
        )
        .withColumn("top_account_id", F.col("top.account_id"))
        .withColumn("top_share", -F.col("top.negated_count") / F.col("count"))
        .drop("top")
    )


def noun_sentiment(
    posts: DataFrame, tags: Lookup, weights: Lookup, size: timedelta = HOUR
) -> DataFrame:
    """Aggregate post sentiment per window and noun, counting each post once per noun."""
    documents = select_with_window_start(posts, size, "delivery_id", "text")
    tokens = add_sentiment_weights(tag_tokens(tokenize(documents), tags), weights)
    noun = F.when(is_noun(F.col("tag"), F.col("token")), F.col("token"))
    return (
        group_tokens_by_document(
            documents, tokens, noun.isNotNull() | F.col("weight").isNotNull()
        )
        .agg(
            F.collect_set(noun).alias("nouns"),
            *measures.weight_aggregates(F.col("weight")),
        )
        .withColumn("noun", F.explode("nouns"))
        .groupBy("window_start", "noun")
        .agg(*measures.sentiment_aggregates())
        .select(
            "window_start",
            "noun",
            "posts",
            "positive_posts",
            "negative_posts",
            measures.polarity(),
        )
    )


def retag_corrections(
    posts: DataFrame,
    old_tags: Lookup,
    new_tags: Lookup,
    size: timedelta = TREND_WINDOW,
    zone: str = TREND_ZONE,
) -> DataFrame:
    """Return the trend rows that differ between two lexicons, with ``old_count`` and ``new_count``.

    Tokens are counted once for both lexicons, since retagging moves a term's entire count.
    """
    counts = count_tokens(select_with_window_start(posts, size, "text"))
    tagged = tag_tokens(counts, old_tags).withColumnRenamed("tag", "old_tag")
    retagged = tag_tokens(tagged, new_tags)
    count = F.col("count")
    zero = F.lit(0).cast("bigint")

    def build_correction(tag_col: str, old_count: Column, new_count: Column) -> Column:
        return F.struct(
            F.col(tag_col).alias("tag"),
            old_count.alias("old_count"),
            new_count.alias("new_count"),
        )

    correction_pair = F.array(
        build_correction("old_tag", count, zero), build_correction("tag", zero, count)
    )
    corrections = (
        retagged.filter(F.col("old_tag") != F.col("tag"))
        .select("window_start", F.col("token").alias("term"), F.inline(correction_pair))
        .filter(is_trend_term(F.col("tag"), F.col("term")))
    )
    return with_local_date(corrections, zone).select(
        "date", "tag", "term", "old_count", "new_count"
    )
