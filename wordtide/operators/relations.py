"""Word and post relationships: co-occurrence, clustering, sentiment propagation, reply threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import sentiment as measures
from wordtide.functions.tags import ADJ, is_noun
from wordtide.operators.annotate import (
    filter_noun_tokens,
    group_tokens_by_document,
    tag_tokens,
    tokenize,
    aggregate_document_sentiment,
)
from wordtide.operators.posts import message_field, parse_posts
from wordtide.scaling import graphs
from wordtide.scaling.baskets import (
    frequent_pairs,
    members,
    deduplicate_baskets,
    assign_item_ids,
    partner_counts,
    decode_item_pairs,
    with_support,
)
from wordtide.scaling.groups import first_per_group, with_group_total, with_share
from wordtide.scaling.joins import (
    Lookup,
    fits_broadcast,
    salted_join,
    hint_shuffle_join,
)
from wordtide.scratch import materialize


def adjective_noun_pairs(posts: DataFrame, tags: Lookup) -> DataFrame:
    """Count adjacent ``adj``, ``noun`` pairs and compute each adjective's ``share`` per noun."""
    tagged_tokens = tag_tokens(tokenize(posts.select("text"), lookahead=2), tags)
    bigram_counts = (
        tagged_tokens.filter((F.col("tag") == ADJ) & (F.size("ahead") == 2))
        .groupBy(F.lower("token").alias("adj"), F.get("ahead", 1).alias("token"))
        .count()
    )
    pairs = (
        filter_noun_tokens(bigram_counts, tags)
        .groupBy(F.lower("noun").alias("noun"), "adj")
        .agg(F.sum("count").alias("count"))
    )
    return with_share(materialize(pairs), ["noun"], "count", spread_by="adj")


def _baskets(posts: DataFrame, tags: Lookup, item: Column) -> DataFrame:
    """Collect each post's distinct ``items``. Posts with no items produce an empty basket."""
    documents = posts.select("delivery_id", "text")
    tokens = tag_tokens(tokenize(documents, keep_empty=True), tags)
    items = F.sort_array(F.collect_set(item)).alias("items")
    return group_tokens_by_document(documents, tokens, item.isNotNull()).agg(items)


def _noun_baskets(posts: DataFrame, tags: Lookup) -> DataFrame:
    noun = F.when(is_noun(F.col("tag"), F.col("token")), F.col("token"))
    return deduplicate_baskets(_baskets(posts, tags, noun))


def noun_cooccurrence(
    posts: DataFrame, tags: Lookup, min_support: int = 3
) -> DataFrame:
    """Return noun pairs that co-occur in at least ``min_support`` posts, with their ``lift``."""
    baskets = _noun_baskets(posts, tags)
    total_posts = baskets.agg(F.sum("weight")).scalar()
    support_product = F.col("a.support").cast("double") * F.col("b.support")
    noun_ids = assign_item_ids(baskets, min_support)
    pairs = frequent_pairs(with_support(baskets, min_support, noun_ids), min_support)
    return decode_item_pairs(pairs, noun_ids).select(
        F.col("a.item").alias("noun_a"),
        F.col("b.item").alias("noun_b"),
        F.col("weight").alias("shared_posts"),
        F.col("a.support").alias("posts_a"),
        F.col("b.support").alias("posts_b"),
        (F.col("weight").cast("double") * total_posts / support_product).alias("lift"),
    )


def noun_centrality(
    posts: DataFrame,
    tags: Lookup,
    min_support: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run weighted PageRank on the graph of nouns co-occurring in ``min_support`` or more posts."""
    pairs = frequent_pairs(
        with_support(_noun_baskets(posts, tags), min_support), min_support
    )
    edges = pairs.withColumns({endpoint: F.col(endpoint)["item"] for endpoint in "ab"})
    ranks = graphs.page_rank(edges, iterations, damping)
    return ranks.select(
        F.col("node").alias("noun"), "strength", F.col("rank").alias("centrality")
    )


def cluster_nouns(cooccurrence: DataFrame, max_inverse_jaccard: int = 10) -> DataFrame:
    """Cluster nouns into connected components, with the minimum noun as the ``story`` label.

    Two nouns share an edge if the Jaccard similarity of their sets of posts is at least
    ``1 / max_inverse_jaccard``.
    """
    union_size = F.col("posts_a") + F.col("posts_b") - F.col("shared_posts")
    edges = cooccurrence.filter(
        max_inverse_jaccard * F.col("shared_posts") >= union_size
    )
    components = graphs.connected_components(
        edges.withColumnsRenamed({"noun_a": "a", "noun_b": "b"})
    )
    clusters = components.select(
        F.col("node").alias("noun"), F.col("component").alias("story")
    )
    return with_group_total(
        clusters, ["story"], F.lit(1), "story_size", spread_by="noun"
    )


def propagate_sentiment(
    posts: DataFrame, tags: Lookup, weights: Lookup, iterations: int = 10
) -> DataFrame:
    """Estimate a ``positivity`` from 0 to 1 for adjectives missing from the sentiment lexicon.

    Each starts at a neutral 0.5 and is iteratively set to the mean of its ``neighbours``, the
    adjectives it co-occurs with. Adjectives in the lexicon act as seeds with a fixed weight.
    """
    adjective = F.when(F.col("tag") == ADJ, F.lower("token"))
    baskets = deduplicate_baskets(
        _baskets(posts, tags, adjective).filter(F.size("items") > 1)
    )
    basket_items = weights.attach(
        members(baskets).withColumnRenamed("weight", "copies"), F.col("item")
    )
    # Values are offsets from neutral, so an adjective that no seed reaches stays exactly neutral.
    basket_items = basket_items.select(
        "basket",
        "size",
        "item",
        (F.col("weight") / (2 * measures.FULL_WEIGHT)).alias("seed"),
        F.col("copies").alias("weight"),
    )
    return (
        graphs.propagate_values(basket_items, iterations)
        .join(hint_shuffle_join(partner_counts(baskets)), "item")
        .select(
            F.col("item").alias("adj"),
            F.col("partners").alias("neighbours"),
            (0.5 + F.col("value")).alias("positivity"),
        )
    )


def summarize_reply_threads(messages: DataFrame, weights: Lookup) -> DataFrame:
    """Return each thread's ``root_id``, number of ``posts``, ``depth`` and overall ``polarity``.

    Posts are deduplicated to their first delivery. A post is a root if it is not a reply or its
    parent is missing from the input. Roots without replies and reply cycles are excluded.
    """
    deliveries = parse_posts(
        messages.select("delivery_id", "value"),
        node=message_field("id_str"),
        parent=message_field("in_reply_to_status_id_str"),
    )
    scored = aggregate_document_sentiment(
        deliveries.drop("lang").dropna(subset="node"), weights
    )
    posts = materialize(
        first_per_group(scored, ["node"], [F.asc("delivery_id")]).drop("delivery_id")
    )

    # Pre-aggregate replies by parent. Only posts that have replies then take part in the root
    # traversal, and a post with a million replies is a single row.
    reply_totals = (
        posts.dropna(subset="parent")
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.count("*").alias("replies"),
            F.sum("weight_sum").alias("reply_sum"),
            F.sum("abs_weight_sum").alias("abs_reply_sum"),
        )
    )
    parents = materialize(posts.join(hint_shuffle_join(reply_totals), "node"))
    can_broadcast = fits_broadcast(parents)
    parent_ids = parents.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    parents = materialize(
        salted_join(
            parents,
            parent_ids,
            "parent",
            spread_by="node",
            small=can_broadcast,
            how="left",
        )
    )

    def sum_over_thread(post_col: str, reply_col: str) -> Column:
        root_contribution = F.when(F.col("root").isNull(), F.col(post_col)).otherwise(0)
        return F.sum(F.col(reply_col) + root_contribution).alias(post_col)

    node_roots = graphs.find_roots(parents.filter("has_parent"), small=can_broadcast)
    return (
        parents.join(hint_shuffle_join(node_roots), "node", "left")
        .filter(F.col("root").isNotNull() | F.col("has_parent").isNull())
        .groupBy(F.coalesce("root", "node").alias("root_id"))
        .agg(
            (F.sum("replies") + 1).alias("posts"),
            (F.coalesce(F.max("steps"), F.lit(0)) + 1).cast("int").alias("depth"),
            sum_over_thread("weight_sum", "reply_sum"),
            sum_over_thread("abs_weight_sum", "abs_reply_sum"),
        )
        .select("root_id", "posts", "depth", measures.polarity())
    )
