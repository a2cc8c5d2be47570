"""Sampling of posts for the most frequent nouns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.annotate import distinct_nouns
from wordtide.operators.posts import parse_posts
from wordtide.scaling.groups import top_k
from wordtide.scaling.joins import Lookup
from wordtide.scratch import materialize


def sample_trend_posts(
    messages: DataFrame,
    tags: Lookup,
    *,
    top: int = 100,
    per_noun: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``per_noun`` posts for each of the ``top`` nouns by number of ``posts``.

    Each noun's posts are ordered by a hash, so the sample does not depend on partitioning. Only
    ids are shuffled; text is fetched at the end for at most ``top * per_noun`` sampled posts.
    """
    messages = messages.select("delivery_id", "value")
    post_nouns = materialize(distinct_nouns(parse_posts(messages).drop("lang"), tags))
    counts = post_nouns.groupBy("noun").agg(F.count("*").alias("posts"))
    top_nouns = counts.orderBy(F.desc("posts"), "noun").limit(top)
    sample_hash = F.xxhash64(F.lit(seed), "noun", "delivery_id")
    candidates = post_nouns.join(F.broadcast(top_nouns), "noun")
    sample = materialize(
        top_k(candidates, ["noun"], [sample_hash, F.col("delivery_id")], per_noun)
    )

    # Filter on literal ids so the predicate is pushed down and the scan skips nearly all messages.
    sampled_ids = [row.delivery_id for row in sample.take(top * per_noun)]
    sampled_posts = parse_posts(messages.filter(F.col("delivery_id").isin(sampled_ids)))
    sample_with_text = sampled_posts.join(F.broadcast(sample), "delivery_id")
    return sample_with_text.select("noun", "delivery_id", "posts", "text")
