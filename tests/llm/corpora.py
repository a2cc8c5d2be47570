"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.scratch import create_literal_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Word ",
    "no break   İ É 😀 \x00 \x1f",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str | None, *, lower_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER) if lower_case else text
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_documents(texts: Iterable[str | None], seed: int = 0) -> list[Document]:
    """Append the edge-case texts twice and assign unique random ids, which may be negative."""
    texts = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(
        zip(random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document], *extra_columns: str
) -> DataFrame:
    """Create a three-partition documents DataFrame, filling each extra column with its own name."""
    df = create_literal_df(spark, documents, "doc_id bigint, text string").repartition(
        3
    )
    return df.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def reference_connected_components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node id in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
