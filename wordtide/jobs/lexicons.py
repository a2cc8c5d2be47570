"""Lexicon maintenance jobs: validation, merging edits and induction from labelled data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators import lexicons
from wordtide.operators.quality import require_none
from wordtide.sources.tables import Layout, Table, partition_by_hash, ensure_table

EDITED_LEXICON_LAYOUT = Layout(
    "term string, tag string, edit_id bigint, edited_at timestamp",
    partition_by_hash("term"),
)
INDUCED_LEXICON_LAYOUT = Layout(
    "term string, tag string, occurrences bigint, confidence double"
)


def validate_lexicons(
    tables: Mapping[str, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Return the problems found in the lexicons.

    With ``strict``, duplicate or conflicting entries raise ``CheckFailed``.
    """
    problems = lexicons.find_lexicon_problems(tables)
    if strict:
        ambiguous = problems.filter(F.col("problem").isin("repeated", "conflict"))
        require_none(ambiguous, "Lexicon entries are repeated or in conflict")
    return problems


def merge_edits(
    edits: DataFrame, table: str, *, base: DataFrame | None = None
) -> DataFrame:
    """Merge curator edits into a stored tag lexicon and return its current entries.

    ``base`` is a manually maintained seed lexicon; any edit takes precedence over its entries.
    The merge is idempotent and independent of how edits are ordered or batched.
    """
    target = ensure_table(edits.sparkSession, table, EDITED_LEXICON_LAYOUT, adopt=True)
    changes = edits.select(*target.columns)
    if base is not None:
        changes = changes.unionByName(lexicons.to_baseline_edits(base))
    target.merge(changes, lexicons.apply_edits)
    return target.read().dropna(subset="tag").drop("edited_at")


def induce_lexicon(sentences: DataFrame, table: str) -> Table:
    """Overwrite a table with the tag lexicon induced from the labelled sentences."""
    target = ensure_table(
        sentences.sparkSession, table, INDUCED_LEXICON_LAYOUT, adopt=True
    )
    target.overwrite(lexicons.induce_tag_lexicon(sentences))
    return target
