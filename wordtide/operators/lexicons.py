"""Clean, validate, update and derive the manually maintained lookup tables used for annotation.

A lexicon's first column is its key, called the entry. All lexicons are cleaned the same way: rows
containing a null are dropped, identical rows are deduplicated, and entries with conflicting rows
are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.scaling.groups import first_per_group
from wordtide.scaling.joins import Lookup, fits_broadcast, within_broadcast_limit


def get_valid_entries(lexicon: DataFrame) -> DataFrame:
    """Return one row per entry, excluding rows with nulls and entries with conflicting values."""
    key_col, *value_cols = lexicon.columns
    value_struct = F.struct(*value_cols)
    return (
        lexicon.dropna()
        .groupBy(key_col)
        .agg(F.min(value_struct).alias("meaning"), F.max(value_struct).alias("rival"))
        .filter(F.col("meaning") == F.col("rival"))
        .select(key_col, "meaning.*")
    )


def _term_lookup(lexicon: DataFrame) -> Lookup:
    # Cleaning only removes rows, so the raw table's size is an upper bound that needs no shuffle.
    return Lookup(get_valid_entries(lexicon), "term", fits_broadcast(lexicon))


def tag_lookup(tag_lexicon: DataFrame) -> Lookup:
    """Build a lookup from lowercase ``term`` to part-of-speech ``tag``."""
    return _term_lookup(tag_lexicon.select("term", "tag"))


def weight_lookup(sentiment_lexicon: DataFrame) -> Lookup:
    """Build a lookup from lowercase ``term`` to sentiment ``weight``."""
    return _term_lookup(sentiment_lexicon.select("term", "weight"))


@dataclass(frozen=True)
class Gazetteer:
    """Lookups for matching entity names against token sequences."""

    phrases: Lookup
    lengths_by_first_token: Lookup
    longest: int

    def snapshot(self) -> Gazetteer:
        lengths = self.lengths_by_first_token.snapshot()
        return Gazetteer(self.phrases.snapshot(), lengths, self.longest)


def gazetteer_lookup(gazetteer: DataFrame) -> Gazetteer:
    """Build lookups from ``phrase`` (space-separated lowercase tokens), ``name`` and ``type``."""
    gazetteer = gazetteer.select("phrase", "name", "type")
    tokens = F.split("phrase", " ")
    can_broadcast, max_length = gazetteer.agg(
        within_broadcast_limit(gazetteer), F.max(F.size(tokens))
    ).first()
    phrases = get_valid_entries(gazetteer)
    lengths = gazetteer.dropna().groupBy(tokens[0].alias("first_token"))
    lengths = lengths.agg(F.collect_set(F.size(tokens)).alias("lengths"))
    return Gazetteer(
        Lookup(phrases, "phrase", can_broadcast),
        Lookup(lengths, "first_token", can_broadcast),
        max(max_length or 1, 1),
    )


def find_lexicon_problems(lexicons: Mapping[str, DataFrame]) -> DataFrame:
    """Return the affected ``row_count`` per ``lexicon`` name, ``entry`` and ``problem``.

    The problems are ``null_field`` (dropped), ``repeated`` (deduplicated), ``conflict`` (excluded)
    and ``unmatchable`` (empty, not lowercase or untrimmed, so no token can match it).
    """
    reports = (
        _count_problems(table).select(F.lit(name).alias("lexicon"), "*")
        for name, table in lexicons.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _count_problems(lexicon: DataFrame) -> DataFrame:
    has_null = reduce(
        lambda a, b: a | b, (F.col(name).isNull() for name in lexicon.columns)
    )
    complete_row = F.when(~has_null, F.struct(*lexicon.columns))
    entry_stats = lexicon.groupBy(F.col(lexicon.columns[0]).alias("entry")).agg(
        F.count_if(has_null).alias("incomplete"),
        F.count_if(~has_null).alias("complete"),
        (F.min(complete_row) == F.max(complete_row)).alias("agree"),
    )
    entry = F.col("entry")
    complete_count = F.col("complete")
    is_unmatchable = (
        (entry == "") | (entry != F.lower(entry)) | (entry != F.trim(entry))
    )
    problem_counts = [
        F.col("incomplete").alias("null_field"),
        F.when(F.col("agree") & (complete_count > 1), complete_count).alias("repeated"),
        F.when(~F.col("agree"), complete_count).alias("conflict"),
        F.when(is_unmatchable, complete_count).alias("unmatchable"),
    ]
    wide_counts = entry_stats.select("entry", *problem_counts)
    problems = wide_counts.unpivot("entry", None, "problem", "row_count")
    return problems.filter(F.col("row_count") > 0)


def to_baseline_edits(tag_lexicon: DataFrame) -> DataFrame:
    """Convert valid entries to the edit schema, as baseline rows that any real edit supersedes."""
    return get_valid_entries(tag_lexicon.select("term", "tag")).withColumns(
        {
            "edit_id": F.lit(None).cast("bigint"),
            "edited_at": F.lit(None).cast("timestamp"),
        }
    )


def apply_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits, keeping the latest row per term by ``edited_at`` and then ``edit_id``.

    A deleted term is kept as a tombstone with a null tag. Taggers ignore it, and it prevents an
    older, late-arriving edit from restoring the term.
    """
    latest_first = [
        F.col("edited_at").desc_nulls_last(),
        F.col("edit_id").desc_nulls_last(),
    ]
    return first_per_group(
        lexicon.unionByName(edits.select(*lexicon.columns)), ["term"], latest_first
    )


def labelled_tokens(sentences: DataFrame) -> DataFrame:
    """Explode labelled sentences to ``lang``, ``token``, ``tag``, dropping null tokens and tags."""
    tokens = sentences.select("lang", F.inline("tokens")).select("lang", "token", "tag")
    return tokens.dropna(subset=["token", "tag"])


def induce_tag_lexicon(sentences: DataFrame) -> DataFrame:
    """Return each ``term``'s most frequent ``tag``, total ``occurrences`` and tag ``confidence``."""
    tag_counts = (
        labelled_tokens(sentences)
        .groupBy(F.lower("token").alias("term"), "tag")
        .count()
    )
    most_frequent_tag = F.min(F.struct((-F.col("count")).alias("negated_count"), "tag"))
    return (
        tag_counts.groupBy("term")
        .agg(most_frequent_tag.alias("winner"), F.sum("count").alias("occurrences"))
        .select(
            "term",
            "winner.tag",
            "occurrences",
            (-F.col("winner.negated_count") / F.col("occurrences")).alias("confidence"),
        )
    )
