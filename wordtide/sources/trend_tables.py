"""The noun and adjective trend tables, exposed to the trend jobs as one logical table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.tags import ADJ, NOUN
from wordtide.operators.trends import select_trends_for_tag
from wordtide.scaling.groups import sum_by
from wordtide.scaling.joins import hint_shuffle_join
from wordtide.scratch import materialize
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, negate_counts, open_sink, sum_merge_sql
from wordtide.sources.tables import partition_by_local_hour

NOUN_TRENDS, ADJ_TRENDS = (
    MergedLayout(
        f"date timestamp_ntz, {term} string, count bigint",
        sum_merge_sql(f"date, {term}", "count"),
        partition_by_local_hour("date"),
    )
    for term in ("noun", "adj")
)

_KEY_COLUMNS = ["date", "tag", "term"]


def union_trends(nouns_df: DataFrame, adjectives_df: DataFrame) -> DataFrame:
    """Union both tables into one schema: ``date``, ``tag``, ``term`` and any remaining columns."""

    def with_tag(df: DataFrame, tag: str) -> DataFrame:
        term = F.col(tag.lower()).alias("term")
        return df.select("date", F.lit(tag).alias("tag"), term, *df.columns[2:])

    return with_tag(nouns_df, NOUN).unionByName(with_tag(adjectives_df, ADJ))


class TrendTables:
    """Both trend tables as ``date``, ``tag``, ``term`` and ``count``. See ``open_sink`` for options."""

    def __init__(
        self, spark: SparkSession, noun_table: str, adj_table: str, **options: bool
    ):
        self.spark = spark
        self.by_tag = {
            NOUN: open_sink(spark, noun_table, NOUN_TRENDS, **options),
            ADJ: open_sink(spark, adj_table, ADJ_TRENDS, **options),
        }

    def read(
        self, hours: Collection[int] | None = None, *, since: int | None = None
    ) -> DataFrame:
        return union_trends(
            *(table.read(hours, since=since) for table in self.by_tag.values())
        )

    def add(self, trends_df: DataFrame, journal: BatchJournal | None = None) -> None:
        """Add counts to both tables, materializing the input so that it is computed only once."""
        trends_df = materialize(trends_df)
        for tag, table in self.by_tag.items():
            table.add(select_trends_for_tag(trends_df, tag), journal)

    def replace(self, trends_df: DataFrame, hours: Collection[int] = ()) -> None:
        """Overwrite the given local-time hours, and those present in ``trends_df``, in both tables."""
        trends_df = materialize(trends_df)
        self._exchange(self.read({*hours, *NOUN_TRENDS.hours_of(trends_df)}), trends_df)

    def set_counts(self, trends_df: DataFrame) -> None:
        """Upsert counts by key. A count of 0 deletes the row."""
        trends_df = materialize(trends_df)
        stored_df = self.read(NOUN_TRENDS.hours_of(trends_df))
        self._exchange(
            stored_df.join(hint_shuffle_join(trends_df), _KEY_COLUMNS, "left_semi"),
            trends_df,
        )

    def _exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df`` with ``new_df`` by writing only the deltas, so a rerun writes no rows."""
        self.add(
            sum_by(new_df.unionByName(negate_counts(old_df)), *_KEY_COLUMNS).filter(
                F.col("count") != 0
            )
        )
