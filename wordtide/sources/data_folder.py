"""Read input tables from a directory where each is a ``<name>.parquet`` file or subdirectory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators.lexicons import (
    Gazetteer,
    gazetteer_lookup,
    tag_lookup,
    weight_lookup,
)
from wordtide.operators.posts import parse_posts
from wordtide.scaling.joins import Lookup
from wordtide.sources.files import repartition_to_cores

TABLES = {
    "post_messages": schemas.DELIVERY,
    "line_messages": schemas.BROKER_MESSAGE,
    "text_lines": schemas.TEXT_LINE,
    "documents": schemas.DOCUMENT,
    "tag_lexicon": schemas.TAG_LEXICON,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "gazetteer": schemas.GAZETTEER,
    "lexicon_edits": schemas.LEXICON_EDIT,
    "filter_patterns": schemas.FILTER_PATTERN,
    "tagged_sentences": schemas.TAGGED_SENTENCE,
    "rated_texts": schemas.RATED_TEXT,
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for text parsing, repartitioning by its first column if it is small."""
        df = self.table(name)
        return repartition_to_cores(df, df.columns[0])

    def document_lines(self) -> DataFrame:
        """Read each document as a single line; newlines delimit words like any other non-letter."""
        return self.texts("documents").select(F.col("text").alias("value"))

    def posts(self) -> DataFrame:
        return parse_posts(self.texts("post_messages"))

    def tags(self) -> Lookup:
        return tag_lookup(self.table("tag_lexicon"))

    def weights(self) -> Lookup:
        return weight_lookup(self.table("sentiment_lexicon"))

    def gazetteer(self) -> Gazetteer:
        return gazetteer_lookup(self.table("gazetteer"))
