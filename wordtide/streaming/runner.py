"""Run a handler on each micro-batch of a stream with effectively exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide import jvm, schemas
from wordtide.functions import clock
from wordtide.scratch import create_literal_df
from wordtide.sources.files import repartition_to_cores
from wordtide.sources.journal import BatchJournal
from wordtide.sources.sinks import MergedLayout, Sink, open_sink
from wordtide.sources.tables import Layout, Table, ensure_table
from wordtide.sources.topics import create_topic, publish_messages, read_message_stream
from wordtide.sources.trend_tables import TrendTables

BatchHandler = Callable[[DataFrame, BatchJournal], None]

# Valid as a JSON post or a text line. Its far-future time moves any watermark past all windows.
_END_OF_FEED_SENTINEL = ('{"text": "end", "lang": "en"}', datetime(9999, 1, 1), None)


@dataclass(frozen=True)
class Subscription:
    """The source topic, checkpoint and trigger settings of a streaming job.

    ``checkpoint`` is a directory on shared storage owned by this job; restarting with the same
    directory resumes where the job stopped. With an ``interval`` the job runs until it is stopped;
    without one it processes the available messages and terminates. ``batch_limit`` caps the number
    of files or Kafka records per micro-batch.

    If one of the job's tables is missing from the catalog, a restarted job adopts its existing data
    files. A job with a new checkpoint does so only if ``adopt_tables`` is set.
    """

    topic: str
    checkpoint: str
    interval: timedelta | None = None
    batch_limit: int | None = None
    adopt_tables: bool = False

    def adopts(self, spark: SparkSession) -> bool:
        return self.adopt_tables or jvm.exists(spark, f"{self.checkpoint}/metadata")

    def table(self, spark: SparkSession, name: str, layout: Layout) -> Table:
        return ensure_table(spark, name, layout, adopt=self.adopts(spark))

    def sink(
        self,
        spark: SparkSession,
        name: str,
        layout: MergedLayout,
        *,
        final: bool = False,
    ) -> Sink:
        return open_sink(spark, name, layout, adopt=self.adopts(spark), final=final)

    def trend_tables(
        self,
        spark: SparkSession,
        noun_table: str,
        adj_table: str,
        *,
        final: bool = False,
    ) -> TrendTables:
        return TrendTables(
            spark, noun_table, adj_table, adopt=self.adopts(spark), final=final
        )

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Read the topic as a stream. Only the given ``columns`` of the delivery schema must exist."""
        return read_message_stream(
            spark, self.topic, schemas.DELIVERY, self.batch_limit
        ).select(*columns)

    def read_to_the_end(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Like ``read``, but include the sentinel that ``finish`` sends to watermarked jobs."""
        create_topic(spark, self._end_topic)
        sentinel_df = read_message_stream(spark, self._end_topic).select(*columns)
        return self.read(spark, columns).unionByName(sentinel_df)

    def finish(
        self, spark: SparkSession, start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Drain an ended feed through a watermarked job, then close the job's open windows.

        A watermark only advances on new data, so a sentinel message is published to move it past
        all windows. Any message processed afterwards with the same checkpoint is treated as late.
        """
        if self.interval is not None:
            raise ValueError("A job that runs on at an interval has no last run")
        start_query().awaitTermination()
        publish_messages(
            create_literal_df(spark, [_END_OF_FEED_SENTINEL], schemas.MESSAGE),
            self._end_topic,
        )
        start_query().awaitTermination()

    @property
    def _end_topic(self) -> str:
        return f"{self.checkpoint}/end_of_feed"

    def consume(
        self, spark: SparkSession, columns: Sequence[str], handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch of the topic's messages."""
        unique_key = [name for name in columns if name == "delivery_id"]
        return self.start(
            self.read(spark, columns),
            lambda batch_df, journal: handler(
                repartition_to_cores(batch_df, *unique_key), journal
            ),
        )

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and that batch's journal."""
        completed_journals: list[BatchJournal] = []

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits the previous batch before starting this one, so it can't be replayed
            # and its journal is safe to discard.
            while completed_journals:
                completed_journals.pop().discard()
            journal = BatchJournal(
                stream_df.sparkSession, f"{self.checkpoint}/journal/{batch_id}"
            )
            handler(batch_df, journal)
            completed_journals.append(journal)

        writer = stream_df.writeStream.foreachBatch(run_batch)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{clock.to_micros(self.interval)} microseconds"
            )
        return writer.option("checkpointLocation", self.checkpoint).start()
