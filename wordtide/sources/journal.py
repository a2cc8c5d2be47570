"""Write-ahead journal that makes micro-batch retries idempotent on non-transactional tables."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wordtide import jvm

COMPLETE_MARKER = "_COMPLETE"


class BatchJournal:
    """A micro-batch's input state and pending writes, persisted before any table is modified.

    Spark retries an interrupted batch. The retry reads the saved snapshots instead of a partially
    updated table and can check for writes from earlier attempts, so it writes no duplicates.
    """

    def __init__(self, spark: SparkSession, journal_dir: str):
        self._spark = spark
        self._folder = journal_dir
        self._made_folder = not jvm.exists(spark, journal_dir)

    def keep(self, step: str, df: DataFrame, *, empty: bool = False) -> DataFrame:
        """Snapshot ``df`` for this step, or return the snapshot completed by an earlier attempt.

        If ``df`` is known to be ``empty``, the step is recorded without running a Spark job.
        """
        step_dir = f"{self._folder}/step-{quote(step, safe='')}"
        completed_attempts = jvm.list_folders_containing(
            self._spark, step_dir, COMPLETE_MARKER
        )
        path = (
            completed_attempts[0]
            if completed_attempts
            else f"{step_dir}/{uuid.uuid4().hex}"
        )
        if not completed_attempts:
            if not empty:
                df.write.parquet(path)
            jvm.make_file(self._spark, f"{path}/{COMPLETE_MARKER}")
        return self._spark.read.schema(df.schema).parquet(path)

    def note(self, step: str, name: str) -> None:
        """Record ``name`` as a marker file that retries of this batch can read."""
        jvm.make_file(
            self._spark, f"{self._folder}/notes-{quote(step, safe='')}/{name}"
        )

    def notes(self, step: str) -> list[str]:
        return jvm.list_entry_names(
            self._spark, f"{self._folder}/notes-{quote(step, safe='')}"
        )

    def discard(self) -> None:
        """Delete the journal after the batch commits, unless an earlier run created it."""
        if self._made_folder:
            jvm.remove_folder(self._spark, self._folder)
