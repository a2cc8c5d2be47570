"""Read and write WARC archives as DataFrames of payload chunks.

A payload of any size is represented as rows with the same record ID and consecutive chunk numbers.
The writer compresses and the reader hashes chunks incrementally, so neither holds a whole record
in memory. Each task reads or writes its own files, on any filesystem that PyArrow supports.
"""

from __future__ import annotations

import datetime
import itertools
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wordtide import jvm
from wordtide.llm.warc_format import (
    RecordWriter,
    base32,
    copy_record,
    encode_header,
    read_chunks,
)
from wordtide.scaling.joins import fits_broadcast, salted_join, hint_shuffle_join
from wordtide.scratch import materialize

# Writes a task's rows as WARC records and returns the record count.
TaskWriter = Callable[[RecordWriter, Iterable[pa.RecordBatch]], int]

CHUNK_BYTES = 64 * 1024
BATCH_BYTES = 4 * 1024 * 1024
BATCH_ROWS = 2048

CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, chunk_no bigint, payload_offset bigint, "
    "data binary, running_digest string, warc_fields map<string,string>, "
    "http_fields map<string,string>, error string"
)

# WARC profile for a revisit record whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a:") else uri)


def _record_id(folder: str, page_id: Column) -> Column:
    """Build a deterministic UUID, so revisits can derive the original's ID and retries reuse it."""
    md5_hex = F.md5(F.concat_ws(" ", F.lit(folder), page_id, "identity"))
    uuid3_format = ("(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return F.regexp_replace(md5_hex, *uuid3_format)


def _with_original_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original_id`` and ``original_url`` of the first page with the same payload.

    Only digests are aggregated. Payloads are not shuffled if there are few enough duplicated
    digests for a broadcast join.
    """
    eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        eligible_pages.select("page_id", "url", "identity").dropna(subset="page_id")
    )
    originals = materialize(
        digests.groupBy("identity")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .select("identity", "first.*")
        .toDF("identity", "original_id", "original_url")
    )
    if fits_broadcast(originals):
        return pages.join(F.broadcast(originals), "identity", "left")
    page_digests = digests.select("page_id", "identity").distinct()
    revisits = salted_join(
        page_digests, originals, "identity", spread_by="page_id", small=False
    )
    return pages.join(hint_shuffle_join(revisits), ["page_id", "identity"], "left")


def _build_output_chunks(
    pages: DataFrame, folder: str, min_revisit_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split each page into consecutive chunk rows, with the record's header fields on the first."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn(
        "identity", F.sha2("payload", 256)
    )
    is_revisit = F.col("page_id") > F.col("original_id")
    original = F.struct(
        _record_id(folder, F.col("original_id")).alias("record_id"),
        F.col("original_id").alias("page_id"),
        F.col("original_url").alias("url"),
    )
    header = F.struct(
        _record_id(folder, F.col("page_id")).alias("record_id"),
        *("page_id", "url"),
        F.length("payload").alias("payload_bytes"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, original).alias("original"),
    )
    last_offset = F.when(is_revisit, 0).otherwise(
        F.greatest(F.length("payload") - 1, F.lit(0))
    )
    chunk_offsets = F.sequence(F.lit(0), last_offset, F.lit(chunk_bytes))
    return (
        _with_original_refs(pages, min_revisit_bytes)
        .withColumn("start", F.explode(chunk_offsets))
        .select(
            F.when(F.col("start") == 0, header).alias("header"),
            F.when(is_revisit, F.lit(b""))
            .otherwise(F.substring("payload", F.col("start") + 1, F.lit(chunk_bytes)))
            .alias("data"),
        )
    )


def _escape_target_uri(page: dict[str, Any]) -> str:
    """Return the page's URL, percent-encoding any characters that are unsafe in a header."""
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _write_warcinfo(writer: RecordWriter, file_name: str, date: str) -> None:
    block = b"software: wordtide\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    writer.begin(fields, len(block))
    writer.write(block)


def _begin_record(writer: RecordWriter, page: dict[str, Any], date: str) -> None:
    original = page["original"]
    payload_bytes = page["payload_bytes"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    http_header = encode_header("HTTP/1.1 200 OK", http_fields)
    writer.begin(fields, len(http_header) + (0 if original else payload_bytes))
    writer.write(http_header)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if jvm.exists(spark, folder):
        raise FileExistsError(folder)
    jvm.make_folder(spark, folder)
    return jvm.as_uri(spark, folder)


def _format_warc_date(timestamp: datetime.datetime | None = None) -> str:
    utc_time = (timestamp or datetime.datetime.now()).astimezone(datetime.timezone.utc)
    return f"{utc_time:%Y-%m-%dT%H:%M:%SZ}"


def _write_files(df: DataFrame, folder: str, date: str, write_rows: TaskWriter) -> int:
    """Write one archive per partition to a temporary file and rename it on completion."""
    uri = jvm.as_uri(df.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=BATCH_BYTES
        ) as sink:
            writer = RecordWriter(sink)
            _write_warcinfo(writer, file_name, date)
            record_count = write_rows(writer, batches)
            writer.finish()
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"records": [record_count]})

    record_count = (
        df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    jvm.make_file(df.sparkSession, f"{folder}/_SUCCESS")
    return record_count or 0


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime.datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record and the others become revisit records. Null HTML is written as an
    empty payload, a missing URL becomes ``urn:page:<id>``, and a page without an ID is always a
    response. Duplicate rows are each written, with the same record ID.

    Files are committed by rename and overwritten on task retry, so executor failures neither lose
    nor duplicate records. The ``_SUCCESS`` marker is written last.
    """
    uri = _create_output_folder(pages.sparkSession, folder)
    date = _format_warc_date(fetched_at)

    def write_rows(writer: RecordWriter, batches: Iterable[pa.RecordBatch]) -> int:
        record_count = 0
        for batch in batches:
            for header, data in zip(batch["header"].to_pylist(), batch["data"]):
                if header is not None:
                    _begin_record(writer, header, date)
                    record_count += 1
                writer.write(data.as_buffer())
        return record_count

    chunks = _build_output_chunks(pages, uri, min_revisit_bytes, chunk_bytes)
    return _write_files(chunks, folder, date, write_rows)


def _copy_records(writer: RecordWriter, batches: Iterable[pa.RecordBatch]) -> int:
    """Write sorted ``(record, place, header, data)`` rows, deduplicated on ``(record, place)``."""
    rows = (
        (record.as_py(), position.as_py(), header, data)
        for batch in batches
        for record, position, header, data in zip(*batch.columns)
    )
    unique_rows = (
        next(duplicates) for _, duplicates in itertools.groupby(rows, itemgetter(0, 1))
    )
    record_count = 0
    for _, record_rows in itertools.groupby(unique_rows, itemgetter(0)):
        _, _, header, _ = next(record_rows)
        if header.is_valid:
            payload = (data.as_py() or b"" for *_, data in record_rows)
            copy_record(writer, payload, **header.as_py(maps_as_pydicts="strict"))
            record_count += 1
    return record_count


def write_records(chunks: DataFrame, folder: str) -> int:
    """Write the records in a chunk table to new archives and return the record count.

    Use with ``read_archives`` to filter, merge or repair archives whose records exceed task memory.
    Rows may be in any order, and duplicates are ignored. A record is skipped if its last chunk,
    which holds the header fields, is missing. This excludes truncated records and lets callers
    filter out a record by dropping that row. The job fails if any other chunk is missing or
    modified. Files are committed as in ``write_archives``.
    """
    _create_output_folder(chunks.sparkSession, folder)
    header = F.struct(
        *("warc_fields", "http_fields"),
        (F.col("payload_offset") + F.length("data")).alias("payload_bytes"),
        F.col("running_digest").alias("payload_digest"),
    )
    # The last chunk also emits a header row at position -1, so it sorts before the first chunk.
    positions = F.array(F.when(F.col("warc_fields").isNotNull(), -1), "chunk_no")
    rows = chunks.withColumn("place", F.explode(F.array_compact(positions))).select(
        F.struct("archive", "record_no").alias("record"),
        "place",
        F.when(F.col("place") < 0, header).alias("header"),
        F.when(F.col("place") >= 0, F.col("data")).alias("data"),
    )
    sorted_rows = rows.repartition("record").sortWithinPartitions("record", "place")
    return _write_files(sorted_rows, folder, _format_warc_date(), _copy_records)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read plain or gzipped archives from a folder or glob pattern into a chunk table.

    Each row has a ``record_id``, a ``chunk_no``, up to ``chunk_bytes`` of payload in ``data``, and
    ``running_digest``, the base32 SHA-1 of the payload through that chunk. A record's last chunk
    also has its ``warc_fields`` and ``http_fields``. A corrupt archive yields the chunks before the
    corruption, followed by a row with ``error`` set.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte")
    schema = to_arrow_schema(DataType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            filesystem, file_path = _resolve_filesystem(archive)
            with filesystem.open_input_stream(file_path, None) as source:
                for chunk in read_chunks(source, chunk_bytes):
                    rows.append({"archive": archive, **chunk})
                    buffered_bytes += len(chunk.get("data", b""))
                    if buffered_bytes >= BATCH_BYTES or len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark only lists the files and partitions them by size; the content column is never read.
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("_metadata.file_path").alias("archive")).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def summarize_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, without reassembling payloads.

    For responses, ``payload_bytes`` and ``payload_digest`` describe the data read, and
    ``digest_matches`` indicates whether the digest matches the header. For revisits, both come
    from the headers, and ``refers_to`` is the original page ID. Error rows from corrupt archives
    are passed through with ``archive`` and ``error`` set.
    """

    def get_field(name: str, map_col: str = "warc_fields") -> Column:
        return F.try_element_at(map_col, F.lit(name))

    is_response = get_field("warc-type") == "response"
    declared_digest = F.substring_index(get_field("warc-payload-digest"), ":", -1)
    declared_bytes = get_field("content-length", map_col="http_fields").try_cast(
        "bigint"
    )
    actual_digest = F.col("running_digest")
    actual_bytes = F.col("payload_offset") + F.length("data")
    is_page_or_error = (
        get_field("warc-type").isin("response", "revisit") | F.col("error").isNotNull()
    )
    return chunks.where(is_page_or_error).select(
        get_field("page-id").try_cast("bigint").alias("page_id"),
        F.when(is_response, actual_bytes)
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, actual_digest)
        .otherwise(declared_digest)
        .alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        get_field("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        F.when(is_response, actual_digest == declared_digest).alias("digest_matches"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        get_field("warc-target-uri").alias("url"),
        *("record_id", "archive", "error"),
    )
