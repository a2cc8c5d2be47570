"""WARC read/write tests. Pages and URLs are synthetic; corrupt archives are intentional."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from tests.comparison import assert_rows
from wordtide.llm.warc import (
    summarize_page_records,
    read_archives,
    write_archives,
    write_records,
)
from wordtide.llm.warc_format import RecordWriter, read_chunks
from wordtide.scratch import create_literal_df

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀\x00"
PAGES = [
    (5, "https://example.org/a b\r\nWARC-Type: é", RECORD_LIKE_PAYLOAD),
    *[(-3, None, RECORD_LIKE_PAYLOAD)] * 2,
    (None, "https://example.org/", RECORD_LIKE_PAYLOAD),
    (7, "", None),
    (8, "https://example.org/empty", ""),
    (9, "https://example.org/long", "é0123456789" * 50_000),
    (10, "https://example.org/even", "x" * 8192),
    *(
        (page_id, "https://example.org/copy", "<p>copy</p>")
        for page_id in range(100, 400)
    ),
]
PLAIN_RECORD = b"WARC/1.0\r\nwarc-type: response\r\nX: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows=PAGES):
    schema = "page_id bigint, url string, html string, payload string"
    return create_literal_df(
        spark, [(*row, "other") for row in rows], schema
    ).repartition(3)


def expected_records(min_revisit_bytes):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    for page_id, payload in payloads:
        first_id = min(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        type_fields = (
            ("revisit", first_id, None) if is_revisit else ("response", None, True)
        )
        yield page_id, len(payload), digest(payload), *type_fields


@pytest.mark.parametrize(("min_revisit_bytes", "large"), [(0, False), (1, True)])
def test_round_trip(spark, request, tmp_path, min_revisit_bytes, large):
    if large:
        request.getfixturevalue("as_if_large")
    output_dir = tmp_path / "crawl 100%"
    n_written = write_archives(
        pages(spark), str(output_dir), min_revisit_bytes, chunk_bytes=999
    )
    assert n_written == len(PAGES)
    chunks_df = read_archives(spark, str(output_dir), chunk_bytes=4096)
    records_df = summarize_page_records(chunks_df)
    assert_rows(
        records_df.select(records_df.columns[:6]),
        list(expected_records(min_revisit_bytes)),
    )

    payloads, headers_by_id = defaultdict(bytes), {}
    for chunk in chunks_df.orderBy("chunk_no").collect():
        record_key = chunk.archive, chunk.record_no
        assert (
            chunk.payload_offset == len(payloads[record_key]) == 4096 * chunk.chunk_no
        )
        payloads[record_key] += chunk.data
        assert chunk.running_digest == digest(payloads[record_key])
        headers_by_id[chunk.record_id] = chunk.warc_fields
    for revisit in (
        headers
        for headers in headers_by_id.values()
        if headers["warc-type"] == "revisit"
    ):
        assert (
            headers_by_id[revisit["warc-refers-to"]]["page-id"]
            == revisit["refers-to-page-id"]
        )
    for archive in output_dir.glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )


def test_write_records_reassembles_unordered_chunks(spark, work):
    write_archives(pages(spark), work.path("first"))
    chunks_df = read_archives(spark, work.path("first"), chunk_bytes=4096)
    page_chunks_df = chunks_df.filter(
        "warc_fields IS NULL OR warc_fields['warc-type'] != 'warcinfo'"
    )
    assert write_records(
        page_chunks_df.union(page_chunks_df).repartition(5), work.path("second")
    ) == len(PAGES)
    rewritten_df = summarize_page_records(
        read_archives(spark, work.path("second"), chunk_bytes=4096)
    )
    assert_rows(
        rewritten_df.drop("archive"),
        summarize_page_records(chunks_df).drop("archive").collect(),
    )

    assert write_records(chunks_df.limit(0), work.path("none")) == 0
    with pytest.raises(PythonException, match="missing or changed"):
        write_records(chunks_df.filter("chunk_no != 3"), work.path("holed"))


def test_rewrite_preserves_third_party_headers_and_skips_truncated_record(
    spark, tmp_path
):
    block = b"GET /A?b=C HTTP/1.1\r\nAccept: a\r\nAccept: b\r\n\r\n"
    request_record = (
        b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <urn:x:1>\r\n"
        b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (len(block), block)
    (tmp_path / "damaged.warc").write_bytes(request_record + PLAIN_RECORD[:-6])
    chunks_df = read_archives(spark, str(tmp_path / "damaged.warc"), chunk_bytes=2)
    assert write_records(chunks_df, str(tmp_path / "repaired")) == 1
    (archive,) = (tmp_path / "repaired").glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).endswith(request_record)


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, work):
    assert write_archives(pages(spark, []), work.path("none")) == 0
    assert summarize_page_records(read_archives(spark, work.path("none"))).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark), work.path("none"))


@pytest.mark.parametrize(
    "archive",
    [
        PLAIN_RECORD + PLAIN_RECORD[:-6],
        PLAIN_RECORD + PLAIN_RECORD[:20],
        PLAIN_RECORD + b"junk",
        PLAIN_RECORD + PLAIN_RECORD.replace(b"5", b"-5"),
        gzip.compress(PLAIN_RECORD, mtime=0)
        + gzip.compress(PLAIN_RECORD, mtime=0)[:30],
    ],
)
def test_corruption_is_reported_after_preceding_valid_records(archive):
    valid_chunk, error_chunk = read_chunks(io.BytesIO(archive), 100)
    assert (valid_chunk["data"], valid_chunk["warc_fields"]["x"]) == (b"hello", "a b")
    assert error_chunk["error"] and error_chunk["record_no"] == 1


def test_large_record_is_streamed_with_bounded_memory():
    archive, megabyte = io.BytesIO(), bytes(2**20)
    tracemalloc.start()
    writer = RecordWriter(archive)
    writer.begin({"WARC-Type": "resource"}, 64 * len(megabyte))
    for _ in range(64):
        writer.write(megabyte)
    writer.finish()
    archive.seek(0)
    bytes_read = sum(len(chunk["data"]) for chunk in read_chunks(archive, 2**16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 64 * len(megabyte) and peak_memory < 4 * len(megabyte)
