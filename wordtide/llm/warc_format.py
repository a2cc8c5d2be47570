"""Streaming WARC 1.1 reader and writer that process payloads one chunk at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO

MAX_HEADER_BYTES = 1024 * 1024
COMPRESSION_LEVEL = 3
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_START_LINE = re.compile(r"HTTP/|[A-Z]+ \S+ HTTP/")
# Parts of header field names that are uppercase in canonical form.
_ACRONYMS = {"warc", "id", "ip", "uri"}


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed, truncated or fails digest verification."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def encode_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    """Serialize a header, skipping None values and writing multiline values as repeated fields."""
    non_null_fields = (
        (name, str(value)) for name, value in fields.items() if value is not None
    )
    lines = (
        f"{name}: {line}"
        for name, value in non_null_fields
        for line in value.split("\n")
    )
    return "\r\n".join([first_line, *lines, "", ""]).encode()


class RecordWriter:
    """Writes each record as a separate gzip member, so that readers can seek to it."""

    def __init__(self, sink: BinaryIO):
        self._sink = sink
        self._member = None

    def begin(self, fields: Mapping[str, Any], block_bytes: int) -> None:
        self.finish()
        self._member = zlib.compressobj(COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)
        self.write(encode_header("WARC/1.1", {**fields, "Content-Length": block_bytes}))

    def write(self, data: bytes) -> None:
        self._sink.write(self._member.compress(data))

    def finish(self) -> None:
        if self._member is not None:
            self._sink.write(self._member.compress(RECORD_END) + self._member.flush())
            self._member = None


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line and return them with the number of bytes read.

    Field names are lowercased, and the values of a repeated field are joined with newlines.
    """
    fields, name, bytes_read = {}, None, 0
    while bytes_read < max_bytes:
        raw_line = stream.readline(min(max_bytes, MAX_HEADER_BYTES) - bytes_read)
        if not raw_line:
            raise CorruptArchiveError("a header is cut off or too long")
        bytes_read += len(raw_line)
        line = raw_line.decode(errors="replace")
        if not line.strip("\r\n"):
            break
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
        elif not fields and _HTTP_START_LINE.match(line):
            fields["status-line"] = line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}\n{value.strip()}" if name in fields else value.strip()
            )
    return fields, bytes_read


def _is_http_record(fields: Mapping[str, str]) -> bool:
    return fields.get("content-type", "").startswith("application/http")


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield the chunks of the record whose version line was just read.

    An empty payload yields a single empty chunk.
    """
    fields, _ = _read_fields(stream, MAX_HEADER_BYTES + 1)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    payload_bytes = int(fields["content-length"])
    http_fields = {}
    if _is_http_record(fields):
        http_fields, header_bytes = _read_fields(stream, payload_bytes)
        payload_bytes -= header_bytes
    digest, offset = hashlib.sha1(), 0
    for chunk_no in itertools.count():
        read_size = min(chunk_bytes, payload_bytes - offset)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise CorruptArchiveError("a payload is cut off")
        digest.update(data)
        chunk = {
            "record_id": fields.get("warc-record-id"),
            "chunk_no": chunk_no,
            "payload_offset": offset,
            "data": data,
            "running_digest": base32(digest.digest()),
        }
        offset += read_size
        if offset == payload_bytes:
            yield {**chunk, "warc_fields": fields, "http_fields": http_fields}
            return
        yield chunk


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield the chunks of a plain or gzipped archive, ending with an ``error`` entry if corrupt."""
    stream = io.BufferedReader(source)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    record_no = 0
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                for chunk in _read_record_chunks(stream, chunk_bytes):
                    yield {"record_no": record_no, **chunk}
                record_no += 1
            elif line.strip():
                raise CorruptArchiveError("a record doesn't start with its version")
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_no": record_no, "error": str(error)}


def _canonicalize_field_names(
    fields: Mapping[str, str], *excluded: str
) -> dict[str, str]:
    """Convert lowercase field names to canonical capitalization, dropping ``excluded`` fields."""

    def canonicalize(name: str) -> str:
        parts = name.split("-")
        return "-".join(
            part.upper() if part in _ACRONYMS else part.capitalize() for part in parts
        )

    return {
        canonicalize(name): value
        for name, value in fields.items()
        if name not in excluded
    }


def copy_record(
    writer: RecordWriter,
    payload: Iterable[bytes],
    *,
    warc_fields: Mapping[str, str],
    http_fields: Mapping[str, str],
    payload_bytes: int,
    payload_digest: str,
) -> None:
    """Write a previously read record, raising if its chunks do not match ``payload_digest``.

    The HTTP header is re-serialized from its fields, so ``WARC-Block-Digest`` is dropped.
    """
    http_header = b""
    if _is_http_record(warc_fields):
        first_line = http_fields.get("status-line", "HTTP/1.1 200 OK")
        http_header = encode_header(
            first_line, _canonicalize_field_names(http_fields, "status-line")
        )
    fields = _canonicalize_field_names(
        warc_fields, "content-length", "warc-block-digest"
    )
    writer.begin(fields, len(http_header) + payload_bytes)
    writer.write(http_header)
    digest = hashlib.sha1()
    for data in payload:
        digest.update(data)
        writer.write(data)
    if base32(digest.digest()) != payload_digest:
        raise CorruptArchiveError(
            f"chunks of {fields.get('WARC-Record-ID')} are missing or changed"
        )
