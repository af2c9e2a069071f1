"""Streaming record reader for WARC files (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "payload_digest": pa.string(),
        "profile": pa.string(),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": HEADERS_TYPE,
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_READ_BYTES = 1 << 22
_RECORD_OVERHEAD = 1024


def read_records(stream: io.BufferedReader) -> Iterator[dict]:
    """Yield the records of an uncompressed or gzipped stream.

    If decompression fails, yield a final record of type "unreadable".
    """
    if stream.peek(2)[:2] == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_type": "unreadable", "truncated": True, "payload": b""}


def to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of a few megabytes each, regardless of row count."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"]) + _RECORD_OVERHEAD
        if buffered_bytes >= _READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _parse_record(stream: BinaryIO) -> dict:
    fields = {name.lower(): value for name, value in _fields(stream)}
    raw_length = fields.get("content-length", "")
    length = (
        int(raw_length) if raw_length.isdecimal() and len(raw_length) < 20 else None
    )
    block = _read(stream, length or 0)
    status, headers, payload = None, [], block
    if status_line := _STATUS_LINE_PATTERN.match(block):
        message = io.BytesIO(block)
        message.readline()
        status = int(status_line[1])
        headers = _fields(message)
        payload = message.read()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "fetched_at": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "profile": fields.get("warc-profile", "").strip("<>").rpartition("/")[2]
        or None,
        "truncated": len(block) != length or "warc-truncated" in fields,
        "status": status,
        "headers": headers,
        "payload": payload,
    }


def _fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse header names and values up to the first blank line, joining folded lines."""
    fields: list[tuple[str, str]] = []
    for raw_line in lines:
        line = raw_line.decode(errors="replace")
        if line.isspace():
            break
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt length may exceed available memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
