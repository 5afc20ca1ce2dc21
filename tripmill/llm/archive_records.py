"""Web archive record I/O: read ARC versions 1 and 2, and read and write WARC 1.1."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs

# The fields of an ARC header line between the URL and the length, by version.
ARC_FIELDS_BY_VERSION = {
    b"1": ("ip_address", "date", "content_type"),
    b"2": (
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "file_name",
    ),
}
# Exceptions raised when reading a corrupt archive. Storage I/O errors are not included.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

_MAX_LINE_BYTES = 1 << 20
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class ArcRecord:
    """A capture, or the `filedesc:` record at the start of a file. `date` is in WARC date format."""

    url: str
    date: str
    fields: dict[str, str]
    block: bytes


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files.

    Each `filedesc:` record sets the version for the records that follow. A record ends at its declared length,
    regardless of its content. Header fields are split from the right, because old crawlers left spaces in URLs.
    """
    field_names = None
    for line in _iter_header_lines(stream):
        header, _, length = line.rpartition(b" ")
        is_filedesc = line.startswith(b"filedesc:")
        if not length.isdigit() or not (field_names or is_filedesc):
            raise ValueError(f"not an ARC header line: {line[:80]!r}")
        block = _read_exactly(stream, int(length))
        if is_filedesc and not (
            field_names := ARC_FIELDS_BY_VERSION.get(block.partition(b" ")[0])
        ):
            raise ValueError(f"unknown ARC version: {block[:20]!r}")
        url, *values = header.rsplit(b" ", len(field_names))
        if len(values) < len(field_names):
            raise ValueError(f"too few fields in an ARC header line: {line[:80]!r}")
        fields = dict(zip(field_names, map(_percent_encode, values)))
        yield ArcRecord(
            _percent_encode(url), _to_warc_date(fields["date"]), fields, block
        )


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, verifying its SHA-256 digest if present."""
    for line in _iter_header_lines(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while field := stream.readline().strip():
            name, _, value = field.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = _read_exactly(stream, int(headers.get("content-length", "")))
        expected_digest = headers.get("warc-block-digest", "")
        if (
            expected_digest.startswith("sha256:")
            and len(expected_digest) == 71
            and expected_digest != labelled_digest(block)
        ):
            raise ValueError(
                f"the block of {headers.get('warc-record-id')} does not match its digest"
            )
        yield headers, block


def serialize_warc_record(
    headers: dict[str, str | None], block: bytes, compression: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Null headers are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        compression,
        wbits=31,
    )


def labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header section and payload. A non-HTTP block is returned entirely as payload.

    The header section includes the status line and the terminating blank line.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _END_OF_HEADERS.search(block)
    payload_start = blank_line.end() if blank_line else len(block)
    return block[:payload_start], block[payload_start:]


@contextmanager
def opened(uri: str) -> Iterator[BinaryIO]:
    """Open a file for streaming reads, decompressing it if it is gzipped."""
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


@contextmanager
def created(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _iter_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Lazily iterate over non-blank lines, reading each one from the stream's current position."""
    return filter(
        None, map(bytes.strip, iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length fails at EOF instead of causing a huge allocation."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"a record declares {length} bytes but has {length - remaining}"
        )
    return b"".join(chunks)


def _percent_encode(field: bytes) -> str:
    return quote(field, safe="%/:=&?~#+!$,;'@()*[]")


def _to_warc_date(arc_date: str) -> str:
    """Convert an ARC date (yyyyMMddHHmmss in UTC) to WARC format. Some crawlers omitted seconds or added fractions."""
    if not re.fullmatch(r"[0-9]{12,}", arc_date):
        raise ValueError(f"not an ARC date: {arc_date[:80]!r}")
    return (
        datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat() + "Z"
    )
