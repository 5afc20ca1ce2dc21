"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC archives as a DataFrame.

Executors stream the files record by record. Only digests and identifiers are shuffled, never payloads.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.filesystem import make_dirs, qualify_path
from tripmill.llm.archive_records import (
    CORRUPTION_ERRORS,
    ArcRecord,
    created,
    labelled_digest,
    opened,
    read_arc_records,
    read_warc_records,
    split_http_response,
    serialize_warc_record,
)
from tripmill.session import get_shuffle_partitions
from tripmill.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TEXT, _NUMBER = pa.string(), pa.int64()
RECORD_SCHEMA = pa.schema(
    {
        "file": _TEXT,
        "record_no": _NUMBER,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "url": _TEXT,
        "date": _TEXT,
        "refers_to": _TEXT,
        "http_headers": _TEXT,
        "payload_digest": _TEXT,
        "payload_bytes": _NUMBER,
        "payload": pa.binary(),
    }
)
MANIFEST_SCHEMA = pa.schema(
    {
        "arc_file": _TEXT,
        "warc_file": _TEXT,
        "records": _NUMBER,
        "revisits": _NUMBER,
        "damage": _TEXT,
    }
)
_BATCH_BYTES = 8 << 20


def convert_arc_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    compression: int = 6,
) -> DataFrame:
    """Convert each plain or gzip ARC file in `source` to WARC in `output_dir`, and return `MANIFEST_SCHEMA` rows.

    The file description becomes a `warcinfo` record, HTTP captures become `response` records and other captures
    become `resource` records. Record IDs are UUIDs derived from the file path and record number, so reruns write
    identical files. Responses with the same payload of at least `min_revisit_bytes` are deduplicated: the first keeps
    the payload and the rest become `revisit` records. They are ordered by `precedence` (an expression over
    `RECORD_SCHEMA`, nulls last), then by date, file and record number.

    A corrupt file is converted up to the first error, which is reported in the manifest. Empty payloads and
    duplicate captures are handled like any other record, and an empty source directory yields no rows.
    """
    files_df = materialize(_list_files(spark, source))
    revisits_df = _find_revisits(
        materialize(_map_files(files_df, _read_arc_rows)), min_revisit_bytes, precedence
    )
    make_dirs(spark, output_dir)
    output_uri = qualify_path(spark, output_dir)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, file_rows in groupby(rows, itemgetter("file")):
            yield pa.RecordBatch.from_pylist(
                [_convert_file(file, file_rows, output_uri, compression)],
                MANIFEST_SCHEMA,
            )

    # Each file's rows are its revisits in order, followed by a sentinel with a null `record_no`.
    # The rows are few but expensive to process, so set the partition count explicitly.
    tasks_df = revisits_df.unionByName(files_df, allowMissingColumns=True).repartition(
        get_shuffle_partitions(spark), "file"
    )
    sorted_df = tasks_df.sortWithinPartitions("file", asc_nulls_last("record_no"))
    return materialize(
        sorted_df.mapInArrow(convert_partition, from_arrow_schema(MANIFEST_SCHEMA))
    )


def read_warc_files(
    spark: SparkSession, source: str, include_payloads: bool = True
) -> DataFrame:
    """Read plain or gzip WARC files as `RECORD_SCHEMA` rows. Corrupt files raise an error.

    `payload` is null if `include_payloads` is false. `payload_digest` is computed from the bytes read, except for
    revisit records, which have no payload and declare the digest in a header.
    """

    def read_rows(file: str) -> Iterator[dict]:
        with opened(file) as stream:
            for record_no, (headers, block) in enumerate(read_warc_records(stream)):
                row = _build_record_row(file, record_no, headers, block)
                yield row if include_payloads else row | {"payload": None}

    return _map_files(_list_files(spark, source), read_rows)


def build_warc_headers(
    record: ArcRecord, file: str, record_no: int
) -> dict[str, str | None]:
    """Map an ARC record's header line to the equivalent WARC headers."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{record_no}")
    headers = {"WARC-Record-ID": f"<{record_id.urn}>", "WARC-Date": record.date}
    if record.url.startswith("filedesc:"):
        return {
            "WARC-Type": "warcinfo",
            **headers,
            "WARC-Filename": _warc_file_name(file),
            "Content-Type": "text/plain",
        }
    is_http = record.block.startswith(b"HTTP/")
    ip_address = record.fields["ip_address"]
    return {
        "WARC-Type": "response" if is_http else "resource",
        **headers,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        "Content-Type": (
            "application/http;msgtype=response"
            if is_http
            else record.fields["content_type"]
        ),
    }


def _build_record_row(
    file: str, record_no: int, headers: dict[str, str], block: bytes
) -> dict:
    record_type = headers.get("warc-type")
    http_headers, payload = (
        split_http_response(block)
        if record_type in ("response", "revisit")
        else (b"", block)
    )
    return {
        "file": file,
        "record_no": record_no,
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "http_headers": http_headers.decode("latin-1"),
        "payload_digest": (
            headers.get("warc-payload-digest")
            if record_type == "revisit"
            else labelled_digest(payload)
        ),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _read_valid_records(
    file: str, errors: list[str]
) -> Iterator[tuple[int, ArcRecord]]:
    """Yield a file's numbered records, stopping at any corruption and appending the error message to `errors`."""
    with opened(file) as stream:
        try:
            yield from enumerate(read_arc_records(stream))
        except CORRUPTION_ERRORS as error:
            errors.append(str(error))


def _read_arc_rows(file: str) -> Iterator[dict]:
    for record_no, record in _read_valid_records(file, []):
        headers = {
            name.lower(): value
            for name, value in build_warc_headers(record, file, record_no).items()
        }
        yield _build_record_row(file, record_no, headers, record.block) | {
            "payload": None
        }


def _find_revisits(
    index_df: DataFrame, min_bytes: int, precedence: Column | None
) -> DataFrame:
    """Return `file`, `record_no` and the `original` record for each response with a duplicate payload."""
    responses_df = index_df.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    precedence_keys = [] if precedence is None else [precedence.isNull(), precedence]
    original = F.min(
        struct(*precedence_keys, "date", "file", "record_no", "record_id", "url")
    ).alias("original")
    duplicate_digests_df = materialize(
        responses_df.groupBy("payload_digest")
        .agg(original, count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = responses_df.join(duplicate_digests_df, "payload_digest").where(
        "record_id != original.record_id"
    )
    return duplicates_df.select(
        "file",
        "record_no",
        expr("struct(original.record_id, original.url, original.date) original"),
    )


def _convert_file(
    file: str, revisits: Iterator[dict], output_dir: str, compression: int
) -> dict:
    summary = {
        "arc_file": file,
        "warc_file": f"{output_dir}/{_warc_file_name(file)}",
        "records": 0,
        "revisits": 0,
    }
    next_revisit, errors = next(revisits), []
    with created(summary["warc_file"]) as output:
        for record_no, record in _read_valid_records(file, errors):
            headers, block = build_warc_headers(record, file, record_no), record.block
            http_headers, payload = split_http_response(block)
            if headers["WARC-Type"] != "warcinfo":
                headers["WARC-Payload-Digest"] = labelled_digest(payload)
            if record_no == next_revisit["record_no"]:
                original, next_revisit, block = (
                    next_revisit["original"],
                    next(revisits),
                    http_headers,
                )
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": original["date"],
                }
                summary["revisits"] += 1
            output.write(serialize_warc_record(headers, block, compression))
            summary["records"] += 1
    return summary | {"damage": errors[0] if errors else None}


def _warc_file_name(file: str) -> str:
    """Build the WARC file name from the ARC file's stem and a path hash, which avoids collisions across directories."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", file.rpartition("/")[2], count=1)
    return f"{stem}-{hashlib.sha256(file.encode()).hexdigest()[:16]}.warc.gz"


def _list_files(spark: SparkSession, source: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").load(source).select(col("path").alias("file"))
    )


def _map_files(
    files_df: DataFrame, read_rows: Callable[[str], Iterable[dict]]
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for row in read_rows(file):
                rows.append(row)
                buffered_bytes += 1024 + len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return files_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
