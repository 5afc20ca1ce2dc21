"""Round-trip tests for ARC to WARC conversion. Captures are synthetic, and some files are deliberately corrupted."""

import gzip
import io
from hashlib import sha256
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tripmill.llm.arc_to_warc import convert_arc_files, read_warc_files
from tripmill.llm.archive_records import (
    read_arc_records,
    read_warc_records,
    serialize_warc_record,
)

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that could be misparsed as additional ARC or WARC records.
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://example.com/ 192.0.2.1 19990101000000 text/html 5\n\xff\x00"
    * 3
)


def make_arc_record(version, url, date, block, content_type="text/html"):
    extra_fields = " 200 - - 0 sample.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{extra_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_records(version, *captures):
    filedesc = make_arc_record(
        version,
        "filedesc://sample.arc",
        "19960923142103",
        b"%d 0 Example\nURL ...\n" % version,
    )
    return [filedesc, *(make_arc_record(version, *capture) for capture in captures)]


def test_each_filedesc_record_sets_arc_version():
    v1_records = make_arc_records(
        1,
        (
            "http://example.com/a page",
            "199611041421",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
    )
    v2_records = make_arc_records(2, ("http://example.com/é", "20010203040506123", b""))
    _, v1, _, v2 = read_arc_records(io.BytesIO(b"".join(v1_records + v2_records)))
    assert (v1.url, v1.date, v1.block) == (
        "http://example.com/a%20page",
        "1996-11-04T14:21:00Z",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
    )
    assert (v2.url, v2.date, v2.block) == (
        "http://example.com/%C3%A9",
        "2001-02-03T04:05:06Z",
        b"",
    )
    assert v2.fields["result_code"] == "200" and "result_code" not in v1.fields


@pytest.mark.parametrize(
    "content",
    [
        make_arc_record(
            1, "http://example.com/", "19990101000000", b"no description before"
        ),
        b"".join(make_arc_records(3)),
        b"".join(
            make_arc_records(1, ("http://example.com/", "19991301000000", b"month 13"))
        ),
        b"".join(
            make_arc_records(1, ("http://example.com/", "19990101000000", b"cut short"))
        )[:-4],
        make_arc_records(2)[0]
        + make_arc_record(
            1, "http://example.com/", "19990101000000", b"too few fields"
        ),
    ],
)
def test_malformed_arc_raises(content):
    with pytest.raises(ValueError):
        list(read_arc_records(io.BytesIO(content)))


def test_modified_warc_block_fails_digest_check():
    serialized = gzip.decompress(
        serialize_warc_record({"WARC-Type": "resource"}, b"content", 1)
    )
    assert [block for _, block in read_warc_records(io.BytesIO(serialized))] == [
        b"content"
    ]
    with pytest.raises(ValueError, match="digest"):
        list(read_warc_records(io.BytesIO(serialized.replace(b"content", b"contEnt"))))


def test_conversion_deduplicates_payloads(spark, tmp_path):
    source = tmp_path / "old archives"
    target = str(tmp_path / "warc")
    large_payload = bytes(range(256)) * 40_000
    source.mkdir()
    v1_records = make_arc_records(
        1,
        (
            "http://example.com/later",
            "20020101000000",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        (
            "http://example.com/later",
            "20020101000000",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        ("http://example.com/empty", "20020101000000", HTTP_HEADERS),
        ("http://example.com/large", "20020101000000", HTTP_HEADERS + large_payload),
        ("dns:example.com", "20020101000000", ADVERSARIAL_PAYLOAD, "text/dns"),
    )
    v2_records = make_arc_records(
        2,
        (
            "http://example.com/first",
            "20010101000000",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        ("http://example.com/empty", "20010101000000", HTTP_HEADERS),
        ("http://example.com/lost", "20010101000000", HTTP_HEADERS + large_payload),
    )
    (source / "one.arc").write_bytes(b"".join(v1_records))
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records))[:-500])

    manifest = collect_sorted_rows(convert_arc_files(spark, str(source), target))
    assert [(row[2], row[3], row[4] is None) for row in manifest] == [
        (6, 2, True),
        (3, 0, False),
    ]
    records = sorted(read_warc_files(spark, target).collect())
    assert [
        (row.record_type, row.url, row.payload)
        for row in records
        if row.record_type != "warcinfo"
    ] == [
        ("revisit", "http://example.com/later", b""),
        ("revisit", "http://example.com/later", b""),
        ("response", "http://example.com/empty", b""),
        ("response", "http://example.com/large", large_payload),
        ("resource", "dns:example.com", ADVERSARIAL_PAYLOAD),
        ("response", "http://example.com/first", ADVERSARIAL_PAYLOAD),
        ("response", "http://example.com/empty", b""),
    ]
    revisit, original = records[1], records[7]
    assert (
        len({row.record_id for row in records}) == 9
        and revisit.refers_to == original.record_id
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == f"sha256:{sha256(ADVERSARIAL_PAYLOAD).hexdigest()}"
    )
    assert (revisit.date, revisit.http_headers) == (
        "2002-01-01T00:00:00Z",
        HTTP_HEADERS.decode(),
    )

    first_run_files = {path.name: path.read_bytes() for path in Path(target).iterdir()}
    convert_arc_files(spark, str(source), target)
    assert {
        path.name: path.read_bytes() for path in Path(target).iterdir()
    } == first_run_files


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc_files(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc_files(spark, str(tmp_path / "warc")).isEmpty()
