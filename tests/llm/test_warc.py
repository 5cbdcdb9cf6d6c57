"""Validate derived WARC records with an independent parser, using synthetic crawl data."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from random import Random

import pytest

from caseload.llm.warc import build_derivatives, derive, read_warc, write_warc
from caseload.llm.warc_format import split_archive
from caseload.plans.local import local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

PAGE = (
    "<html lang=fr><title>Café</title><p>Un  café<p><a href='/x?a=1&amp;b=2'>noir</a>"
)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(
    body: bytes, *http_headers: str, kind: str = "response", number: int = 1
) -> bytes:
    headers = http_headers or ["Content-Type: text/html"]
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: https://site.example/\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"X-Crawl: one\r\n  two\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers and content block after validating the block length and digest."""
    warc_header, _, remaining = record.partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = remaining[:-4]
    assert (version, remaining[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return headers, block


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    source = make_warc_record(
        PAGE.encode(), "Content-Type: text/html", "Vary: a", "Vary: b"
    )
    (metadata_headers, envelope), (conversion_headers, text) = (
        parse_warc_record(row[-1]) for row in derive(source)
    )
    envelope = json.loads(envelope)

    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    for headers in (metadata_headers, conversion_headers):
        assert headers["WARC-Refers-To"] == "<urn:test:1>"
        assert headers["WARC-Target-URI"] == "https://site.example/"
        assert headers["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
    assert text.decode() == "Un café\nnoir"
    assert ["X-Crawl", "one two"] in envelope["warc_headers"] and envelope[
        "digests_match"
    ]
    assert envelope["http_headers"][1:] == [["Vary", "a"], ["Vary", "b"]]
    assert (envelope["title"], envelope["links"]) == ("Café", ["/x?a=1&b=2"])


@pytest.mark.parametrize(
    ("body", "header"),
    [
        (PAGE.encode("latin-1"), "Content-Type: TEXT/HTML; charset=ISO-8859-1"),
        (
            f"<meta charset=cp1252>{PAGE}".encode("cp1252"),
            "Content-Type: text/html; charset=what",
        ),
        (PAGE.encode("utf-16"), "Content-Type: text/html"),
        (gzip.compress(PAGE.encode(), mtime=0), "Content-Encoding: gzip"),
        (
            b"5\r\n<p>Un\r\nd;x\r\n caf\xc3\xa9<p>noir\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        (PAGE.encode(), "Transfer-Encoding: chunked"),
        ("Un café\nnoir".encode(), "Content-Type: text/plain"),
    ],
    ids=["header", "meta", "mark", "gzip", "chunks", "joined chunks", "plain"],
)
def test_decodes_http_bodies(body, header):
    _, conversion = derive(make_warc_record(body, header))
    assert parse_warc_record(conversion[-1])[1].decode() == "Un café\nnoir"


def test_handles_malformed_and_edge_case_records(spark):
    # Several of these records are intentionally corrupted.
    records = [
        None,
        b"junk",
        make_warc_record(b"<p>cut short")[:-9],
        make_warc_record(b"", kind="request"),
        make_warc_record(b"\x89PNG", "Content-Type: image/png"),
        make_warc_record(b"not gzip", "Content-Encoding: gzip"),
        *[make_warc_record(b"<p>true").replace(b"true", b"fake")] * 2,
        make_warc_record(b""),
        make_warc_record(b"<p>long" * 200_000),
    ]
    records_df = with_conflicting_columns(
        local_table(spark, zip(records), "record BINARY")
    )
    result_df = build_derivatives(records_df).selectExpr(
        "warc_type", "digests_match", "error IS NULL"
    )
    expected = [(None, None, False)] * 3 + [
        ("metadata", True, True),
        ("metadata", True, False),
    ]
    expected += [
        (warc_type, digests_match, True)
        for warc_type in ("metadata", "conversion")
        for digests_match in (False, True)
    ] * 2
    assert_same_rows(result_df, expected)
    assert build_derivatives(records_df.limit(0)).collect() == []


def test_warc_file_round_trip(spark, tmp_path):
    warc_like_body = b"line\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n"
    records = [
        make_warc_record(warc_like_body, "Content-Type: text/plain", number=n)
        for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:])) + b"\x1f\x8b"
    )
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert_same_rows(records_df.select("record"), list(zip([*records, None])))

    derived_df = build_derivatives(records_df)
    write_warc(derived_df, str(tmp_path / "out"))
    expected = [row[-1:] for record in records for row in derive(record)]
    assert len(set(expected)) == 12
    assert_same_rows(read_warc(spark, str(tmp_path / "out")).select("record"), expected)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(bytes(range(256))),
        make_warc_record(b"long" * (1 << 22)),
        make_warc_record(b""),
    ]
    records_df = local_table(spark, zip([None, *records]), "record BINARY").coalesce(1)
    write_warc(records_df, str(tmp_path / "out"))

    [archive] = (tmp_path / "out").glob("part-*")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert archive.name.endswith(".warc.gz")
    assert [sha1(member) for member in members if member] == list(map(sha1, records))

    write_warc(records_df.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_reading_resumes_after_corrupt_gzip_member():
    records = [
        make_warc_record(Random(n).randbytes(9_000 * n), number=n) for n in range(6)
    ]
    members = [gzip.compress(record, mtime=0) for record in records]
    # Intentionally corrupt the archive: give two members an invalid block type and truncate the last.
    for i in (1, 2):
        members[i] = members[i][:10] + b"\xff" + members[i][11:]
    actual = list(split_archive(b"".join(members[:5]) + members[5][:500]))
    assert actual == [records[0], None, records[3], records[4], None]


@pytest.mark.parametrize("member_bytes", [7, 5_000, 1 << 20])
def test_reads_gzip_members_not_aligned_with_record_boundaries(member_bytes):
    records = [make_warc_record(b"text " * 4_000 * n, number=n) for n in range(3)]
    uncompressed = b"".join(records)
    chunks = (
        uncompressed[start : start + member_bytes]
        for start in range(0, len(uncompressed), member_bytes)
    )
    assert (
        list(split_archive(b"".join(map(gzip.compress, chunks)) + bytes(9))) == records
    )
