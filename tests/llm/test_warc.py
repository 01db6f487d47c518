"""Tests for writing and reading WARC files and assembling captures. All pages and crawl records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.warc import assemble_captures, read_warc, resolve_revisits, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
NESTED_ARCHIVE = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: {concurrent_id}\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{concurrent_headers}Content-Length: {len(block)}\r\n"
    return (
        f"{header}Content-Type: application/http;\r\n msgtype={record_type}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def round_trip_pages(spark, tmp_path, rows) -> list:
    with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "payload").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    return sorted(queries.archived_pages(spark, str(tmp_path)).collect())


def test_duplicate_payloads_use_highest_page_id_as_response(
    spark, tmp_path, as_if_large
):
    htmls = [
        *EDGE_CASE_TEXTS,
        NESTED_ARCHIVE,
        generate_text(1, 200_000),
        *["<p>hot</p>"] * 100,
    ]
    payloads = [(html or "").encode() for html in htmls]
    max_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    rows = [
        (page_id, [None, "http://example.com/ä b\r\nWARC-Type: x"][page_id % 2], html)
        for page_id, html in enumerate(htmls)
    ]
    assert (
        round_trip_pages(spark, tmp_path, [*rows, rows[3], rows[-1], rows[-2]])
        == expected
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert round_trip_pages(spark, tmp_path, []) == []


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, whole_file_bytes
):
    rows = [
        (1, "http://example.com/a?b#c", "é"),
        (2, "u", "é"),
        (None, "v", NESTED_ARCHIVE),
        (4, "w", NESTED_ARCHIVE),
    ]
    path = str(tmp_path / "the archives")
    write_warc(table(spark, rows, PAGES_SCHEMA), path, min_revisit_bytes=3)
    captures_df = resolve_revisits(
        assemble_captures(read_warc(spark, path, whole_file_bytes=whole_file_bytes))
    )
    first, second, revisit, original = captures_df.orderBy(
        "response.target_uri"
    ).collect()
    assert first.requests[0].http_head == "GET /a?b HTTP/1.1\r\nHost: example.com"
    assert first.response.payload.decode() == second.response.payload.decode() == "é"
    assert (revisit.response.payload, revisit.metadata[0].fields) == (b"", [])
    assert revisit.original == (original.response, original.metadata)
    assert (original.response.payload.decode(), original.metadata[0].fields) == (
        NESTED_ARCHIVE,
        [("page-id", "4")],
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_warc(
        table(spark, [(1, "u", "a"), (2, "v", "b")], PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == 6 and all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_assembles_records_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "plain.warc").write_bytes(
        record("warcinfo", "info")
        + record(
            "response", "a", "a-request", block=b"HTTP/1.0 200 OK\n\nbody\r\n\r\nmore"
        )
        + record("request", "b-request", "missing", "b")
        + record("metadata", "b-note", "b-request")
        + record("request", "orphan", "missing")
    )
    gzip_records = [
        record("request", "a-request"),
        record("metadata", "a-2", "a"),
        record("metadata", "a-1", "a-request"),
    ]
    gzip_records += [
        *[record("revisit", "b")] * 2,
        record("resource", "c", "a"),
        record("metadata", "tie", "c", "b"),
    ]
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures = sorted(
        assemble_captures(
            with_conflicting_columns(read_warc(spark, str(tmp_path)), "record")
        ).collect()
    )
    assert [
        (
            row.capture_id,
            bool(row.response),
            *(
                [warc_record.record_id for warc_record in records]
                for records in row[2:]
            ),
        )
        for row in captures
    ] == [
        ("a", True, ["a-request"], ["a-1", "a-2"]),
        ("b", True, ["b-request"], ["b-note", "tie"]),
        ("c", True, [], []),
        ("orphan", False, ["orphan"], []),
    ]
    assert captures[0].response.payload == b"body\r\n\r\nmore"


@pytest.mark.parametrize(
    "content",
    [
        b"no archive",
        record("response", "a", block=b"0123456789")[:-9],
        gzip.compress(b"WARC/1.0\r\n")[:-9],
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="Cannot read the archive .*damaged.warc"):
        read_warc(spark, str(tmp_path)).collect()
