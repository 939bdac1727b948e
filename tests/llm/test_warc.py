"""Tests for writing and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablegate.llm import queries, sql, warc
from tablegate.llm.warc_records import parse_records, serialize_record
from tablegate.operators import skew
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, records

PAGES_SCHEMA = "page_id bigint, url string, html string"
NESTED_WARC = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/1."
EDGE_CASE_PAGES = [
    (1, "https://a.test/1", None),
    (2, None, ""),
    (3, "https://a.test/ 3\r\nWARC-Type: x", NESTED_WARC),
    (4, "https://a.test/é", NESTED_WARC),
    (5, "https://a.test/5", "﻿漢字 😀 \x00"),
    (6, "https://a.test/6", "x" * (2**24 + 5)),
    *[(7, "https://a.test/7", "twice")] * 2,
    (-7, "https://a.test/7", "twice"),
    (None, "https://a.test/none", "twice"),
    (None, None, "nameless"),
]


def sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(folder) -> list[bytes]:
    """Return the content of each non-empty gzip member, without using the reader under test."""
    contents = []
    for path in Path(folder).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            contents.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    return [member for member in contents if member]


def outcome(spark, folder):
    resolved_df = warc.resolve_revisits(
        warc.read_records(spark, str(folder), payloads=False)
    )
    return resolved_df.select("page_id", "payload_bytes", "record_type", "refers_to")


def test_job_matches_reference_sql(spark, usual_dir, tmp_path):
    rows = [tuple(row.values()) for row in records(usual_dir, "pages")]
    rows += [
        (1_000 + n, "https://b.test/", rows[n % 7][2] if n % 9 else None)
        for n in range(40)
    ]
    create_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create("pages")
    expected = connection.sql(sql.ARCHIVED_PAGES)
    result_df = queries.archived_pages(spark, tmp_path)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_edge_case_pages_round_trip_as_valid_records(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).repartition(3)
    )
    folder = tmp_path / "out"
    captures_df = warc.pages_to_captures(
        pages_df, datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    )
    warc.write_archives(with_conflicting_columns(captures_df), str(folder))

    headers = []
    for member in members(folder):
        raw_header, _, body = member.partition(b"\r\n\r\n")
        headers.append(
            fields := dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
        )
        assert (
            raw_header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        payload = body[:-4].partition(b"\r\n\r\n")[2]
        is_response = fields["WARC-Type"] == "response"
        assert (
            sha1(payload) == fields["WARC-Payload-Digest"]
            if is_response
            else not payload
        )
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert len(headers_by_id) == len(EDGE_CASE_PAGES)
    for fields in (header for header in headers if header["WARC-Type"] == "revisit"):
        original = headers_by_id[fields["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]

    expected_revisits = [
        (1, 0, 2),
        (3, len(NESTED_WARC), 4),
        (7, 5, 7),
        (-7, 5, 7),
        (None, 5, 7),
    ]
    revisits_df = outcome(spark, folder).filter("record_type = 'revisit'")
    assert_same_rows(revisits_df.drop("record_type"), expected_revisits)
    restored_df = warc.restore_captures(warc.read_records(spark, str(folder)))
    assert_same_rows(restored_df.drop("url"), captures_df.drop("url").collect())
    urls = {fields["WARC-Target-URI"] for fields in headers}
    assert {
        "about:blank",
        "https://a.test/%203%0D%0AWARC-Type:%20x",
        "https://a.test/é",
    } < urls


def test_deduplicates_skewed_payloads_and_respects_min_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    rows = [
        (n, "https://a.test/", ("common", "ab", f"pair {n // 6}")[n % 3])
        for n in range(900)
    ]
    captures_df = warc.pages_to_captures(
        create_df(spark, rows, PAGES_SCHEMA).repartition(4)
    )
    warc.write_archives(captures_df, str(tmp_path / "out"), min_bytes=3)
    last_ids = {html: n for n, _, html in rows if len(html) >= 3}
    expected = [
        (
            n,
            len(html),
            *(
                ("response", None)
                if last_ids.get(html, n) == n
                else ("revisit", last_ids[html])
            ),
        )
        for n, _, html in rows
    ]
    assert_same_rows(outcome(spark, tmp_path / "out"), expected)


def make_raw_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *fields,
        f"Content-Length:{len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_third_party_archives_are_resolved_by_digest_and_deduplicated(spark, tmp_path):
    image = bytes(range(256))
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    http_head = b"HTTP/1.0 200 OK\n\n"
    digest_field = f"WARC-Payload-Digest: {sha1(image)}"
    response_archive = (
        make_raw_warc_record("warcinfo", b"made up")
        + make_raw_warc_record("response", http_head + image, content_type) * 2
    )
    revisit_archive = make_raw_warc_record(
        "revisit", b"", digest_field, "WARC-Target-URI: <https://b.test/>"
    )
    for name, content in {
        "a.warc.gz": response_archive,
        "b.warc.gz": revisit_archive,
    }.items():
        (tmp_path / name).write_bytes(gzip.compress(content))
    captures_df = warc.restore_captures(warc.read_records(spark, str(tmp_path)))
    expected = [
        ("", http_head, image),
        ("", http_head, image),
        ("https://b.test/", b"", image),
    ]
    assert_same_rows(captures_df.select("url", "http_head", "payload"), expected)
    warc.write_archives(captures_df, str(tmp_path / "fresh"))
    assert sorted(image in member for member in members(tmp_path / "fresh")) == [
        False,
        False,
        True,
    ]

    orphan_revisit_df = warc.read_records(spark, str(tmp_path / "b.warc.gz"))
    assert warc.resolve_revisits(orphan_revisit_df).select("payload").collect() == [
        (None,)
    ]
    with pytest.raises(Exception, match="is absent"):
        warc.restore_captures(orphan_revisit_df).collect()


def test_revisits_resolve_across_reference_formats_and_directories(spark, tmp_path):
    payload = b"the one payload"
    refers_to = "WARC-Refers-To: <urn:test:1>"
    hex_digest = f"WARC-Payload-Digest: SHA-1:{hashlib.sha1(payload).hexdigest()}"
    valid_refs = [
        [hex_digest],
        [f"WARC-Payload-Digest: {sha1(payload).lower()}"],
        [refers_to],
        [hex_digest, refers_to],
    ]
    unmatched_refs = [[], [hex_digest, "WARC-Refers-To: <urn:test:2>"]]
    responses = make_raw_warc_record(
        "response", payload, "WARC-Record-ID: <urn:test:1>", "Page-Id: 100"
    )
    responses += make_raw_warc_record("response", b"without a record id")
    revisits = (
        make_raw_warc_record("revisit", b"", f"Page-Id: {n}", *fields)
        for n, fields in enumerate(valid_refs + unmatched_refs)
    )
    for crawl, content in {"may": responses, "june": b"".join(revisits)}.items():
        (tmp_path / crawl).mkdir()
        (tmp_path / crawl / "0.warc.gz").write_bytes(gzip.compress(content))

    resolved_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    revisits_df = resolved_df.filter("record_type = 'revisit'")
    expected = [(n, 100, sha1(payload), payload) for n in range(len(valid_refs))]
    expected += [(4, None, None, None), (5, None, sha1(payload), None)]
    assert_same_rows(
        revisits_df.select("page_id", "refers_to", "payload_digest", "payload"),
        expected,
    )


def test_handles_empty_table(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_captures(create_df(spark, [], PAGES_SCHEMA)),
        str(tmp_path / "out"),
    )
    assert outcome(spark, tmp_path / "out").collect() == []


@given(
    st.lists(st.binary(max_size=30) | st.just(NESTED_WARC.encode())),
    st.integers(1, 200),
)
def test_parses_records_across_arbitrary_chunk_boundaries(blocks, chunk_size):
    content = b"".join(serialize_record({"Absent": None}, block) for block in blocks)
    chunks = (
        content[offset : offset + chunk_size]
        for offset in range(0, len(content), chunk_size)
    )
    assert [block for _, block in parse_records(chunks)] == blocks


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"load\r\n\r\n", b"", "cut off"),
        (b"Length: 7", b"Length: 6", "does not end"),
        (b"Length: 7", b"Length: -7", "no length"),
        (b"payload", b"PAYLOAD", "digest"),
    ],
)
def test_rejects_corrupt_records(old, new, fault):
    with pytest.raises(ValueError, match=fault):
        list(parse_records([serialize_record({}, b"payload").replace(old, new)]))
