"""The pages and archives in these tests are synthetic."""

import gzip
import zlib
from collections import Counter
from datetime import datetime

import pytest

from smeltery.llm import queries, sql, warc
from tests.llm.support import query_duckdb_rows, with_conflicting_columns
from tests.support import create_df, collect_row_counts

PAGE_COLUMNS = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
# The last field is the ID of the response that the page's revisit record should refer to, if any.
PAGES = [
    (7, "http://a.example/", WARC_LIKE_PAYLOAD, 3),
    (3, "http://b.example/x y\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD, None),
    (3, "http://b.example/x y\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD, None),
    (None, None, WARC_LIKE_PAYLOAD, 3),
    (10, "http://c.example/", "é" * 50, None),
    (11, "http://c.example/", "é" * 50, 10),
    (12, "http://d.example/", "x" * 99, None),
    (13, "http://d.example/", "x" * 99, None),
    (14, "http://e.example/", None, None),
    (15, "http://e.example/", "", None),
    (16, "http://f.example/", "long " * 3_500_000, None),
]


def write_page_archives(spark, rows: list[tuple], output_dir) -> None:
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_COLUMNS, [row[:3] for row in rows])
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df, datetime(2025, 1, 2, 3, 4, 5)), str(output_dir)
    )


def read_resolved_records(spark, archive_dir):
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def build_external_record(
    record_type: str, day: int, digest: str, payload: bytes
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    headers = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{day}>\r\nWARC-Date: 2020-01-0{day}T00:00:00Z\r\n"
        f"WARC-Target-URI: http://{day}.example/\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def test_payloads_round_trip_through_archives(spark, at_scale, tmp_path):
    write_page_archives(spark, PAGES, tmp_path / "out")
    actual = collect_row_counts(
        read_resolved_records(spark, tmp_path / "out").select(
            "page_id", "payload", "record_type", "refers_to"
        )
    )
    assert actual == Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in PAGES
    )


def test_each_record_is_a_gzip_member_and_revisits_reference_their_response(
    spark, tmp_path
):
    write_page_archives(spark, PAGES[4:6], tmp_path / "out")
    data = b"".join(file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz"))
    records = {}
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        raw_headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        data = decompressor.unused_data
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        records[headers["WARC-Type"]] = headers | {"has_payload": "é".encode() in body}
    response = records["response"]
    revisit = records["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert (
        response["has_payload"]
        and not revisit["has_payload"]
        and revisit["WARC-Date"] == "2025-01-02T03:04:05Z"
    )


def test_external_archives_are_resolved_and_deduplicated(spark, tmp_path):
    payload = b"\xff" * 200
    (tmp_path / "a.warc").write_bytes(
        build_external_record("request", 4, "B", b"")
        + build_external_record("revisit", 3, "A", b"")
    )
    duplicate_responses = build_external_record(
        "response", 2, "A", payload
    ) + build_external_record("response", 1, "A", payload)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(duplicate_responses))
    warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))
    actual = sorted(
        read_resolved_records(spark, tmp_path / "out")
        .select("url", "record_type", "payload")
        .collect()
    )
    assert actual == [
        (f"http://{day}.example/", "revisit" if day > 1 else "response", payload)
        for day in (1, 2, 3)
    ]


def test_orphan_revisit_is_readable_but_fails_deduplication(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(build_external_record("revisit", 1, "A", b""))
    assert read_resolved_records(spark, tmp_path).select(
        "record_type", "payload"
    ).collect() == [("revisit", None)]
    with pytest.raises(Exception, match="no response holds"):
        warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_external_record("response", 1, "A", b"some payload")[:-9]
    )
    with pytest.raises(Exception, match="ends within record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, small_dir):
    assert collect_row_counts(
        queries.warc_revisits(spark, small_dir)
    ) == query_duckdb_rows(sql.ARCHIVED_RECORDS, small_dir, "pages")


def test_empty_input_produces_no_records(spark, tmp_path):
    write_page_archives(spark, [], tmp_path / "out")
    assert read_resolved_records(spark, tmp_path / "out").collect() == []
