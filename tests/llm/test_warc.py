"""Test WARC round trips and capture assembly across different record layouts."""

import gzip
from urllib.parse import urlparse

from countroom.llm.corpus import SCHEMAS
from countroom.llm.warc import (
    archive_pages,
    assemble_captures,
    page_captures,
    resolve_revisits,
)
from countroom.llm.warc_files import DAMAGED, read_records
from countroom.plain_sql import plain_sql
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n  <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_and_read_records(spark, output_dir, *contents):
    for i, content in enumerate(contents):
        (output_dir / str(i)).write_bytes(content)
    paths = [(f"file:{output_dir}/{i}",) for i in range(len(contents))]
    return read_records(spark.createDataFrame(paths, "path string"))


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    embedded_record = make_warc_record("response", "inner").decode()
    pages = [
        (None, None, large_html),
        (4, "http://a/ b\r\nWARC-Type: x", large_html),
        (9, "", large_html),
    ]
    pages += [
        (9, "", large_html),
        (5, "u", small_html),
        (6, "u", small_html),
        (7, "u", embedded_record),
    ]
    pages += [(10 + i, "http://例/", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, SCHEMAS["pages"]))
    manifest = archive_pages(pages_df, str(tmp_path), file_bytes=500)
    assert manifest.count() > len(pages)
    with gzip.open(urlparse(manifest.first().path).path) as archive:
        assert archive.readline() == b"WARC/1.1\r\n"

    captures = resolve_revisits(assemble_captures(read_records(manifest))).collect()
    actual = [
        (
            row.metadata[0].fields,
            row.response.record_type,
            (row.original or row).response.payload.decode(),
            [request.http_head[:5] for request in row.requests],
        )
        for row in captures
    ]
    expected = [
        (
            f"page-id: {page_id or ''}\r\n",
            "revisit" if page_id in (None, 4) else "response",
        )
        + (html or "", ["GET /"])
        for page_id, _, html in pages
    ]
    assert_same_rows(actual, expected)


def test_concurrent_to_links_are_bidirectional_and_transitive(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "ask a"),
        make_warc_record("metadata", "about a", "ask a"),
        make_warc_record("request", "ask b", "b"),
        make_warc_record("request", "ask b", "b"),
        make_warc_record("request", "unanswered", "lost"),
    ]
    gzip_records = [
        make_warc_record("request", "ask a"),
        make_warc_record("response", "b"),
        make_warc_record("metadata", "about both", "c", "b"),
        make_warc_record("resource", "c"),
    ]
    records = write_and_read_records(
        spark,
        tmp_path,
        b"".join(plain_records),
        b"".join(map(gzip.compress, gzip_records)),
    )
    captures = assemble_captures(records.drop("record_no"))
    assert collect_sorted_rows(
        captures, "response.record_id", "requests.record_id", "metadata.record_id"
    ) == [
        (None, ("<unanswered>",), ()),
        ("<a>", ("<ask a>",), ("<about a>",)),
        ("<b>", ("<ask b>",), ("<about both>",)),
        ("<c>", (), ()),
    ]


def test_reports_corruption_after_preceding_valid_records(spark, tmp_path):
    # These files are intentionally corrupt.
    valid_record = make_warc_record("response", "a")
    second_record = make_warc_record("response", "b", block=b"x" * 99)
    truncated_gzip = gzip.compress(valid_record) + gzip.compress(second_record)[:40]
    records = write_and_read_records(
        spark,
        tmp_path,
        valid_record + second_record[:-20],
        valid_record + b"junk",
        truncated_gzip,
        b"",
    )
    expected_per_file = [(0, "response"), (1, DAMAGED)]
    assert collect_sorted_rows(records, "record_no", "record_type") == sorted(
        expected_per_file * 3
    )


def test_page_captures_matches_reference_sql(spark, sample_dir, empty_dir, tmp_path):
    duplicate_pages_sql = """
        SELECT page_id + 1000 * copy AS page_id, url, html
        FROM pages, range(3) AS copies(copy) WHERE copy <= page_id % 3
    """
    run_sql(
        sample_dir,
        f"COPY ({duplicate_pages_sql}) TO '{tmp_path}/pages.parquet'; SELECT 1",
    )
    expected = run_sql(tmp_path, plain_sql(page_captures))[1]
    assert_same_rows(page_captures(spark, str(tmp_path)), expected)
    assert page_captures(spark, empty_dir).collect() == []
