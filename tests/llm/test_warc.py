"""Tests for WARC archives and the capture index. All pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from staywatch.llm import jobs, loser_tree, warc
from staywatch.llm.capture_index import build_capture_index
from staywatch.llm.warc import read_archives, write_archives
from tests.llm.corpora import (
    generate_prose,
    read_sample_rows,
    table,
    to_multiset,
    with_conflicting_columns,
)


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = generate_prose(200_000, 0)
    rows = [
        (5, "http://example.net/5", warc_like_html),
        (0, "http://example.net/é \r\nPage-ID: 9", warc_like_html),
        (None, "http://example.net/none", warc_like_html),
        (1, None, None),
        (2, "", ""),
        (3, "http://example.net/long", long_html),
        (3, "http://example.net/long", long_html),
    ]
    archive_dir = tmp_path / "an archive"
    write_archives(
        with_conflicting_columns(pages(spark, rows), "payload", "date", "sha1"),
        archive_dir,
    )
    captures_df = read_archives(spark, archive_dir, with_payloads=True)
    columns = "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
    size = len(warc_like_html.encode())
    encoded_url = "http://example.net/%C3%A9%20%0D%0APage-ID:%209"
    duplicate_row = (
        3,
        "http://example.net/long",
        "response",
        None,
        len(long_html.encode()),
        long_html.encode(),
    )
    assert to_multiset(captures_df, *columns) == Counter(
        [
            (5, "http://example.net/5", "revisit", 0, size, None),
            (0, encoded_url, "response", None, size, warc_like_html.encode()),
            (None, "http://example.net/none", "revisit", 0, size, None),
            (1, warc.NO_URL, "response", None, 0, b""),
            (2, "", "revisit", 1, 0, None),
            *[duplicate_row] * 2,
        ]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), archive_dir)


def test_each_record_is_a_standard_gzip_member_at_its_offset(spark, tmp_path):
    rows = [
        (n, f"http://example.net/{n}", "<p>same</p>", f"2024-03-10 02:0{n}")
        for n in (1, 2)
    ]
    rows += [(n, "http://example.net/", "tiny", None) for n in (3, 4)]
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "seen": pa.string(),
    }
    pages_df = table(spark, rows, **column_types)
    pages_df = pages_df.withColumn("seen", pages_df.seen.cast("timestamp_ntz"))
    write_archives(pages_df, tmp_path, captured_at="seen", min_revisit_bytes=5)

    headers_by_id = {}
    for row in read_archives(spark, tmp_path).collect():
        content = (tmp_path / row.file).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(content[row.offset : row.offset + row.length]).decode()
        header, _, block = record.partition("\r\n\r\n")
        headers_by_id[row.page_id] = fields = dict(
            line.split(": ") for line in header.split("\r\n")[1:]
        )
        assert block[int(fields["Content-Length"]) :] == "\r\n\r\n"
    assert headers_by_id[2]["WARC-Refers-To"] == headers_by_id[1]["WARC-Record-ID"]
    assert headers_by_id[2]["WARC-Refers-To-Date"] == headers_by_id[1]["WARC-Date"]
    assert headers_by_id[1]["WARC-Date"] == "2024-03-10T02:01:00.000000Z"
    assert (headers_by_id[4]["WARC-Type"], headers_by_id[4]["WARC-Date"]) == (
        "response",
        warc.NO_DATE,
    )


def test_read_ignores_orphan_files_and_fails_on_corruption(spark, tmp_path):
    pages_df = pages(spark, [(1, "http://example.net", generate_prose(99, 0))])
    [manifest_entry] = write_archives(pages_df, tmp_path).collect()
    archive = tmp_path / manifest_entry.file
    (tmp_path / "part-of-a-lost-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert read_archives(spark, tmp_path).count() == 1
    # Deliberately corrupt the archive by zeroing its last 40 bytes.
    archive.write_bytes(archive.read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException):
        read_archives(spark, tmp_path).collect()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = list(loser_tree.merge(runs))
    assert [key for key, _ in merged] == sorted(key for run in runs for key in run)
    assert [
        [key for key, run_index in merged if run_index == n] for n in range(len(runs))
    ] == runs


def test_capture_index_is_sorted_when_a_hot_url_spans_multiple_ranges(spark):
    url_variants = ["http://example.net/hot", "https://www.example.net/hot/#top"]
    urls = [
        *url_variants * 150,
        *(f"http://{n % 7}.example.net/hot{n % 40}" for n in range(300)),
    ]
    urls += [
        "http://example.net/hot/a",
        "http://example.net/hot\0",
        "http://example.com/",
    ]
    urls += [None, "x"]
    rows = [
        (url, f"2024-01-{n * 7 % 28 + 1:02d}", 99 - n, n) for n, url in enumerate(urls)
    ]
    rows += [rows[0], (url_variants[0], None, None, None)]
    string_type = pa.string()
    captures_df = table(
        spark,
        rows,
        url=string_type,
        date=string_type,
        page_id=pa.int64(),
        offset=pa.int64(),
    )
    captures_df = with_conflicting_columns(
        captures_df, "file", "key", "row", "position", "range"
    )
    index_rows = (
        build_capture_index(captures_df, run_rows=37, range_rows=25)
        .orderBy("position")
        .collect()
    )

    assert Counter(row[:4] for row in index_rows) == Counter(rows)
    assert [row.position for row in index_rows] == list(range(len(rows)))
    sort_keys = [(row.url_key, row.date or "", row.page_id or 0) for row in index_rows]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in index_rows:
        capture_counts[row.url_key] += 1
        assert (row.capture_number, row.key) == (capture_counts[row.url_key], "key")
    assert capture_counts["net,example)/hot"] == 302


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(pages(spark, []), tmp_path).count() == 0
    assert build_capture_index(read_archives(spark, tmp_path)).count() == 0


def test_archived_pages_job_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    first_id_by_html = {}
    expected = Counter()
    for page_id, html in sorted(
        read_sample_rows(sample_dir, "pages", "page_id", "html")
    ):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, len(html.encode()), digest(html), *type_and_ref] += 1
    result_df = jobs.archived_pages(spark, str(sample_dir))
    assert to_multiset(result_df, *result_df.columns[:5]) == expected
