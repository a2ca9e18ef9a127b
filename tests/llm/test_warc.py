"""Tests that WARC archives round-trip byte for byte. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from logscope.llm import queries, queries_sql, warc
from tests.compare import assert_same_rows, collect_sorted_column, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_captures(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 100 and min(matching_ids, default=page_id) != page_id
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": min(matching_ids) if is_revisit else None,
            "payload": b"" if is_revisit else payload,
        }


def round_trip(pages_df, base_dir):
    warc.write_archives(pages_df, f"{base_dir}/whole", queries.CAPTURED_AT)
    reports_df = warc.normalize_archives(
        pages_df.sparkSession, f"{base_dir}/whole", f"{base_dir}/seekable"
    )
    assert set(collect_sorted_column(reports_df, "error")) <= {None}
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, f"{base_dir}/seekable")
    )


def make_external_warc_record(record_number, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:test:\r\n {record_number}\r\nContent-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def test_archived_pages_match_sql_on_sample(spark, sample):
    assert_same_rows(
        queries.archived_pages(spark, sample),
        run_sql(sample, queries_sql.ARCHIVED_PAGES),
    )


def test_round_trip_handles_edge_cases_and_duplicates(spark, tmp_path, either_join):
    embedded_warc = "x" * 100 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (page_id, None, text)
        for page_id, text in enumerate([*EDGE_CASE_TEXTS, random_text(400_000, 0)])
    ]
    pages += [
        (20 + i, "", html)
        for i, html in enumerate(["é" * 50, "é" * 50, "y" * 99, "y" * 99])
    ]
    pages += [(30, "http://a.example/x y\r\nPage-ID: 7", embedded_warc)] * 2 + [
        (None, "u", embedded_warc),
        (None, "v", "z" * 200),
    ]
    pages += [(1000 - i, f"http://a.example/{i}", embedded_warc) for i in range(600)]
    records_df = round_trip(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        tmp_path / "an archive",
    )
    captured_df = warc.extract_captured_pages(records_df)
    assert_same_rows(captured_df.drop("url"), reference_captures(pages))
    assert {"about:blank", "http://a.example/x%20y%0D%0APage-ID:%207"} < set(
        collect_sorted_column(captured_df, "url")
    )

    headers = [dict(row["headers"]) for row in collect_rows(records_df)]
    (original_record_id,) = {
        header["warc-record-id"] for header in headers if header.get("page-id") == "30"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header.get("refers-to-page-id") == "30"
    } == {original_record_id}


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    rng = random.Random(0)
    blocks = [rng.randbytes(size) for size in (0, 10, 3_000_000, 500)]
    records = [make_external_warc_record(i, block) for i, block in enumerate(blocks)]
    warc_bytes = b"".join(records)
    for subdir, content in [
        ("a", gzip.compress(warc_bytes)),
        ("b", gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])),
    ]:
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "same.warc.gz").write_bytes(content)

    reports = collect_rows(
        warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert [(report["records"], report["error"]) for report in reports] == [
        (4, None)
    ] * 2
    index_df = warc.read_index(spark, str(tmp_path / "out"))
    for report in reports:
        content = (tmp_path / "out" / report["archive"]).read_bytes()
        entries = collect_rows(
            index_df.filter(index_df.archive.endswith(report["archive"])).orderBy(
                "offset"
            )
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
        assert gzip.decompress(content) == warc_bytes
    assert (
        collect_sorted_column(
            warc.read_records(index_df.filter("url = 'urn:test: 3'")), "payload"
        )
        == [blocks[3]] * 2
    )


def test_corruption_is_reported_and_preceding_records_are_preserved(spark, tmp_path):
    valid_record = make_external_warc_record(1, b"fine")
    large_record = make_external_warc_record(2, random.Random(0).randbytes(500_000))
    corrupt_files = {
        "cut": (gzip.compress(valid_record + large_record)[:-1000], 1),
        "short": (gzip.compress(valid_record + large_record[:-10]), 1),
        "junk": (gzip.compress(valid_record * 2 + b"junk\r\n"), 2),
        "unsized": (gzip.compress(b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"), 0),
        "oversized": (
            gzip.compress(
                valid_record
                + b"WARC/1.0\r\nContent-Length: "
                + b"9" * 5000
                + b"\r\n\r\n"
            ),
            1,
        ),
        "plain": (valid_record, 0),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in corrupt_files.items():
        (tmp_path / "in" / name).write_bytes(content)
    reports = collect_rows(
        warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert all(
        report["error"]
        and report["records"] == corrupt_files[Path(report["source"]).name][1]
        for report in reports
    )
    assert (
        collect_sorted_column(
            warc.read_records(warc.read_index(spark, str(tmp_path / "out"))), "payload"
        )
        == [b"fine"] * 5
    )
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        collect_rows(round_trip(spark.createDataFrame([], PAGE_SCHEMA), tmp_path)) == []
    )
