"""Tests for writing and reading WARC archives. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from haulmetry.llm.warc import WarcSettings, read_warc, write_warc
from haulmetry.llm.warc_records import build_gzip_member, read_records
from haulmetry.sources.files import SharedPath
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SMALL_FILE_SETTINGS = WarcSettings(shard_bytes=40_000, file_bytes=6000)
SAMPLE_PAGES = [
    (n, f"http://site.test/{n}", generate_text(n % 170, 60)) for n in range(-100, 100)
]


def read_archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    html_with_delimiters = "a\r\n\r\nWARC/1.1\r\n\r\n" + generate_text(1, 300_000)
    pages = [
        (7, "http://a.test/7", large_html, "revisit", 3),
        (3, "http://a.test/3", large_html, "response", None),
        (3, "http://a.test/3", large_html, "revisit", 3),
        (None, "http://a.test/", large_html, "revisit", 3),
        (1, None, small_html, "response", None),
        (2, "http://a.test/é x\r\nWARC-Type: forged", small_html, "response", None),
        (4, "", None, "response", None),
        (4, "", "", "response", None),
        (None, None, html_with_delimiters, "response", None),
    ]
    write_warc(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)), str(tmp_path)
    )

    def build_expected_record(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        return (
            page_id,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    records_df = read_warc(spark, str(tmp_path))
    actual = collect_multiset(
        records_df,
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == Counter(build_expected_record(*page) for page in pages)
    assert (
        records_df.filter("page_id = 2").first().url
        == "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    )


def test_files_are_sorted_rolled_over_listed_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = (
        write_warc(
            table(spark, PAGES_SCHEMA, SAMPLE_PAGES),
            str(tmp_path / "o é"),
            SMALL_FILE_SETTINGS,
        )
        .orderBy("file")
        .collect()
    )
    write_warc(
        table(spark, PAGES_SCHEMA, SAMPLE_PAGES[::-1]).repartition(5),
        (tmp_path / "two").as_uri(),
        SMALL_FILE_SETTINGS,
    )
    files = read_archive_bytes(tmp_path / "o é")
    assert files == read_archive_bytes(tmp_path / "two")

    file_metadata = {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert {
        entry.file: (entry.bytes, entry.sha256) for entry in manifest
    } == file_metadata
    assert len(files) > len({name[:10] for name in files}) > 1
    assert max(map(len, files.values())) <= SMALL_FILE_SETTINGS.file_bytes
    assert all(
        a.first_page_id <= a.last_page_id < b.first_page_id
        for a, b in pairwise(manifest)
    )

    record_headers = [
        headers
        for content in files.values()
        for headers, _ in read_records(gzip.open(io.BytesIO(content)))
    ]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers in record_headers}
    revisits = [
        headers for headers in record_headers if headers["WARC-Type"] == "revisit"
    ]
    assert len(headers_by_id) == len(SAMPLE_PAGES) + len(files) and len(revisits) == 30
    assert all(
        headers_by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        for revisit in revisits
    )


def test_write_can_be_retried_only_before_manifest_is_committed(
    spark, tmp_path, monkeypatch
):
    def fail_rename(*_):
        raise OSError("made-up failure")

    pages_df = table(spark, PAGES_SCHEMA, SAMPLE_PAGES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(SharedPath, "rename_to", fail_rename)
        write_warc(pages_df, str(tmp_path), SMALL_FILE_SETTINGS)
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == []

    write_warc(pages_df, str(tmp_path), SMALL_FILE_SETTINGS)
    assert collect_multiset(read_warc(spark, str(tmp_path)), "page_id") == Counter(
        page[:1] for page in SAMPLE_PAGES
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_detects_corrupt_records():
    record = gzip.decompress(
        build_gzip_member({"WARC-Type": "resource"}, b"content", 1)
    )
    assert [block for _, block in read_records(io.BytesIO(record * 2))] == [
        b"content"
    ] * 2
    # Deliberately corrupted records.
    for corrupt_record in (
        record.replace(b"content", b"CONTENT"),
        record[:-6],
        record[:20],
        b"junk" + record,
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_empty_table(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
