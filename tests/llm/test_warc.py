"""Tests for WARC archives: payload deduplication, record format compliance and capture round trips."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from lakemart.llm import warc
from lakemart.session import create_local_dataframe
from tests.compare import to_sorted_rows
from tests.llm.corpora import with_conflicting_columns

NOON = datetime(2027, 1, 5, 12, tzinfo=UTC)
# Synthetic page content that mimics a WARC record boundary.
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 100


def make_captures(spark, rows):
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    return warc.pages_to_captures(
        with_conflicting_columns(pages_df).repartition(2), NOON
    )


def members(path) -> list[bytes]:
    data, gzip_members = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


def fields(record: bytes) -> dict[bytes, bytes]:
    return dict(
        line.split(b": ", 1) for line in record.split(b"\r\n\r\n")[0].split(b"\r\n")[1:]
    )


def test_duplicate_payloads_of_at_least_100_bytes_refer_to_smallest_page_id(
    spark, tmp_path
):
    html_by_id = {
        5: WARC_LIKE_TEXT,
        3: WARC_LIKE_TEXT,
        None: WARC_LIKE_TEXT,
        7: "s" * 99,
        8: "s" * 99,
        9: "é" * 50,
        10: "é" * 50,
        11: None,
        12: "",
    }
    html_by_id[13] = "long " * 2_000_000
    original_ids = {5: 3, None: 3, 10: 9}
    warc.write_archives(
        make_captures(
            spark, [(page_id, None, text) for page_id, text in html_by_id.items()]
        ),
        str(tmp_path),
    )
    resolved_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path))).drop(
        "url", "record_id"
    )
    payloads = {page_id: (text or "").encode() for page_id, text in html_by_id.items()}
    record_types = dict.fromkeys(html_by_id, "response") | dict.fromkeys(
        original_ids, "revisit"
    )
    assert {row[0]: row[1:] for row in to_sorted_rows(resolved_df)} == {
        page_id: (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_types[page_id],
            original_ids.get(page_id),
        )
        for page_id, payload in payloads.items()
    }


def test_revisit_is_separate_gzip_member_referencing_original(spark, tmp_path):
    captures_df = make_captures(
        spark,
        [
            (1, "http://a.example/é x\r\nWARC-Type: y", WARC_LIKE_TEXT),
            (2, "http://b.example/", WARC_LIKE_TEXT),
        ],
    )
    manifest = warc.write_archives(captures_df, str(tmp_path))
    records = [
        record
        for (name,) in to_sorted_rows(manifest.select("file"))
        for record in members(tmp_path / name)
    ]
    response, revisit = sorted(records)
    response_headers = fields(response)
    revisit_headers = fields(revisit)
    assert (
        response.endswith(WARC_LIKE_TEXT.encode() + b"\r\n\r\n")
        and b"xxx" not in revisit
    )
    assert (
        response_headers[b"WARC-Date"]
        == revisit_headers[b"WARC-Refers-To-Date"]
        == b"2027-01-05T12:00:00Z"
    )
    assert (
        response_headers[b"WARC-Record-ID"]
        == revisit_headers[b"WARC-Refers-To"]
        != revisit_headers[b"WARC-Record-ID"]
    )
    assert (
        response_headers[b"WARC-Target-URI"]
        == revisit_headers[b"WARC-Refers-To-Target-URI"]
    )
    assert (
        response_headers[b"WARC-Target-URI"]
        == b"http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y"
    )


def test_captures_round_trip_and_deduplicate_with_later_crawl(spark, tmp_path):
    initial_dir = str(tmp_path / "first")
    merged_dir = str(tmp_path / "both")
    initial_df = make_captures(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", WARC_LIKE_TEXT)
            for page_id in (4, 4, 5, 6)
        ],
    )
    assert warc.write_archives(initial_df, initial_dir, file_bytes=1).count() == 4
    restored_df = warc.restore_captures(warc.read_records(spark, initial_dir))
    assert to_sorted_rows(restored_df) == to_sorted_rows(initial_df)

    warc.write_archives(
        restored_df.union(
            make_captures(spark, [(1, "http://b.example/", WARC_LIKE_TEXT)])
        ),
        merged_dir,
    )
    resolved_df = warc.resolve_revisits(warc.read_records(spark, merged_dir))
    assert to_sorted_rows(resolved_df.select("page_id", "refers_to")) == [
        (1, None),
        (4, 1),
        (4, 1),
        (5, 1),
        (6, 1),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(initial_df, merged_dir)


def test_writes_are_deterministic_for_task_retries(spark, tmp_path):
    captures_df = make_captures(
        spark,
        [(page_id, None, WARC_LIKE_TEXT * (page_id % 5)) for page_id in range(40)],
    )
    for attempt in ("one", "two"):
        warc.write_archives(captures_df, str(tmp_path / attempt), file_bytes=1000)
    first_files, second_files = (
        {file.name: file.read_bytes() for file in attempt.glob("*.gz")}
        for attempt in tmp_path.iterdir()
    )
    assert first_files == second_files and len(first_files) > 5


def test_reads_third_party_archives_and_reports_orphaned_revisits(spark, tmp_path):
    # Synthetic uncompressed archive with a warcinfo record and lowercase header names.
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nwarc-payload-digest: sha1:X\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = warc.read_records(spark, str(tmp_path))
    assert to_sorted_rows(
        warc.resolve_revisits(records_df).select("record_type", "payload_bytes")
    ) == [("revisit", None)]
    with pytest.raises(PySparkException, match="no response holds"):
        warc.restore_captures(records_df).collect()


@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"],
)
def test_malformed_archive_raises(spark, tmp_path, damaged):
    # The archive contents are deliberately corrupt.
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(damaged))
    with pytest.raises(PySparkException, match="MalformedArchive"):
        warc.read_records(spark, str(tmp_path)).collect()
