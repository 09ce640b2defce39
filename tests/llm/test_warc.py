"""Tests for WARC archives. All pages, URLs and archive corruption are synthetic."""

import base64
import hashlib
import io
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.llm import queries, warc
from tests.llm.corpora import EDGE_CASE_TEXTS, with_dirty_data, generate_text
from tests.support import assert_same_rows, read_records

SCHEMA = "page_id long, url string, html string"
SMALL_ARCHIVE_SETTINGS = warc.ArchiveSettings(frame_bytes=3_000, bundle_bytes=4_000)


def expected_pages(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    pages = sorted((page_id, url, html or "") for page_id, url, html in pages)
    canonical_ids = {
        html: page_id
        for page_id, _, html in pages
        if len(html.encode()) >= min_revisit_bytes
    }
    return [
        (
            page_id,
            url,
            html,
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids.get(html, page_id) == page_id
            else ("revisit", canonical_ids[html])
        )
        for page_id, url, html in pages
    ]


def read_sequentially(bundle: Path):
    """Yield the headers and content block of each record in a bundle without using frames, seek tables or indexes."""
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(bundle.read_bytes()), read_across_frames=True
    )
    decompressed = io.BytesIO(reader.read())
    while version := decompressed.readline():
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(decompressed.readline, b"\r\n"))
        )
        yield headers, decompressed.read(int(headers["Content-Length"]))
        assert (version, decompressed.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")


@pytest.fixture
def archive(spark, folder):
    pages = [
        (n, f"https://example.org/{n}", generate_text(n % 150, 100)) for n in range(200)
    ]
    warc.write_archive(
        spark.createDataFrame(pages, SCHEMA),
        folder,
        SMALL_ARCHIVE_SETTINGS,
        datetime(2025, 3, 1, 12, tzinfo=UTC),
    )
    return pages


def test_sample_pages_round_trip(spark, sample_dir):
    pages = expected_pages(
        [tuple(page.values()) for page in read_records(sample_dir, "pages")]
    )
    expected = [
        (page_id, len(html.encode()), *rest) for page_id, _, html, *rest in pages
    ]
    assert_same_rows(queries.web_archive(spark, sample_dir), expected)


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_and_heavily_duplicated_pages_round_trip(
    spark, folder, no_broadcasts, min_revisit_bytes
):
    urls = [
        None,
        "",
        "https://example.org/ä b",
        "x\r\nWARC-Type: revisit\r\n\r\n",
        "https://example.org/%20?a=b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\n",
        "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
        generate_text(1, 200_000),
    ] * 2
    pages = [
        (n - 5, urls[n % 5], html)
        for n, html in enumerate(texts + ["<p>Not found</p>"] * 300)
    ]
    settings = warc.ArchiveSettings(
        frame_bytes=3_000, min_revisit_bytes=min_revisit_bytes
    )
    warc.write_archive(
        with_dirty_data(spark.createDataFrame(pages, SCHEMA), "page_id", "html"),
        folder,
        settings,
    )
    assert_same_rows(
        warc.read_pages(spark, folder), expected_pages(pages, min_revisit_bytes)
    )
    recovered_df, faults_df = warc.recover_index(spark, folder)
    assert_same_rows(recovered_df, warc.read_index(spark, folder))
    assert faults_df.isEmpty()


def test_bundles_decompress_to_standard_warc_files(spark, folder, archive):
    bundles = list(Path(folder).glob("*.warc.zst"))
    records = {
        record[0]["WARC-Record-ID"]: record
        for bundle in bundles
        for record in read_sequentially(bundle)
    }
    assert len(bundles) > spark.sparkContext.defaultParallelism and len(records) == len(
        archive
    )
    for headers, block in records.values():
        page_id, url, html = archive[int(headers["Page-ID"])]
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            url,
            "2025-03-01T12:00:00Z",
        )
        assert headers["WARC-Type"] == ("revisit" if page_id < 50 else "response")
        if page_id < 50:
            assert headers["WARC-Profile"].endswith(
                "identical-payload-digest"
            ) and block.endswith(b"\r\n\r\n")
            block = records[headers["WARC-Refers-To"]][1]
        assert (
            block.startswith(b"HTTP/1.1 200")
            and block.partition(b"\r\n\r\n")[2] == html.encode()
        )


def test_reads_only_frames_of_requested_records(spark, folder, archive):
    index_df = warc.read_index(spark, folder)
    target_entry = index_df.filter(
        "frame = 1 and offset > 0 and record_type = 'response'"
    ).first()
    for bundle in Path(folder).glob("*.warc.zst"):
        content = bytearray(bundle.read_bytes())
        content[100] ^= 1
        bundle.write_bytes(content)
    (record,) = warc.read_records(
        index_df.filter(F.col("record_id") == target_entry.record_id)
    ).collect()
    assert (record.page_id, record.url, record.payload.decode()) == archive[
        target_entry.page_id
    ]
    with pytest.raises(PythonException, match="Frame 0 .* is damaged"):
        warc.read_records(index_df).collect()


def test_filtered_read_resolves_revisits_and_ignores_orphaned_bundles(
    spark, folder, archive
):
    Path(folder, "pages-of-a-lost-executor.warc.zst").write_bytes(b"half a frame")
    expected = expected_pages(archive)
    assert_same_rows(
        warc.read_pages(spark, folder, "page_id in (7, 70)"),
        [expected[7], expected[70]],
    )


def test_read_fails_on_index_mismatch_or_truncated_bundle(spark, folder, archive):
    index_df = warc.read_index(spark, folder).filter("page_id = 70")
    with pytest.raises(PythonException, match="not where the index says"):
        warc.read_records(index_df.withColumn("length", F.col("length") - 1)).collect()
    bundle = Path(index_df.first().bundle.removeprefix("file:"))
    bundle.write_bytes(bundle.read_bytes()[:-1])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        warc.read_records(index_df).collect()


def test_recovery_deduplicates_intact_records_and_reports_corruption(
    spark, folder, archive
):
    index_rows = warc.read_index(spark, folder).collect()
    duplicated, truncated, bad_frame, bad_seek_table, *_ = sorted(
        {row.bundle for row in index_rows if row.frame}
    )

    def to_path(bundle: str) -> Path:
        return Path(bundle.removeprefix("file:"))

    Path(folder, "pages-of-a-repeated-task.warc.zst").write_bytes(
        to_path(duplicated).read_bytes()
    )
    to_path(truncated).write_bytes(to_path(truncated).read_bytes()[:-1])
    # The last frame's size is stored 21 bytes before the end of a bundle.
    for bundle, offset in ((bad_frame, 100), (bad_seek_table, -21)):
        content = bytearray(to_path(bundle).read_bytes())
        content[offset] ^= 1
        to_path(bundle).write_bytes(content)

    recovered_df, faults_df = warc.recover_index(spark, folder)
    expected_faults = {
        (truncated, None): "no_seek_table",
        (bad_seek_table, None): "damaged_seek_table",
        (bad_frame, 0): "damaged_frame",
    }
    intact_rows = [
        row
        for row in index_rows
        if expected_faults.keys().isdisjoint(
            {(row.bundle, None), (row.bundle, row.frame)}
        )
    ]
    assert_same_rows(
        faults_df, [(*location, fault) for location, fault in expected_faults.items()]
    )
    assert_same_rows(recovered_df, intact_rows)
    assert warc.read_records(recovered_df).count() == len(intact_rows)


def test_accepts_empty_input_and_rejects_incomplete_or_existing_output(spark, folder):
    empty_df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(InputError, match="no finished archive"):
        warc.read_pages(spark, folder)
    assert (
        warc.write_archive(empty_df, folder).collect()
        == warc.read_pages(spark, folder).collect()
        == []
    )
    assert [df.count() for df in warc.recover_index(spark, folder)] == [0, 0]
    with pytest.raises(InputError, match="already holds"):
        warc.write_archive(empty_df, folder)
