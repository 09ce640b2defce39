"""Tests for Python worker memory usage in streaming services."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.schemas import TRACKS, with_sent_at
from lanewatch.streaming.feed import HEARTBEAT
from lanewatch.streaming.service import Service
from lanewatch.streaming.state import process_blocks_with_state
from tests.feeds import FeedHarness, make_track_row

pytestmark = pytest.mark.usefixtures("live_session")


def test_arrow_batch_bytes_are_capped_for_wide_rows(spark, folder):
    harness = FeedHarness(spark, folder, TRACKS)
    sizes = []
    harness.send(*(make_track_row("a", 1, 1.0, track) for track in range(300)))
    wide_df = harness.feed.open(spark, TRACKS).selectExpr(
        "repeat(video_path, 100000) AS bundle"
    )
    sizes_df = wide_df.mapInArrow(
        lambda batches: (b.from_pydict({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    service = Service(spark, harness.feed, harness.output)
    service.add(
        "sizes", sizes_df, lambda _, df: sizes.extend(row.size for row in df.collect())
    ).start().wait()
    assert sum(sizes) > 3e7 and max(sizes) < 5e6


def test_arrow_batch_rows_are_capped_to_limit_state_entries(spark, folder):
    harness = FeedHarness(spark, folder, TRACKS)
    sizes = []
    harness.send(*(make_track_row("a", 1, 1.0, track) for track in range(1_200)))
    stream = harness.feed.open(spark, TRACKS)
    sizes_df = stream.mapInArrow(
        lambda batches: (b.from_pydict({"size": [len(b)]}) for b in batches),
        "size long",
    )
    service = Service(spark, harness.feed, harness.output)
    service.add(
        "sizes", sizes_df, lambda _, df: sizes.extend(row.size for row in df.collect())
    ).start().wait()
    assert sizes == [500, 500, 200]


def test_worker_does_not_hold_all_block_state_in_memory(spark, folder):
    def report_memory(table: pa.Table, now_ms: int) -> tuple[pa.Table, pa.Table, int]:
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        used_bytes = tracemalloc.get_traced_memory()[0]
        if table["frame_idx"][0].as_py() == 299:
            tracemalloc.stop()
        return pa.table({"in_use": [used_bytes]}), table, now_ms + 1_000

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    harness = FeedHarness(spark, folder, TRACKS)
    samples = []
    harness.send(*(make_track_row("a", n, 1.0, n) for n in range(300)))
    extra_columns = {
        "load": F.repeat("video_path", 300_000),
        HEARTBEAT: F.when(F.col("track_id") < 0, F.col("sent_at")),
    }
    wide_df = harness.feed.open(spark, with_sent_at(TRACKS)).withColumns(extra_columns)
    memory_df = process_blocks_with_state(
        wide_df, ["track_id"], ["frame_idx"], report_memory, "in_use long"
    )
    service = Service(spark, harness.feed, harness.output)
    service.add(
        "blocks",
        memory_df,
        lambda _, df: samples.extend(row.in_use for row in df.collect()),
    ).start().wait()
    assert len(samples) == 300 and max(samples) < 4.5e7
