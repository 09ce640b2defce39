"""Tests for per-track state and its overhead in streaming services."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lanewatch.schemas import TRACKS
from lanewatch.streaming import services
from lanewatch.streaming.service import Batch, Service
from tests.feeds import FeedHarness, make_track_row, video
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")

# One vehicle that crosses the counting line twice, with a micro-batch for each row.
TRACK_BOXES = [
    make_track_row("a", n, 1_000.0 * n, 1, y=y)
    for n, y in enumerate([60.0, 40.0, 70.0, 30.0])
]
EXPECTED_EVENTS = [
    (0, None, False),
    (1, 0.01, True),
    (2, 0.015, False),
    (3, 0.02, False),
]


def read_events(service: Service):
    return (
        service.read("events")
        .filter("video_path = 'a'")
        .select("frame_idx", "speed_mps", "first_crossing")
    )


def read_track_state(service: Service):
    (state,) = service.queries["tracks"].lastProgress.stateOperators
    return state


def test_alerting_service_uses_native_state_operator_for_tracks(
    spark, small_dir, folder
):
    harness = FeedHarness(spark, folder, TRACKS)
    model_path = f"{small_dir}/forest_nodes.parquet"
    service = services.stream_tracks_to_alerts(
        spark,
        harness.feed,
        harness.videos,
        harness.camera_config,
        model_path,
        harness.output,
    )
    harness.play(service, [make_track_row("a", 1, 1.0, track) for track in range(300)])
    assert (
        read_track_state(service).operatorName,
        read_track_state(service).numRowsTotal,
    ) == ("stateStoreSave", 300)


def test_retried_batch_ignores_its_own_notes_and_old_notes_are_deleted(
    spark, folder, monkeypatch
):
    harness = FeedHarness(spark, folder, TRACKS)
    original_note = Batch.note

    def start_service() -> Service:
        return services.stream_track_events(
            spark, harness.feed, harness.videos, harness.camera_config, harness.output
        )

    def write_note_then_fail(batch: Batch, df) -> None:
        original_note(batch, df)
        raise RuntimeError("made-up crash")

    harness.send(*TRACK_BOXES[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Batch, "note", write_note_then_fail)
        start_service().wait()
    service = harness.play(start_service(), TRACK_BOXES[2:3], TRACK_BOXES[3:])
    assert_same_rows(read_events(service), EXPECTED_EVENTS)
    # Notes are retained for the first run and for the last two of the second run's three batches.
    assert len(list(Path(service.folder("tracks", "notes")).glob("batch=*"))) == 3


def test_track_state_is_retained_until_recording_retention_expires(spark, folder):
    harness = FeedHarness(spark, folder, TRACKS, retention_sec=3_600)
    harness.list(video("next day", 86_400))
    service = services.stream_track_events(
        spark, harness.feed, harness.videos, harness.camera_config, harness.output
    )
    next_day_rows = [
        make_track_row("next day", n, 1_000.0 * n, 1, delay=86_400) for n in range(2)
    ]
    for rows in (TRACK_BOXES[:3], TRACK_BOXES[3:] + next_day_rows):
        harness.send(*rows)
        service.drain()
    assert_same_rows(read_events(service), EXPECTED_EVENTS)
    assert (
        read_track_state(service).operatorName,
        read_track_state(service).numRowsTotal,
    ) == ("stateStoreSave", 1)
