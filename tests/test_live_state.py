"""Tests for clock advancement and state store contents in streaming services."""

import json
from collections import Counter

import pytest

from lanewatch.errors import InputError
from lanewatch.ml.forest import load_model
from lanewatch.ml.scoring import predict_risk
from lanewatch.operators.detection import prepare_vehicle_boxes
from lanewatch.operators.features import with_window_features
from lanewatch.operators.indicators import traffic_timeseries
from lanewatch.operators.tracking import associate_tracks
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import (
    SCORE_COLUMNS,
    SIGNAL_COLUMNS,
    TIMESERIES,
    TRACKS,
    WINDOW_KEY,
    with_sent_at,
)
from lanewatch.streaming import intake, services, tracking
from lanewatch.streaming.feed import replay
from lanewatch.streaming.service import Service
from lanewatch.vision.linking import TrackerSettings
from tests.feeds import FeedHarness, make_track_row, video, make_window_row
from tests.scenes import make_crowded_scene, write_scene
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")

FAR_FUTURE_OFFSET_SEC = 74 * 365 * 86_400


def read_state_store(service: Service, stage: str) -> list:
    return service.spark.read.load(
        service.folder(stage, "checkpoint"), format="statestore"
    ).collect()


def test_future_dated_rows_do_not_affect_other_alerts_even_after_restart(
    spark, small_dir, folder
):
    harness = FeedHarness(spark, folder, TIMESERIES)
    model_path = f"{small_dir}/forest_nodes.parquet"
    harness.list(video("wrong clock", FAR_FUTURE_OFFSET_SEC))
    rejected_rows = [
        make_window_row(path, 0, FAR_FUTURE_OFFSET_SEC)
        for path in ("unlisted", "a", None)
    ]
    # These match the catalogue, so they are accepted. One is past the end of its video, the other is future-dated.
    outlier_rows = [
        make_window_row("c", 10**7, 10**7),
        make_window_row("wrong clock", 0, FAR_FUTURE_OFFSET_SEC),
    ]
    on_time_rows = [
        make_window_row(path, 60 * n, 60 * n + 70, flow=n % 7)
        for n in range(30)
        for path in "ab"
    ]

    def start_service() -> Service:
        return services.stream_risk_alerts(
            spark, harness.feed, harness.videos, model_path, harness.output
        )

    harness.send(*rejected_rows, *outlier_rows)
    start_service().wait()
    harness.send(*on_time_rows[:40])
    service = start_service().drain()
    assert service.read("scores").count() == 20
    harness.play(service, on_time_rows[40:])
    windows = spark.createDataFrame(
        on_time_rows + outlier_rows, with_sent_at(TIMESERIES)
    )
    expected = predict_risk(
        load_model(spark, model_path), with_window_features(windows)
    ).select(*WINDOW_KEY, *SIGNAL_COLUMNS, *SCORE_COLUMNS)
    assert_same_rows(service.read("scores"), expected)
    assert_same_rows(
        service.read("late_rows"), [(*row, "not_on_time") for row in rejected_rows]
    )


def test_rows_behind_a_fast_clock_are_processed_or_routed_to_late_rows(spark, folder):
    batches = [make_window_row("a", 960, 1_020)], [
        make_window_row("b", 600, 700),
        make_window_row("c", 0, 100),
    ]
    harness = FeedHarness(spark, f"{folder}/features", TIMESERIES)
    service = harness.play(
        services.stream_rolling_features(
            spark, harness.feed, harness.videos, harness.output
        ),
        *batches,
    )
    assert_same_rows(service.read("features").select("video_path"), [("a",), ("b",)])
    assert_same_rows(
        service.read("late_rows"), [(*make_window_row("c", 0, 100), "overdue")]
    )
    harness = FeedHarness(spark, f"{folder}/status", TIMESERIES)
    harness.play(
        services.stream_camera_status(
            spark, harness.feed, harness.videos, harness.output
        ),
        *batches,
    )
    assert services.camera_status_table(spark, harness.output).read().select(
        "windows", "vehicles"
    ).collect() == [(3, 9)]


def test_frame_is_assigned_to_window_by_mean_time_across_batches(spark, folder):
    first_batch = [
        make_track_row("a", 1, 59.5, 1),
        make_track_row("b", 1, 10.0, 1),
        make_track_row("c", 1, 0.0, 1),
    ]
    second_batch = [
        make_track_row("a", 1, 60.5, 2, 120),
        make_track_row("a", 2, 70.0, 2, 120),
        make_track_row("c", 1, 110.0, 2, 120),
    ]
    harness = FeedHarness(spark, folder, TRACKS)
    service = services.stream_timeseries(
        spark, harness.feed, harness.videos, harness.camera_config, harness.output
    )
    harness.play(
        service,
        first_batch,
        second_batch,
        [make_track_row("b", 1, 130.0, 2, 120), make_track_row("b", 1, 130.5, 3, 120)],
    )
    expected = [("a", 60, 0.015), ("b", 60, 0.02), ("b", 120, 0.01), ("c", 0, 0.02)]
    assert_same_rows(
        service.read("timeseries").select(
            "video_path", "window_start_sec", "occupancy_mean"
        ),
        expected,
    )
    assert read_state_store(service, "segments") == []


def test_idle_recording_state_is_not_rewritten_and_is_reused_on_resume(
    spark, small_dir, folder
):
    first_batch = [
        make_track_row("a", 1, 1.0, 1),
        make_track_row("a", 1, 1.0, 2),
        make_track_row("b", 1, 500.0, 1),
    ]
    batches = [
        first_batch,
        [make_track_row("b", 2, 9e3, 1)],
        [make_track_row("a", 2, 2e4, 1)],
    ]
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
    harness.play(service, *batches)
    tracks = spark.createDataFrame(
        [row for rows in batches for row in rows], with_sent_at(TRACKS)
    )
    series = traffic_timeseries(tracks, spark.read.parquet(harness.camera_config))
    expected = predict_risk(
        load_model(spark, model_path), with_window_features(series)
    ).select(*WINDOW_KEY, *SCORE_COLUMNS)
    assert_same_rows(
        service.read("scores").select(*WINDOW_KEY, *SCORE_COLUMNS), expected
    )
    progress = service.queries["recordings"].recentProgress
    assert [
        batch.stateOperators[0].numRowsUpdated
        for batch in progress
        if batch.numInputRows
    ] == [1, 1, 1, 1]


def test_finished_track_state_is_compact_and_not_rewritten_and_first_crossing_is_flagged_once(
    spark, folder
):
    def make_trajectory(
        track: int, start_sec: float, *y_positions: float
    ) -> list[tuple]:
        return [
            make_track_row("a", int(4 * start_sec) + n, start_sec + n / 4, track, y=y)
            for n, y in enumerate(y_positions)
        ]

    harness = FeedHarness(spark, folder, TRACKS)
    service = services.stream_track_events(
        spark, harness.feed, harness.videos, harness.camera_config, harness.output
    )
    harness.send(
        *make_trajectory(0, 0, 90.0),
        *(
            row
            for track in range(1, 500)
            for row in make_trajectory(track, track, 52.0, 48.0)
        ),
    )
    harness.beat(1_000)
    assert service.drain().read("events").count() == 999
    harness.play(
        service,
        make_trajectory(0, 20_000, 40.0, 60.0, 40.0)
        + make_trajectory(7, 20_000, 52.0, 48.0),
    )

    first_crossings = service.read("events").filter("first_crossing").collect()
    assert Counter(row.track_id for row in first_crossings) == Counter(range(500))
    assert [
        (row.time_sec, row.speed_mps) for row in first_crossings if row.track_id == 0
    ] == [(20_000, 25 / 20_000)]
    (state,) = [
        batch
        for batch in service.queries["tracks"].recentProgress
        if batch.numInputRows
    ][-1].stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (
        500,
        2,
    ) and "rocksdbPutCount" in state.customMetrics
    assert (
        max(len(json.dumps(entry[:2])) for entry in read_state_store(service, "tracks"))
        < 128
    )


def test_state_is_evicted_after_recording_retention_expires(spark, folder):
    for name, stage, start_service in (
        ("features", "recordings", services.stream_rolling_features),
        ("status", "status", services.stream_camera_status),
    ):
        harness = FeedHarness(
            spark, f"{folder}/{name}", TIMESERIES, retention_sec=3_600
        )
        harness.list(video("next day", 86_400))
        service = start_service(spark, harness.feed, harness.videos, harness.output)
        next_day_rows = [
            make_window_row("next day", 0, 86_470),
            make_window_row("next day", 900, 87_370),
        ]
        for rows in (
            [make_window_row("a", 0, 70), make_window_row("a", 900, 970)],
            next_day_rows,
            [make_window_row("a", 0, 70), next_day_rows[1]],
        ):
            harness.send(*rows)
            service.drain()
        service.stop()
        state_row_counts = sorted(
            state.numRowsTotal
            for state in service.queries[stage].lastProgress.stateOperators
        )
        assert state_row_counts == {"features": [1], "status": [1, 2]}[name]
        assert_same_rows(
            service.read("late_rows"), [(*make_window_row("a", 0, 70), "overdue")]
        )
    assert (
        services.camera_status_table(spark, harness.output).read().first().windows == 4
    )


def test_crowded_video_is_tracked_in_parallel_and_matches_batch_result(spark, folder):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    write_scene(folder, make_crowded_scene(seed=3, frames=3_000), frame_count=3_010)
    data = DataFolder(spark, folder)
    settings = TrackerSettings()
    feed = replay(
        spark.read.parquet(data.path("detections")), f"{folder}/feed", batches=2
    )
    service = Service(spark, feed, data.output, data.path("videos"))
    boxes = intake.add_intake(
        service,
        intake.DETECTION_ROWS,
        lambda df: tracking.boxes_to_link(df, settings, 50),
    )
    service.end_with(
        tracking.live_track_states(service, boxes, settings).appended_to("states")
    ).start().wait()

    expected = associate_tracks(
        prepare_vehicle_boxes(data.detections, data.videos), settings
    )
    assert_same_rows(
        service.read("states").select(expected.columns), expected, tolerance=0
    )
    linked_df = spark.read.parquet(service.folder("linking", "rows")).dropna(
        subset="piece"
    )
    task_counts = linked_df.groupBy("batch", "_metadata.file_name").count().collect()
    assert max(Counter(task.batch for task in task_counts).values()) >= 6
    assert max(task["count"] for task in task_counts) < linked_df.count() / 3


def test_rejects_existing_output_without_checkpoints(spark, folder):
    harness = FeedHarness(spark, folder, TIMESERIES)
    spark.range(1).write.parquet(f"{harness.output}/features/batch=0")
    with pytest.raises(InputError, match="not its checkpoints"):
        services.stream_rolling_features(
            spark, harness.feed, harness.videos, harness.output
        )
