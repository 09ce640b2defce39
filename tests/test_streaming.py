"""Streaming services match their batch results regardless of micro-batch boundaries and restarts."""

import shutil
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewatch.errors import InputError
from lanewatch.ml.forest import load_model
from lanewatch.ml.scoring import predict_risk
from lanewatch.operators.features import with_window_features
from lanewatch.operators.indicators import traffic_timeseries
from lanewatch.plans.footage import extract_tracks
from lanewatch.queries import footage, history_sql, live, live_sql
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import CAMERA_CONFIG, MEASURE_COLUMNS, SCORE_COLUMNS, WINDOW_KEY
from lanewatch.sources.inbox import LAYOUTS
from lanewatch.streaming import services
from lanewatch.streaming.feed import Feed, close_feed, replay, send_heartbeat
from lanewatch.streaming.service import Batch, Service
from tests.csv_rules import read_file
from tests.odd_tables import write_rows
from tests.scenes import make_crowded_scene, make_vehicle_boxes, write_scene
from tests.support import assert_same_rows, read_records, run_sql

pytestmark = pytest.mark.usefixtures("live_session")


def deliver_in_batches(spark, data_dir: str, table_name: str, folder: str, parts: int):
    """Write a table to a feed in ``sent_at`` order, yielding after each part and after closing the feed.

    Each part also repeats the previous one to simulate at-least-once delivery.
    """
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("sent_at")
    feed = Feed(f"{folder}/feed", stop_when_drained=True)
    part_size = len(rows) // parts + 1
    Path(feed.path).mkdir()
    for part in range(parts):
        pq.write_table(
            rows[max(part - 1, 0) * part_size : (part + 1) * part_size],
            f"{feed.path}/{part}.parquet",
        )
        yield feed
    close_feed(spark, feed.path)
    yield feed


def replay_table(
    spark, data_dir: str, table_name: str, folder: str, order_by: str = "sent_at"
) -> Feed:
    return replay(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"),
        f"{folder}/feed",
        order_by,
        batches=4,
    )


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Crash a service after its third micro-batch writes ``table_name`` but before it commits, then restart it."""
    original_append = Batch.append
    # Keep the queries in lockstep so that none merges two feed slices into one micro-batch.
    monkeypatch.setattr("lanewatch.streaming.service.MAX_BATCHES_AHEAD", 1)

    def run(start_service, table_name: str) -> Service:
        def append_and_crash(batch, name, rows):
            written = original_append(batch, name, rows)
            if (name, batch.number) == (table_name, 2):
                raise RuntimeError("made-up crash")
            return written

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Batch, "append", append_and_crash)
            start_service().wait()
        return start_service().wait()

    return run


def test_streaming_tracks_match_batch_across_restarts(spark, folder):
    flickering_boxes = make_vehicle_boxes([1, 2, 3, *range(5, 3000, 2)], x=5_000.0)
    write_scene(
        folder,
        make_crowded_scene(seed=2, frames=3_000) + flickering_boxes,
        frame_count=3_010,
    )
    row_counts = []
    for feed in deliver_in_batches(spark, folder, "detections", folder, parts=5):
        service = services.stream_tracks(
            spark, feed, f"{folder}/videos.parquet", f"{folder}/out"
        ).wait()
        row_counts.append(service.read("tracks").count())
    assert 0 < row_counts[2] < row_counts[-1]
    (flickering_track,) = (
        service.read("tracks")
        .filter("x_center > 5e3")
        .groupBy("track_id")
        .count()
        .collect()
    )
    assert flickering_track["count"] == 3_008
    assert_same_rows(
        service.read("tracks"),
        footage.tracks_from_detections(spark, folder),
        tolerance=0,
    )


def test_streaming_tracks_use_only_on_time_detections(spark, data_dir, folder):
    on_time_sql = """SELECT detections.* FROM detections JOIN videos USING (video_path)
        WHERE fps > 0 AND (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 - frame_idx / fps BETWEEN 0 AND 120"""
    pq.write_table(run_sql(data_dir, on_time_sql), f"{folder}/detections.parquet")
    shutil.copy(f"{data_dir}/videos.parquet", folder)
    assert_same_rows(
        live.stream_tracks(spark, data_dir),
        footage.tracks_from_detections(spark, folder),
        tolerance=0,
    )


def test_track_events_survive_restarts_and_duplicate_deliveries(spark, odd_dir, folder):
    lookup_paths = f"{odd_dir}/videos.parquet", f"{odd_dir}/camera_config.parquet"
    for feed in deliver_in_batches(spark, odd_dir, "tracks", folder, parts=4):
        service = services.stream_track_events(
            spark, feed, *lookup_paths, f"{folder}/out"
        ).wait()
    assert_same_rows(
        service.read("events"), run_sql(odd_dir, live_sql.ON_TIME_TRACK_EVENTS)
    )


def test_rolling_features_survive_restarts_and_quarantine_late_rows(
    spark, odd_dir, folder
):
    for feed in deliver_in_batches(spark, odd_dir, "traffic_windows", folder, parts=4):
        service = services.stream_rolling_features(
            spark, feed, f"{odd_dir}/videos.parquet", f"{folder}/out"
        ).wait()
    assert_same_rows(
        service.read("features"), run_sql(odd_dir, live_sql.ON_TIME_WINDOW_FEATURES)
    )
    keys = ["video_path", "window_start_sec"]
    late_df = service.read("late_rows").filter("reason = 'not_on_time'")
    output_keys_df = (
        late_df.select(keys).distinct().union(service.read("features").select(keys))
    )
    assert_same_rows(
        output_keys_df, run_sql(odd_dir, history_sql.WINDOW_FEATURES).select(keys)
    )


def test_windows_and_alerts_are_emitted_incrementally_and_exactly_once_despite_crash(
    spark, odd_dir, folder, crash_and_restart
):
    feed = replay_table(spark, odd_dir, "tracks", folder)
    lookup_paths = [
        f"{odd_dir}/{table_name}.parquet"
        for table_name in ("videos", "camera_config", "forest_nodes")
    ]
    service = crash_and_restart(
        lambda: services.stream_tracks_to_alerts(
            spark, feed, *lookup_paths, f"{folder}/out"
        ),
        "alerts",
    )
    assert_same_rows(
        service.read("timeseries"), run_sql(odd_dir, live_sql.ON_TIME_TIMESERIES)
    )
    assert_same_rows(
        service.read("alerts"), run_sql(odd_dir, live_sql.ON_TIME_TRACK_ALERTS)
    )
    assert (
        spark.read.parquet(f"{folder}/out/timeseries")
        .select("batch")
        .distinct()
        .count()
        > 2
    )


def test_alerts_contain_medium_and_high_scores_exactly_once(
    spark, odd_dir, folder, crash_and_restart
):
    def send_slice_heartbeat(slice_df) -> None:
        # Most of these windows fall after the end of their video, so they do not advance the watermark themselves.
        send_heartbeat(
            spark, feed.path, slice_df.selectExpr("string(min(sent_at))").first()[0]
        )

    windows_df = spark.read.parquet(f"{odd_dir}/traffic_windows.parquet")
    feed = replay(
        windows_df, f"{folder}/feed", batches=4, before_slice=send_slice_heartbeat
    )
    lookup_paths = f"{odd_dir}/videos.parquet", f"{odd_dir}/forest_nodes.parquet"
    service = crash_and_restart(
        lambda: services.stream_risk_alerts(
            spark, feed, *lookup_paths, f"{folder}/out"
        ),
        "scores",
    )
    assert (
        service.read("scores").count()
        == run_sql(odd_dir, live_sql.ON_TIME_WINDOW_FEATURES).num_rows
    )
    assert_same_rows(
        service.read("alerts"), service.read("scores").filter("risk_class <> 'Low'")
    )


def test_camera_status_is_idempotent_on_batch_retry(
    spark, odd_dir, folder, crash_and_restart
):
    feed = replay_table(spark, odd_dir, "traffic_windows", folder)
    crash_and_restart(
        lambda: services.stream_camera_status(
            spark, feed, f"{odd_dir}/videos.parquet", folder
        ),
        "changes",
    )
    assert_same_rows(
        services.camera_status_table(spark, folder).read(),
        run_sql(odd_dir, history_sql.CAMERA_STATUS),
    )


def test_replay_file_count_follows_target_file_size(spark, small_dir, folder):
    tracks_df = spark.read.parquet(f"{small_dir}/tracks.parquet")
    input_bytes = Path(small_dir, "tracks.parquet").stat().st_size
    for file_bytes, expected_files in ((input_bytes, 3), (input_bytes // 6 + 1, 6)):
        feed = replay(
            tracks_df.repartition(50),
            f"{folder}/{expected_files}",
            file_bytes=file_bytes,
        )
        slice_files = [Path(slice_dir).glob("part-*") for slice_dir in feed.pending]
        slice_data_files = [
            [file for file in files if "sent_at" in pq.read_schema(file).names]
            for files in slice_files
        ]
        assert list(map(len, slice_data_files)) == [expected_files // 3] * 3
        slice_timestamps = [
            pq.read_table(files)["sent_at"].sort() for files in slice_data_files
        ]
        assert all(a[-1].as_py() <= b[0].as_py() for a, b in pairwise(slice_timestamps))
        assert sum(map(len, slice_timestamps)) == tracks_df.count()


def test_streaming_footage_matches_batch_despite_crash(
    spark, small_dir, folder, crash_and_restart
):
    data = DataFolder(spark, small_dir)
    feed = replay_table(spark, small_dir, "footage_frames", folder)
    videos_path, _, model_path = lookup_paths = data.paths(
        "footage_videos", "camera_config", "forest_nodes"
    )
    service = crash_and_restart(
        lambda: services.stream_footage_to_alerts(
            spark, feed, *lookup_paths, f"{folder}/out", data.perception
        ),
        "scores",
    )
    on_time_sql = """SELECT footage_frames.* FROM footage_frames JOIN footage_videos USING (video_path)
        WHERE fps > 0 AND (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 - frame_idx / fps BETWEEN 0 AND 120"""
    pq.write_table(run_sql(small_dir, on_time_sql), f"{folder}/frames.parquet")
    tracks_df = extract_tracks(
        spark, f"{folder}/frames.parquet", videos_path, data.output, data.perception
    )
    timeseries_df = traffic_timeseries(tracks_df, data.camera_config)
    scores_df = service.read("scores")
    batch_scores_df = predict_risk(
        load_model(spark, model_path), with_window_features(timeseries_df)
    )
    assert_same_rows(scores_df.select(*WINDOW_KEY, *MEASURE_COLUMNS), timeseries_df)
    assert_same_rows(
        scores_df.select(*WINDOW_KEY, *SCORE_COLUMNS),
        batch_scores_df.select(*WINDOW_KEY, *SCORE_COLUMNS),
    )
    assert_same_rows(service.read("alerts"), scores_df.filter("risk_class <> 'Low'"))
    assert {row.reason for row in service.read("late_rows").collect()} == {
        "not_on_time",
        "unreadable",
    }
    assert (
        spark.read.parquet(f"{folder}/out/scores").select("batch").distinct().count()
        > 1
    )


def compute_expected_ledger(data_dir: str) -> list[tuple]:
    layouts = {layout.kind: layout for layout in LAYOUTS}
    ledger = []
    for file in read_records(data_dir, "inbox_files"):
        result = file["kind"] in layouts and read_file(
            file["body"], layouts[file["kind"]]
        )
        ledger.append(
            (
                file["file_path"],
                file["kind"],
                *(
                    ("loaded", len(result[0]), result[1])
                    if result
                    else ("refused", 0, 0)
                ),
            )
        )
    return ledger


def test_ingest_ledger_records_every_file(spark, sample_dir):
    assert_same_rows(
        live.stream_inbox_ingest(spark, sample_dir), compute_expected_ledger(sample_dir)
    )


def test_ingest_processes_each_file_exactly_once_despite_crash(
    spark, odd_dir, folder, crash_and_restart
):
    feed = replay_table(spark, odd_dir, "inbox_files", folder, "saved_at")
    service = crash_and_restart(
        lambda: services.stream_inbox_ingest(spark, feed, f"{folder}/out"), "timeseries"
    )
    ledger = compute_expected_ledger(odd_dir)
    assert_same_rows(service.read("ledger"), ledger)
    for layout in LAYOUTS:
        assert service.read(layout.kind).count() == sum(
            row[3] for row in ledger if row[1] == layout.kind
        )
    assert service.read("quarantine").count() == sum(
        row[4] + (row[2] == "refused") for row in ledger
    )


def test_long_running_service_stays_active_until_stopped(spark, small_dir, folder):
    feed = replace(
        replay_table(spark, small_dir, "tracks", folder), stop_when_drained=False
    )
    lookup_paths = f"{small_dir}/videos.parquet", f"{small_dir}/camera_config.parquet"
    service = services.stream_timeseries(spark, feed, *lookup_paths, f"{folder}/out")
    try:
        assert all(query.isActive for query in service.drain().queries.values())
        assert_same_rows(
            service.read("timeseries"), run_sql(small_dir, live_sql.ON_TIME_TIMESERIES)
        )
    finally:
        service.stop()
    assert not spark.streams.active


def test_services_fail_fast_without_model_or_calibration(spark, odd_dir, folder):
    videos_path = f"{odd_dir}/videos.parquet"
    model_path = f"{odd_dir}/forest_nodes.parquet"
    invalid_config_path = write_rows(
        f"{folder}/cameras.parquet", CAMERA_CONFIG, [("north", None, 0.5, 50.0, 60)]
    )
    with pytest.raises(FileNotFoundError, match="No model"):
        services.stream_risk_alerts(
            spark, Feed(folder), videos_path, f"{folder}/model", folder
        )
    with pytest.raises(InputError, match="usable calibration"):
        services.stream_tracks_to_alerts(
            spark, Feed(folder), videos_path, invalid_config_path, model_path, folder
        )
    assert not spark.streams.active
