"""Tests that running services pick up new recordings, calibration files and models. All test data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lanewatch.errors import ModelError
from lanewatch.ml.forest import load_model, publish_model
from lanewatch.plans.training import publish_forest
from lanewatch.schemas import CONFIG_FILES, FOREST_NODES, ROI_EDGES, TIMESERIES, TRACKS
from lanewatch.streaming import services
from tests.feeds import FeedHarness, at, make_track_row, video, make_window_row
from tests.odd_tables import write_rows
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("live_session")


def write_constant_forest(folder: str, probability: float | None) -> str:
    """Write a forest node table with a single leaf and return its path."""
    return write_rows(
        f"{folder}/{probability}.parquet",
        FOREST_NODES,
        [(1, 1, True, *[None] * 4, probability)],
    )


def make_calibration_file_row(path: str, saved_sec: float, roi_width: float) -> tuple:
    settings = {"meters_per_pixel_y": 0.5, "counting_line_y": 50, "time_window_sec": 30}
    return (
        path,
        "north",
        at(saved_sec),
        json.dumps(settings | {"roi": dict(zip(ROI_EDGES, (0, roi_width, 0, 100)))}),
    )


def test_updates_apply_while_running_and_persist_across_restart(spark, folder):
    harness = FeedHarness(spark, folder, TRACKS)
    config_dir = f"{folder}/files"
    models_dir = f"{folder}/forests"
    Path(config_dir).mkdir()
    publish_forest(spark, write_constant_forest(folder, 0.25), models_dir)

    def start_service():
        inputs = (
            harness.feed,
            harness.videos,
            harness.camera_config,
            config_dir,
            models_dir,
        )
        return services.stream_alerts_with_updates(spark, *inputs, harness.output)

    service = start_service()
    harness.send(make_track_row("a", 1, 10.0, 1))
    service.drain()

    calibrations = [
        ("old", 500, 10),
        ("tied-1", 1_000, 20),
        ("tied-2", 1_000, 50),
        ("zero", 1_000, 0),
        ("later", 1_001, 25),
    ]
    harness.deliver(
        config_dir,
        CONFIG_FILES,
        [make_calibration_file_row(*args) for args in calibrations],
    )
    harness.list(video("new", 1_000))
    publish_forest(
        spark, write_constant_forest(folder, 0.875), models_dir, at(1_030).isoformat()
    )
    early_row = make_track_row("new", 0, -5.0, 1, 1_001)
    harness.send(
        early_row,
        make_track_row("new", 1, 10.0, 1, 1_000),
        make_track_row("new", 2, 40.0, 1, 1_000),
        make_track_row("a", 2, 1_100.0, 1),
    )
    harness.beat(1_500)
    assert service.drain().read("scores").count() == 4
    service.stop()

    harness.list(video("last", 2_000))
    service = harness.play(
        start_service(),
        [
            make_track_row("last", 1, 1.0, 1, 2_000),
            make_track_row("new", 3, 1_000.0, 1, 1_000),
        ],
    )
    scores = service.read("scores")
    assert_same_rows(
        scores.select(
            "video_path",
            "window_start_sec",
            "config_file",
            "occ_t",
            "forest_version",
            "risk_class",
        ),
        [
            ("a", 0, None, 0.01, 1, "Low"),
            ("a", 1_080, None, 0.01, 2, "High"),
            ("new", 0, "tied-2", 0.02, 1, "Low"),
            ("new", 30, "tied-2", 0.02, 2, "High"),
            ("new", 990, "tied-2", 0.02, 2, "High"),
            ("last", 0, "later", 0.04, 2, "High"),
        ],
    )
    assert_same_rows(service.read("alerts"), scores.filter("forest_version = 2"))
    assert_same_rows(service.read("late_rows"), [(*early_row, "not_on_time")])
    assert_same_rows(
        service.read("quarantine").select("file_path", "reason"), [("zero", "bad_roi")]
    )


def test_invalid_model_scores_nothing_and_is_superseded_by_next_version(spark, folder):
    harness = FeedHarness(spark, folder, TIMESERIES)
    models_dir = f"{folder}/forests"
    invalid_model_path = write_constant_forest(folder, None)
    publish_forest(spark, write_constant_forest(folder, 0.25), models_dir)
    with pytest.raises(ModelError):
        publish_forest(spark, invalid_model_path, models_dir)

    def start_service():
        return services.stream_risk_alerts(
            spark, harness.feed, harness.videos, models_dir, harness.output
        )

    harness.send(make_window_row("a", 0, 70), make_window_row("a", 900, 970))
    service = start_service().drain()
    publish_model(load_model(spark, invalid_model_path), models_dir)
    with pytest.raises(StreamingQueryException, match="lacks a leaf_prob"):
        harness.play(service)
    publish_forest(spark, write_constant_forest(folder, 0.5), models_dir)
    assert_same_rows(
        start_service().wait().read("scores").select("window_start_sec", "risk_prob"),
        [(0, 0.25), (900, 0.5)],
    )
