import shutil
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanewatch.errors import InputError
from lanewatch.ml.training import ForestSettings
from lanewatch.operators.detection import VEHICLE_CLASSES
from lanewatch.plans import end_to_end, training
from lanewatch.plans.footage import detect_objects
from lanewatch.queries import history_sql, models
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import SIGNAL_COLUMNS, WINDOW_KEY
from lanewatch.vision.linking import overlap
from tests.support import assert_same_rows, read_records, to_sorted_rows, run_sql


@pytest.fixture
def run(spark, odd_dir, folder):
    inputs = DataFolder(spark, odd_dir).paths("tracks", "camera_config", "accidents")
    return partial(
        end_to_end.tracks_to_assessment,
        spark,
        *inputs,
        folder,
        forest=ForestSettings(trees=3),
    )


def stop(*_):
    raise KeyboardInterrupt


def list_part_files(folder: str, stage: str) -> set[Path]:
    return set(Path(folder, stage).rglob("part-*"))


def test_scores_every_recording_in_tracks(spark, small_dir):
    scored_df = models.tracks_to_assessment(spark, small_dir)
    nearest_windows = run_sql(
        small_dir,
        f"""SELECT {", ".join((*WINDOW_KEY, *SIGNAL_COLUMNS))} FROM ({history_sql.RISK_WINDOWS_OF_TRACKS}) QUALIFY row_number()
        OVER (PARTITION BY camera_id, video_path ORDER BY abs(window_start_sec - 180), window_start_sec) = 1""",
    )
    assert_same_rows(scored_df.select(*WINDOW_KEY, *SIGNAL_COLUMNS), nearest_windows)
    assert all(0 <= row.risk_prob <= 1 for row in scored_df.collect())


def compute_reference_indicators(
    boxes: list[dict], camera: dict, start_sec: int
) -> tuple[int, float, float]:
    """Compute one window's flow, speed and occupancy, pairing all sufficiently overlapping boxes in adjacent frames."""
    roi = camera["roi"]
    boxes_by_frame = defaultdict(list)
    for box in boxes:
        x = (box["x1"] + box["x2"]) / 2
        y = (box["y1"] + box["y2"]) / 2
        if roi["x_min"] <= x <= roi["x_max"] and roi["y_min"] <= y <= roi["y_max"]:
            size = box["x2"] - box["x1"], box["y2"] - box["y1"]
            boxes_by_frame[box["frame_idx"]].append(
                np.array([x, y, *size, box["time_sec"]])
            )
    window_frames = [
        frame
        for frame, rows in boxes_by_frame.items()
        if start_sec <= rows[0][4] < start_sec + camera["time_window_sec"]
    ]
    pairs = [
        (a, b)
        for frame in window_frames
        for b in boxes_by_frame[frame]
        for a in boxes_by_frame.get(frame - 1, ())
    ]
    pairs = [(a, b) for a, b in pairs if overlap(a[None, :4], b[None, :4]) >= 0.3]
    speeds = [
        abs(b[1] - a[1]) * camera["meters_per_pixel_y"] / (b[4] - a[4])
        for a, b in pairs
    ]
    mean_area = np.mean(
        [
            sum(box[2] * box[3] for box in boxes_by_frame[frame])
            for frame in window_frames
        ]
    )
    return (
        sum(a[1] > camera["counting_line_y"] >= b[1] for a, b in pairs),
        3.6 * np.mean([speed for speed in speeds if 0 < speed < 60] or [0]),
        mean_area / (roi["x_max"] - roi["x_min"]) / (roi["y_max"] - roi["y_min"]),
    )


def test_scores_footage_using_stored_networks(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    inputs = data.paths("footage_frames", "footage_videos")
    boxes = (
        detect_objects(spark, *inputs, data.output, data.perception, VEHICLE_CLASSES)
        .toArrow()
        .to_pylist()
    )
    cameras = {
        camera["camera_id"]: camera
        for camera in read_records(sample_dir, "camera_config")
    }
    scored_rows = models.footage_to_assessment(spark, sample_dir).collect()
    assert len(scored_rows) >= 3
    for row in scored_rows:
        video_boxes = [box for box in boxes if box["video_path"] == row.video_path]
        flow, *speed_and_occ = compute_reference_indicators(
            video_boxes, cameras[row.camera_id], row.window_start_sec
        )
        assert row.flow_t == pytest.approx(flow, rel=0.35, abs=2)
        assert [row.speed_t, row.occ_t] == pytest.approx(speed_and_occ, rel=0.35)


def test_interrupted_run_resumes_with_same_result(run, folder, monkeypatch):
    baseline_rows = to_sorted_rows(run())
    indicator_files = list_part_files(folder, "indicators")
    run(stage="features")
    feature_files = list_part_files(folder, "features")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(training, "top_importances", stop)
        run()
    with pytest.raises(InputError, match="needs stage training"):
        run(stage="assessment")
    assert_same_rows(run(), baseline_rows, tolerance=0)
    assert (
        list_part_files(folder, "indicators"),
        list_part_files(folder, "features"),
    ) == (indicator_files, feature_files)

    model_files = list_part_files(folder, "training")
    assert to_sorted_rows(run(target_sec=None)) != baseline_rows
    assert list_part_files(folder, "training") == model_files


def test_changed_input_invalidates_completed_stage(spark, odd_dir, folder):
    tracks_path, config_path, accidents_path = DataFolder(spark, odd_dir).paths(
        "tracks", "camera_config", "accidents"
    )
    labels_path = shutil.copy(accidents_path, folder)
    run = partial(
        end_to_end.tracks_to_assessment,
        spark,
        tracks_path,
        config_path,
        labels_path,
        folder,
    )
    run(stage="indicators")
    run(stage="features")
    pq.write_table(pq.read_table(accidents_path)[1:], labels_path)
    with pytest.raises(InputError, match="needs stage features"):
        run(stage="training")


def test_validates_inputs_before_running_stage(spark, run, folder):
    with pytest.raises(InputError, match="Unknown stage"):
        run(stage="tracking")
    with pytest.raises(InputError, match="needs stage indicators"):
        run(stage="training")
    with pytest.raises(FileNotFoundError, match="cannot find its tracks"):
        end_to_end.tracks_to_assessment(
            spark, f"{folder}/none", "config", "accidents", folder
        )
