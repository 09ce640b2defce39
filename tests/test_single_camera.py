"""Run a hand-computed single-camera example through every batch stage, using plain files without key columns."""

import json

import pytest

from lanewatch.cli import build_parser, main
from lanewatch.errors import InputError
from lanewatch.plans.series import (
    build_risk_windows,
    build_timeseries,
    load_feature_matrix,
)
from lanewatch.schemas import FEATURE_COLUMNS
from tests.support import assert_same_rows, read_csv_records

RECORDING = {"camera_id": "007", "video_path": " north, take 1 é.mp4"}
CALIBRATION = {
    "roi": {"y_max": 200, "x_max": 100, "x_min": 0, "y_min": 0},
    "meters_per_pixel_y": 0.5,
    "counting_line_y": 50,
    "time_window_sec": 60,
}
# (frame, x, y) points of each track, at one frame per second. Every box covers 0.01 of the ROI.
TRACKS = {
    "lands on the line": [(1, 10, 80), (2, 10, 60), (3, 10, 50), (4, 10, 40)],
    "drives the other way": [(2, 30, 40), (3, 30, 60)],
    "crosses again in the next window": [
        (58, 50, 55),
        (59, 50, 45),
        (60, 50, 55),
        (61, 50, 45),
    ],
    "stands still": [(120, 70, 70), (121, 70, 70)],
    "leaves the region and returns": [(240, 100, 60), (241, 101, 45), (242, 100, 40)],
    "starts on the line": [(300, 20, 50), (301, 20, 30)],
    "goes exactly 60 m/s": [(360, 20, 160), (361, 20, 40)],
}
EXPECTED_TIMESERIES = [
    (0, 2, 7.0, 0.013333, 25.2),
    (60, None, 5.0, 0.01, 18.0),
    (120, None, None, 0.01, None),
    (240, 1, 5.0, 0.01, 18.0),
    (300, None, 10.0, 0.01, 36.0),
    (360, 1, None, 0.01, None),
]
# Window start, label, mean flow, then the mean, standard deviation, coefficient of variation and delta of speed.
EXPECTED_ROLLING_FEATURES = [
    (0, 1, 2.0, 25.2, 0.0, 0.0, 0.0),
    (60, 1, 2.0, 21.6, 5.091169, 0.235702, -7.2),
    (120, 1, 2.0, 21.6, 5.091169, 0.235702, 0.0),
    (240, 1, 1.0, 18.0, 0.0, 0.0, 0.0),
    (300, 1, 1.0, 27.0, 12.727922, 0.471405, 18.0),
    (360, 0, 1.0, 27.0, 12.727922, 0.471405, 0.0),
]


@pytest.fixture
def files(tmp_path):
    lines = [
        "track_id,frame_idx,time_sec,x_center,y_center,width,height,class_id,confidence"
    ]
    lines += [
        f"{track_id},{frame},{frame}.0,{x},{y},10,20,2,0.9"
        for track_id, points in enumerate(TRACKS.values())
        for frame, x, y in points
    ]
    (tmp_path / "tracks.csv").write_text("\n".join(lines))
    (tmp_path / "camera.json").write_text(json.dumps(CALIBRATION, indent=2))
    # A synthetic accident at the last second of the first window's prediction horizon.
    (tmp_path / "accidents.csv").write_text(
        'accident_id,accident_time_sec,description\n1,300,"van, ""made up"""\n'
    )
    return tmp_path


def test_indicators_and_features_match_hand_computed_values(spark, files):
    timeseries_df = build_timeseries(
        spark, f"{files}/tracks.csv", f"{files}/camera.json", f"{files}/out", RECORDING
    )
    assert_same_rows(timeseries_df.drop(*RECORDING), EXPECTED_TIMESERIES, 1e-6)

    windows_df = build_risk_windows(
        spark,
        f"{files}/out/timeseries",
        f"{files}/out",
        f"{files}/accidents.csv",
        recording=RECORDING,
    )
    speed_columns = [
        name
        for name in FEATURE_COLUMNS
        if name.startswith("speed") and name[-1].isdigit()
    ]
    assert_same_rows(
        windows_df.select(
            "window_start_sec", "risk_label", "flow_mean_3", *speed_columns
        ),
        EXPECTED_ROLLING_FEATURES,
        1e-6,
    )

    written_rows = read_csv_records(files / "out/risk_windows/camera=007")
    assert [row["window_start_sec"] for row in written_rows] == [
        "0",
        "60",
        "120",
        "240",
        "300",
        "360",
    ]
    assert {(row["camera_id"], row["video_path"]) for row in written_rows} == {
        tuple(RECORDING.values())
    }


def test_shorter_lead_time_labels_fewer_windows(spark, files):
    build_timeseries(
        spark, f"{files}/tracks.csv", f"{files}/camera.json", f"{files}/out", RECORDING
    )
    windows_df = build_risk_windows(
        spark,
        f"{files}/out/timeseries",
        f"{files}/out",
        f"{files}/accidents.csv",
        60,
        RECORDING,
    )
    assert_same_rows(
        windows_df.filter("risk_label = 1").select("window_start_sec"), [(240,), (300,)]
    )


def test_accepts_speed_in_mps_and_uses_extra_numeric_columns_as_features(spark, files):
    (files / "series.csv").write_text(
        "window_start_sec,flow_count,speed_mean_mps,occupancy_mean,rain_mm,sky\n0,2.0,10,,4,grey\n"
    )
    windows_df = build_risk_windows(
        spark,
        f"{files}/series.csv",
        f"{files}/out",
        f"{files}/accidents.csv",
        recording=RECORDING,
    )
    assert_same_rows(
        windows_df.select("flow_count", "speed_t", "occ_t"), [(2, 36.0, 0.0)]
    )
    features = load_feature_matrix(spark, f"{files}/out/risk_windows").first().features
    assert features[:7] == [2, 10, 0, 4, 2, 36, 0]
    assert len(features) == 19


def test_rejects_series_without_speed_column(spark, files):
    (files / "series.csv").write_text(
        "window_start_sec,flow_count,occupancy_mean\n0,2,0.1\n"
    )
    with pytest.raises(InputError, match="no speed column"):
        build_risk_windows(
            spark, f"{files}/series.csv", f"{files}/out", recording=RECORDING
        )


def test_load_feature_matrix_rejects_unlabelled_windows(spark, files):
    (files / "series.csv").write_text(
        "window_start_sec,flow_count,speed_mean_kmh,occupancy_mean\n0,2,90,0.1\n"
    )
    build_risk_windows(
        spark, f"{files}/series.csv", f"{files}/out", recording=RECORDING
    )
    with pytest.raises(InputError, match="risk_label"):
        load_feature_matrix(spark, f"{files}/out/risk_windows")


def test_invalid_calibration_is_reported_and_overwrites_previous_output(spark, files):
    args = f"{files}/tracks.csv", f"{files}/camera.json", f"{files}/out", RECORDING
    build_timeseries(spark, *args)
    (files / "camera.json").write_text(
        json.dumps(CALIBRATION | {"roi": CALIBRATION["roi"] | {"x_max": 0}})
    )
    assert build_timeseries(spark, *args).isEmpty()
    assert read_csv_records(files / "out/timeseries") == []
    assert read_csv_records(files / "out/unusable_cameras") == [
        {"camera_id": "007", "track_rows": "19", "config_status": "bad_roi"}
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_tracks_to_assessment(files, capsys):
    paths = {
        "tracks": "tracks.csv",
        "camera-config": "camera.json",
        "accidents": "accidents.csv",
        "output": "out",
    }
    options = [f"--{name}={files / path}" for name, path in paths.items()]
    with pytest.raises(SystemExit, match="Missing column.*camera_id"):
        main(["tracks-to-assessment", *options])
    main(
        [
            "tracks-to-assessment",
            *options,
            "--camera-id=007",
            "--video-path=v",
            "--lead-time-sec=60",
            "--trees=5",
        ]
    )
    assert "02:00" in capsys.readouterr().out
    (line,) = [
        line
        for file in (files / "out/assessment/printable").glob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert line.startswith(
        "007 v at 02:00: flow 0.00 vehicles, speed 0.00 km/h, occupancy 0.010, risk 0."
    )


def test_cli_options_bind_to_job_arguments():
    stream_args = build_parser().parse_args(
        "stream-tracks --detections d --videos v --output o --max-age 9 --stop-when-drained".split()
    )
    job_kwargs = {
        name: bind(None, stream_args) for name, bind in stream_args.bindings.items()
    }
    assert (
        job_kwargs["detections"].path,
        job_kwargs["detections"].stop_when_drained,
    ) == ("d", True)
    assert (job_kwargs["tracker"].max_age, job_kwargs["tracker"].n_init) == (9, 3)
    assess_args = build_parser().parse_args(
        "assess-risk --risk-windows r --model m --output o --target-sec none".split()
    )
    assert assess_args.target_sec is None
