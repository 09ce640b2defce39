"""Small synthetic test cases with hand-computed results, run on a session with Spark's default settings."""

from datetime import UTC, datetime

import pytest

from lanewatch import schemas
from lanewatch.operators import (
    alerts,
    indicators,
    labels,
    series_reports,
    steps,
    stitching,
    track_reports,
)
from lanewatch.plans.footage import traffic_by_vehicle_class
from lanewatch.queries import history, history_sql, tracks, tracks_sql
from lanewatch.sources.calibration_files import parse_calibration_files
from tests.odd_tables import write_rows
from tests.scenes import make_vehicle_boxes, write_scene
from tests.support import assert_same_rows, assert_same_table, run_sql

RECORDING_KEY = ("north", "road")
# Half a metre per pixel, a counting line at y = 50, and one-minute windows.
NORTH_CALIBRATION = ("north", (0.0, 100.0, 0.0, 100.0), 0.5, 50.0, 60)
# (time, y) points. Track 1 moves up, jitters around the line and stops; 2 moves down; 3 jumps and leaves the ROI.
TRAJECTORIES = {
    1: [(1, 70), (2, 50), (3, 54), (4, 44), (9, 44)],
    2: [(58, 40), (60, 80)],
    3: [(5, 95), (5.25, 55), (6, 120)],
}


@pytest.fixture(scope="module")
def spark(spark):
    default_session = spark.newSession()
    default_session.conf.set("spark.sql.unionOutputPartitioning", "true")
    default_session.conf.set("spark.sql.session.timeZone", "UTC")
    return default_session


@pytest.fixture
def camera(spark):
    return spark.createDataFrame([NORTH_CALIBRATION], schemas.CAMERA_CONFIG)


def make_tracks_df(spark, trajectories):
    rows = [
        (time, track_id, y)
        for track_id, points in trajectories.items()
        for time, y in points
    ]
    boxes = [
        (
            *RECORDING_KEY,
            int(min(4 * t, 10**6)),
            float(t),
            track_id,
            50.0,
            float(y),
            10.0,
            10.0,
        )
        for t, track_id, y in rows
    ]
    return spark.createDataFrame([*boxes, boxes[0]], schemas.TRACKS)


@pytest.fixture
def paired(spark, camera):
    return steps.track_steps(
        steps.filter_roi(make_tracks_df(spark, TRAJECTORIES), camera)
    )


def make_timeseries_df(spark, speeds: dict[int, float | None]):
    return spark.createDataFrame(
        [(*RECORDING_KEY, start, 1, v, 0.1, v) for start, v in speeds.items()],
        schemas.TIMESERIES,
    )


def make_accidents_df(spark, *times: float):
    return spark.createDataFrame(
        [(*RECORDING_KEY, 1, float(time), None, None) for time in times],
        schemas.ACCIDENTS,
    )


def make_videos_df(spark):
    eight_minute_video = (
        "road",
        "north",
        datetime(2025, 3, 1, 9, 58, tzinfo=UTC),
        4.0,
        1_920,
        100,
    )
    return spark.createDataFrame([eight_minute_video], schemas.VIDEOS)


def make_scored_df(spark, rows):
    return spark.createDataFrame(
        rows, schemas.LABELLED_KEYS[:].add("risk_prob", "double")
    )


def assert_recording_rows(df, expected):
    assert_same_rows(df, [(*RECORDING_KEY, *row) for row in expected])


def test_directional_flow(paired):
    expected = [(0, "up", 1, 2, 27.0), (0, "down", 0, 1, 7.2), (60, "down", 1, 1, 36.0)]
    assert_recording_rows(track_reports.directional_flow(paired), expected)


def test_vehicle_passages(paired):
    expected = [
        (1, 5, 1.0, 9.0, 2.0, 20.4, 36.0, 5.0),
        (2, 2, 58.0, 60.0, None, 36.0, 36.0, 0.0),
    ]
    assert_recording_rows(
        track_reports.vehicle_passages(paired),
        [*expected, (3, 2, 5.0, 5.25, None, None, None, 0.0)],
    )


def test_counting_line_sweep(paired, camera):
    expected = [
        ("north", 1, 25.0, 0, 1, False),
        ("north", 2, 50.0, 1, 1, True),
        ("north", 3, 75.0, 1, 1, False),
    ]
    assert_same_rows(
        track_reports.counting_line_sweep(paired, camera, positions=3), expected
    )


def test_time_overflowing_window_is_audited_without_failing(spark, camera):
    tracks_df = make_tracks_df(spark, TRAJECTORIES | {4: [(1e19, 10)]})
    timeseries_df = indicators.traffic_timeseries(tracks_df, camera).drop(
        "speed_mean_kmh"
    )
    assert_recording_rows(timeseries_df, [(0, 1, 17 / 3, 0.01), (60, None, 10.0, 0.01)])
    audit = track_reports.audit_track_quality(tracks_df, camera).first().asDict()
    expected = dict(
        raw_rows=12, repeated_rows=1, unusable_rows=1, outside_rows=1, kept_rows=9
    )
    assert audit == audit | expected | dict(
        still_pairs=1, too_fast_pairs=1, speed_samples=4, recrossings=1
    )


def test_stitching_extrapolates_motion_across_gaps(spark):
    # Track 2 starts at track 1's predicted position, 3 at its last observed position, and 4 one frame too late after 2.
    trajectories = {
        1: [(1, 90), (2, 80)],
        2: [(4, 60), (5, 60)],
        3: [(4, 80)],
        4: [(12.75, 60)],
        5: [(12.5, 61), (13, 300)],
    }
    expected = [(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 4, 1), (5, 1, 3)]
    assert_recording_rows(
        stitching.stitch_track_fragments(make_tracks_df(spark, trajectories)), expected
    )


def test_forward_label_is_null_when_horizon_exceeds_recording(spark, camera):
    windows_df = make_timeseries_df(spark, dict.fromkeys((0, 60, 120, 180), 9.0))
    expected = [
        (0, 60, False, 1),
        (60, 120, True, 0),
        (120, 180, False, 0),
        (180, 240, False, None),
    ]
    assert_recording_rows(
        labels.with_forward_labels(
            windows_df, make_accidents_df(spark, 60), camera, make_videos_df(spark)
        ),
        expected,
    )


def test_congestion_ends_at_high_speed_window_or_gap(spark, camera):
    windows_df = make_timeseries_df(
        spark, {0: 5.0, 60: None, 120: 15.0, 180: 14.0, 300: 3.0}
    )
    episodes_df = series_reports.find_congestion_episodes(
        windows_df, camera, make_accidents_df(spark, 0, 119.5, 120, 300)
    )
    assert_recording_rows(
        episodes_df,
        [(0, 120, 2, 5.0, 2), (180, 240, 1, 14.0, 0), (300, 360, 1, 3.0, 1)],
    )


def test_alert_ends_only_at_low_risk_window(spark):
    rows = [(0, 0, 0.4), (60, 0, 0.8), (600, 1, 0.5), (660, 1, 0.39), (720, 0, 0.6)]
    episodes_df = alerts.build_alert_episodes(
        make_scored_df(spark, [(*RECORDING_KEY, *row) for row in rows])
    )
    assert_recording_rows(
        episodes_df, [(0, 600, 3, 0.8, 60, True), (720, 720, 1, 0.6, None, False)]
    )


def test_accident_warnings_use_only_closed_windows(spark, camera):
    def use_speed_as_risk(df):
        return df.withColumn("risk_prob", df.speed_mean_mps)

    windows_df = make_timeseries_df(spark, {0: 0.9, 60: 0.5, 120: 0.85, 300: 1.0})
    warnings_df = alerts.accident_warning_times(
        windows_df, use_speed_as_risk, make_accidents_df(spark, 30, 350), camera
    )
    assert_recording_rows(
        warnings_df, [(30.0, 0, None, None, None), (350.0, 2, 0.85, 230.0, 170.0)]
    )


def test_patrol_ranking_prioritises_high_risk_windows(spark):
    rows = [
        ("a", 0, 0.5),
        ("a", 60, 0.6),
        ("b", 0, 0.8),
        ("c", 0, 0.7),
        ("c", 120, 0.4),
        ("d", 120, 0.3),
    ]
    ranking_df = alerts.rank_cameras_for_patrol(
        make_scored_df(spark, [(c, "road", start, 0, p) for c, start, p in rows]),
        make_videos_df(spark),
        2,
    )
    nine_am = datetime(2025, 3, 1, 9)
    ten_am = datetime(2025, 3, 1, 10)
    assert_same_rows(
        ranking_df,
        [
            (nine_am, 1, "b", 1, 0, 0.8),
            (nine_am, 2, "a", 0, 2, 0.6),
            (ten_am, 1, "c", 0, 1, 0.4),
        ],
    )


def test_track_class_is_most_frequent_across_all_detections(spark, folder):
    def make_detections(classes, confidences, **box_kwargs):
        boxes = make_vehicle_boxes(range(1, len(classes) + 1), **box_kwargs)
        return [
            (*box[:5], class_id, confidence, None)
            for box, class_id, confidence in zip(boxes, classes, confidences)
        ]

    truck = make_detections(
        [7, 7, 7, 2, 2], [0.1, 0.1, 0.5, float("nan"), 0.7], x=0.0, y=30.0
    )
    car = make_detections([5, 5, 2, 2], [0.9] * 4, x=900.0, y=-40.0, speed=0.0)
    write_scene(folder, truck + car, frame_count=8)
    write_rows(
        f"{folder}/cameras.parquet",
        schemas.CAMERA_CONFIG,
        [("north", (0.0, 1000.0, 0.0, 100.0), *NORTH_CALIBRATION[2:])],
    )
    input_paths = [
        f"{folder}/{table}.parquet" for table in ("detections", "videos", "cameras")
    ]
    expected = [(0, "truck", 1, 1, 36.0, 0.6), (0, "car", 1, 0, None, 0.9)]
    assert_recording_rows(
        traffic_by_vehicle_class(spark, *input_paths, f"{folder}/out"), expected
    )


def test_calibration_json_with_trailing_content_is_malformed(spark):
    valid_prefix = '{"roi": {"x_min": 0, "x_max": 9, "y_min": 0, "y_max": 9}, "meters_per_pixel_y": 1, "counting_line_y": 5,'
    suffixes = ["", '], "x": [1', ', "x": 1', '], "closed": true} x']
    files_df = spark.createDataFrame(
        [(f'{valid_prefix} "time_window_sec": 60}}{suffix}',) for suffix in suffixes],
        "body string",
    )
    assert [row.status for row in parse_calibration_files(files_df).collect()] == [
        "ok",
        *["malformed"] * 3,
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (tracks.traffic_timeseries, tracks_sql.TRAFFIC_TIMESERIES),
        (tracks.counting_line_sweep, tracks_sql.COUNTING_LINE_SWEEP),
        (history.risk_windows, history_sql.RISK_WINDOWS),
    ],
    ids=["timeseries", "sweep", "risk windows"],
)
def test_union_queries_match_sql_with_default_config(
    spark, odd_dir, query, sql, nothing_is_broadcast
):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, sql))
