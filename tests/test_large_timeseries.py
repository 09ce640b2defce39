"""Tests that the time series is built without per-frame aggregation or sorts too large for one task."""

import random
from collections import defaultdict
from statistics import mean

import pytest

from lanewatch.operators import indicators
from lanewatch.queries.folder import DataFolder
from lanewatch.storage import materialize
from tests.support import assert_same_rows
from tests.test_frame_blocks import make_tracks_df

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def cameras(spark, odd_dir):
    return DataFolder(spark, odd_dir).camera_config


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def get_max_aggregate_rows(plan) -> int:
    """Return the largest output row count of any aggregate node in an executed plan."""
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName().endswith("Aggregate")
        else 0
    )
    return max(
        [
            node_rows,
            *(
                get_max_aggregate_rows(plan.children().apply(n))
                for n in range(plan.children().size())
            ),
        ]
    )


@pytest.mark.usefixtures("fixed_plans")
def test_frames_within_one_window_are_not_aggregated_individually(spark, cameras):
    tracks = make_tracks_df(
        spark,
        [(track, frame, frame / 25) for track in (1, 2) for frame in range(6_000)],
    )
    series = indicators.traffic_timeseries(tracks, cameras)
    assert len(series.collect()) == 4
    assert (
        get_max_aggregate_rows(series._jdf.queryExecution().executedPlan()) < 6_000 / 32
    )


def test_frames_are_assigned_to_windows_by_mean_time_despite_clock_skew(spark, cameras):
    choice = random.Random(1).choice
    # Timestamps differ by up to two seconds between vehicles, and a few frame indices recur in distant windows.
    frames = [*range(-700, 700), *range(3_800, 4_400), *range(9_000, 9_900)]
    rows = [
        (track, frame, frame / 4 + choice([-1, 0, 1]))
        for frame in frames
        for track in choice([[], [1], [1, 2, 3]])
    ]
    rows += [
        (4, 9_100, 5_000.0),
        (4, 4_300, -900.0),
        (4, None, 10.0),
        (5, None, 130.0),
        (4, 2**40, 3.0),
    ]
    frame_boxes = defaultdict(list)
    window_areas = defaultdict(list)
    for track, frame, time in rows:
        frame_boxes[frame].append((time, 10.0 * track))
    for times, box_areas in (zip(*boxes) for boxes in frame_boxes.values()):
        window_areas[int(mean(times) // 60 * 60)].append(sum(box_areas))
    roi = cameras.filter("camera_id = 'north'").first().roi
    roi_area = (roi.x_max - roi.x_min) * (roi.y_max - roi.y_min)

    series = indicators.traffic_timeseries(
        make_tracks_df(spark, rows + rows[::3]), cameras
    )
    actual = series.select("window_start_sec", "occupancy_mean")
    assert_same_rows(
        actual,
        [(start, mean(sums) / roi_area) for start, sums in window_areas.items()],
        tolerance=1e-15,
    )


def test_materialize_timeseries_uses_small_input_splits_and_restores_conf(
    spark, odd_dir, cameras, monkeypatch
):
    tracks = DataFolder(spark, odd_dir).tracks
    split_sizes = []
    original_size = spark.conf.get(SPLIT_SIZE_KEY)

    def materialize_spy(df):
        split_sizes.append(int(spark.conf.get(SPLIT_SIZE_KEY)))
        return materialize(df)

    monkeypatch.setattr(indicators, "materialize", materialize_spy)
    assert_same_rows(
        indicators.materialize_timeseries(tracks, cameras),
        indicators.traffic_timeseries(tracks, cameras),
    )
    assert (split_sizes, spark.conf.get(SPLIT_SIZE_KEY)) == (
        [16 * 2**20],
        original_size,
    )
