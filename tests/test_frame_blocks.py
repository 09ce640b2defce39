"""Tests for aggregating boxes per frame without shuffling individual rows."""

import re

from pyspark.sql import functions as F

from lanewatch.operators.indicators import (
    frame_box_area,
    frame_time,
    traffic_timeseries,
)
from lanewatch.operators.steps import filter_roi
from lanewatch.queries.folder import DataFolder
from tests.support import assert_same_rows
from tests.test_plan_shapes import final_plan


def make_tracks_df(spark, rows):
    """Build synthetic boxes for one recording from (track, frame, time) tuples. Each has area ``10 * track_id``."""
    constants = {
        "camera_id": "north",
        "video_path": "road",
        "x_center": 5.0,
        "y_center": 5.0,
        "height": 10.0,
    }
    df = spark.createDataFrame(rows, "track_id long, frame_idx long, time_sec double")
    return df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
        | {"width": F.col("track_id")}
    )


def test_indicators_do_not_shuffle_by_frame(spark, odd_dir):
    tracks_df = make_tracks_df(spark, [(1, frame, frame / 25) for frame in range(100)])
    plan = final_plan(
        traffic_timeseries(tracks_df, DataFolder(spark, odd_dir).camera_config)
    )
    assert not re.search(r"Exchange .*frame_idx", plan)


def test_counts_each_box_once_when_segments_and_frame_blocks_overlap(spark, odd_dir):
    # Both tracks share the same frames, spanning several blocks, but fall on opposite sides of a window boundary.
    frames = [None, -1, 0, 4_095, 4_096, 4_097, 2**40]
    rows = [
        (track, frame, time)
        for track, time in ((1, 59.0), (2, 62.0))
        for frame in frames
    ]
    in_roi_df = filter_roi(
        make_tracks_df(spark, rows * 2), DataFolder(spark, odd_dir).camera_config
    )
    assert_same_rows(
        frame_box_area(in_roi_df), [("north", "road", frame, 30.0) for frame in frames]
    )
    assert_same_rows(
        frame_time(in_roi_df), [("north", "road", frame, 60.5) for frame in frames]
    )
