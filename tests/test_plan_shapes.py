"""The properties of query plans that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lanewatch.operators.indicators import traffic_timeseries
from lanewatch.operators.steps import filter_roi, build_track_segments
from lanewatch.plans import corrections
from lanewatch.queries import deliveries, footage, history, monitoring, tracks
from lanewatch.queries.folder import DataFolder


def final_plan(table) -> str:
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_scans_with_column(column: str, plan: str) -> list[str]:
    return [
        columns
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if column in columns
    ]


def test_the_indicators_scan_the_tracks_once_and_stay_in_the_jvm(spark, small_dir):
    data = DataFolder(spark, small_dir)
    for plan in map(
        final_plan, (traffic_timeseries(data.tracks, data.camera_config), data.steps)
    ):
        (columns,) = find_scans_with_column("y_center", plan)
        assert "sent_at" not in columns
        assert "GreaterThan(time_sec" in plan
        assert not re.search("Python|Arrow|Pandas|SortMergeJoin", plan)


def test_labels_and_features_scan_the_history_once(spark, small_dir):
    assert (
        len(
            find_scans_with_column(
                "occupancy_mean", final_plan(DataFolder(spark, small_dir).risk_windows)
            )
        )
        == 1
    )


def test_warning_times_score_once_and_need_no_salt(spark, sample_dir):
    plan = final_plan(monitoring.accident_warning_times(spark, sample_dir))
    assert (
        len(find_scans_with_column("occupancy_mean", plan)),
        plan.count("ArrowEvalPython"),
        "_salt" in plan,
    ) == (1, 1, False)
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 7


def test_late_tracks_are_merged_with_two_reads_of_the_tracks(
    spark, small_dir, monkeypatch
):
    opened = []

    def counted(read):
        return lambda *arguments: opened.append(read) or read(*arguments)

    for reader in (corrections.read_table, corrections.read_tracks):
        monkeypatch.setattr(corrections, reader.__name__, counted(reader))
    deliveries.merge_late_tracks(spark, small_dir)
    assert len(opened) == 2


@pytest.mark.parametrize(
    "query",
    [
        footage.vehicle_boxes_by_frame,
        footage.associate_detections,
        tracks.counting_line_sweep,
        history.forward_labels,
        history.nearest_window,
        history.sharp_changes,
        history.pre_accident_profile,
        monitoring.accident_warning_times,
        monitoring.patrol_ranking,
    ],
)
def test_no_step_pairs_all_rows_or_gathers_them_in_one_task(spark, small_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition",
        final_plan(query(spark, small_dir)),
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize(
    "query", [tracks.window_speed, history.series_gaps, footage.vehicle_boxes]
)
def test_large_lookups_do_not_partition_rows_by_camera_or_video(
    spark, small_dir, query, monkeypatch
):
    # With this many tasks, the busiest cameras and videos of the sample have more than one task's share.
    monkeypatch.setattr("lanewatch.operators.joins.task_count", lambda _: 64)
    plan = final_plan(query(spark, small_dir))
    assert "_salt" in plan
    assert not re.search(r"hashpartitioning\((camera_id|video_path)#\d+, \d+\)", plan)


def test_a_vehicle_that_stands_for_hours_and_is_reported_many_times_makes_small_segments(
    spark, odd_dir
):
    parked = spark.range(300_000).selectExpr(
        "id % 100000 AS frame_idx", "frame_idx / 25 AS time_sec"
    )
    constants = {
        "camera_id": "north",
        "video_path": "road",
        "track_id": 1,
        "x_center": 5.0,
        "y_center": 5.0,
    }
    parked = parked.withColumns(
        {
            name: F.lit(value)
            for name, value in (constants | {"width": 2, "height": 2}).items()
        }
    )
    segments = build_track_segments(
        filter_roi(parked, DataFolder(spark, odd_dir).camera_config)
    )
    assert segments.agg(F.max(F.size("points")), F.sum(F.size("points"))).first() == (
        60 * 25,
        100_000,
    )
