"""Tests for ingesting and merging delivered files, checked against a pure-Python reference."""

from collections import Counter
from pathlib import Path

import pytest

from lanewatch.errors import InputError
from lanewatch.plans import corrections, ingest, series
from lanewatch.queries import deliveries, history_sql
from lanewatch.schemas import TIMESERIES
from lanewatch.sources.inbox import ACCIDENT_LAYOUT, TIMESERIES_LAYOUT, TRACK_LAYOUT
from lanewatch.sources.warehouse import Warehouse
from tests.csv_rules import read_file, read_inbox
from tests.odd_tables import write_rows
from tests.support import assert_same_rows, read_records, to_sorted_rows, run_sql


def get_recording_key(row: dict) -> tuple:
    return row["camera_id"], row["video_path"]


def drop_conflicting_records(records: list[tuple]) -> list[tuple]:
    version_counts = Counter(record[0] for record in set(records))
    return [record for record in set(records) if version_counts[record[0]] == 1]


def get_latest_deliveries(data_dir: str, layout) -> dict:
    return {
        get_recording_key(file): (file, records)
        for file, records in read_inbox(read_records(data_dir, "inbox_files"), layout)
    }


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (deliveries.load_track_files, TRACK_LAYOUT),
        (deliveries.load_timeseries_files, TIMESERIES_LAYOUT),
        (deliveries.load_accident_files, ACCIDENT_LAYOUT),
    ],
    ids=["tracks", "timeseries", "accidents"],
)
def test_loads_valid_records(spark, data_dir, query, layout):
    files = read_inbox(read_records(data_dir, "inbox_files"), layout)
    expected = [
        (file["file_path"], *get_recording_key(file), *record)
        for file, records in files
        for record in records
    ]
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_load_quarantines_invalid_input_and_is_idempotent(spark, odd_dir, folder):
    results = [
        read_file(f["body"], TRACK_LAYOUT)
        for f in read_records(odd_dir, "inbox_files")
        if f["kind"] == "tracks"
    ]
    for _ in range(2):
        ingest.load_track_files(spark, f"{odd_dir}/inbox_files.parquet", folder)
    quarantined_rows = spark.read.parquet(f"{folder}/quarantine").collect()
    assert spark.read.parquet(f"{folder}/tracks").count() == sum(
        len(result[0]) for result in results if result
    )
    assert sum(row.record_no == 0 for row in quarantined_rows) == results.count(None)
    assert sum(row.record_no > 0 for row in quarantined_rows) == sum(
        result[1] for result in results if result
    )
    assert {"wrong number of cells", "header lacks track_id"} <= {
        row.reason for row in quarantined_rows
    }


def test_invalid_calibration_files_are_quarantined(spark, odd_dir, folder):
    files_df = ingest.load_camera_configs(
        spark, f"{odd_dir}/config_files.parquet", folder
    )
    rejected_df = files_df.filter("status <> 'ok'").select(
        "file_path", "camera_id", "status", "body"
    )
    assert_same_rows(spark.read.parquet(f"{folder}/quarantine"), rejected_df)


def test_features_are_computed_per_file(spark, data_dir, folder):
    files = read_inbox(read_records(data_dir, "inbox_files"), TIMESERIES_LAYOUT)
    windows = [
        ("", file["file_path"], *record)
        for file, records in files
        for record in drop_conflicting_records(records)
    ]
    write_rows(f"{folder}/traffic_windows.parquet", TIMESERIES, windows)
    features_df = deliveries.features_from_timeseries_files(spark, data_dir)
    expected = run_sql(
        folder,
        f"SELECT video_path, {', '.join(features_df.columns[1:])} FROM ({history_sql.WINDOW_FEATURES})",
    )
    assert_same_rows(features_df, expected)


def test_latest_file_overwrites_recording_history(spark, data_dir):
    latest_files = get_latest_deliveries(data_dir, TIMESERIES_LAYOUT)
    history = to_sorted_rows(
        run_sql(data_dir, f"WITH {history_sql.HISTORY_CTE} FROM series")
    )
    expected = [(*row, None) for row in history if row[:2] not in latest_files]
    expected += [
        (*key, *record, file["file_path"])
        for key, (file, records) in latest_files.items()
        for record in drop_conflicting_records(records)
    ]
    assert_same_rows(deliveries.merge_timeseries_files(spark, data_dir), expected)


def test_accident_corrections_set_and_clear_risk_labels(spark, data_dir):
    latest_files = get_latest_deliveries(data_dir, ACCIDENT_LAYOUT)
    expected = []
    for camera, video, start, *_, old_label in to_sorted_rows(
        run_sql(data_dir, history_sql.LABELLED_WINDOWS)
    ):
        _, records = latest_files.get((camera, video), (None, None))
        new_label = (
            old_label
            if records is None
            else int(any(start <= record[1] <= start + 300 for record in records))
        )
        expected.append((camera, video, start, old_label, new_label))
    assert {row[3:] for row in expected} == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert_same_rows(deliveries.relabel_from_accident_files(spark, data_dir), expected)


def test_corrections_are_idempotent(spark, odd_dir, folder):
    tracks, videos, cameras, config_files, inbox, windows, accidents = (
        f"{odd_dir}/{table}.parquet"
        for table in (
            "tracks",
            "videos",
            "camera_config",
            "config_files",
            "inbox_files",
            "traffic_windows",
            "accidents",
        )
    )
    warehouse_dir = f"{folder}/warehouse"
    corrections.store_calibrations(spark, cameras, warehouse_dir)
    corrections.store_timeseries(spark, tracks, cameras, warehouse_dir, videos)
    corrections.store_history(spark, windows, warehouse_dir)
    corrections.store_risk_windows(spark, windows, accidents, warehouse_dir)
    tables = Warehouse(spark, warehouse_dir)
    features_df = tables.risk_windows.read().drop("risk_label")
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(warehouse_dir).rglob("*.parquet")
    }

    def apply_corrections() -> list:
        corrections.merge_late_tracks(spark, tracks, videos, cameras, warehouse_dir)
        corrections.recalibrate_timeseries(
            spark, tracks, config_files, warehouse_dir, f"{folder}/calibrating"
        )
        corrections.merge_timeseries_files(
            spark, inbox, warehouse_dir, f"{folder}/merging"
        )
        corrections.relabel_from_accident_files(
            spark, inbox, warehouse_dir, f"{folder}/labelling"
        )
        corrected_tables = (
            tables.calibrations,
            tables.timeseries,
            tables.history,
            tables.accidents,
            tables.risk_windows,
        )
        return [to_sorted_rows(table.read()) for table in corrected_tables]

    for first_run, second_run in zip(apply_corrections(), apply_corrections()):
        assert_same_rows(second_run, first_run)
    assert_same_rows(tables.risk_windows.read().drop("risk_label"), features_df)
    assert {file: file.stat().st_mtime_ns for file in initial_mtimes} == initial_mtimes
    assert not spark.read.parquet(f"{folder}/merging/conflicts").isEmpty()


def test_validation_reports_missing_table_or_column(spark, odd_dir, folder):
    videos, cameras, windows, accidents = (
        f"{odd_dir}/{table}.parquet"
        for table in ("videos", "camera_config", "traffic_windows", "accidents")
    )
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        series.validate_recordings(
            spark,
            videos,
            cameras,
            f"{folder}/absent.parquet",
            windows,
            accidents,
            folder,
        )
    with pytest.raises(InputError, match="track_id"):
        series.validate_recordings(
            spark, videos, cameras, windows, windows, accidents, folder
        )
