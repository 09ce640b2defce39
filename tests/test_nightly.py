"""Tests for the nightly job, using Python's CSV reader and the queries' SQL as the reference implementation."""

import shutil
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewatch import schemas
from lanewatch.errors import ModelError
from lanewatch.plans import corrections, nightly
from lanewatch.queries import (
    deliveries,
    deliveries_sql,
    history_sql,
    monitoring_sql,
    tracks_sql,
)
from lanewatch.sources import keyed_table
from lanewatch.sources.inbox import ACCIDENT_LAYOUT, TIMESERIES_LAYOUT, TRACK_LAYOUT
from lanewatch.sources.warehouse import Warehouse
from tests.csv_rules import read_inbox
from tests.odd_tables import START, write_rows
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_records,
    to_sorted_rows,
    run_sql,
)

CALIBRATIONS_SQL = f"""SELECT *, {{'x_min': x_min, 'x_max': x_max, 'y_min': y_min, 'y_max': y_max}} AS roi
    FROM ({deliveries_sql.MERGED_CALIBRATIONS})"""
RATINGS_SQL = f"""SELECT camera_id, video_path, window_start_sec, risk_label, flow_t, speed_t, occ_t, risk_prob, risk_class
    FROM ({history_sql.RISK_WINDOWS}) NATURAL JOIN ({monitoring_sql.STORED_FOREST_SCORES})"""


def drop_conflicting_records(records: list[tuple], *key_indices: int) -> list[tuple]:
    key_counts = Counter(
        tuple(record[n] for n in key_indices) for record in set(records)
    )
    return [
        record
        for record in set(records)
        if key_counts[tuple(record[n] for n in key_indices)] == 1
    ]


def write_corrected_data(
    data_dir: str, files: list[dict], folder: str
) -> dict[tuple, str]:
    """Write history and accidents with the inbox files applied, and return the source file of each replaced series."""

    def get_latest_files(*layouts) -> dict:
        parsed_files = [
            entry for layout in layouts for entry in read_inbox(files, layout)
        ]
        parsed_files.sort(
            key=lambda entry: (entry[0]["saved_at"], entry[0]["file_path"])
        )
        return {
            (file["camera_id"], file["video_path"]): (file, records)
            for file, records in parsed_files
        }

    def extract_rows(latest_files: dict, kind: str, *key_indices: int) -> list[tuple]:
        by_recording = {
            recording: records
            for recording, (file, records) in latest_files.items()
            if file["kind"] == kind
        }
        return [
            (*recording, *record)
            for recording, records in by_recording.items()
            for record in drop_conflicting_records(records, *key_indices)
        ]

    series = get_latest_files(TRACK_LAYOUT, TIMESERIES_LAYOUT)
    accidents = get_latest_files(ACCIDENT_LAYOUT)
    Path(folder).mkdir()
    shutil.copy(f"{data_dir}/forest_nodes.parquet", folder)
    pq.write_table(
        run_sql(data_dir, CALIBRATIONS_SQL), f"{folder}/camera_config.parquet"
    )
    write_rows(
        f"{folder}/tracks.parquet",
        schemas.TRACKS,
        [row[:9] for row in extract_rows(series, "tracks", 0, 2)],
    )
    history = to_sorted_rows(
        run_sql(data_dir, f"WITH {history_sql.HISTORY_CTE} FROM series")
    )
    windows = [row for row in history if row[:2] not in series]
    windows += extract_rows(series, "timeseries", 0) + to_sorted_rows(
        run_sql(folder, tracks_sql.TRAFFIC_TIMESERIES)
    )
    write_rows(f"{folder}/traffic_windows.parquet", schemas.TIMESERIES, windows)
    reports = to_sorted_rows(
        run_sql(data_dir, f"SELECT {', '.join(schemas.ACCIDENTS.names)} FROM accidents")
    )
    reports = [row for row in reports if row[:2] not in accidents] + extract_rows(
        accidents, "accidents", 0, 1, 2, 3
    )
    write_rows(f"{folder}/accidents.parquet", schemas.ACCIDENTS, reports)
    return {recording: file["file_path"] for recording, (file, _) in series.items()}


def compute_expected_ratings(
    data_dir: str, files: list[dict], folder: str
) -> list[tuple]:
    source_files = write_corrected_data(data_dir, files, folder)
    return [
        (*row[:3], source_files.get(row[:2]), *row[3:])
        for row in to_sorted_rows(run_sql(folder, RATINGS_SQL))
    ]


def test_sample_inbox_scores_match_reference(spark, sample_dir, folder):
    expected = compute_expected_ratings(
        sample_dir, read_records(sample_dir, "inbox_files"), f"{folder}/expected"
    )
    assert_same_rows(deliveries.inbox_to_risk_scores(spark, sample_dir), expected)


def test_ingestion_is_atomic_order_independent_and_idempotent(
    spark, odd_dir, folder, monkeypatch
):
    cameras, windows, accidents, config_files, model = (
        f"{odd_dir}/{table}.parquet"
        for table in (
            "camera_config",
            "traffic_windows",
            "accidents",
            "config_files",
            "forest_nodes",
        )
    )
    warehouse = f"{folder}/warehouse"
    output = f"{folder}/out"
    corrections.store_calibrations(spark, cameras, warehouse)
    corrections.store_history(spark, windows, warehouse)
    corrections.store_risk_windows(spark, windows, accidents, warehouse)
    nightly.store_ratings(spark, model, warehouse)
    tables = Warehouse(spark, warehouse)

    # A synthetic file with two conflicting rows for the same (track_id, frame_idx) key.
    body = "track_id,frame_idx,time_sec,x_center,y_center,width,height\n1,1,1,5,5,2,2\n1,1,1,5,6,2,2\n1,2,2,5,5,2,2\n"
    files = read_records(odd_dir, "inbox_files") + [
        dict(
            zip(
                schemas.INBOX_FILES.names,
                (f"{camera}.csv", "tracks", camera, "disputed", START, body),
            )
        )
        for camera in ("north", "unheard of")
    ]
    files.sort(key=lambda file: file["saved_at"])
    older_inbox = f"{folder}/older.parquet"
    newer_inbox = f"{folder}/newer.parquet"
    for path, batch in (
        (older_inbox, files[: len(files) // 2]),
        (newer_inbox, files[len(files) // 2 :]),
    ):
        pq.write_table(pa.Table.from_pylist(batch), path)
    run = partial(
        nightly.inbox_to_risk_scores,
        spark,
        config_files=config_files,
        warehouse=warehouse,
        output=output,
    )

    def snapshot_tables() -> str:
        return repr(
            [
                to_sorted_rows(table.read())
                for table in (tables.history, tables.accidents, tables.ratings)
            ]
        )

    def fail_on_ratings_write(df, path, original_write=keyed_table.write_table):
        if "/ratings/" in path:
            raise RuntimeError("made-up stop")
        original_write(df, path)

    initial_snapshot = snapshot_tables()
    with pytest.raises(ModelError):
        run(
            newer_inbox,
            model=write_rows(
                f"{folder}/broken.parquet",
                schemas.FOREST_NODES,
                [(1, 1, True, *[None] * 5)],
            ),
        )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(keyed_table, "write_table", fail_on_ratings_write)
        run(newer_inbox, model=model)
    assert snapshot_tables() == initial_snapshot

    conflicts, uncalibrated = [], set()
    for inbox in (newer_inbox, older_inbox):
        ratings = run(inbox, model=model)
        conflicts += (
            spark.read.parquet(f"{output}/quarantine")
            .filter("file_path = 'north.csv'")
            .collect()
        )
        report_rows = read_csv_records(Path(output, "uncalibrated_files"))
        uncalibrated |= {
            (row["file_path"], row["config_status"]) for row in report_rows
        }
    assert_same_rows(
        ratings, compute_expected_ratings(odd_dir, files, f"{folder}/expected")
    )
    assert_same_rows(
        tables.risk_windows.read(),
        run_sql(f"{folder}/expected", history_sql.RISK_WINDOWS),
    )
    assert [row.reason for row in conflicts] == [
        "conflicting records for one track_id and frame_idx"
    ] * 2
    assert ("unheard of.csv", "missing") in uncalibrated and "north.csv" not in dict(
        uncalibrated
    )

    rebuilt_keys = (
        spark.read.parquet(f"{warehouse}/ratings/*/rows")
        .select(*schemas.RECORDING_KEY)
        .distinct()
        .collect()
    )
    assert set(rebuilt_keys) <= {
        (file["camera_id"], file["video_path"]) for file in files
    }
    versions = sorted(Path(warehouse, "ratings").iterdir())
    assert_same_rows(run(newer_inbox, model=model), ratings, tolerance=0)
    assert sorted(Path(warehouse, "ratings").iterdir()) == versions
