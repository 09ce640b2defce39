"""Incremental warehouse updates for new calibrations, reprocessed files, corrected labels and late-arriving rows.

Each job atomically replaces all rows of the affected recordings or cameras and leaves the rest untouched. The jobs
are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import features
from lanewatch.operators.calibration import get_latest_calibrations
from lanewatch.operators.indicators import materialize_timeseries
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.labels import LEAD_TIME_SEC, label_risky_windows
from lanewatch.operators.recordings import TRACK_LATENESS_SEC, with_on_time_flag
from lanewatch.plans.ingest import load_camera_configs, parse_inbox
from lanewatch.schemas import (
    LABEL_COLUMN,
    RECORDING_KEY,
    TRACKS,
    WINDOW_KEY,
    with_sent_at,
)
from lanewatch.sources.inbox import (
    ACCIDENT_LAYOUT,
    TIMESERIES_LAYOUT,
    get_accepted_records,
    deduplicate_file_windows,
    get_latest_files,
)
from lanewatch.sources.readers import (
    read_accidents,
    read_camera_config,
    read_table,
    read_timeseries,
    read_tracks,
    read_videos,
)
from lanewatch.sources.warehouse import Warehouse
from lanewatch.sources.writers import write_table
from lanewatch.storage import intermediates, materialize


def _read_tracks_with_on_time_flag(
    spark: SparkSession, tracks: str, videos: str
) -> DataFrame:
    tracks_df = read_table(spark, tracks, with_sent_at(TRACKS))
    return with_on_time_flag(
        tracks_df, read_videos(spark, videos), "time_sec", TRACK_LATENESS_SEC
    )


def store_calibrations(spark: SparkSession, camera_config: str, warehouse: str) -> None:
    """Initialize the warehouse's calibration table."""
    Warehouse(spark, warehouse).calibrations.overwrite(
        read_camera_config(spark, camera_config)
    )


@intermediates()
def store_timeseries(
    spark: SparkSession,
    tracks: str,
    camera_config: str,
    warehouse: str,
    videos: str | None = None,
) -> None:
    """Initialize the warehouse's indicator table from tracks, using only on-time rows if ``videos`` is given.

    With ``videos``, the same pass writes ``late_recordings``: the recordings whose late rows would change the result.
    """
    tables = Warehouse(spark, warehouse)
    calibrations = read_camera_config(spark, camera_config)
    if videos is None:
        tables.timeseries.overwrite(
            materialize_timeseries(read_tracks(spark, tracks), calibrations)
        )
        return
    # Prefix video_path so that a video's late rows are aggregated separately from its on-time rows.
    tracks_df = _read_tracks_with_on_time_flag(spark, tracks, videos)
    tracks_df = tracks_df.withColumn(
        "video_path",
        F.concat(F.when(F.col("on_time"), "+").otherwise("-"), "video_path"),
    )
    series = materialize_timeseries(tracks_df, calibrations)
    prefixed_path = F.col("video_path")
    series = series.withColumns(
        {
            "on_time": prefixed_path.startswith("+"),
            "video_path": F.substr(prefixed_path, F.lit(2)),
        }
    )
    write_table(
        series.filter(~F.col("on_time")).select(*RECORDING_KEY).distinct(),
        f"{warehouse}/late_recordings",
    )
    tables.timeseries.overwrite(series.filter("on_time"))


def store_history(spark: SparkSession, timeseries: str, warehouse: str) -> None:
    """Initialize the warehouse's history table, which holds indicators whose source tracks were not retained."""
    Warehouse(spark, warehouse).history.overwrite(
        features.clean_windows(read_timeseries(spark, timeseries))
    )


def store_risk_windows(
    spark: SparkSession,
    timeseries: str,
    accidents: str,
    warehouse: str,
    lead_time_sec: int = LEAD_TIME_SEC,
) -> None:
    """Initialize the warehouse's accident table and the risk windows labelled from it."""
    tables = Warehouse(spark, warehouse)
    tables.accidents.overwrite(read_accidents(spark, accidents))
    windows = features.clean_windows(read_timeseries(spark, timeseries))
    tables.risk_windows.overwrite(
        features.risk_windows(windows, tables.accidents.read(), lead_time_sec)
    )


def upsert_camera_configs(
    spark: SparkSession, config_files: str, warehouse: str, output: str
) -> DataFrame:
    """Upsert each camera's latest valid calibration into the calibration table.

    Returns the merged table with each camera's ``action``: inserted, updated or kept.
    """
    table = Warehouse(spark, warehouse).calibrations
    existing_cameras = table.read().select(
        "camera_id", F.lit("updated").alias("action")
    )
    updates = materialize(
        get_latest_calibrations(load_camera_configs(spark, config_files, output))
    )
    table.replace(updates, updates)
    actions = (
        updates.select("camera_id")
        .join(existing_cameras, "camera_id", "left")
        .fillna({"action": "inserted"})
    )
    return table.read().join(actions, "camera_id", "left").fillna({"action": "kept"})


def recalibrate_timeseries(
    spark: SparkSession, tracks: str, config_files: str, warehouse: str, output: str
) -> DataFrame:
    """Apply new calibration files and recompute the indicators of the affected cameras.

    Returns the full time series with the window length used and a ``recalibrated`` flag for each camera.
    """
    table = Warehouse(spark, warehouse).timeseries
    cameras = upsert_camera_configs(spark, config_files, warehouse, output)
    cameras = materialize(cameras.withColumn("recalibrated", F.col("action") != "kept"))
    changed_cameras = cameras.filter("recalibrated")
    recomputed_series = materialize_timeseries(
        read_tracks(spark, tracks), changed_cameras
    )
    table.replace(
        join_lookup(table.read(), changed_cameras, "camera_id", "left_semi"),
        recomputed_series,
    )
    return join_lookup(
        table.read(),
        cameras.select("camera_id", "time_window_sec", "recalibrated"),
        "camera_id",
    )


@intermediates()
def merge_late_tracks(
    spark: SparkSession,
    tracks: str,
    videos: str,
    camera_config: str,
    warehouse: str,
    late_rows: str | None = None,
) -> DataFrame:
    """Recompute the indicators of recordings with late-arriving track rows.

    A late row can split a track step and shift a vehicle's first crossing, so any window of its recording may change.
    ``late_rows`` is the path of a table listing those recordings, written by a live service or the initial load. If
    omitted, an extra scan finds them. Returns the full time series alongside its previous flow and speed values.
    """
    table = Warehouse(spark, warehouse).timeseries
    old_series = table.read().select(
        *WINDOW_KEY,
        F.lit(False).alias("is_new"),
        F.col("flow_count").alias("old_flow_count"),
        F.col("speed_mean_mps").alias("old_speed_mean_mps"),
    )
    if late_rows is None:
        late_records = _read_tracks_with_on_time_flag(spark, tracks, videos).filter(
            ~F.col("on_time")
        )
    else:
        late_records = spark.read.parquet(late_rows)
    affected_keys = materialize(late_records.select(*RECORDING_KEY).distinct())
    affected_tracks = join_lookup(
        read_tracks(spark, tracks), affected_keys, RECORDING_KEY, "left_semi"
    )
    table.replace(
        affected_keys,
        materialize_timeseries(
            affected_tracks, read_camera_config(spark, camera_config)
        ),
    )
    return (
        table.read().join(old_series, list(WINDOW_KEY), "left").fillna({"is_new": True})
    )


def merge_timeseries_files(
    spark: SparkSession, inbox: str, warehouse: str, output: str
) -> DataFrame:
    """Replace each recording's history windows with those in its latest indicator file, and return the history.

    Writes ``quarantine`` and ``conflicts``. Conflicting records for the same window are excluded from the history.
    """
    table = Warehouse(spark, warehouse).history
    parsed = parse_inbox(spark, inbox, TIMESERIES_LAYOUT, output)
    latest_files = materialize(get_latest_files(parsed))
    records = join_lookup(
        get_accepted_records(parsed, TIMESERIES_LAYOUT),
        latest_files,
        "file_path",
        "left_semi",
    )
    windows = deduplicate_file_windows(records)
    write_table(
        records.join(windows.filter("conflicting"), list(WINDOW_KEY), "left_semi"),
        f"{output}/conflicts",
    )
    table.replace(
        latest_files,
        windows.filter(~F.col("conflicting")).withColumnRenamed(
            "file_path", "source_file"
        ),
    )
    return table.read()


def relabel_from_accident_files(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    output: str,
    lead_time_sec: int = LEAD_TIME_SEC,
) -> DataFrame:
    """Replace each recording's accidents with those in its latest accident file, and relabel its risk windows.

    Writes ``quarantine``. Returns every window's ``old_label`` and ``risk_label``.
    """
    tables = Warehouse(spark, warehouse)
    old_windows = tables.risk_windows.read()
    parsed = parse_inbox(spark, inbox, ACCIDENT_LAYOUT, output)
    latest_files = materialize(get_latest_files(parsed))
    new_accidents = join_lookup(
        get_accepted_records(parsed, ACCIDENT_LAYOUT),
        latest_files,
        "file_path",
        "left_semi",
    )
    tables.accidents.replace(latest_files, new_accidents)
    affected_windows = join_lookup(
        old_windows, latest_files, RECORDING_KEY, "left_semi"
    )
    tables.risk_windows.replace(
        latest_files,
        label_risky_windows(affected_windows, new_accidents, lead_time_sec),
    )
    new_labels = tables.risk_windows.read().select(*WINDOW_KEY, LABEL_COLUMN)
    return old_windows.select(*WINDOW_KEY, F.col(LABEL_COLUMN).alias("old_label")).join(
        new_labels, list(WINDOW_KEY)
    )
