"""Queries for file ingestion and for corrections from delivered files and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators.features import with_window_features
from lanewatch.plans import corrections, ingest, nightly, series
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import (
    CAMERA_SETTING_COLUMNS,
    ROLLING_COLUMNS,
    SIGNAL_COLUMNS,
    WINDOW_START,
)
from lanewatch.sources.inbox import (
    TIMESERIES_LAYOUT,
    get_accepted_records,
    deduplicate_file_windows,
)


def validate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recordings for missing calibrations, unreadable videos, missing data and invalid accident times."""
    data = DataFolder(spark, data_dir)
    input_paths = data.paths(
        "videos", "camera_config", "tracks", "traffic_windows", "accidents"
    )
    return series.validate_recordings(spark, *input_paths, data.output)


def load_camera_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calibration file's validation status, with the parsed values for valid files."""
    data = DataFolder(spark, data_dir)
    configs_df = ingest.load_camera_configs(
        spark, data.path("config_files"), data.output
    )
    return configs_df.select(
        "file_path", "camera_id", "status", "roi.*", *CAMERA_SETTING_COLUMNS
    )


def load_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load track files from the inbox and return the accepted records."""
    data = DataFolder(spark, data_dir)
    return ingest.load_track_files(spark, data.path("inbox_files"), data.output)


def load_timeseries_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time series files from the inbox and return the accepted records."""
    data = DataFolder(spark, data_dir)
    return ingest.load_timeseries_files(spark, data.path("inbox_files"), data.output)


def load_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accident files from the inbox and return the accepted records."""
    data = DataFolder(spark, data_dir)
    return ingest.load_accident_files(spark, data.path("inbox_files"), data.output)


def features_from_timeseries_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring features, treating each delivered file as an independent time series."""
    data = DataFolder(spark, data_dir)
    parsed = ingest.parse_inbox(
        spark, data.path("inbox_files"), TIMESERIES_LAYOUT, data.output
    )
    windows_df = deduplicate_file_windows(
        get_accepted_records(parsed, TIMESERIES_LAYOUT)
    ).filter(~F.col("conflicting"))
    return with_window_features(windows_df, series=["file_path"]).select(
        "file_path", WINDOW_START, *SIGNAL_COLUMNS, *ROLLING_COLUMNS
    )


def upsert_camera_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each camera's latest valid config file and return the updated calibration table."""
    data = DataFolder(spark, data_dir)
    corrections.store_calibrations(spark, data.path("camera_config"), data.warehouse)
    merged_df = corrections.upsert_camera_configs(
        spark, data.path("config_files"), data.warehouse, data.output
    )
    return merged_df.select(
        "camera_id", "roi.*", *CAMERA_SETTING_COLUMNS, "source_file", "action"
    )


def recalibrate_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute indicators for recalibrated cameras and return the full stored time series."""
    data = DataFolder(spark, data_dir)
    corrections.store_calibrations(spark, data.path("camera_config"), data.warehouse)
    corrections.store_timeseries(
        spark, *data.paths("tracks", "camera_config"), data.warehouse
    )
    return corrections.recalibrate_timeseries(
        spark, *data.paths("tracks", "config_files"), data.warehouse, data.output
    )


def merge_late_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store indicators computed from on-time track rows, then merge in late-arriving rows and return the result."""
    data = DataFolder(spark, data_dir)
    tracks_path, videos_path, config_path = data.paths(
        "tracks", "videos", "camera_config"
    )
    corrections.store_timeseries(
        spark, tracks_path, config_path, data.warehouse, videos_path
    )
    late_recordings_path = f"{data.warehouse}/late_recordings"
    return corrections.merge_late_tracks(
        spark,
        tracks_path,
        videos_path,
        config_path,
        data.warehouse,
        late_recordings_path,
    )


def merge_timeseries_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each recording's windows with those in its latest time series file and return the updated history."""
    data = DataFolder(spark, data_dir)
    corrections.store_history(spark, data.path("traffic_windows"), data.warehouse)
    return corrections.merge_timeseries_files(
        spark, data.path("inbox_files"), data.warehouse, data.output
    )


def relabel_from_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrected accident files and return each window's old and new label."""
    data = DataFolder(spark, data_dir)
    corrections.store_risk_windows(
        spark, *data.paths("traffic_windows", "accidents"), data.warehouse
    )
    return corrections.relabel_from_accident_files(
        spark, data.path("inbox_files"), data.warehouse, data.output
    )


def inbox_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on all delivered files and return the stored risk scores for the history."""
    data = DataFolder(spark, data_dir)
    corrections.store_calibrations(spark, data.path("camera_config"), data.warehouse)
    corrections.store_history(spark, data.path("traffic_windows"), data.warehouse)
    corrections.store_risk_windows(
        spark, *data.paths("traffic_windows", "accidents"), data.warehouse
    )
    nightly.store_ratings(spark, data.path("forest_nodes"), data.warehouse)
    input_paths = data.paths("inbox_files", "config_files", "forest_nodes")
    return nightly.inbox_to_risk_scores(
        spark, *input_paths, data.warehouse, data.output
    )
