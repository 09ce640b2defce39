"""Stages 2 and 3: aggregate tracks into traffic indicators, then build labelled features from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import features, recordings, track_reports
from lanewatch.operators.calibration import find_uncalibrated_cameras
from lanewatch.operators.indicators import materialize_timeseries
from lanewatch.operators.labels import LEAD_TIME_SEC
from lanewatch.schemas import WINDOW_ORDER
from lanewatch.sources.readers import (
    RecordingKeys,
    read_accidents,
    read_camera_config,
    read_risk_windows,
    read_timeseries,
    read_tracks,
    read_videos,
)
from lanewatch.sources.writers import materialize_parquet, write_by_camera, write_table
from lanewatch.storage import materialize

log = logging.getLogger(__name__)


def validate_recordings(
    spark: SparkSession,
    videos: str,
    camera_config: str,
    tracks: str,
    timeseries: str,
    accidents: str,
    output: str,
) -> DataFrame:
    """Check recordings for missing calibrations, unreadable videos, missing data and invalid accident times.

    Writes ``findings``. Raises an error if a table or column is missing.
    """
    findings_df = recordings.validate_recordings(
        read_videos(spark, videos),
        read_camera_config(spark, camera_config),
        read_tracks(spark, tracks),
        read_timeseries(spark, timeseries),
        read_accidents(spark, accidents),
    )
    return materialize_parquet(findings_df, f"{output}/findings")


def build_timeseries(
    spark: SparkSession,
    tracks: str,
    camera_config: str,
    output: str,
    recording: RecordingKeys = None,
    file_format: str = "csv",
) -> DataFrame:
    """Compute flow, speed and occupancy per recording and time window.

    Writes ``timeseries``, partitioned by camera and sorted by time, and lists skipped cameras in ``unusable_cameras``.
    """
    tracks_df = read_tracks(spark, tracks, recording)
    calibrations_df = read_camera_config(spark, camera_config, recording)
    write_table(
        find_uncalibrated_cameras(tracks_df, calibrations_df),
        f"{output}/unusable_cameras",
        "csv",
    )
    timeseries_df = materialize_timeseries(tracks_df, calibrations_df)
    write_by_camera(timeseries_df, f"{output}/timeseries", WINDOW_ORDER, file_format)
    return timeseries_df


def _write_risk_windows(df: DataFrame, output: str, file_format: str) -> DataFrame:
    df = materialize(df)
    write_by_camera(df, f"{output}/risk_windows", WINDOW_ORDER, file_format)
    log.info(
        "The first risk windows:\n%s",
        features.preview(df).toPandas().to_string(index=False),
    )
    return df


def build_risk_windows(
    spark: SparkSession,
    timeseries: str,
    output: str,
    accidents: str | None = None,
    lead_time_sec: int = LEAD_TIME_SEC,
    recording: RecordingKeys = None,
    file_format: str = "csv",
) -> DataFrame:
    """Add rolling features to a time series, plus the training label if ``accidents`` is provided.

    Writes ``risk_windows``, partitioned by camera and sorted by time, and logs the first five rows.
    """
    windows_df = features.clean_windows(read_timeseries(spark, timeseries, recording))
    if accidents is None:
        risk_windows_df = features.with_window_features(windows_df)
    else:
        risk_windows_df = features.risk_windows(
            windows_df, read_accidents(spark, accidents, recording), lead_time_sec
        )
    return _write_risk_windows(risk_windows_df, output, file_format)


def tracks_to_risk_windows(
    spark: SparkSession,
    tracks: str,
    camera_config: str,
    accidents: str,
    output: str,
    lead_time_sec: int = LEAD_TIME_SEC,
) -> DataFrame:
    """Build labelled training rows directly from tracks. Writes ``risk_windows`` as Parquet, partitioned by camera."""
    timeseries_df = materialize_timeseries(
        read_tracks(spark, tracks), read_camera_config(spark, camera_config)
    )
    risk_windows_df = features.risk_windows(
        timeseries_df, read_accidents(spark, accidents), lead_time_sec
    )
    return _write_risk_windows(risk_windows_df, output, "parquet")


def load_feature_matrix(
    spark: SparkSession, risk_windows: str, recording: RecordingKeys = None
) -> DataFrame:
    """Load labelled windows, using the remaining numeric columns as features. Logs the feature names."""
    risk_windows_df = read_risk_windows(spark, risk_windows, recording)
    matrix_df = features.feature_matrix(risk_windows_df)
    log.info(
        "Features in %s: %s",
        risk_windows,
        ", ".join(features.get_feature_columns(risk_windows_df)),
    )
    return matrix_df


def count_vehicles(
    spark: SparkSession, tracks: str, videos: str, output: str
) -> DataFrame:
    """Estimate daily and overall distinct vehicle counts per camera. Writes mergeable ``daily_sketches``."""
    sketches_df = track_reports.daily_vehicle_sketches(
        read_tracks(spark, tracks), read_videos(spark, videos)
    )
    return track_reports.estimate_distinct_vehicles(
        materialize_parquet(sketches_df, f"{output}/daily_sketches")
    )
