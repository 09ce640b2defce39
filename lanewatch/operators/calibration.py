"""Validate camera calibrations and resolve which version applies as new files arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.numeric import any_of, nan_to_null
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import CAMERA_SETTING_COLUMNS, ROI_EDGES


def calibration_status(incomplete_status: str = "incomplete") -> Column:
    """Return a calibration's first validation error, or ``ok``. Missing values are reported as ``incomplete_status``."""
    required_columns = [*(f"roi.{edge}" for edge in ROI_EDGES), *CAMERA_SETTING_COLUMNS]
    roi = F.col("roi")
    return (
        F.when(
            any_of(nan_to_null(column).isNull() for column in required_columns),
            incomplete_status,
        )
        .when(
            (roi["x_max"] <= roi["x_min"]) | (roi["y_max"] <= roi["y_min"]), "bad_roi"
        )
        .when(F.col("time_window_sec") <= 0, "bad_window")
        .otherwise("ok")
    )


def filter_calibrated_cameras(camera_config: DataFrame) -> DataFrame:
    """Return the calibrations that are valid for computing indicators."""
    return camera_config.filter(calibration_status() == "ok").select(
        "camera_id", "roi", *CAMERA_SETTING_COLUMNS
    )


def with_calibration(df: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Join each row to its camera's calibration, dropping cameras without a valid one."""
    return join_lookup(df, filter_calibrated_cameras(camera_config), "camera_id")


def with_config_status(df: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Add each row's ``config_status``: its camera's calibration status, or ``missing``."""
    statuses = camera_config.select(
        "camera_id", calibration_status().alias("config_status")
    )
    return join_lookup(df, statuses, "camera_id", "left").fillna(
        {"config_status": "missing"}
    )


def find_uncalibrated_cameras(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Return cameras that have tracks but no valid calibration, with the reason and the number of rows affected."""
    track_counts = tracks.groupBy("camera_id").agg(F.count("*").alias("track_rows"))
    return with_config_status(track_counts, camera_config).filter(
        F.col("config_status") != "ok"
    )


def with_window_length(df: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Add ``time_window_sec``, dropping cameras where it is missing or not positive."""
    window_lengths = camera_config.filter(F.col("time_window_sec") > 0).select(
        "camera_id", "time_window_sec"
    )
    return join_lookup(df, window_lengths, "camera_id")


def get_latest_calibrations(parsed_files: DataFrame) -> DataFrame:
    """Return each camera's latest valid calibration, ignoring newer invalid files. Ties go to the greatest file path."""
    calibration = F.struct(
        "roi", *CAMERA_SETTING_COLUMNS, F.col("file_path").alias("source_file")
    )
    return (
        parsed_files.filter(F.col("status") == "ok")
        .groupBy("camera_id")
        .agg(F.max_by(calibration, F.struct("saved_at", "file_path")).alias("newest"))
        .select("camera_id", "newest.*")
    )


def with_calibration_at_start(
    df: DataFrame, camera_config: DataFrame, parsed_files: DataFrame
) -> DataFrame:
    """Join each row to its camera's calibration as of ``started_at``, dropping rows without a valid one.

    Uses the file that :func:`get_latest_calibrations` would select among those saved by then, and adds its path as
    ``config_file``. Falls back to ``camera_config`` if there is no such file.
    """
    config_columns = ("camera_id", "roi", *CAMERA_SETTING_COLUMNS)
    saved_at = F.col("saved_at")
    started_at = F.col("started_at")
    valid_files = parsed_files.filter(F.col("status") == "ok").withColumnRenamed(
        "file_path", "config_file"
    )
    versions = valid_files.select(*config_columns, "config_file", saved_at).unionByName(
        camera_config.select(*config_columns), True
    )
    replaced_at = F.lead(saved_at).over(
        Window.partitionBy("camera_id").orderBy(
            saved_at.asc_nulls_first(), "config_file"
        )
    )
    validity_periods = versions.withColumn("replaced_at", replaced_at).filter(
        calibration_status() == "ok"
    )
    is_effective = F.coalesce(saved_at <= started_at, F.lit(True)) & F.coalesce(
        started_at < F.col("replaced_at"), F.lit(True)
    )
    return (
        join_lookup(df, validity_periods, "camera_id")
        .filter(is_effective)
        .drop("saved_at", "replaced_at")
    )
