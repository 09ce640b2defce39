"""Load incoming files into typed tables. Invalid input is written to ``quarantine`` with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.schemas import CONFIG_FILES, INBOX_FILES, WINDOW_ORDER
from lanewatch.sources.calibration_files import (
    parse_calibration_files,
    get_rejected_calibration_files,
)
from lanewatch.sources.inbox import (
    ACCIDENT_LAYOUT,
    TIMESERIES_LAYOUT,
    TRACK_LAYOUT,
    FileLayout,
    get_accepted_records,
    parse_files,
    get_quarantined_records,
)
from lanewatch.sources.readers import read_table
from lanewatch.sources.writers import materialize_parquet, write_by_camera, write_table
from lanewatch.storage import materialize


def load_camera_configs(
    spark: SparkSession, config_files: str, output: str
) -> DataFrame:
    """Load calibration JSON files. Writes all ``calibrations`` with their status, and quarantines rejected files' text."""
    calibrations = materialize_parquet(
        parse_calibration_files(read_table(spark, config_files, CONFIG_FILES)),
        f"{output}/calibrations",
    )
    write_table(get_rejected_calibration_files(calibrations), f"{output}/quarantine")
    return calibrations


def parse_inbox(
    spark: SparkSession, inbox: str, layout: FileLayout, output: str
) -> DataFrame:
    """Parse the inbox files for ``layout`` and materialize the result to avoid reparsing. Writes ``quarantine``."""
    parsed = materialize(parse_files(read_table(spark, inbox, INBOX_FILES), layout))
    write_table(get_quarantined_records(parsed), f"{output}/quarantine")
    return parsed


def load_track_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load track CSV files, with or without class and confidence. Writes ``tracks`` per camera."""
    tracks = get_accepted_records(
        parse_inbox(spark, inbox, TRACK_LAYOUT, output), TRACK_LAYOUT
    )
    write_by_camera(tracks, f"{output}/tracks", ["video_path", "frame_idx", "track_id"])
    return tracks


def load_timeseries_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load indicator CSV files with either supported speed column. Writes ``timeseries`` per camera."""
    series = get_accepted_records(
        parse_inbox(spark, inbox, TIMESERIES_LAYOUT, output), TIMESERIES_LAYOUT
    )
    write_by_camera(series, f"{output}/timeseries", WINDOW_ORDER)
    return series


def load_accident_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load manually entered accident CSV files, preserving free-text fields. Writes ``accidents``."""
    accidents = get_accepted_records(
        parse_inbox(spark, inbox, ACCIDENT_LAYOUT, output), ACCIDENT_LAYOUT
    )
    return materialize_parquet(accidents, f"{output}/accidents")
