"""Queries over vehicle tracks: traffic indicators, their intermediate results, and reports."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.functions.numeric import nan_to_null
from lanewatch.operators import indicators, steps, track_reports
from lanewatch.operators.calibration import with_window_length
from lanewatch.plans import series
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import TRACK_KEY, TRACKS


def traffic_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle flow, mean speed and road occupancy per recording and time window."""
    data = DataFolder(spark, data_dir)
    return series.build_timeseries(
        spark, *data.paths("tracks", "camera_config"), data.output
    )


def multi_resolution_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicators over windows of 10, 60 and 300 seconds."""
    data = DataFolder(spark, data_dir)
    return indicators.multi_resolution_timeseries(data.tracks, data.camera_config)


def tracks_to_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled training rows directly from tracks."""
    data = DataFolder(spark, data_dir)
    return series.tracks_to_risk_windows(
        spark, *data.paths("tracks", "camera_config", "accidents"), data.output
    )


def filter_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated track rows inside the ROI that are used to compute the indicators."""
    roi_df = DataFolder(spark, data_dir).kept.select(*TRACKS.names).distinct()
    return roi_df.withColumns({name: nan_to_null(name) for name in ("width", "height")})


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ROI-filtered row with the position and time of the previous row in its track."""
    return DataFolder(spark, data_dir).steps.select(
        *TRACK_KEY, "frame_idx", "time_sec", "y_center", "prev_y", "prev_t"
    )


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every step that crosses the counting line, including repeated crossings."""
    return steps.line_crossings(DataFolder(spark, data_dir).steps)


def flow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each vehicle first crosses the counting line."""
    return steps.flow_events(DataFolder(spark, data_dir).steps)


def instant_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's instantaneous speed samples within the plausible range."""
    return steps.instantaneous_speeds(DataFolder(spark, data_dir).steps)


def frame_box_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's time and total vehicle bounding box area in pixels."""
    roi_df = DataFolder(spark, data_dir).kept
    return indicators.attach_frame_time(
        indicators.frame_box_area(roi_df), indicators.frame_time(roi_df)
    )


def frame_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the ROI covered by vehicles in each frame."""
    return indicators.frame_occupancy(DataFolder(spark, data_dir).kept)


def window_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow for windows with at least one crossing."""
    data = DataFolder(spark, data_dir)
    return indicators.window_flow(
        with_window_length(steps.flow_events(data.steps), data.camera_config)
    )


def window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed for windows with at least one speed sample."""
    data = DataFolder(spark, data_dir)
    return indicators.window_speed(
        with_window_length(steps.instantaneous_speeds(data.steps), data.camera_config)
    )


def window_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupancy for windows with at least one occupied frame."""
    data = DataFolder(spark, data_dir)
    return indicators.window_occupancy(
        with_window_length(indicators.frame_occupancy(data.kept), data.camera_config)
    )


def merge_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three separately computed indicators to cross-check the single-pass time series."""
    return indicators.merge_indicators(
        window_flow(spark, data_dir),
        window_speed(spark, data_dir),
        window_occupancy(spark, data_dir),
    )


def directional_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow and speed per window and driving direction."""
    return track_reports.directional_flow(DataFolder(spark, data_dir).steps)


def vehicle_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's passage through the ROI."""
    return track_reports.vehicle_passages(DataFolder(spark, data_dir).steps)


def counting_line_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that cross each of seven candidate counting line positions."""
    data = DataFolder(spark, data_dir)
    return track_reports.counting_line_sweep(data.steps, data.camera_config)


def track_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and steps excluded from the indicators, by recording and reason."""
    data = DataFolder(spark, data_dir)
    return track_reports.audit_track_quality(data.tracks, data.camera_config)


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15th, 50th and 85th percentile speeds for each camera."""
    return track_reports.speed_percentiles(DataFolder(spark, data_dir).steps)


def distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct vehicle counts per camera using mergeable sketches."""
    data = DataFolder(spark, data_dir)
    return series.count_vehicles(spark, *data.paths("tracks", "videos"), data.output)
