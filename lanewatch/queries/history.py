"""Queries on the indicator history: labels, features, lookups and reports."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.ml import evaluation
from lanewatch.operators import features, labels, lookup, series_reports
from lanewatch.plans import series
from lanewatch.queries.folder import DataFolder
from lanewatch.sources.readers import read_requests


def _build_risk_windows(data: DataFolder) -> DataFrame:
    return series.build_risk_windows(
        data.spark, data.path("traffic_windows"), data.output, data.path("accidents")
    )


def risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window with its accident label and rolling features, ready for training."""
    return _build_risk_windows(DataFolder(spark, data_dir))


def feature_matrix_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk windows to CSV and read them back as a feature matrix."""
    data = DataFolder(spark, data_dir)
    _build_risk_windows(data)
    return series.load_feature_matrix(spark, f"{data.output}/risk_windows")


def label_risky_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's raw indicators and accident label, preserving nulls."""
    data = DataFolder(spark, data_dir)
    return labels.label_risky_windows(data.windows, data.accidents)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's features for scoring, without labels."""
    return features.with_window_features(DataFolder(spark, data_dir).windows)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five risk windows for inspection before training."""
    return features.preview(DataFolder(spark, data_dir).risk_windows)


def multi_lead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to the next accident and labels for 1, 5 and 15 minute horizons."""
    data = DataFolder(spark, data_dir)
    return labels.with_multi_lead_labels(data.windows, data.accidents)


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window by accidents after it ends. The label is unknown where the horizon was not recorded."""
    data = DataFolder(spark, data_dir)
    return labels.with_forward_labels(
        data.windows, data.accidents, data.camera_config, data.videos
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training set size and per-class feature statistics."""
    return evaluation.summarize_dataset(DataFolder(spark, data_dir).risk_windows)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantiles of each feature separately for safe and risky windows."""
    return evaluation.feature_quantiles(DataFolder(spark, data_dir).risk_windows)


def nearest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted readings of the window nearest to each requested time."""
    data = DataFolder(spark, data_dir)
    return lookup.lookup_request_readings(
        read_requests(spark, data.path("risk_requests")), data.windows
    )


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window for each camera."""
    data = DataFolder(spark, data_dir)
    return lookup.get_latest_windows(data.history, data.videos)


def sharp_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where speed drops by 20 km/h or flow changes by 8 vehicles."""
    return series_reports.detect_sharp_changes(DataFolder(spark, data_dir).windows)


def sharp_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sharp changes as a baseline accident predictor."""
    data = DataFolder(spark, data_dir)
    return series_reports.evaluate_sharp_change_baseline(data.windows, data.accidents)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each recording's time series."""
    data = DataFolder(spark, data_dir)
    return series_reports.find_series_gaps(data.windows, data.camera_config)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive windows with speed below 15 m/s, and the accidents in each."""
    data = DataFolder(spark, data_dir)
    return series_reports.find_congestion_episodes(
        data.windows, data.camera_config, data.accidents
    )


def pre_accident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by minute, from 15 minutes before accidents to 10 minutes after."""
    data = DataFolder(spark, data_dir)
    return series_reports.pre_accident_profile(data.windows, data.accidents)


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's typical traffic and fraction of risky windows by hour of day."""
    data = DataFolder(spark, data_dir)
    return series_reports.hourly_traffic_profile(
        data.windows, data.videos, data.camera_config, data.accidents
    )


def camera_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's accident counts by severity and accident rate per counted vehicle."""
    data = DataFolder(spark, data_dir)
    return series_reports.camera_accident_rates(data.windows, data.accidents)
