"""Monitoring queries for the production forest, stored as a node table in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.ml.evaluation import classification_report
from lanewatch.ml.forest import load_model
from lanewatch.ml.scoring import make_scorer, predict_risk
from lanewatch.operators import alerts
from lanewatch.operators.features import with_window_features
from lanewatch.operators.labels import label_risky_windows
from lanewatch.plans import assessment
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import SIGNAL_COLUMNS


def _score_windows(data: DataFolder) -> DataFrame:
    return predict_risk(
        load_model(data.spark, data.path("forest_nodes")),
        with_window_features(data.windows),
    )


def _score_and_label_windows(data: DataFolder) -> DataFrame:
    return label_risky_windows(_score_windows(data), data.accidents)


def score_with_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical windows with the production forest."""
    data = DataFolder(spark, data_dir)
    features_path = data.hand_over(with_window_features(data.windows), "features")
    return assessment.score_windows(
        spark, features_path, data.path("forest_nodes"), data.output
    ).drop(*SIGNAL_COLUMNS)


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical window's risk score with its flow, speed and occupancy contributions."""
    data = DataFolder(spark, data_dir)
    features_path = data.hand_over(with_window_features(data.windows), "features")
    return assessment.explain_risk_scores(
        spark, features_path, data.path("forest_nodes"), data.output
    )


def stored_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report for each camera."""
    return classification_report(
        _score_and_label_windows(DataFolder(spark, data_dir)), by=["camera_id"]
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive Medium and High windows into alert episodes and flag those confirmed by an accident."""
    data = DataFolder(spark, data_dir)
    return assessment.log_alerts(
        spark, data.stored_risk_windows, data.path("forest_nodes"), data.output
    )


def accident_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert lead time, in seconds, that patrols would have had for each accident."""
    data = DataFolder(spark, data_dir)
    scorer = make_scorer(load_model(spark, data.path("forest_nodes")))
    return alerts.accident_warning_times(
        data.history, scorer, data.accidents, data.camera_config
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false positives and false negatives at each alert threshold."""
    return alerts.alert_threshold_sweep(
        _score_and_label_windows(DataFolder(spark, data_dir))
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed accident rate for each bucket of predicted risk."""
    return alerts.risk_calibration(
        _score_and_label_windows(DataFolder(spark, data_dir))
    )


def patrol_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cameras by patrol priority for each hour."""
    data = DataFolder(spark, data_dir)
    return alerts.rank_cameras_for_patrol(_score_windows(data), data.videos)
