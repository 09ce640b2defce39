"""Queries that train, evaluate and apply random forests using the data folder's tables."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.ml import evaluation, forest, splits
from lanewatch.ml.camera_forests import (
    fit_balanced_camera_forests,
    train_test_split_by_camera,
)
from lanewatch.ml.scoring import predict_risk
from lanewatch.operators.features import with_window_features
from lanewatch.operators.indicators import materialize_timeseries
from lanewatch.plans import assessment, end_to_end, training
from lanewatch.queries.folder import DataFolder
from lanewatch.schemas import LABEL_COLUMN, WINDOW_KEY
from lanewatch.sources.readers import read_risk_windows
from lanewatch.vision.detectors import Perception


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a stratified 30% of the windows as the test set."""
    data = DataFolder(spark, data_dir)
    return training.split_risk_windows(
        spark, data.stored_risk_windows, data.output
    ).select(*WINDOW_KEY, LABEL_COLUMN, "is_test")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test row counts and the training class weight for each label."""
    data = DataFolder(spark, data_dir)
    return splits.compute_class_weights(
        training.split_risk_windows(spark, data.stored_risk_windows, data.output)
    )


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return its scores on the test set."""
    data = DataFolder(spark, data_dir)
    return training.train_risk_model(
        spark, data.stored_risk_windows, f"{data.output}/model", data.output
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trained forest's precision, recall and F1 on the test set."""
    data = DataFolder(spark, data_dir)
    return evaluation.classification_report(
        predict_risk(data.forest, data.split.filter("is_test"))
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's top 15 features by importance."""
    return forest.top_importances(DataFolder(spark, data_dir).forest)


def signal_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of the flow, speed and occupancy feature groups."""
    data = DataFolder(spark, data_dir)
    return evaluation.signal_permutation_importances(
        data.forest, data.split.filter("is_test")
    )


def later_recordings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest 30% of the recordings with a forest trained on the earlier ones."""
    data = DataFolder(spark, data_dir)
    return training.validate_on_later_recordings(
        spark, data.stored_risk_windows, data.path("videos"), data.output
    )


def refresh_service_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest recordings with the production and candidate forests, and flag whether the candidate is promoted."""
    data = DataFolder(spark, data_dir)
    input_paths = data.stored_risk_windows, *data.paths("videos", "forest_nodes")
    return training.refresh_service_forest(
        spark, *input_paths, f"{data.output}/service", data.output
    )


def unseen_camera_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's out-of-fold score from three-fold cross-validation grouped by camera."""
    data = DataFolder(spark, data_dir)
    return training.validate_on_unseen_cameras(
        spark, data.stored_risk_windows, data.output
    ).drop("prediction")


def train_camera_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-camera forests and report each camera's eligibility and evaluation metrics."""
    data = DataFolder(spark, data_dir)
    return training.train_camera_models(
        spark, data.stored_risk_windows, f"{data.output}/models", data.output
    )


def assess_with_camera_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recording's latest window with the saved forest for its camera."""
    data = DataFolder(spark, data_dir)
    models_path = f"{data.output}/models"
    split_df = train_test_split_by_camera(
        read_risk_windows(spark, data.stored_risk_windows)
    )
    forest.save_model(fit_balanced_camera_forests(split_df), models_path)
    return assessment.assess_with_camera_models(
        spark, data.stored_risk_windows, models_path, data.output
    )


def assess_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the window nearest each recording's three-minute mark with the saved forest."""
    data = DataFolder(spark, data_dir)
    return assessment.assess_risk(
        spark, data.stored_risk_windows, data.saved_model, data.output
    )


def assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's risk score at the target time of each patrol request."""
    data = DataFolder(spark, data_dir)
    requests_path = data.path("risk_requests")
    return assessment.assess_requests(
        spark, requests_path, data.stored_risk_windows, data.saved_model, data.output
    )


def score_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window built from the tracks with a forest trained only on historical data."""
    data = DataFolder(spark, data_dir)
    timeseries_df = materialize_timeseries(data.tracks, data.camera_config)
    features_path = data.hand_over(with_window_features(timeseries_df), "features")
    return assessment.score_windows(
        spark, features_path, data.saved_model, data.output
    ).drop("prediction")


def tracks_to_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the tracks and score each of their recordings in the same run."""
    data = DataFolder(spark, data_dir)
    return end_to_end.tracks_to_assessment(
        spark, *data.paths("tracks", "camera_config", "accidents"), data.output
    )


def footage_to_assessment(
    spark: SparkSession, data_dir: str, perception: Perception | None = None
) -> DataFrame:
    """Train a forest on the footage and score each labelled recording, using the folder's vision models by default."""
    data = DataFolder(spark, data_dir)
    input_paths = data.paths(
        "footage_frames", "footage_videos", "camera_config", "footage_accidents"
    )
    return end_to_end.footage_to_assessment(
        spark, *input_paths, data.output, perception=perception or data.perception
    )
