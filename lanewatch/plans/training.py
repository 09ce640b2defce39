"""Stage 4: train, evaluate and save random forest models."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.risk import predict_label
from lanewatch.ml.camera_forests import (
    count_labels_by_camera,
    fit_balanced_camera_forests,
    train_test_split_by_camera,
)
from lanewatch.ml.evaluation import classification_report, summarize_dataset, roc_auc
from lanewatch.ml.forest import (
    Forest,
    load_model,
    publish_model,
    save_model,
    top_importances,
)
from lanewatch.ml.scoring import make_scorer, predict_risk
from lanewatch.ml.splits import (
    SEED,
    TEST_FRACTION,
    with_balanced_weights,
    assign_camera_folds,
    count_labels,
    chronological_split,
)
from lanewatch.ml.training import ForestSettings, fit_balanced_forest, train_test_split
from lanewatch.operators.features import get_feature_columns
from lanewatch.schemas import FOREST_NODES, LABEL_COLUMN, WINDOW_KEY
from lanewatch.sources.readers import RecordingKeys, read_risk_windows, read_videos
from lanewatch.sources.writers import materialize_parquet, write_table
from lanewatch.storage import intermediates, materialize

log = logging.getLogger(__name__)


def _evaluate(fitted_model: Forest, split_df: DataFrame, output: str) -> DataFrame:
    scored_df = predict_risk(fitted_model, split_df.filter("is_test"))
    predictions_df = materialize_parquet(
        scored_df.select(*WINDOW_KEY, LABEL_COLUMN, "risk_prob", "prediction"),
        f"{output}/predictions",
    )
    write_table(
        classification_report(predictions_df, fitted_model.keys),
        f"{output}/report",
        "csv",
    )
    return predictions_df


def _save_and_evaluate(
    fitted_model: Forest, split_df: DataFrame, model: str, output: str
) -> DataFrame:
    save_model(fitted_model, model)
    write_table(top_importances(fitted_model), f"{output}/importances", "csv")
    return _evaluate(fitted_model, split_df, output)


def split_risk_windows(
    spark: SparkSession,
    risk_windows: str,
    output: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a stratified train/test split. Writes ``training``, with class weights, and ``held_out``."""
    split_df = train_test_split(
        read_risk_windows(spark, risk_windows), test_share, seed
    )
    write_table(with_balanced_weights(split_df).drop("is_test"), f"{output}/training")
    write_table(split_df.filter("is_test").drop("is_test"), f"{output}/held_out")
    return split_df


@intermediates()
def train_risk_model(
    spark: SparkSession,
    risk_windows: str,
    model: str,
    output: str,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
    recording: RecordingKeys = None,
) -> DataFrame:
    """Train a single model for all cameras, save it, and evaluate it on the held-out test set.

    Writes ``summary``, ``importances``, the test set ``predictions`` and their classification ``report``.
    """
    split_df = train_test_split(
        read_risk_windows(spark, risk_windows, recording), test_share, forest.seed
    )
    feature_columns = get_feature_columns(split_df)
    log.info(
        "%d samples with %d features: %s",
        split_df.count(),
        len(feature_columns),
        ", ".join(feature_columns),
    )
    write_table(summarize_dataset(split_df), f"{output}/summary", "csv")
    return _save_and_evaluate(
        fit_balanced_forest(split_df, forest), split_df, model, output
    )


@intermediates()
def train_camera_models(
    spark: SparkSession,
    risk_windows: str,
    models: str,
    output: str,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train, save and evaluate a separate model for each camera with at least two windows per class.

    Writes per-camera ``importances``, ``predictions`` and ``report``, and a ``cameras`` summary table.
    """
    camera_key = ["camera_id"]
    risk_windows_df = read_risk_windows(spark, risk_windows)
    split_df = train_test_split_by_camera(risk_windows_df, test_share, forest.seed)
    predictions_df = _save_and_evaluate(
        fit_balanced_camera_forests(split_df, forest), split_df, models, output
    )

    report_df = classification_report(predictions_df, camera_key)
    accuracy_df = report_df.filter(F.col("label") == "accuracy").select(
        *camera_key, F.col("support").alias("test_rows"), F.col("f1").alias("accuracy")
    )
    summary_df = (
        count_labels_by_camera(risk_windows_df)
        .join(accuracy_df, camera_key, "left")
        .join(
            report_df.filter(F.col("label") == "1").select(*camera_key, "f1"),
            camera_key,
            "left",
        )
        .withColumn("f1", F.when(F.col("trained"), F.zeroifnull("f1")))
        .join(roc_auc(predictions_df, camera_key), camera_key, "left")
    )
    return materialize_parquet(summary_df, f"{output}/cameras")


@intermediates()
def validate_on_later_recordings(
    spark: SparkSession,
    risk_windows: str,
    videos: str,
    output: str,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train on earlier recordings and evaluate on later ones. Writes ``predictions`` and ``report``.

    Adjacent windows share rolling features, so a random split leaks data into the test set and inflates the metrics.
    """
    risk_windows_df = read_risk_windows(spark, risk_windows)
    split_df = materialize(
        chronological_split(risk_windows_df, read_videos(spark, videos), test_share)
    )
    return _evaluate(fit_balanced_forest(split_df, forest), split_df, output)


@intermediates()
def validate_on_unseen_cameras(
    spark: SparkSession,
    risk_windows: str,
    output: str,
    forest: ForestSettings = ForestSettings(),
    folds: int = 3,
) -> DataFrame:
    """Run k-fold cross-validation grouped by camera. Writes out-of-fold ``predictions`` and a per-fold ``report``.

    A fold gets null scores if its training set is missing a class.
    """
    folds_df = materialize(
        assign_camera_folds(read_risk_windows(spark, risk_windows), folds)
    )

    def score_fold(fold: int) -> DataFrame:
        split_df = folds_df.withColumn("is_test", F.col("fold") == fold)
        train_counts = count_labels(split_df.filter(~F.col("is_test"))).first()
        if train_counts.negatives and train_counts.positives:
            scored_df = predict_risk(
                fit_balanced_forest(split_df, forest), split_df.filter("is_test")
            )
        else:
            null_scores = {
                "risk_prob": F.lit(None).cast("double"),
                "prediction": F.lit(None).cast("int"),
            }
            scored_df = split_df.filter("is_test").withColumns(null_scores)
        return scored_df.select(
            *WINDOW_KEY, "fold", LABEL_COLUMN, "risk_prob", "prediction"
        )

    predictions_df = materialize_parquet(
        reduce(lambda a, b: a.union(b), map(score_fold, range(folds))),
        f"{output}/predictions",
    )
    write_table(
        classification_report(predictions_df.dropna(subset="prediction"), ["fold"]),
        f"{output}/report",
        "csv",
    )
    return predictions_df


def publish_forest(
    spark: SparkSession, model: str, published: str, in_force_from: str | None = None
) -> None:
    """Validate a saved model or node table and publish it as the next version for jobs and running services.

    ``in_force_from`` is an optional effective time, given as an ISO timestamp (UTC unless it includes a time zone).
    Services score windows that start before it with the previous version.
    """
    forest = load_model(spark, model)
    effective_from = datetime.fromisoformat(in_force_from) if in_force_from else None
    make_scorer(forest)
    publish_model(
        forest,
        published,
        effective_from and effective_from.replace(tzinfo=effective_from.tzinfo or UTC),
    )


@intermediates()
def refresh_service_forest(
    spark: SparkSession,
    risk_windows: str,
    videos: str,
    model: str,
    published: str,
    output: str,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train a candidate on earlier recordings and publish it if it outperforms the production model on later ones.

    Otherwise, publish a copy of the production model at ``model``. ``published`` may be the same path. Writes the
    ``candidate``, a ``comparison`` and ``report`` for both models, and the ``decision`` with their ROC AUC
    scores. Nothing is published if either model is invalid.
    """
    production_model = load_model(spark, model)
    production_scorer = make_scorer(production_model)
    risk_windows_df = read_risk_windows(spark, risk_windows)
    split_df = materialize(
        chronological_split(risk_windows_df, read_videos(spark, videos), test_share)
    )
    fitted_model = fit_balanced_forest(split_df, forest)
    save_model(
        replace(fitted_model, nodes=fitted_model.nodes.select(*FOREST_NODES.names)),
        f"{output}/candidate",
    )
    candidate_model = load_model(spark, f"{output}/candidate")

    scored_df = make_scorer(candidate_model)(
        production_scorer(split_df.filter("is_test")).withColumnRenamed(
            "risk_prob", "old_prob"
        )
    )
    scored_df = scored_df.select(
        *WINDOW_KEY, LABEL_COLUMN, "old_prob", F.col("risk_prob").alias("new_prob")
    )
    comparison_df = materialize_parquet(scored_df, f"{output}/comparison")
    unpivoted_df = comparison_df.toDF(*WINDOW_KEY, LABEL_COLUMN, "old", "new").unpivot(
        [LABEL_COLUMN], ["old", "new"], "forest", "risk_prob"
    )
    predictions_df = unpivoted_df.withColumn("prediction", predict_label("risk_prob"))
    write_table(
        classification_report(predictions_df, ["forest"]), f"{output}/report", "csv"
    )
    auc_by_model = dict(
        roc_auc(unpivoted_df, ["forest"]).select("forest", "roc_auc").collect()
    )
    promoted = (
        auc_by_model.get("new") is not None
        and auc_by_model["new"] > auc_by_model["old"]
    )
    decision = [
        (auc_by_model.get("old"), auc_by_model.get("new"), promoted)
    ], "old_auc double, new_auc double, promoted boolean"
    write_table(
        spark.createDataFrame(*decision).coalesce(1), f"{output}/decision", "csv"
    )
    publish_model(candidate_model if promoted else production_model, published)
    return comparison_df.withColumn("promoted", F.lit(promoted))
