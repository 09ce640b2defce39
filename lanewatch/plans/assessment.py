"""Stage 5: classify windows as Low, Medium or High risk with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.formatting import format_mmss
from lanewatch.ml.explanation import explain_risk
from lanewatch.ml.forest import load_model
from lanewatch.ml.scoring import predict_risk
from lanewatch.operators.alerts import build_alert_episodes
from lanewatch.operators.lookup import (
    TARGET_SEC,
    enrich_requests,
    format_assessment,
    with_display_signals,
    match_requests_to_windows,
    find_nearest_window,
)
from lanewatch.schemas import (
    LABEL_COLUMN,
    SCORE_COLUMNS,
    SIGNAL_NAMES,
    SIGNAL_COLUMNS,
    WINDOW_KEY,
    WINDOW_ORDER,
    WINDOW_START,
)
from lanewatch.session import repartition_if_small
from lanewatch.sources.readers import RecordingKeys, read_requests, read_risk_windows
from lanewatch.sources.writers import materialize_parquet, write_by_camera, write_table
from lanewatch.storage import intermediates, materialize


def _score_windows(windows: DataFrame, model: str) -> DataFrame:
    return with_display_signals(
        predict_risk(load_model(windows.sparkSession, model), windows)
    )


def assess_risk(
    spark: SparkSession,
    risk_windows: str,
    model: str,
    output: str,
    target_sec: float | None = TARGET_SEC,
    recording: RecordingKeys = None,
) -> DataFrame:
    """Score each recording's window nearest to ``target_sec``, or its latest window if ``target_sec`` is None.

    Writes ``assessments``, and a plain-text version to ``printable``.
    """
    scored = _score_windows(
        find_nearest_window(
            read_risk_windows(spark, risk_windows, recording), target_sec
        ),
        model,
    )
    columns = (
        *WINDOW_KEY,
        format_mmss(WINDOW_START).alias("mmss"),
        *SIGNAL_COLUMNS,
        *SCORE_COLUMNS,
    )
    assessments = materialize_parquet(scored.select(*columns), f"{output}/assessments")
    write_table(assessments.select(format_assessment()), f"{output}/printable", "text")
    return assessments


def assess_requests(
    spark: SparkSession, requests: str, risk_windows: str, model: str, output: str
) -> DataFrame:
    """Process a batch of patrol requests, scoring each requested window once. Writes ``answers``."""
    windows = read_risk_windows(spark, risk_windows)
    matched_requests = materialize(
        match_requests_to_windows(read_requests(spark, requests), windows)
    )
    answers = enrich_requests(
        matched_requests, windows, lambda df: _score_windows(df, model)
    )
    return materialize_parquet(
        answers.select("request_id", WINDOW_START, *SIGNAL_COLUMNS, *SCORE_COLUMNS),
        f"{output}/answers",
    )


def assess_with_camera_models(
    spark: SparkSession, risk_windows: str, models: str, output: str
) -> DataFrame:
    """Score each recording's latest window with the random forest trained for its camera.

    Writes ``assessments`` and ``cameras_without_model``.
    """
    scored = _score_windows(
        materialize(find_nearest_window(read_risk_windows(spark, risk_windows), None)),
        models,
    )
    has_model = F.col("risk_prob").isNotNull().alias("has_model")
    assessments = materialize_parquet(
        scored.select(*WINDOW_KEY, *SIGNAL_COLUMNS, has_model, *SCORE_COLUMNS),
        f"{output}/assessments",
    )
    unscored_counts = (
        assessments.filter(~F.col("has_model"))
        .groupBy("camera_id")
        .agg(F.count("*").alias("recordings"))
    )
    write_table(unscored_counts, f"{output}/cameras_without_model", "csv")
    return assessments


def score_windows(
    spark: SparkSession, risk_windows: str, model: str, output: str
) -> DataFrame:
    """Score every window. Requires all model features, but no label. Writes ``scores`` per camera."""
    scored = _score_windows(read_risk_windows(spark, risk_windows), model)
    scores = materialize(
        scored.select(
            *WINDOW_KEY, *SIGNAL_COLUMNS, "risk_prob", "prediction", "risk_class"
        )
    )
    write_by_camera(scores, f"{output}/scores", WINDOW_ORDER)
    return scores


@intermediates()
def explain_risk_scores(
    spark: SparkSession, risk_windows: str, model: str, output: str
) -> DataFrame:
    """Decompose each window's risk score into a baseline and per-signal contributions. Writes ``explanations``."""
    explained = explain_risk(
        load_model(spark, model),
        repartition_if_small(read_risk_windows(spark, risk_windows), *WINDOW_KEY),
    )
    effect_columns = [f"{signal}_effect" for signal in SIGNAL_NAMES]
    return materialize_parquet(
        explained.select(*WINDOW_KEY, *SCORE_COLUMNS, "base_prob", *effect_columns),
        f"{output}/explanations",
    )


def log_alerts(
    spark: SparkSession, risk_windows: str, model: str, output: str
) -> DataFrame:
    """Score labelled windows and merge Medium and High risk windows into alert episodes. Writes ``alert_log``."""
    scored = _score_windows(read_risk_windows(spark, risk_windows), model)
    return materialize_parquet(
        build_alert_episodes(
            materialize(scored.select(*WINDOW_KEY, LABEL_COLUMN, "risk_prob"))
        ),
        f"{output}/alert_log",
    )
