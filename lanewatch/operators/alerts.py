"""Derive patrol alerts and alert metrics from model scores. ``scored`` has one row per window with its ``risk_prob``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.clock import truncate_to_hour
from lanewatch.functions.numeric import ratio_or_zero
from lanewatch.functions.risk import HIGH_RISK, MEDIUM_RISK, classify_risk
from lanewatch.operators.calibration import with_window_length
from lanewatch.operators.features import clean_windows, with_window_features
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.labels import (
    ACCIDENT_TIME,
    LEAD_TIME_SEC,
    deduplicate_accidents,
)
from lanewatch.operators.ordered import join_range, time_block, with_running_total
from lanewatch.operators.recordings import with_window_time
from lanewatch.schemas import LABEL_COLUMN, RECORDING_KEY, WINDOW_START
from lanewatch.storage import materialize


def is_alert() -> Column:
    """Return whether a scored window is rated Medium or High."""
    return F.col("risk_prob") >= MEDIUM_RISK


def _is_high_risk() -> Column:
    return F.col("risk_prob") >= HIGH_RISK


def build_alert_episodes(scored: DataFrame) -> DataFrame:
    """Merge consecutive labelled Medium and High windows into alert episodes. Only a Low window ends an episode."""
    start = F.col(WINDOW_START)
    low_risk_flag = (~is_alert()).cast("int")
    return (
        with_running_total(
            scored,
            "calm_so_far",
            low_risk_flag,
            RECORDING_KEY,
            [start],
            time_block(start),
        )
        .filter(is_alert())
        .groupBy(*RECORDING_KEY, "calm_so_far")
        .agg(
            F.min(start).alias("first_window_sec"),
            F.max(start).alias("last_window_sec"),
            F.count("*").alias("windows"),
            F.max("risk_prob").alias("peak_prob"),
            F.min(F.when(_is_high_risk(), start)).alias("first_high_sec"),
            F.bool_or(F.col(LABEL_COLUMN) == 1).alias("borne_out"),
        )
        .drop("calm_so_far")
    )


def accident_warning_times(
    history: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    accidents: DataFrame,
    camera_config: DataFrame,
    lead_time_sec: float = LEAD_TIME_SEC,
) -> DataFrame:
    """Compute the alert lead times for each accident. A window can raise an alert only after it has closed.

    ``scorer`` adds ``risk_prob`` to windows with features. It receives only the windows shortly before an accident.
    """
    accident_time = F.col(ACCIDENT_TIME)
    window_end = F.col(WINDOW_START) + F.col("time_window_sec")
    recordings = materialize(
        with_window_length(history.select(*RECORDING_KEY).distinct(), camera_config)
    )
    matched_accidents = join_lookup(
        deduplicate_accidents(accidents), recordings, RECORDING_KEY, "left_semi"
    )
    windows = with_window_length(
        with_window_features(clean_windows(history)), camera_config
    )
    preceding_windows = join_range(
        matched_accidents,
        accident_time - lead_time_sec,
        accident_time,
        windows,
        WINDOW_START,
        RECORDING_KEY,
        lead_time_sec,
    )
    lead_times = (
        scorer(preceding_windows.filter(window_end <= accident_time))
        .groupBy(*RECORDING_KEY, ACCIDENT_TIME)
        .agg(
            F.count("*").alias("windows"),
            F.max("risk_prob").alias("peak_prob"),
            (accident_time - F.min(F.when(is_alert(), window_end))).alias(
                "medium_lead_sec"
            ),
            (accident_time - F.min(F.when(_is_high_risk(), window_end))).alias(
                "high_lead_sec"
            ),
        )
    )
    return matched_accidents.join(
        lead_times, [*RECORDING_KEY, ACCIDENT_TIME], "left"
    ).fillna({"windows": 0})


def alert_threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and false alarm rate at each threshold from 1% to 99%."""
    # Find the highest threshold each window meets. Multiplying by 100 is inexact, so confirm with a direct comparison.
    nearest_pct = F.rint(F.col("risk_prob") * 100)
    max_threshold_pct = F.when(
        F.col("risk_prob") >= nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    histogram = (
        scored.groupBy(max_threshold_pct.alias("reached"), LABEL_COLUMN)
        .count()
        .agg(F.collect_list(F.struct("reached", LABEL_COLUMN, "count")).alias("cells"))
    )

    def count_windows(label: int, alerting: bool) -> Column:
        matching_cells = F.filter(
            "cells",
            lambda cell: (cell[LABEL_COLUMN] == label)
            & ((cell["reached"] >= F.col("threshold_pct")) == alerting),
        )
        return F.aggregate(
            matching_cells, F.lit(0).cast("long"), lambda acc, cell: acc + cell["count"]
        )

    true_positives = F.col("true_alerts")
    false_positives = F.col("false_alerts")
    return (
        histogram.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .select(
            "threshold_pct",
            count_windows(1, True).alias("true_alerts"),
            count_windows(0, True).alias("false_alerts"),
            count_windows(1, False).alias("missed"),
            count_windows(0, False).alias("quiet"),
        )
        .withColumns(
            {
                "precision": ratio_or_zero(
                    true_positives, true_positives + false_positives
                ),
                "recall": ratio_or_zero(
                    true_positives, true_positives + F.col("missed")
                ),
                "false_alarm_rate": ratio_or_zero(
                    false_positives, false_positives + F.col("quiet")
                ),
            }
        )
    )


def risk_calibration(scored: DataFrame) -> DataFrame:
    """Compute the observed accident rate of labelled windows in ten equal-width buckets of predicted risk."""
    bucket = F.least(F.floor(F.col("risk_prob") * 10), F.lit(9)).cast("int")
    return (
        scored.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            classify_risk(F.col("bucket") / 10).alias("risk_class"),
            F.count("*").alias("windows"),
            F.sum(LABEL_COLUMN).alias("positives"),
            F.avg("risk_prob").alias("mean_prob"),
            F.avg(LABEL_COLUMN).alias("positive_rate"),
            F.avg(F.pow(F.col("risk_prob") - F.col(LABEL_COLUMN), 2)).alias("brier"),
        )
    )


def rank_cameras_for_patrol(
    scored: DataFrame, videos: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` alerting cameras per hour, ranked by High and then Medium window count."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("high_windows"), F.desc("medium_windows"), "camera_id"
    )
    return (
        with_window_time(scored, videos)
        .groupBy(truncate_to_hour("window_time").alias("hour_start"), "camera_id")
        .agg(
            F.count_if(_is_high_risk()).alias("high_windows"),
            F.count_if(is_alert() & ~_is_high_risk()).alias("medium_windows"),
            F.max("risk_prob").alias("peak_prob"),
        )
        .filter(F.col("peak_prob") >= MEDIUM_RISK)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "hour_start",
            "rank",
            "camera_id",
            "high_windows",
            "medium_windows",
            "peak_prob",
        )
    )
