"""Nightly job: incrementally update the warehouse's risk windows and ratings from incoming files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.ml.forest import load_model
from lanewatch.ml.scoring import make_scorer, predict_risk
from lanewatch.operators.calibration import with_config_status
from lanewatch.operators.features import risk_windows
from lanewatch.operators.indicators import traffic_timeseries
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.labels import LEAD_TIME_SEC
from lanewatch.plans.corrections import upsert_camera_configs
from lanewatch.schemas import INBOX_FILES, RECORDING_KEY, WINDOW_START
from lanewatch.sources.inbox import (
    ACCIDENT_LAYOUT,
    SOURCE_COLUMNS,
    TIMESERIES_LAYOUT,
    TRACK_LAYOUT,
    FileLayout,
    get_accepted_records,
    get_loaded_files,
    parse_all_files,
    get_quarantined_records,
)
from lanewatch.sources.keyed_table import replace_atomically
from lanewatch.sources.readers import read_table
from lanewatch.sources.warehouse import Warehouse
from lanewatch.sources.writers import write_table
from lanewatch.storage import intermediates, materialize


def store_ratings(spark: SparkSession, model: str, warehouse: str) -> None:
    """Initialize the warehouse's ratings by scoring its risk windows, and create an empty ``applied_files`` table."""
    tables = Warehouse(spark, warehouse)
    tables.ratings.overwrite(
        predict_risk(load_model(spark, model), tables.risk_windows.read())
    )
    tables.applied_files.overwrite(
        spark.createDataFrame([], tables.applied_files.schema).limit(0)
    )


def _get_latest_unapplied_files(parsed: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each recording's latest series file and latest accident file, unless it or a newer one was applied."""
    subject = F.when(F.col("kind") == ACCIDENT_LAYOUT.kind, "accidents").otherwise(
        "series"
    )
    incoming = (
        get_loaded_files(parsed).withColumn("subject", subject).select(applied.columns)
    )
    files = incoming.withColumn("is_applied", F.lit(False)).union(
        applied.withColumn("is_applied", F.lit(True))
    )
    latest_file = F.max(F.struct("saved_at", "file_path", "is_applied")).alias("newest")
    return (
        files.groupBy(*RECORDING_KEY, "subject")
        .agg(latest_file)
        .select("*", "newest.*")
        .filter(~F.col("is_applied"))
    )


def _split_conflicting_records(
    parsed: DataFrame, layout: FileLayout, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the records for ``layout`` and return (valid, conflicting), where conflicts share a key within a file."""
    records = materialize(get_accepted_records(parsed, layout).distinct())
    join_keys = ["file_path", *keys]
    duplicate_keys = materialize(
        records.groupBy(join_keys).count().filter(F.col("count") > 1)
    )
    conflicting = join_lookup(records, duplicate_keys, join_keys, "left_semi").select(
        *SOURCE_COLUMNS,
        F.lit(layout.kind).alias("kind"),
        F.lit(f"conflicting records for one {' and '.join(keys)}").alias("reason"),
        F.to_json(F.struct(*layout.columns)).alias("record"),
    )
    return join_lookup(records, duplicate_keys, join_keys, "left_anti"), conflicting


def _apply_replacements(
    existing: DataFrame,
    affected_keys: DataFrame,
    replaced_keys: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Return the rows for ``affected_keys``, using ``updates`` for ``replaced_keys`` and ``existing`` for the rest."""
    retained_keys = materialize(
        affected_keys.join(replaced_keys, list(RECORDING_KEY), "left_anti")
    )
    return join_lookup(existing, retained_keys, RECORDING_KEY, "left_semi").unionByName(
        updates.select(existing.columns)
    )


@intermediates()
def inbox_to_risk_scores(
    spark: SparkSession,
    inbox: str,
    config_files: str,
    model: str,
    warehouse: str,
    output: str,
    lead_time_sec: int = LEAD_TIME_SEC,
) -> DataFrame:
    """Apply incoming track, indicator and accident files, then recompute and score the affected recordings.

    A recording's latest track or indicator file replaces all its windows, and its latest accident file replaces all
    its accidents. Files no newer than one already applied are ignored, so arrival order does not matter.
    The history, accidents, risk windows and ratings are updated atomically, and only if the model is valid.

    Writes ``quarantine`` and ``uncalibrated_files``, and returns all ratings.
    """
    scorer = make_scorer(load_model(spark, model))
    tables = Warehouse(spark, warehouse)
    calibrations = materialize(
        upsert_camera_configs(spark, config_files, warehouse, f"{output}/calibration")
    )
    parsed = materialize(parse_all_files(read_table(spark, inbox, INBOX_FILES)))
    latest_files = materialize(
        _get_latest_unapplied_files(parsed, tables.applied_files.read())
    )
    latest_records = join_lookup(parsed, latest_files, "file_path", "left_semi")

    tracks, track_conflicts = _split_conflicting_records(
        latest_records, TRACK_LAYOUT, ["track_id", "frame_idx"]
    )
    windows, window_conflicts = _split_conflicting_records(
        latest_records, TIMESERIES_LAYOUT, [WINDOW_START]
    )
    conflicts = track_conflicts.union(window_conflicts)
    write_table(
        get_quarantined_records(parsed).unionByName(
            conflicts, allowMissingColumns=True
        ),
        f"{output}/quarantine",
    )
    track_files = (
        get_loaded_files(parsed)
        .filter(F.col("kind") == TRACK_LAYOUT.kind)
        .select(*SOURCE_COLUMNS)
    )
    uncalibrated = with_config_status(track_files, calibrations).filter(
        F.col("config_status") != "ok"
    )
    write_table(uncalibrated, f"{output}/uncalibrated_files", "csv")
    if latest_files.isEmpty():
        return tables.ratings.read()

    series_files, accident_files = (
        latest_files.filter(F.col("subject") == subject)
        for subject in ("series", "accidents")
    )
    source_files = series_files.select(
        *RECORDING_KEY, F.col("file_path").alias("source_file")
    )
    series = traffic_timeseries(tracks, calibrations).unionByName(
        windows.drop("file_path")
    )
    series = materialize(join_lookup(series, source_files, RECORDING_KEY))
    accidents = get_accepted_records(latest_records, ACCIDENT_LAYOUT)
    affected_keys = latest_files.select(*RECORDING_KEY).distinct()
    labelled = risk_windows(
        _apply_replacements(tables.history.read(), affected_keys, series_files, series),
        _apply_replacements(
            tables.accidents.read(), affected_keys, accident_files, accidents
        ),
        lead_time_sec,
    )
    scored = materialize(scorer(labelled))
    replace_atomically(
        (tables.history, series_files, series),
        (tables.accidents, accident_files, accidents),
        (tables.risk_windows, affected_keys, scored),
        (tables.ratings, affected_keys, scored),
        (tables.applied_files, latest_files, latest_files),
    )
    return tables.ratings.read()
