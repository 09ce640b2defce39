"""Resumable end-to-end pipelines.

Each stage writes to its own folder, then writes a completion marker recording its inputs. A stage's output is reused
only if its marker matches the current input files, settings and upstream run, so partial or stale output
is never read.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewatch.errors import InputError
from lanewatch.ml.training import ForestSettings
from lanewatch.operators.features import clean_windows, risk_windows
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.labels import LEAD_TIME_SEC
from lanewatch.operators.lookup import TARGET_SEC
from lanewatch.plans.assessment import assess_risk
from lanewatch.plans.footage import extract_tracks
from lanewatch.plans.receipts import CompletionMarker, fingerprint_paths
from lanewatch.plans.series import build_risk_windows, build_timeseries
from lanewatch.plans.training import train_risk_model
from lanewatch.schemas import RECORDING_KEY
from lanewatch.sources.readers import (
    RecordingKeys,
    read_accidents,
    read_risk_windows,
    read_timeseries,
)
from lanewatch.sources.writers import materialize_parquet
from lanewatch.storage import glob_paths
from lanewatch.vision.detectors import Perception
from lanewatch.vision.linking import TrackerSettings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    name: str
    job: Callable[..., DataFrame]
    inputs: Mapping[str, str]
    settings: Mapping[str, object]


def _run_stages(
    spark: SparkSession, stages: Sequence[_Stage], output: str, target_stage: str | None
) -> DataFrame:
    if target_stage is not None and target_stage not in (
        names := [stage.name for stage in stages]
    ):
        raise InputError(
            f"Unknown stage {target_stage!r}; the stages are {', '.join(names)}"
        )
    stage_folders = tuple(f"{output}/{stage.name}/" for stage in stages)
    upstream_run_id = None
    for stage in stages:
        for input_name, path in stage.inputs.items():
            if not glob_paths(spark, path):
                raise FileNotFoundError(
                    f"Stage {stage.name} cannot find its {input_name} at {path}"
                )
        fingerprint = fingerprint_paths(
            spark,
            [
                path
                for path in stage.inputs.values()
                if not path.startswith(stage_folders)
            ],
        )
        marker = CompletionMarker(
            spark,
            f"{output}/{stage.name}/_RECEIPT",
            fingerprint,
            stage.inputs,
            stage.settings,
            upstream_run_id,
        )
        if stage.name != target_stage and marker.run_id():
            log.info("Reusing stage %s", stage.name)
        elif target_stage not in (None, stage.name):
            raise InputError(
                f"Stage {target_stage} needs stage {stage.name}, which has not finished with this input"
            )
        else:
            log.info("Running stage %s", stage.name)
            marker.void()
            result = stage.job(
                spark, **stage.inputs, **stage.settings, output=f"{output}/{stage.name}"
            )
            marker.issue()
            if stage.name == target_stage:
                return result
        upstream_run_id = marker.run_id()
    return spark.read.parquet(f"{output}/assessment/assessments")


def _build_series_stages(
    tracks: str,
    camera_config: str,
    accidents: str,
    output: str,
    lead_time_sec: int,
    recording: RecordingKeys = None,
) -> list[_Stage]:
    shared_settings = {"recording": recording, "file_format": "parquet"}
    feature_inputs = {
        "timeseries": f"{output}/indicators/timeseries",
        "accidents": accidents,
    }
    return [
        _Stage(
            "indicators",
            build_timeseries,
            {"tracks": tracks, "camera_config": camera_config},
            shared_settings,
        ),
        _Stage(
            "features",
            build_risk_windows,
            feature_inputs,
            shared_settings | {"lead_time_sec": lead_time_sec},
        ),
    ]


def _build_model_stages(
    training_path: str, output: str, forest: ForestSettings, target_sec: float | None
) -> list[_Stage]:
    model_path = f"{output}/training/model"
    assessment_inputs = {
        "risk_windows": f"{output}/features/risk_windows",
        "model": model_path,
    }
    return [
        _Stage(
            "training",
            train_risk_model,
            {"risk_windows": training_path},
            {"model": model_path, "forest": forest},
        ),
        _Stage(
            "assessment", assess_risk, assessment_inputs, {"target_sec": target_sec}
        ),
    ]


def tracks_to_assessment(
    spark: SparkSession,
    tracks: str,
    camera_config: str,
    accidents: str,
    output: str,
    stage: str | None = None,
    lead_time_sec: int = LEAD_TIME_SEC,
    forest: ForestSettings = ForestSettings(),
    target_sec: float | None = TARGET_SEC,
    recording: RecordingKeys = None,
) -> DataFrame:
    """Train a model from tracks and accident labels, then assess the risk of each recording.

    Runs ``indicators``, ``features``, ``training`` and ``assessment``, skipping completed stages. If ``stage`` is
    given, runs only that stage, even if it has already completed.
    """
    stages = _build_series_stages(
        tracks, camera_config, accidents, output, lead_time_sec, recording
    )
    stages += _build_model_stages(
        f"{output}/features/risk_windows", output, forest, target_sec
    )
    return _run_stages(spark, stages, output, stage)


def _add_history(
    spark: SparkSession,
    fresh: str,
    history: str,
    accidents: str,
    lead_time_sec: int,
    output: str,
) -> DataFrame:
    new_windows = read_risk_windows(spark, fresh)
    history_df = join_lookup(
        read_timeseries(spark, history),
        new_windows.select(*RECORDING_KEY).distinct(),
        RECORDING_KEY,
        "left_anti",
    )
    labelled_history = risk_windows(
        clean_windows(history_df), read_accidents(spark, accidents), lead_time_sec
    )
    return materialize_parquet(
        labelled_history.unionByName(new_windows), f"{output}/risk_windows"
    )


def footage_to_assessment(
    spark: SparkSession,
    frames: str,
    videos: str,
    camera_config: str,
    accidents: str,
    output: str,
    history: str | None = None,
    stage: str | None = None,
    perception: Perception = Perception(),
    tracker: TrackerSettings = TrackerSettings(),
    lead_time_sec: int = LEAD_TIME_SEC,
    forest: ForestSettings = ForestSettings(),
    target_sec: float | None = TARGET_SEC,
) -> DataFrame:
    """Assess risk from frames by running the ``tracking`` stage, then the stages of :func:`tracks_to_assessment`.

    New footage rarely contains enough accidents to train on. If ``history`` is given, an extra stage of the same
    name adds its historical indicator windows to the training data.
    """
    settings = {"perception": perception, "tracker": tracker, "file_format": "parquet"}
    stages = [
        _Stage(
            "tracking", extract_tracks, {"frames": frames, "videos": videos}, settings
        )
    ]
    stages += _build_series_stages(
        f"{output}/tracking/tracks", camera_config, accidents, output, lead_time_sec
    )
    training_path = f"{output}/features/risk_windows"
    if history is not None:
        inputs = {"fresh": training_path, "history": history, "accidents": accidents}
        stages.append(
            _Stage("history", _add_history, inputs, {"lead_time_sec": lead_time_sec})
        )
        training_path = f"{output}/history/risk_windows"
    return _run_stages(
        spark,
        stages + _build_model_stages(training_path, output, forest, target_sec),
        output,
        stage,
    )
