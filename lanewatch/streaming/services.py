"""Entry points for the streaming services. Each returns a running :class:`Service` to wait on or stop.

All services pick up newly catalogued recordings and newly published models while running. Rejected rows are written to
the ``late_rows`` table with a ``reason``, as described in :mod:`lanewatch.streaming.intake`.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch import schemas
from lanewatch.errors import InputError
from lanewatch.operators import detection
from lanewatch.operators.alerts import is_alert
from lanewatch.operators.calibration import (
    filter_calibrated_cameras,
    with_calibration_at_start,
)
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.recordings import in_video, with_window_time
from lanewatch.operators.steps import filter_roi, is_in_roi
from lanewatch.operators.tracking import confirmed_tracks, build_track_records
from lanewatch.schemas import MEASURE_COLUMNS, SCORE_COLUMNS, SIGNAL_COLUMNS, WINDOW_KEY
from lanewatch.sources import inbox
from lanewatch.sources.calibration_files import (
    parse_calibration_files,
    get_rejected_calibration_files,
)
from lanewatch.sources.keyed_table import KeyedTable
from lanewatch.sources.readers import read_camera_config, read_table
from lanewatch.storage import cached
from lanewatch.streaming import history, intake, tracking, windows
from lanewatch.streaming.feed import Feed
from lanewatch.streaming.forests import ServingModels
from lanewatch.streaming.service import Batch, Service, Stage, Transform
from lanewatch.vision.detectors import Perception
from lanewatch.vision.linking import TrackerSettings

log = logging.getLogger(__name__)


def _load_validated_calibrations(spark: SparkSession, camera_config: str) -> DataFrame:
    calibrations = read_camera_config(spark, camera_config)
    calibrated_count = filter_calibrated_cameras(calibrations).count()
    if not calibrated_count:
        raise InputError(f"No camera in {camera_config} has a usable calibration")
    log.info("%d cameras have a usable calibration", calibrated_count)
    return calibrations


def _with_video_timing(service: Service, df: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        service.catalogue(df).select("video_path", "started_at", "fps"),
        "video_path",
    )


def _build_tracks_stage(
    service: Service, boxes: DataFrame, tracker: TrackerSettings
) -> Stage:
    confirmed = tracking.live_track_states(service, boxes, tracker).then(
        confirmed_tracks
    )
    return confirmed.then(
        lambda df: build_track_records(df, service.catalogue(df))
    ).appended_to("tracks")


def _ingest_tracks_in_roi(
    service: Service, calibrations: DataFrame, prepare: Transform
) -> DataFrame:
    return intake.add_intake(
        service, intake.TRACK_ROWS, lambda df: prepare(filter_roi(df, calibrations))
    )


def _build_timeseries_stage(service: Service, calibrations: DataFrame) -> Stage:
    points = _ingest_tracks_in_roi(service, calibrations, windows.points_for_windows)
    return windows.live_timeseries(service, points).appended_to("timeseries")


def _build_scoring_stage(
    service: Service, timeseries: Stage, models: ServingModels
) -> Stage:
    features = history.live_window_features(service, timeseries)
    return features.then(
        lambda df: models.score(with_window_time(df, service.catalogue(df)))
    )


def _publish_scores_and_alerts(scored: Stage, columns: Sequence[str]) -> Stage:
    scores = scored.then(
        lambda df: df.select(*WINDOW_KEY, *columns, *SCORE_COLUMNS)
    ).appended_to("scores")
    return scores.then(lambda df: df.filter(is_alert())).appended_to("alerts")


def stream_tracks(
    spark: SparkSession,
    detections: Feed,
    videos: str,
    output: str,
    tracker: TrackerSettings = TrackerSettings(),
) -> Service:
    """Track vehicles as detections arrive. Appends to ``tracks``."""
    service = Service(spark, detections, output, videos)
    boxes = intake.add_intake(
        service,
        intake.DETECTION_ROWS,
        partial(tracking.boxes_to_link, settings=tracker),
    )
    return service.end_with(_build_tracks_stage(service, boxes, tracker)).start()


def stream_track_events(
    spark: SparkSession, tracks: Feed, videos: str, camera_config: str, output: str
) -> Service:
    """Compute the speed for each track row and flag each vehicle's first crossing. Appends to ``events``."""
    service = Service(spark, tracks, output, videos)
    calibrations = read_camera_config(spark, camera_config)
    points = _ingest_tracks_in_roi(service, calibrations, windows.points_for_events)
    return service.end_with(
        windows.live_track_events(service, points).appended_to("events")
    ).start()


def stream_timeseries(
    spark: SparkSession, tracks: Feed, videos: str, camera_config: str, output: str
) -> Service:
    """Emit flow, speed and occupancy for each window once it has closed. Appends to ``timeseries``."""
    service = Service(spark, tracks, output, videos)
    return service.end_with(
        _build_timeseries_stage(service, read_camera_config(spark, camera_config))
    ).start()


def stream_rolling_features(
    spark: SparkSession, timeseries: Feed, videos: str, output: str
) -> Service:
    """Add rolling features to each incoming window. Appends to ``features``."""
    service = Service(spark, timeseries, output, videos)
    features = history.live_window_features(
        service, history.ingest_ordered_windows(service)
    )
    return service.end_with(features.appended_to("features")).start()


def stream_risk_alerts(
    spark: SparkSession, timeseries: Feed, videos: str, model: str, output: str
) -> Service:
    """Score each incoming window. Appends all windows to ``scores``, and Medium and High risk ones to ``alerts``."""
    models = ServingModels(spark, model)
    service = Service(spark, timeseries, output, videos)
    scored = _build_scoring_stage(
        service, history.ingest_ordered_windows(service), models
    )
    return service.end_with(_publish_scores_and_alerts(scored, SIGNAL_COLUMNS)).start()


def stream_tracks_to_alerts(
    spark: SparkSession,
    tracks: Feed,
    videos: str,
    camera_config: str,
    model: str,
    output: str,
) -> Service:
    """Run the end-to-end alerting pipeline, from live tracks to alerts for Medium and High risk windows.

    Appends to ``timeseries``, ``scores`` and ``alerts``. The calibration and the model are validated before startup.
    """
    calibrations = _load_validated_calibrations(spark, camera_config)
    models = ServingModels(spark, model)
    service = Service(spark, tracks, output, videos)
    scored = _build_scoring_stage(
        service, _build_timeseries_stage(service, calibrations), models
    )
    return service.end_with(
        _publish_scores_and_alerts(scored, ["window_time", *SIGNAL_COLUMNS])
    ).start()


def stream_alerts_with_updates(
    spark: SparkSession,
    tracks: Feed,
    videos: str,
    camera_config: str,
    config_files: str,
    model: str,
    output: str,
) -> Service:
    """Run the alerting pipeline for a changing camera network, picking up calibration files delivered to a directory.

    A recording uses the calibration its camera had at its start time, and rows sent before that time are rejected.
    Recordings, calibration files and models must be delivered before any rows sent after them. Appends to
    ``timeseries``, ``scores`` and ``alerts``; the last two include ``config_file`` and ``forest_version``. Invalid
    calibration files go to ``quarantine``.
    """
    calibrations = read_camera_config(spark, camera_config)
    models = ServingModels(spark, model)
    service = Service(spark, tracks, output, videos)

    def with_calibration(df: DataFrame) -> DataFrame:
        files = parse_calibration_files(
            read_table(spark, config_files, schemas.CONFIG_FILES)
        )
        return with_calibration_at_start(df, calibrations, files)

    def prepare(df: DataFrame) -> DataFrame:
        return windows.points_for_windows(with_calibration(df).filter(is_in_roi()))

    def reject_early_rows(df: DataFrame) -> DataFrame:
        is_early = F.col("sent_at") < F.col("started_at")
        return df.withColumn(
            "reason", F.when(is_early, "not_on_time").otherwise(F.col("reason"))
        )

    points = intake.add_intake(service, intake.TRACK_ROWS, prepare, reject_early_rows)
    scored = _build_scoring_stage(
        service,
        windows.live_timeseries(service, points).appended_to("timeseries"),
        models,
    )
    scored = scored.then(lambda df: with_calibration(_with_video_timing(service, df)))
    service.end_with(
        _publish_scores_and_alerts(
            scored, ["window_time", "config_file", "forest_version", *SIGNAL_COLUMNS]
        )
    )
    rejected = get_rejected_calibration_files(
        parse_calibration_files(Feed(config_files).open(spark, schemas.CONFIG_FILES))
    )
    return service.add(
        "calibration_files",
        rejected,
        lambda batch, files: batch.append("quarantine", files),
    ).start()


def stream_footage_to_alerts(
    spark: SparkSession,
    frames: Feed,
    videos: str,
    camera_config: str,
    model: str,
    output: str,
    perception: Perception = Perception(),
    tracker: TrackerSettings = TrackerSettings(),
) -> Service:
    """Generate alerts from camera footage: detect and track vehicles in incoming frames, and score each closed window.

    Appends to ``tracks``, ``timeseries``, ``scores`` and ``alerts``. Late or ``unreadable`` frames are treated as
    empty and recorded in ``late_rows``. The neural networks, calibration and model are validated before startup.
    """
    perception.check()
    calibrations = _load_validated_calibrations(spark, camera_config)
    models = ServingModels(spark, model)
    service = Service(spark, frames, output, videos)

    def detect_vehicles(df: DataFrame) -> DataFrame:
        should_scan = F.col("reason").isNull() & in_video()
        frames_df = df.withColumn("image", F.when(should_scan, F.col("image")))
        reason = F.when(
            should_scan & F.col("fault").isNotNull(), "unreadable"
        ).otherwise(F.col("reason"))
        return detection.scan_frames(
            frames_df, perception, detection.VEHICLE_CLASSES
        ).withColumn("reason", reason)

    def prepare_boxes(detections: DataFrame) -> DataFrame:
        return tracking.boxes_to_link(
            detection.scale_boxes_to_video(detections), tracker
        )

    def prepare_points(tracks: DataFrame) -> DataFrame:
        tracks_in_roi = filter_roi(_with_video_timing(service, tracks), calibrations)
        return windows.points_for_windows(
            tracks_in_roi, wait_sec=F.ceil(tracker.max_gap / F.col("fps"))
        )

    tracks = _build_tracks_stage(
        service,
        intake.add_intake(service, intake.FRAME_ROWS, prepare_boxes, detect_vehicles),
        tracker,
    )
    timeseries = windows.live_timeseries(
        service, service.relay(tracks.then(prepare_points))
    ).appended_to("timeseries")
    # Copy the measures into a struct to preserve their nulls when missing feature values are filled.
    scored = _build_scoring_stage(
        service,
        timeseries.then(
            lambda df: df.withColumn("measured", F.struct(*MEASURE_COLUMNS))
        ),
        models,
    )
    return service.end_with(
        _publish_scores_and_alerts(scored, ["window_time", "measured.*"])
    ).start()


def camera_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_camera_status`."""
    return KeyedTable(spark, f"{output}/status", schemas.CAMERA_STATUS, ["camera_id"])


def stream_camera_status(
    spark: SparkSession, timeseries: Feed, videos: str, output: str
) -> Service:
    """Upsert each camera's latest reading and running totals into ``status``, and log the updates to ``changes``.

    Totals are kept in the state store and overwrite the table's values, so replaying a batch is idempotent.
    """
    service = Service(spark, timeseries, output, videos)
    table = camera_status_table(spark, output)

    def upsert(batch: Batch, updates: DataFrame) -> None:
        logged_updates = batch.append("changes", updates)
        table.replace(logged_updates, logged_updates)

    return service.add(
        "status", history.live_camera_status(service), upsert, mode="update"
    ).start()


def stream_inbox_ingest(spark: SparkSession, files: Feed, output: str) -> Service:
    """Load each incoming CSV file exactly once.

    Appends to ``tracks``, ``timeseries`` and ``accidents``, then to ``quarantine``, and finally to ``ledger``.
    """

    def load_batch(batch: Batch, parsed: DataFrame) -> None:
        with cached(parsed):
            for layout in inbox.LAYOUTS:
                batch.append(layout.kind, inbox.get_accepted_records(parsed, layout))
            batch.append("quarantine", inbox.get_quarantined_records(parsed))
            batch.append("ledger", inbox.build_ingest_ledger(parsed))

    parsed_files = inbox.parse_all_files(files.open(spark, schemas.INBOX_FILES))
    return (
        Service(spark, files, output).add("loading", parsed_files, load_batch).start()
    )
