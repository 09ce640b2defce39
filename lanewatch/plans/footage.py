"""Stage 1: build vehicle tracks from frames or stored detections.

These are the longest-running jobs, so both steps commit incrementally: detection in batches of frame files, tracking
in batches of videos. An interrupted run resumes with the unfinished batches; a completed run is not reused.
"""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import track_reports
from lanewatch.operators.calibration import find_uncalibrated_cameras
from lanewatch.operators.detection import (
    VEHICLE_CLASSES,
    scale_boxes_to_video,
    scan_frames,
    unreadable_frames,
    prepare_vehicle_boxes,
)
from lanewatch.operators.joins import join_lookup, prune_lookup
from lanewatch.operators.ordered import with_rank
from lanewatch.operators.recordings import frame_seconds, in_video, unreadable_videos
from lanewatch.operators.tracking import (
    associate_tracks,
    build_classified_track_records,
    confirmed_tracks,
    build_track_records,
)
from lanewatch.plans.manifest import Manifest
from lanewatch.plans.receipts import CompletionMarker, fingerprint_paths, resumable
from lanewatch.schemas import CORNER_COLUMNS, TRACKS
from lanewatch.session import estimate_size_bytes, repartition_if_small
from lanewatch.sources.readers import (
    read_camera_config,
    read_detections,
    read_frames,
    read_videos,
)
from lanewatch.sources.writers import (
    materialize_parquet,
    write_by_camera,
    write_in_groups,
    write_table,
)
from lanewatch.storage import intermediates, glob_paths, materialize
from lanewatch.vision.detectors import Perception
from lanewatch.vision.linking import TrackerSettings

# Enough input to keep a large cluster busy; also bounds the work lost if a run is interrupted.
BYTES_PER_COMMIT = 2**39

_DETECTION_COLUMNS = (
    "detection_id",
    "video_path",
    "frame_idx",
    "time_sec",
    *CORNER_COLUMNS,
    "class_id",
    "confidence",
    "embedding",
)
_TRACK_ORDER = ("video_path", "frame_idx", "track_id")


def _findings(
    catalogue: DataFrame,
    perception: Perception,
    class_ids: Collection[int] | None,
    pictures: DataFrame,
) -> DataFrame:
    """Return detected boxes and frame errors. Frames outside a readable video are not decoded and have null ``time_sec``."""
    videos = prune_lookup(catalogue, pictures, "video_path")
    joined = join_lookup(
        repartition_if_small(pictures, "video_path", "frame_idx"),
        videos,
        "video_path",
        "left",
    )
    masked_columns = {
        "image": F.when(in_video(), F.col("image")),
        "time_sec": F.when(in_video(), frame_seconds()),
    }
    frames = joined.withColumns(masked_columns).select(
        "video_path", "frame_idx", "frame_width", *masked_columns
    )
    return scan_frames(frames, perception, class_ids).dropna(
        how="all", subset=["box_idx", "fault"]
    )


@contextmanager
def _checkpoint_detections(
    spark: SparkSession,
    frames: str,
    videos: str,
    output: str,
    bytes_per_commit: int,
    perception: Perception,
    class_ids: Collection[int] | None,
    finish: Callable[[DataFrame], DataFrame] = lambda boxes: boxes,
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the checkpointed detections and an id that is stable for as long as the checkpoint is reused."""
    perception.check()
    frames_df = read_frames(spark, frames)
    catalogue = read_videos(spark, videos)
    folder = f"{output}/_findings"
    scan = partial(_findings, catalogue, perception, class_ids)
    with resumable(
        spark, folder, fingerprint_paths(spark, [videos]), perception, class_ids
    ) as run_id:
        commit_paths = Manifest(spark, folder, run_id).work_through(
            frames, frames_df, scan, bytes_per_commit
        )
        scan_results = spark.read.schema(scan(frames_df.limit(0)).schema).parquet(
            *commit_paths
        )
        boxes = (
            scale_boxes_to_video(scan_results)
            .dropDuplicates(["detection_id", "video_path"])
            .select(*_DETECTION_COLUMNS)
        )
        has_timestamp = F.col("time_sec").isNotNull()

        def write_outputs() -> None:
            write_table(
                unreadable_frames(scan_results.filter(has_timestamp)),
                f"{output}/unreadable_frames",
                "csv",
            )
            write_table(
                unreadable_videos(scan_results.filter(~has_timestamp), catalogue),
                f"{output}/unreadable_videos",
                "csv",
            )
            write_table(finish(boxes), f"{output}/detections")

        checkpoint_id = CompletionMarker(
            spark, f"{folder}/_ASSEMBLED", run_id, commit_paths
        ).ensure(write_outputs)
        yield spark.read.schema(boxes.schema).parquet(
            f"{output}/detections"
        ), checkpoint_id


def _assign_global_detection_ids(boxes: DataFrame) -> DataFrame:
    ranked = with_rank(boxes, "number", [], ["video_path", "detection_id"])
    return ranked.withColumn("detection_id", F.col("number")).drop("number")


@intermediates()
def detect_objects(
    spark: SparkSession,
    frames: str,
    videos: str,
    output: str,
    perception: Perception = Perception(),
    class_ids: Collection[int] | None = None,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Run a detector and an optional embedder on every frame within a readable video.

    Writes ``detections`` (without images, numbered by video, frame and box corners), ``unreadable_frames`` and
    ``unreadable_videos``. Each frame file is read once, regardless of how videos are distributed across files.
    A resumed run skips files that were already processed.
    """
    settings = bytes_per_commit, perception, class_ids, _assign_global_detection_ids
    with _checkpoint_detections(spark, frames, videos, output, *settings) as (
        detections,
        _,
    ):
        return detections


def _partition_by_video(
    detections: DataFrame, folder: str, run_id: str, count: int
) -> list[DataFrame]:
    """Hash-partition the detections by video into at most ``count`` DataFrames in a single pass."""
    if count <= 1:
        return [detections]
    spark = detections.sparkSession
    bucket = F.pmod(F.xxhash64("video_path"), count)
    CompletionMarker(spark, f"{folder}/_DIVIDED", run_id).ensure(
        partial(write_in_groups, detections, f"{folder}/boxes", bucket)
    )
    reader = spark.read.schema(detections.schema)
    return [
        reader.parquet(path) for path in glob_paths(spark, f"{folder}/boxes/group=*")
    ]


def _run_tracking(
    detections: DataFrame,
    input_version: object,
    catalogue: DataFrame,
    output: str,
    tracker: TrackerSettings,
    file_format: str,
    bytes_per_commit: int,
) -> DataFrame:
    spark = detections.sparkSession
    folder = f"{output}/_tracking"
    num_batches = math.ceil(estimate_size_bytes(detections) / bytes_per_commit)

    @intermediates()
    def track_batch(batch: DataFrame, path: str) -> None:
        states = associate_tracks(prepare_vehicle_boxes(batch, catalogue), tracker)
        write_table(build_track_records(confirmed_tracks(states), catalogue), path)

    with resumable(spark, folder, input_version, tracker, num_batches) as run_id:
        batches = {
            f"{folder}/{n}": batch
            for n, batch in enumerate(
                _partition_by_video(detections, folder, run_id, num_batches)
            )
        }
        for path, batch in batches.items():
            CompletionMarker(spark, f"{path}.receipt", run_id).ensure(
                partial(track_batch, batch, path)
            )
        tracks = spark.read.schema(TRACKS).parquet(*batches)
        write_by_camera(tracks, f"{output}/tracks", _TRACK_ORDER, file_format)
    return tracks


def tracks_from_detections(
    spark: SparkSession,
    detections: str,
    videos: str,
    output: str,
    tracker: TrackerSettings = TrackerSettings(),
    file_format: str = "csv",
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Build confirmed vehicle tracks from precomputed detections.

    Writes ``tracks`` per camera and ``unreadable_videos``. A resumed run processes only unfinished videos.
    """
    boxes = read_detections(spark, detections)
    catalogue = read_videos(spark, videos)
    write_table(
        unreadable_videos(boxes, catalogue), f"{output}/unreadable_videos", "csv"
    )
    fingerprint = fingerprint_paths(spark, [detections, videos])
    return _run_tracking(
        boxes, fingerprint, catalogue, output, tracker, file_format, bytes_per_commit
    )


@intermediates()
def extract_tracks(
    spark: SparkSession,
    frames: str,
    videos: str,
    output: str,
    perception: Perception = Perception(),
    tracker: TrackerSettings = TrackerSettings(),
    file_format: str = "csv",
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Detect and track vehicles across all frames. Missing or unreadable frames are treated as empty.

    Writes ``tracks`` per camera and all outputs of :func:`detect_objects`, but with detection ids that are
    unique only within a video. A resumed run skips files and videos that were already processed.
    """
    with _checkpoint_detections(
        spark, frames, videos, output, bytes_per_commit, perception, VEHICLE_CLASSES
    ) as checkpoint:
        return _run_tracking(
            *checkpoint,
            read_videos(spark, videos),
            output,
            tracker,
            file_format,
            bytes_per_commit,
        )


@intermediates()
def traffic_by_vehicle_class(
    spark: SparkSession,
    detections: str,
    videos: str,
    camera_config: str,
    output: str,
    tracker: TrackerSettings = TrackerSettings(),
    file_format: str = "csv",
) -> DataFrame:
    """Track the detected vehicles, then aggregate flow and speed by window and vehicle class (e.g. truck or car).

    Writes ``tracks`` per camera with their class and confidence, ``timeseries_by_class``, ``unreadable_videos`` and
    ``unusable_cameras``.
    """
    boxes = read_detections(spark, detections)
    catalogue = read_videos(spark, videos)
    calibrations = read_camera_config(spark, camera_config)
    states = materialize(
        associate_tracks(prepare_vehicle_boxes(boxes, catalogue), tracker)
    )
    tracks = materialize(build_classified_track_records(states, catalogue))
    write_by_camera(tracks, f"{output}/tracks", _TRACK_ORDER, file_format)
    write_table(
        unreadable_videos(boxes, catalogue), f"{output}/unreadable_videos", "csv"
    )
    write_table(
        find_uncalibrated_cameras(tracks, calibrations),
        f"{output}/unusable_cameras",
        "csv",
    )
    return materialize_parquet(
        track_reports.traffic_by_vehicle_class(tracks, calibrations),
        f"{output}/timeseries_by_class",
    )
