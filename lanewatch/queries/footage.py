"""Queries on frames and detections."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.functions.numeric import nan_to_null
from lanewatch.operators import detection, recordings, stitching, tracking
from lanewatch.plans import footage
from lanewatch.queries.folder import DataFolder
from lanewatch.sources.readers import read_frames
from lanewatch.vision.detectors import Perception


def frame_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera ID and time offset of each stored frame in a readable video."""
    data = DataFolder(spark, data_dir)
    frames_df = (
        read_frames(spark, data.path("frames"))
        .select("video_path", "frame_idx")
        .distinct()
    )
    return recordings.with_frame_time(frames_df, data.videos).select(
        "camera_id", "video_path", "frame_idx", "time_sec"
    )


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-blob detector and return detections of all classes in video pixel coordinates."""
    data = DataFolder(spark, data_dir)
    detections_df = footage.detect_objects(
        spark, *data.paths("frames", "videos"), data.output
    )
    return detections_df.drop("detection_id", "embedding")


def detect_and_embed_vehicles(
    spark: SparkSession, data_dir: str, perception: Perception | None = None
) -> DataFrame:
    """Return vehicle boxes with class, confidence and appearance embedding. Uses the folder's networks by default."""
    data = DataFolder(spark, data_dir)
    input_paths = data.paths("frames", "videos")
    return footage.detect_objects(
        spark,
        *input_paths,
        data.output,
        perception or data.perception,
        detection.VEHICLE_CLASSES
    )


def vehicle_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored detections used as tracker input, as top-left corner, width and height."""
    data = DataFolder(spark, data_dir)
    boxes_df = detection.prepare_vehicle_boxes(data.detections, data.videos).withColumn(
        "confidence", nan_to_null("confidence")
    )
    return boxes_df.select(
        "detection_id",
        "video_path",
        "frame_idx",
        "time_sec",
        "x1",
        "y1",
        "width",
        "height",
        "class_id",
        "confidence",
    )


def vehicle_boxes_by_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's time offset and vehicle boxes, including empty frames."""
    data = DataFolder(spark, data_dir)
    return detection.vehicle_boxes_by_frame(data.detections, data.videos)


def detection_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's detection class distribution, with the mean confidence per class."""
    data = DataFolder(spark, data_dir)
    return detection.detection_class_distribution(data.detections, data.videos)


def associate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle detection to a track and flag whether the track was confirmed as of that frame."""
    data = DataFolder(spark, data_dir)
    track_states_df = tracking.associate_tracks(
        detection.prepare_vehicle_boxes(data.detections, data.videos)
    )
    return track_states_df.select(
        "detection_id", "video_path", "frame_idx", "track_id", "is_confirmed"
    )


def tracks_from_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build confirmed vehicle tracks from the stored detections."""
    data = DataFolder(spark, data_dir)
    return footage.tracks_from_detections(
        spark, *data.paths("detections", "videos"), data.output
    )


def traffic_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow and speed per window for cars, motorcycles, buses and trucks from the stored detections."""
    data = DataFolder(spark, data_dir)
    return footage.traffic_by_vehicle_class(
        spark, *data.paths("detections", "videos", "camera_config"), data.output
    )


def extract_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract confirmed vehicle tracks from the stored frames using the bright-blob detector."""
    data = DataFolder(spark, data_dir)
    return footage.extract_tracks(spark, *data.paths("frames", "videos"), data.output)


def stitch_track_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to a vehicle ID, linking track fragments that belong to the same vehicle."""
    return stitching.stitch_track_fragments(DataFolder(spark, data_dir).tracks)
