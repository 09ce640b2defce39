"""Run object detection on frames and prepare the bounding boxes for tracking."""

from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from lanewatch.functions.numeric import all_of, is_finite, nan_to_null
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.recordings import with_frame_time, frame_seconds, is_readable
from lanewatch.schemas import CORNER_COLUMNS
from lanewatch.session import task_count
from lanewatch.vision.detectors import Boxes, Perception

# COCO class IDs that represent vehicles.
VEHICLE_CLASSES = {2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}

# Number of low bits of a detection ID reserved for the box index. The high bits hold the frame index.
_BOX_BITS = 24
_FRAMES_PER_CHUNK = 4_096

_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "fault": pa.string(),
        "box_idx": pa.int64(),
        "image_width": pa.int64(),
        **dict.fromkeys(CORNER_COLUMNS, pa.float64()),
        "class_id": pa.int32(),
        "confidence": pa.float64(),
        "embedding": pa.list_(pa.float32()),
    }
)


def _findings(
    frames: pa.RecordBatch, row_indices: np.ndarray, **values
) -> pa.RecordBatch:
    columns = [
        pa.array(values.get(field.name, [None] * len(row_indices))).cast(field.type)
        for field in _SCAN_RESULT_SCHEMA
    ]
    passthrough = frames.drop_columns("image").take(row_indices)
    return pa.record_batch(
        [*passthrough.columns, *columns],
        [*passthrough.schema.names, *_SCAN_RESULT_SCHEMA.names],
    )


def _try_decode_image(image: bytes | None, perception: Perception) -> np.ndarray | str:
    try:
        return "no image" if image is None else perception.decode(image)
    except ValueError as error:
        return str(error)


def _decode_frames(
    frames: pa.RecordBatch, perception: Perception
) -> tuple[list[dict[int, np.ndarray]], dict[int, str]]:
    """Decode a batch's distinct frames. Return images grouped by shape and decode errors, both keyed by row index."""
    images_by_shape, errors = defaultdict(dict), {}
    encoded_images = frames["image"].to_pylist()
    keys = zip(
        frames["video_path"].to_pylist(),
        frames["frame_idx"].to_pylist(),
        map(bool, encoded_images),
    )
    for row_idx in {key: row_idx for row_idx, key in enumerate(keys)}.values():
        if isinstance(
            result := _try_decode_image(encoded_images[row_idx], perception), str
        ):
            errors[row_idx] = result
        else:
            images_by_shape[result.shape][row_idx] = result
    return list(images_by_shape.values()), errors


def scan_frames(
    frames: DataFrame,
    perception: Perception = Perception(),
    class_ids: Collection[int] | None = None,
) -> DataFrame:
    """Run inference and return one row per box, plus one with a null ``box_idx`` per input row that produced no boxes.

    For an unreadable frame, ``fault`` is set only on the copy that decoding was attempted on. All input columns except
    ``image`` are preserved. Images are not shuffled, so duplicates of a frame in different files are each scanned.
    If ``class_ids`` is given, other classes are dropped before embedding.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect = perception.make_detector()
        embed = perception.make_embedder() if perception.make_embedder else None
        for batch in batches:
            image_groups, errors = _decode_frames(batch, perception)
            has_box = np.zeros(len(batch), dtype=bool)
            for images_by_row in image_groups:
                images = np.stack(list(images_by_row.values()))
                boxes = detect(images)
                order = np.lexsort(
                    (boxes.class_id, *boxes.corners.T[::-1], boxes.picture)
                )
                if class_ids is not None:
                    order = order[np.isin(boxes.class_id[order], list(class_ids))]
                boxes = Boxes(*(values[order] for values in boxes))
                embeddings = (
                    {"embedding": list(embed(images, boxes).astype(np.float32))}
                    if embed and len(order)
                    else {}
                )
                row_indices = np.array(list(images_by_row))[boxes.picture]
                has_box[row_indices] = True
                yield _findings(
                    batch,
                    row_indices,
                    box_idx=np.arange(len(order))
                    - np.searchsorted(boxes.picture, boxes.picture),
                    image_width=np.full(len(order), images.shape[2]),
                    **dict(zip(CORNER_COLUMNS, boxes.corners.T)),
                    class_id=boxes.class_id,
                    confidence=boxes.confidence,
                    **embeddings,
                )
            no_box_indices = np.flatnonzero(~has_box)
            yield _findings(
                batch,
                no_box_indices,
                fault=[errors.get(idx) for idx in no_box_indices.tolist()],
            )

    return frames.mapInArrow(
        scan_partition,
        StructType(
            [*frames.drop("image").schema, *from_arrow_schema(_SCAN_RESULT_SCHEMA)]
        ),
    )


def unreadable_frames(scan_results: DataFrame) -> DataFrame:
    """Return the frames that :func:`scan_frames` could not decode, with the error message."""
    return (
        scan_results.where(F.col("fault").isNotNull())
        .select("video_path", "frame_idx", "fault")
        .distinct()
    )


def scale_boxes_to_video(scan_results: DataFrame) -> DataFrame:
    """Scale the boxes from :func:`scan_frames` to video pixels. Requires the video's ``frame_width`` column.

    ``detection_id`` is unique within a video and ordered by frame, then by corner coordinates.
    """
    scaled_corners = {
        corner: F.col(corner) * F.col("frame_width") / F.col("image_width")
        for corner in CORNER_COLUMNS
    }
    boxes = scan_results.where(F.col("box_idx").isNotNull()).withColumns(scaled_corners)
    return boxes.withColumn(
        "detection_id", F.shiftleft("frame_idx", _BOX_BITS) + F.col("box_idx")
    )


def vehicle_class() -> Column:
    """Map ``class_id`` to its vehicle class name, defaulting to ``other``."""
    cases = [
        F.when(F.col("class_id") == class_id, name)
        for class_id, name in VEHICLE_CLASSES.items()
    ]
    return F.coalesce(*cases, F.lit("other")).alias("vehicle_class")


def filter_vehicle_classes(
    detections: DataFrame, class_ids: Collection[int] = tuple(VEHICLE_CLASSES)
) -> DataFrame:
    """Keep vehicle detections, regardless of confidence."""
    return detections.where(F.col("class_id").isin(*class_ids))


def corners_to_ltwh(detections: DataFrame) -> DataFrame:
    """Replace the bottom-right corner with ``width`` and ``height``."""
    return detections.withColumns(
        {"width": F.col("x2") - F.col("x1"), "height": F.col("y2") - F.col("y1")}
    ).drop("x2", "y2")


def filter_valid_vehicle_boxes(detections: DataFrame) -> DataFrame:
    """Return vehicle boxes with finite corners and positive size, in left-top-width-height format."""
    is_valid = (
        all_of(map(is_finite, CORNER_COLUMNS))
        & (F.col("x2") > F.col("x1"))
        & (F.col("y2") > F.col("y1"))
    )
    return corners_to_ltwh(filter_vehicle_classes(detections).where(is_valid))


def prepare_vehicle_boxes(detections: DataFrame, videos: DataFrame) -> DataFrame:
    """Build the tracker input: valid, deduplicated vehicle boxes that fall within a readable video."""
    return with_frame_time(
        filter_valid_vehicle_boxes(detections).dropDuplicates(
            ["detection_id", "video_path"]
        ),
        videos,
    )


def _explode_frames(videos: DataFrame) -> DataFrame:
    """Generate one row per frame. Videos are chunked first so that long ones are exploded in parallel."""
    chunk_start = F.col("first_frame")
    return (
        videos.withColumn(
            "first_frame",
            F.explode(F.sequence(F.lit(1), "frame_count", F.lit(_FRAMES_PER_CHUNK))),
        )
        .repartition(task_count(videos.sparkSession), "video_path", chunk_start)
        .withColumn(
            "frame_idx",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _FRAMES_PER_CHUNK - 1, "frame_count"),
                )
            ),
        )
    )


def vehicle_boxes_by_frame(detections: DataFrame, videos: DataFrame) -> DataFrame:
    """Collect a possibly empty array of vehicle boxes for every frame of each readable video with detections."""
    box = F.struct(
        "detection_id",
        "x1",
        "y1",
        "width",
        "height",
        nan_to_null("confidence").alias("confidence"),
        "class_id",
    )
    frame_boxes = (
        prepare_vehicle_boxes(detections, videos)
        .groupBy("frame_idx", "video_path")
        .agg(F.sort_array(F.collect_list(box)).alias("boxes"))
    )
    videos_with_detections = videos.where(is_readable()).join(
        detections.select("video_path").distinct(), "video_path"
    )
    return (
        _explode_frames(videos_with_detections)
        .join(frame_boxes, ["frame_idx", "video_path"], "left")
        .select(
            "camera_id",
            "video_path",
            "frame_idx",
            frame_seconds().alias("time_sec"),
            F.coalesce("boxes", F.array()).alias("boxes"),
        )
    )


def detection_class_distribution(detections: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute detection count, share and mean confidence per camera and class. ``other`` covers non-vehicles."""
    share = F.col("detections") / F.sum("detections").over(
        Window.partitionBy("camera_id")
    )
    return (
        join_lookup(
            detections.dropDuplicates(["detection_id", "video_path"]),
            videos,
            "video_path",
        )
        .groupBy("camera_id", vehicle_class())
        .agg(
            F.count("*").alias("detections"),
            F.avg(nan_to_null("confidence")).alias("confidence_mean"),
        )
        .select(
            "camera_id",
            "vehicle_class",
            "detections",
            share.alias("share"),
            "confidence_mean",
        )
    )
