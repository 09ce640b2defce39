"""Stitch the track fragments created when the tracker loses a vehicle and reacquires it under a new id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.functions.numeric import all_of, is_finite
from lanewatch.functions.traffic import box_iou
from lanewatch.operators.components import connected_components
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import BOX_COLUMNS, RECORDING_KEY, TRACK_KEY
from lanewatch.storage import materialize

# Track ends join only to track starts in matching x buckets. Out-of-range positions are clamped to the outer buckets.
X_BUCKET_PIXELS = 256
MAX_X_BUCKET = 32


def _x_bucket(x: Column) -> Column:
    return F.floor(
        F.least(F.greatest(x / X_BUCKET_PIXELS, F.lit(0)), F.lit(MAX_X_BUCKET))
    )


def _get_track_endpoints(tracks: DataFrame) -> DataFrame:
    """Return each track's ``first`` and ``last`` valid row. Duplicate rows do not affect the result."""
    valid_rows = tracks.filter(
        all_of(map(is_finite, BOX_COLUMNS))
        & (F.col("width") > 0)
        & (F.col("height") > 0)
    )
    first = [
        F.min("frame_idx").alias("frame_idx"),
        *(F.min_by(name, "frame_idx").alias(name) for name in BOX_COLUMNS),
    ]
    last = [
        F.max("frame_idx").alias("frame_idx"),
        *(F.max_by(name, "frame_idx").alias(name) for name in BOX_COLUMNS),
    ]
    return valid_rows.groupBy(*TRACK_KEY).agg(
        F.struct(*first).alias("first"), F.struct(*last).alias("last")
    )


def _find_continuation_edges(
    endpoints: DataFrame, max_gap_frames: int, min_iou: float
) -> DataFrame:
    """Return edges from each track to the tracks that start soon after it ends, near its extrapolated position."""
    first, last = F.col("first"), F.col("last")
    sizes = {"x_center": "width", "y_center": "height"}
    ends = endpoints.select(*TRACK_KEY, "first", "last", "last.*")
    for axis, size in sizes.items():
        velocity = F.zeroifnull(
            F.try_divide(
                last[axis] - first[axis], last["frame_idx"] - first["frame_idx"]
            )
        )
        # A box that meets the IoU threshold is at most 1 / min_iou times as large, which bounds its centre's offset.
        ends = ends.withColumns(
            {f"{axis}_velocity": velocity, f"{axis}_reach": last[size] / (2 * min_iou)}
        )

    def extrapolate(axis: str, frames: Column | int) -> Column:
        return F.col(axis) + F.col(f"{axis}_velocity") * frames

    x_range = (extrapolate("x_center", 1), extrapolate("x_center", max_gap_frames))
    margin = F.col("x_center_reach")
    x_buckets = F.sequence(
        _x_bucket(F.least(*x_range) - margin), _x_bucket(F.greatest(*x_range) + margin)
    )
    frame_buckets = F.sequence(
        *(
            F.floor((F.col("frame_idx") + n) / max_gap_frames)
            for n in (1, max_gap_frames)
        )
    )
    starts = endpoints.select(
        *RECORDING_KEY,
        F.floor(first["frame_idx"] / max_gap_frames).alias("bucket"),
        _x_bucket(first["x_center"]).alias("strip"),
        F.col("track_id").alias("b"),
        first["frame_idx"].alias("position"),
        *(first[name].alias(f"found_{name}") for name in BOX_COLUMNS),
    )

    gap = F.col("position") - F.col("frame_idx")
    is_nearby = all_of(
        F.abs(F.col(f"found_{axis}") - extrapolate(axis, gap)) <= F.col(f"{axis}_reach")
        for axis in sizes
    )
    predicted_box = F.struct(
        *(extrapolate(axis, gap).alias(axis) for axis in sizes), *sizes.values()
    )
    candidate_box = F.struct(
        *(F.col(f"found_{name}").alias(name) for name in BOX_COLUMNS)
    )
    return (
        ends.withColumn("bucket", F.explode(frame_buckets))
        .withColumn("strip", F.explode(x_buckets))
        .join(starts, [*RECORDING_KEY, "bucket", "strip"])
        .filter(
            gap.between(1, max_gap_frames)
            & is_nearby
            & (box_iou(predicted_box, candidate_box) >= min_iou)
        )
        .select(*RECORDING_KEY, F.col("track_id").alias("a"), "b", "position")
    )


def stitch_track_fragments(
    tracks: DataFrame, max_gap_frames: int = 30, min_iou: float = 0.3
) -> DataFrame:
    """Assign each track a ``vehicle_id``, the smallest ``track_id`` in its connected component.

    ``fragments`` is the number of tracks in that component.
    """
    if max_gap_frames < 1 or not 0 < min_iou <= 1:
        raise InputError(
            "Stitching needs max_gap_frames of at least 1 and min_iou above 0, up to 1"
        )
    endpoints = materialize(_get_track_endpoints(tracks))
    vehicles = connected_components(
        _find_continuation_edges(endpoints, max_gap_frames, min_iou), RECORDING_KEY
    )
    vehicles = vehicles.toDF(*TRACK_KEY, "vehicle_id")
    counts = vehicles.groupBy(*RECORDING_KEY, "vehicle_id").agg(
        F.count("*").alias("fragments")
    )
    return endpoints.join(
        join_lookup(vehicles, counts, [*RECORDING_KEY, "vehicle_id"]),
        list(TRACK_KEY),
        "left",
    ).select(
        *TRACK_KEY,
        F.coalesce("vehicle_id", "track_id").alias("vehicle_id"),
        F.coalesce("fragments", F.lit(1)).alias("fragments"),
    )
