"""Convert track rows to steps, which pair each position of a vehicle with its previous position.

The ROI filter is applied first, so a vehicle that leaves the region and returns is paired across the gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewatch.functions.numeric import nan_to_null
from lanewatch.functions.traffic import (
    crosses_up,
    in_roi,
    is_plausible,
    is_usable_time,
    roi_area,
    step_speed,
    window_start,
)
from lanewatch.operators.calibration import with_calibration
from lanewatch.schemas import CAMERA_SETTING_COLUMNS, RECORDING_KEY, TRACK_KEY

# Maximum segment duration, regardless of how long a vehicle is stationary or a camera's windows are.
MAX_SEGMENT_SEC = 600

# Sorting is much cheaper when the leading key is a number than when it is a long, repetitive string.
_TRACK_SORT_KEY = ("track_id", *RECORDING_KEY)


def is_in_roi() -> Column:
    """Return whether a calibrated track row has a valid time and its centre is inside the ROI."""
    return is_usable_time("time_sec") & in_roi(
        F.col("x_center"), F.col("y_center"), F.col("roi")
    )


def filter_roi(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Add the calibration columns and keep the track rows centred inside their camera's ROI."""
    return with_calibration(tracks, camera_config).filter(is_in_roi())


def box_area() -> Column:
    """Return the bounding box area, or 0 if the width or height is missing."""
    return F.coalesce(nan_to_null(F.col("width") * F.col("height")), F.lit(0.0))


def track_points(roi_tracks: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the columns needed for indicators, plus ``extra_cols``, from the output of :func:`filter_roi`."""
    areas = box_area().alias("box_area"), roi_area(F.col("roi")).alias("roi_area")
    return roi_tracks.select(
        *TRACK_KEY,
        "frame_idx",
        "time_sec",
        "y_center",
        *CAMERA_SETTING_COLUMNS,
        *areas,
        *extra_cols,
    )


def segment_start(max_sec: int) -> Column:
    """Return the start time of a row's segment, which spans at most ``max_sec`` and lies within one window."""
    return F.greatest(
        window_start("time_sec", F.col("time_window_sec")),
        window_start("time_sec", max_sec),
    )


def collect_segments(
    points: DataFrame, extra_keys: Sequence[str] = (), max_sec: int = MAX_SEGMENT_SEC
) -> DataFrame:
    """Group the output of :func:`track_points` by segment and ``extra_keys``, collecting distinct ``points``."""
    point = F.struct("time_sec", "frame_idx", "y_center", "box_area")
    segment_key = (
        *_TRACK_SORT_KEY,
        segment_start(max_sec).alias("segment_sec"),
        *CAMERA_SETTING_COLUMNS,
        "roi_area",
    )
    return points.groupBy(*segment_key, *extra_keys).agg(
        F.collect_set(point).alias("points")
    )


def collect_sorted_segments(
    points: DataFrame, extra_keys: Sequence[str] = (), max_sec: int = MAX_SEGMENT_SEC
) -> DataFrame:
    """Return the output of :func:`collect_segments` with ``points`` sorted by time."""
    return collect_segments(points, extra_keys, max_sec).withColumn(
        "points", F.sort_array("points")
    )


def build_track_segments(roi_tracks: DataFrame) -> DataFrame:
    """Group the output of :func:`filter_roi` into segments by track and window, with ``points`` sorted by time.

    The single shuffle serves three purposes: duplicates are removed map-side, the long keys are shuffled once per
    segment instead of once per row, and a vehicle that is stationary for days is spread across many tasks.
    """
    return collect_sorted_segments(track_points(roi_tracks))


def segment_window_spec() -> WindowSpec:
    """Return a window spec that orders a track's segments by time.

    Use it only on segment summaries, after dropping ``points``.
    """
    return Window.partitionBy(*_TRACK_SORT_KEY).orderBy("segment_sec")


def speed_between(start: Column, end: Column) -> Column:
    """Return the speed between two track points."""
    dy = end["y_center"] - start["y_center"]
    dt = end["time_sec"] - start["time_sec"]
    return step_speed(dy, dt, F.col("meters_per_pixel_y"))


def crosses_between(start: Column, end: Column) -> Column:
    """Return whether the counting line is crossed upwards between two track points. Never null."""
    return F.coalesce(
        crosses_up(start["y_center"], end["y_center"], F.col("counting_line_y")),
        F.lit(False),
    )


def track_steps(roi_tracks: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`filter_roi` and compute each row's motion since the track's previous row.

    ``prev_y``, ``prev_t`` and ``raw_speed_mps`` are null on a track's first row. ``speed_mps`` is null unless the
    speed is plausible, and ``crosses`` flags every upward crossing of the counting line.
    """
    segments = build_track_segments(roi_tracks)
    passthrough_cols = (*TRACK_KEY, *CAMERA_SETTING_COLUMNS)
    points = F.col("points")
    pairs = F.arrays_zip(
        F.slice(points, 1, F.size(points) - 1).alias("start"),
        F.slice(points, 2, F.size(points)).alias("end"),
    )
    interior_steps = segments.select(*passthrough_cols, F.inline(pairs))
    boundary_steps = segments.select(
        *passthrough_cols,
        "segment_sec",
        points[0].alias("end"),
        F.element_at(points, -1).alias("last"),
    ).select(
        *passthrough_cols,
        F.lag("last").over(segment_window_spec()).alias("start"),
        "end",
    )

    start, end = F.col("start"), F.col("end")
    speed = speed_between(start, end)
    return interior_steps.unionByName(boundary_steps).select(
        *passthrough_cols,
        "end.frame_idx",
        "end.time_sec",
        "end.y_center",
        start["y_center"].alias("prev_y"),
        start["time_sec"].alias("prev_t"),
        speed.alias("raw_speed_mps"),
        F.when(is_plausible(speed), speed).alias("speed_mps"),
        crosses_between(start, end).alias("crosses"),
    )


def line_crossings(steps: DataFrame) -> DataFrame:
    """Return every step that crosses the counting line, including repeats caused by position jitter."""
    return steps.filter("crosses").select(
        *TRACK_KEY, "frame_idx", "time_sec", "prev_y", "y_center"
    )


def flow_events(steps: DataFrame) -> DataFrame:
    """Return each vehicle's first crossing time, taken from the row on or past the counting line."""
    return (
        line_crossings(steps)
        .groupBy(*TRACK_KEY)
        .agg(F.min("time_sec").alias("cross_time_sec"))
    )


def instantaneous_speeds(steps: DataFrame) -> DataFrame:
    """Return the plausible speed samples, each timestamped at the end of its step."""
    return steps.filter(F.col("speed_mps").isNotNull()).select(
        *TRACK_KEY, "frame_idx", "time_sec", "speed_mps"
    )
