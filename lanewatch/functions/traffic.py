"""Column expressions for road geometry, speeds and time windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.numeric import ColumnOrName, as_column

KMH_PER_MPS = 3.6
# Step speeds at or above this threshold are treated as tracking errors.
MAX_SPEED_MPS = 60
# Bound on time offsets that keeps the window start from overflowing a 64-bit integer.
MAX_TIME_SEC = 9e18


def is_usable_time(time_sec: ColumnOrName) -> Column:
    """Check whether a time offset is finite and within the range that can be assigned to a window."""
    return (as_column(time_sec) > -MAX_TIME_SEC) & (as_column(time_sec) < MAX_TIME_SEC)


def window_start(time_sec: ColumnOrName, length_sec: Column | int) -> Column:
    """Return the start of the tumbling window containing ``time_sec``, relative to the start of the video."""
    return F.try_multiply(F.floor(as_column(time_sec) / length_sec), F.lit(length_sec))


def mps_to_kmh(speed_mps: ColumnOrName) -> Column:
    """Convert metres per second to kilometres per hour."""
    return as_column(speed_mps) * KMH_PER_MPS


def in_roi(x: Column, y: Column, roi: Column) -> Column:
    """Check whether a point lies in the region of interest (ROI), including its boundary."""
    return x.between(roi["x_min"], roi["x_max"]) & y.between(roi["y_min"], roi["y_max"])


def roi_area(roi: Column) -> Column:
    """Return the area of a region of interest, in pixels."""
    return (roi["x_max"] - roi["x_min"]) * (roi["y_max"] - roi["y_min"])


def occupancy_ratio(box_area: ColumnOrName, region_area: ColumnOrName) -> Column:
    """Divide bounding box area by ROI area. Boxes are not clipped and may overlap, so the ratio can exceed 1."""
    return F.try_divide(box_area, region_area)


def crosses_up(previous_y: Column, y: Column, line_y: Column) -> Column:
    """Check whether a track step crosses the line upwards. Ending on the line counts; starting on it does not."""
    return (previous_y > line_y) & (line_y >= y)


def crosses_down(previous_y: Column, y: Column, line_y: Column) -> Column:
    """Check for a downward crossing (oncoming traffic), with the same boundary rules as :func:`crosses_up`."""
    return (previous_y < line_y) & (line_y <= y)


def step_speed(dy: Column, dt: Column, meters_per_pixel: Column) -> Column:
    """Return the unsigned speed along the road in m/s, or null if ``dt`` is 0."""
    return F.try_divide(F.abs(dy) * meters_per_pixel, dt)


def is_plausible(speed_mps: Column) -> Column:
    """Check whether a speed is a valid sample, excluding stationary vehicles and tracking errors."""
    return (speed_mps > 0) & (speed_mps < MAX_SPEED_MPS)


def box_iou(a: Column, b: Column) -> Column:
    """Return the intersection over union of two structs with ``x_center``, ``y_center``, ``width`` and ``height``."""

    def overlap(center: str, size: str) -> Column:
        low = F.greatest(a[center] - a[size] / 2, b[center] - b[size] / 2)
        high = F.least(a[center] + a[size] / 2, b[center] + b[size] / 2)
        return F.greatest(high - low, F.lit(0.0))

    intersection = overlap("x_center", "width") * overlap("y_center", "height")
    return F.try_divide(
        intersection, a["width"] * a["height"] + b["width"] * b["height"] - intersection
    )
