"""Streaming track events and windowed indicators.

A streaming aggregation groups rows into the same segments as the batch job. A second query attaches the preceding row
to each completed segment, using one small state entry per track. Speeds and crossings are then computed with the same
column expressions as the batch job.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.traffic import is_plausible, occupancy_ratio, window_start
from lanewatch.operators.indicators import (
    with_window_start,
    with_segment_summary,
    window_measures,
    with_entry_step,
)
from lanewatch.operators.recordings import TRACK_LATENESS_SEC
from lanewatch.operators.steps import (
    crosses_between,
    collect_sorted_segments,
    segment_start,
    speed_between,
    track_points,
)
from lanewatch.schemas import RECORDING_KEY, TRACK_KEY, WINDOW_KEY
from lanewatch.streaming.feed import HEARTBEAT
from lanewatch.streaming.intake import due_after
from lanewatch.streaming.service import Service, Stage
from lanewatch.streaming.state import (
    WATERMARK_COLUMNS,
    with_heartbeat_watermark,
    process_blocks_with_state,
    with_running_aggregate,
)

# Rows with the same frame index count as one frame if they are within this many seconds of the earliest.
FRAME_SPREAD_SEC = 120
# Number of frames whose boxes share a state entry until their windows close.
BLOCK_FRAMES = 1_024
# Events are only emitted when their segment ends, so short segments keep latency low.
EVENT_SEGMENT_SEC = 10

_OCCUPANCY_SCHEMA = "segment_sec long, time_window_sec long, roi_area double, box_area double, frames long"
_TOTAL_COLUMNS = ("crossings", "speed_sum", "speed_samples", "occupancy_sum", "frames")


def _with_previous_segment_state(segments: DataFrame) -> DataFrame:
    """Carry each track's position and crossing flag forward. Its state row has no ``segment_sec``, so sorts first."""
    preceding = (
        Window.partitionBy("series")
        .orderBy("segment_sec")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_point = F.struct(
        F.col("last_sec").alias("time_sec"), F.col("last_y").alias("y_center")
    )
    return (
        segments.withColumn(
            "entry",
            F.last(
                F.when(F.col("last_sec").isNotNull(), last_point), ignorenulls=True
            ).over(preceding),
        )
        .withColumn(
            "has_crossing",
            F.col("has_crossing") | crosses_between(F.col("entry"), F.col("first")),
        )
        .withColumn(
            "crossed", F.bool_or("has_crossing").over(preceding).eqNullSafe(True)
        )
    )


def _with_track_state(service: Service, segments: DataFrame) -> Stage:
    """Add ``entry`` (the track's preceding row) and ``crossed`` (whether it already crossed) to summarised segments.

    Per-track state holds the last position and whether the track has crossed the counting line.
    """
    state_columns = {
        "last_sec": F.col("last.time_sec"),
        "last_y": F.col("last.y_center"),
        "has_crossing": F.col("crosses"),
    }
    aggregates = {
        "last_sec": F.max("last_sec"),
        "last_y": F.max_by("last_y", "last_sec"),
        "has_crossing": F.bool_or("has_crossing"),
    }
    upstream = Stage("segments", segments.withColumns(state_columns))
    is_segment = F.col("last").isNotNull()
    return with_running_aggregate(
        service,
        upstream,
        "tracks",
        TRACK_KEY,
        is_segment,
        aggregates,
        _with_previous_segment_state,
    )


def points_for_events(kept: DataFrame) -> DataFrame:
    """Convert ingested rows inside their ROI to track points, due once their event segment is complete."""
    segment_end = segment_start(EVENT_SEGMENT_SEC) + EVENT_SEGMENT_SEC
    return track_points(
        kept, due_after(segment_end + TRACK_LATENESS_SEC).alias("due_at")
    )


def _extract_track_events(segments: DataFrame) -> DataFrame:
    points = F.col("points")

    def compute_step(end: Column, index: Column) -> Column:
        start = F.when(
            index > 0, points[index - 1].dropFields("frame_idx", "box_area")
        ).otherwise(F.col("entry"))
        return end.withField("speed", speed_between(start, end)).withField(
            "crosses", crosses_between(start, end)
        )

    first_crossing = F.when(
        ~F.col("crossed"), F.array_position("steps.crosses", True) - 1
    ).alias("crossing_at")
    speed = F.col("step.speed")
    return (
        segments.withColumn("steps", F.transform(points, compute_step))
        .select(*TRACK_KEY, first_crossing, "steps")
        .select(*TRACK_KEY, "crossing_at", F.posexplode("steps").alias("at", "step"))
        .select(
            *TRACK_KEY,
            "step.frame_idx",
            "step.time_sec",
            F.when(is_plausible(speed), speed).alias("speed_mps"),
            F.col("at").eqNullSafe(F.col("crossing_at")).alias("first_crossing"),
        )
    )


def live_track_events(service: Service, points: DataFrame) -> Stage:
    """Compute ``speed_mps`` and the ``first_crossing`` flag for each row of a :func:`points_for_events` stream."""
    segments = with_segment_summary(
        collect_sorted_segments(
            with_heartbeat_watermark(points), WATERMARK_COLUMNS, EVENT_SEGMENT_SEC
        )
    )
    return _with_track_state(service, segments.drop("speed_sum", "speed_samples")).then(
        _extract_track_events
    )


def points_for_windows(
    kept: DataFrame, wait_sec: Column | int = FRAME_SPREAD_SEC
) -> DataFrame:
    """Convert rows inside their ROI to track points, due once data up to ``wait_sec`` past the window end has arrived.

    ``wait_sec`` must be an integer. Frames are assigned to windows by the mean time of their rows, so by default a
    window waits for every frame that could belong to it.
    """
    window_sec = F.col("time_window_sec")
    due_at = due_after(
        window_start("time_sec", window_sec)
        + window_sec
        + wait_sec
        + TRACK_LATENESS_SEC
    )
    return track_points(kept, due_at.alias("due_at"))


def _frame_start_mask(frame: np.ndarray, time: np.ndarray) -> np.ndarray:
    """Flag the first of each frame's time-sorted rows. Rows beyond ``FRAME_SPREAD_SEC`` start a new frame."""
    is_start = np.append(True, frame[1:] != frame[:-1])
    while (
        exceeds_spread := time - time[is_start][np.cumsum(is_start) - 1]
        > FRAME_SPREAD_SEC
    ).any():
        is_start |= exceeds_spread & ~np.roll(exceeds_spread, 1)
    return is_start


def _aggregate_closed_frames(
    boxes: pa.Table, now_ms: int
) -> tuple[pa.Table, pa.Table, int | None]:
    """Aggregate a block's frames per closed window, and retain the boxes of windows that are still open."""
    frame, time, area = (
        boxes[name].to_numpy() for name in ("frame_idx", "time_sec", "box_area")
    )
    window_sec, roi_area, first_due_ms = (
        boxes[name][0].as_py() for name in ("time_window_sec", "roi_area", "due_ms")
    )
    frame_group = np.cumsum(_frame_start_mask(frame, time)) - 1
    window = np.floor(
        np.bincount(frame_group, time) / np.bincount(frame_group) / window_sec
    ).astype(np.int64)
    due_ms = first_due_ms + 1000 * window_sec * (
        window - int(np.floor(time[0] / window_sec))
    )
    is_closed = due_ms <= now_ms
    closed_windows, window_group = np.unique(window[is_closed], return_inverse=True)
    sums = {
        "segment_sec": closed_windows * window_sec,
        "time_window_sec": np.full(len(closed_windows), window_sec),
        "roi_area": np.full(len(closed_windows), roi_area),
        "box_area": np.bincount(
            window_group, np.bincount(frame_group, area)[is_closed]
        ),
        "frames": np.bincount(window_group),
    }
    return (
        pa.table(sums),
        boxes.filter(~is_closed[frame_group]),
        None if is_closed.all() else due_ms[~is_closed].min(),
    )


def _compute_partial_occupancy(points: DataFrame) -> DataFrame:
    """Emit each block's partial ``occupancy_sum`` and ``frames`` per window, in the micro-batch that closes it."""
    sort_keys = ["frame_idx", "time_sec", "track_id"]
    block = F.floor(F.col("frame_idx") / BLOCK_FRAMES).alias("block")
    due_ms = F.unix_millis("due_at").alias("due_ms")
    boxes = points.select(
        block,
        *RECORDING_KEY,
        *sort_keys,
        "box_area",
        "time_window_sec",
        "roi_area",
        due_ms,
        HEARTBEAT,
    )
    sums = process_blocks_with_state(
        boxes,
        ["block", *RECORDING_KEY],
        sort_keys,
        _aggregate_closed_frames,
        _OCCUPANCY_SCHEMA,
    )
    return sums.withColumn(
        "occupancy_sum", occupancy_ratio("box_area", "roi_area")
    ).drop("block", "box_area")


def _aggregate_closed_windows(parts: DataFrame) -> DataFrame:
    crossings = (F.col("crosses") & ~F.col("crossed")).cast("int")
    windowed_df = with_window_start(with_entry_step(parts), "segment_sec").withColumn(
        "crossings", crossings
    )
    return window_measures(
        windowed_df.groupBy(*WINDOW_KEY).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )
    )


def live_timeseries(service: Service, points: DataFrame) -> Stage:
    """Emit the indicators for each window of a :func:`points_for_windows` stream once, when the window closes.

    All of a window's segments and frames are emitted from state together, so a micro-batch only needs to sum them.
    """
    motion = with_segment_summary(
        collect_sorted_segments(with_heartbeat_watermark(points), WATERMARK_COLUMNS)
    ).drop("points", "due_at")
    partial_aggregates = motion.unionByName(
        _compute_partial_occupancy(points), allowMissingColumns=True
    )
    return _with_track_state(service, partial_aggregates).then(
        _aggregate_closed_windows
    )
