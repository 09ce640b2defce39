"""Flow, speed and occupancy per recording and time window.

The series is sparse: a window without vehicles has no row, flow is null without a crossing, and speed is null
at a standstill. :func:`traffic_timeseries` computes all three measures in one scan; the single-measure
operators at the end of this module return the same values for callers that need only one of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.functions.traffic import (
    is_plausible,
    mps_to_kmh,
    occupancy_ratio,
    window_start,
)
from lanewatch.operators.steps import (
    crosses_between,
    filter_roi,
    segment_window_spec,
    speed_between,
    track_points,
    build_track_segments,
    collect_segments,
)
from lanewatch.schemas import MEASURE_COLUMNS, RECORDING_KEY, WINDOW_KEY, WINDOW_START
from lanewatch.session import setting
from lanewatch.storage import materialize

FRAME_KEY = (*RECORDING_KEY, "frame_idx")

# Boxes from a block of 2 ** _BLOCK_BITS consecutive frames of a recording are colocated in one partition.
_BLOCK_BITS = 12
# A 64-bit bitmap word has one bit for each of 2 ** _WORD_BITS consecutive frames.
_WORD_BITS = 6
# Keep input splits small: tasks sort track rows to build segments, and rows are much larger in memory than in Parquet.
_SPLIT_BYTES = 16 * 2**20


def with_window_start(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``window_start_sec``. Requires the camera's ``time_window_sec`` column."""
    return df.withColumn(
        WINDOW_START, window_start(time_column, F.col("time_window_sec"))
    )


def _aggregate_by_frame(
    boxes: DataFrame, *aggregations: Column, carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate boxes per frame, reusing any partitioning from :func:`_explode_segment_boxes` to avoid a shuffle."""
    block_keys = ["_block"] if "_block" in boxes.columns else []
    return (
        boxes.groupBy(*block_keys, *FRAME_KEY, *carried)
        .agg(*aggregations)
        .drop("_block")
    )


def _compute_frame_occupancy(boxes: DataFrame) -> DataFrame:
    return _aggregate_by_frame(
        boxes,
        F.avg("time_sec").alias("time_sec"),
        occupancy_ratio(F.sum("box_area"), "roi_area").alias("occupancy_ratio"),
        carried=("time_window_sec", "roi_area"),
    )


def _partition_by_block(segments: DataFrame) -> DataFrame:
    """Repartition segments by ``_block``, a hash of the recording key and frame block index.

    Points stay in arrays during the shuffle. A segment is split only where it crosses a block boundary.
    """
    points = F.col("points")
    block_idx = F.col("stretch")
    block_indices = F.array_distinct(
        F.transform("points.frame_idx", lambda frame: F.shiftright(frame, _BLOCK_BITS))
    )
    block_points = F.filter(
        points,
        lambda point: F.shiftright(point["frame_idx"], _BLOCK_BITS).eqNullSafe(
            block_idx
        ),
    )
    passthrough = *RECORDING_KEY, "time_window_sec", "roi_area"
    return (
        segments.withColumn("stretches", block_indices)
        # Segments are never empty, but a plain explode would make Spark recompute the array to check that.
        .withColumn("stretch", F.explode_outer("stretches"))
        .withColumn(
            "points", F.when(F.size("stretches") == 1, points).otherwise(block_points)
        )
        .select(
            F.xxhash64(*RECORDING_KEY, block_idx).alias("_block"),
            *passthrough,
            "track_id",
            "segment_sec",
            points,
        )
        .repartition("_block")
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the output of :func:`_partition_by_block` to one row per point, in a deterministic order."""
    sorted_blocks = blocks.sortWithinPartitions("_block", "track_id", "segment_sec")
    return sorted_blocks.select(*blocks.drop("points").columns, F.inline("points"))


def _explode_segment_boxes(segments: DataFrame) -> DataFrame:
    """Explode segments into points, colocating each frame's points in one partition."""
    return _explode_blocks(_partition_by_block(segments))


def _block_occupancy(segments: DataFrame) -> DataFrame:
    """Compute the partial ``occupancy_sum`` and occupied ``frames`` count per block and window.

    A frame after all frames of earlier windows and before all frames of later windows has its boxes in a single window,
    so it needs no per-frame group. Such frames are aggregated per bitmap word and counted from the set bits. Any other
    frame is aggregated individually and assigned to a window by the mean time of its boxes.
    """
    frame = F.col("frame_idx")
    block_keys = ("_block", *RECORDING_KEY, "time_window_sec", "roi_area")
    preceding_spec = Window.partitionBy("_block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    frame_bounds = {
        "last_earlier": F.max(F.array_max("points.frame_idx")).over(
            preceding_spec.orderBy(WINDOW_START)
        ),
        "first_later": F.min(F.array_min("points.frame_idx")).over(
            preceding_spec.orderBy(F.desc(WINDOW_START))
        ),
    }
    may_span_windows = (
        frame.isNull()
        | (frame <= F.col("last_earlier"))
        | (frame >= F.col("first_later"))
    )
    known_window = (
        F.when(may_span_windows, None)
        .otherwise(F.col(WINDOW_START))
        .alias("sure_window")
    )
    bitmask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.zeroifnull(frame), 2**_WORD_BITS).cast("int"),
    )
    frame_groups = (
        _explode_blocks(
            with_window_start(_partition_by_block(segments), "segment_sec").withColumns(
                frame_bounds
            )
        )
        .groupBy(
            *block_keys,
            known_window,
            F.when(may_span_windows, frame).otherwise(F.shiftright(frame, _WORD_BITS)),
        )
        .agg(
            F.avg("time_sec").alias("time_sec"),
            F.sum("box_area").alias("box_area"),
            F.bit_or(bitmask).alias("bits"),
        )
    )
    return (
        with_window_start(frame_groups, "time_sec")
        .groupBy(
            *block_keys, F.coalesce("sure_window", WINDOW_START).alias(WINDOW_START)
        )
        .agg(
            occupancy_ratio(F.sum("box_area"), "roi_area").alias("occupancy_sum"),
            F.sum(F.bit_count("bits")).alias("frames"),
        )
    )


def frame_occupancy(roi_tracks: DataFrame) -> DataFrame:
    """Compute the fraction of the ROI covered by vehicles in each frame. Empty frames are omitted."""
    return _compute_frame_occupancy(
        _explode_segment_boxes(build_track_segments(roi_tracks))
    ).select(*FRAME_KEY, "time_sec", "occupancy_ratio")


def with_segment_summary(segments: DataFrame) -> DataFrame:
    """Add each segment's ``first`` and ``last`` point, and the speed totals and crossing flag of the steps within it."""
    points, speeds = F.col("points"), F.col("speeds")
    next_points = F.slice(points, 2, F.size(points))
    return segments.withColumn(
        "speeds", F.filter(F.zip_with(points, next_points, speed_between), is_plausible)
    ).select(
        *segments.columns,
        points[0].alias("first"),
        F.element_at(points, -1).alias("last"),
        F.aggregate(speeds, F.lit(0.0), lambda acc, speed: acc + speed).alias(
            "speed_sum"
        ),
        F.size(speeds).alias("speed_samples"),
        F.array_contains(F.zip_with(points, next_points, crosses_between), True).alias(
            "crosses"
        ),
    )


def with_entry_step(summaries: DataFrame) -> DataFrame:
    """Update each segment summary with the step from ``entry`` (the preceding point, if any) to its first point."""
    entry, first = F.col("entry"), F.col("first")
    speed = speed_between(entry, first)
    return summaries.withColumns(
        {
            "speed_sum": F.col("speed_sum")
            + F.when(is_plausible(speed), speed).otherwise(0.0),
            "speed_samples": F.col("speed_samples")
            + F.when(is_plausible(speed), 1).otherwise(0),
            "crosses": F.col("crosses") | crosses_between(entry, first),
        }
    )


def _aggregate_segments(segments: DataFrame) -> DataFrame:
    """Summarise segments like :func:`with_segment_summary`, but for batch input only and without ``points``.

    This aggregation needs no extra shuffle and supports codegen, whereas higher-order array functions are interpreted.
    """
    keys = segments.drop("points").columns
    start = F.col("start")
    end = F.col("end")
    speed = F.col("speed")
    time = end["time_sec"]
    y = end["y_center"]
    valid_speed = F.when(is_plausible(speed), speed)
    return (
        segments.select("*", F.posexplode_outer("points").alias("place", "end"))
        .withColumn("start", F.get("points", F.col("place") - 1))
        .withColumn("speed", speed_between(start, end))
        .groupBy(*keys)
        .agg(
            F.struct(
                F.min(time).alias("time_sec"), F.min_by(y, "place").alias("y_center")
            ).alias("first"),
            F.struct(
                F.max(time).alias("time_sec"), F.max_by(y, "place").alias("y_center")
            ).alias("last"),
            F.sum(F.zeroifnull(valid_speed)).alias("speed_sum"),
            F.count(valid_speed).alias("speed_samples"),
            F.bool_or(crosses_between(start, end)).alias("crosses"),
        )
    )


def _segment_motion(segments: DataFrame) -> DataFrame:
    """Compute speed totals and a first-crossing flag per segment, including the step from the previous segment."""
    summaries = _aggregate_segments(segments)
    motion = with_entry_step(
        summaries.withColumn("entry", F.lag("last").over(segment_window_spec()))
    )
    is_first_crossing = F.col("crosses") & (
        F.count_if("crosses").over(segment_window_spec()) == 1
    )
    return with_window_start(motion, "segment_sec").withColumn(
        "crossings", is_first_crossing.cast("int")
    )


def window_totals(motion: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Compute sums and counts per window. Unlike means, these can be rolled up into longer windows.

    Both inputs may have any number of rows per window key. ``motion`` provides first ``crossings``, ``speed_sum`` and
    ``speed_samples``; ``occupancy`` provides the count of occupied ``frames`` and their ``occupancy_sum``.
    """
    return (
        motion.select(*WINDOW_KEY, "crossings", "speed_sum", "speed_samples")
        .unionByName(
            occupancy.select(*WINDOW_KEY, "occupancy_sum", "frames"),
            allowMissingColumns=True,
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("crossings").alias("crossings"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("speed_samples").alias("speed_samples"),
            F.sum("occupancy_sum").alias("occupancy_sum"),
            F.sum("frames").alias("frames"),
        )
    )


def window_measures(totals: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Derive the four measures from :func:`window_totals`, dropping windows where all of them are null."""
    mean_speed = F.try_divide("speed_sum", "speed_samples")
    return totals.select(
        *keys,
        F.nullifzero("crossings").alias("flow_count"),
        mean_speed.alias("speed_mean_mps"),
        F.try_divide("occupancy_sum", "frames").alias("occupancy_mean"),
        mps_to_kmh(mean_speed).alias("speed_mean_kmh"),
    ).dropna(how="all", subset=MEASURE_COLUMNS)


def _track_totals(roi_tracks: DataFrame) -> DataFrame:
    # Both branches reuse the same segment shuffle; only the motion branch needs sorted points.
    occupancy = _block_occupancy(collect_segments(track_points(roi_tracks)))
    return window_totals(_segment_motion(build_track_segments(roi_tracks)), occupancy)


def traffic_timeseries(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Compute each window's line-crossing count, mean speed over samples and mean occupancy over occupied frames."""
    return window_measures(_track_totals(filter_roi(tracks, camera_config)))


def materialize_timeseries(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Materialize :func:`traffic_timeseries`, using small splits to avoid sort spills unless the session sets a size."""
    with setting(
        tracks.sparkSession, "spark.sql.files.maxPartitionBytes", str(_SPLIT_BYTES)
    ):
        return materialize(traffic_timeseries(tracks, camera_config))


def multi_resolution_timeseries(
    tracks: DataFrame,
    camera_config: DataFrame,
    lengths_sec: Sequence[int] = (10, 60, 300),
) -> DataFrame:
    """Compute the series at several window lengths, rolled up from one pass at their greatest common divisor."""
    if not lengths_sec or min(lengths_sec) <= 0:
        raise InputError(f"Window lengths must be positive, not {list(lengths_sec)}")
    roi_tracks = filter_roi(tracks, camera_config).withColumn(
        "time_window_sec", F.lit(math.gcd(*lengths_sec))
    )
    base_totals = _track_totals(roi_tracks)
    window_length = F.explode(F.lit(sorted(set(lengths_sec))).cast("array<long>"))
    keys = (*RECORDING_KEY, "time_window_sec", WINDOW_START)
    sums = [F.sum(name).alias(name) for name in base_totals.columns if name not in keys]
    rebucketed_totals = with_window_start(
        base_totals.withColumn("time_window_sec", window_length), WINDOW_START
    )
    return window_measures(rebucketed_totals.groupBy(*keys).agg(*sums), keys)


def frame_box_area(roi_tracks: DataFrame) -> DataFrame:
    """Compute the total box area of each frame, in pixels."""
    return _aggregate_by_frame(
        _explode_segment_boxes(build_track_segments(roi_tracks)),
        F.sum("box_area").alias("bbox_area"),
    )


def frame_time(roi_tracks: DataFrame) -> DataFrame:
    """Compute the mean ``time_sec`` of each frame's rows."""
    return _aggregate_by_frame(
        _explode_segment_boxes(build_track_segments(roi_tracks)),
        F.avg("time_sec").alias("time_sec"),
    )


def attach_frame_time(frame_metrics: DataFrame, frame_times: DataFrame) -> DataFrame:
    """Left-join per-frame metrics to the output of :func:`frame_time`."""
    return frame_metrics.join(frame_times, list(FRAME_KEY), "left")


def window_flow(events: DataFrame) -> DataFrame:
    """Count vehicles per window from flow events (one per vehicle). Requires ``time_window_sec``."""
    return (
        with_window_start(events, "cross_time_sec")
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("flow_count"))
    )


def window_speed(speeds: DataFrame) -> DataFrame:
    """Compute mean speed per window from speed samples. Requires ``time_window_sec``."""
    return (
        with_window_start(speeds, "time_sec")
        .groupBy(*WINDOW_KEY)
        .agg(F.avg("speed_mps").alias("speed_mean_mps"))
    )


def window_occupancy(frames: DataFrame) -> DataFrame:
    """Compute mean occupancy per window from occupied frames. Requires ``time_window_sec``."""
    return (
        with_window_start(frames, "time_sec")
        .groupBy(*WINDOW_KEY)
        .agg(F.avg("occupancy_ratio").alias("occupancy_mean"))
    )


def merge_indicators(
    flow: DataFrame, speed: DataFrame, occupancy: DataFrame
) -> DataFrame:
    """Combine separately computed measures into one series with a full outer join on the window key."""
    merged = flow.join(speed, list(WINDOW_KEY), "full").join(
        occupancy, list(WINDOW_KEY), "full"
    )
    return merged.withColumn("speed_mean_kmh", mps_to_kmh("speed_mean_mps")).select(
        *WINDOW_KEY, *MEASURE_COLUMNS
    )
