"""Reports on vehicles, cameras and trackers, computed from tracks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.clock import calendar_day, to_event_time
from lanewatch.functions.numeric import nan_to_null, percentiles
from lanewatch.functions.traffic import (
    MAX_SPEED_MPS,
    crosses_down,
    crosses_up,
    is_usable_time,
    mps_to_kmh,
)
from lanewatch.operators.calibration import with_calibration
from lanewatch.operators.detection import vehicle_class
from lanewatch.operators.indicators import with_window_start
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.steps import (
    filter_roi,
    is_in_roi,
    instantaneous_speeds,
    track_steps,
)
from lanewatch.schemas import RECORDING_KEY, TRACK_KEY, WINDOW_KEY, WINDOW_START

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def _sum_and_count(name: str) -> Column:
    return F.struct(F.sum(name).alias("sum"), F.count(name).alias("count")).alias(name)


def _mean_of_totals(name: str) -> Column:
    return F.try_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.count"))


def directional_flow(steps: DataFrame) -> DataFrame:
    """Compute flow and speed per window and direction (``up`` or ``down`` in the image).

    A vehicle counts at most once per direction, in the window of its first crossing in that direction.
    """
    prev_y, y = F.col("prev_y"), F.col("y_center")
    crosses = F.col("crosses") | crosses_down(prev_y, y, F.col("counting_line_y"))
    per_track = (
        with_window_start(
            steps.filter(crosses | F.col("speed_mps").isNotNull()), "time_sec"
        )
        .groupBy(
            *TRACK_KEY,
            WINDOW_START,
            F.when(y < prev_y, "up").otherwise("down").alias("direction"),
        )
        .agg(
            F.bool_or(crosses).alias("crosses"),
            F.sum("speed_mps").alias("speed_sum"),
            F.count("speed_mps").alias("speed_samples"),
        )
    )
    running_window = Window.partitionBy(*TRACK_KEY, "direction").orderBy(WINDOW_START)
    return (
        per_track.withColumn(
            "counted",
            F.col("crosses") & (F.count_if("crosses").over(running_window) == 1),
        )
        .filter(F.col("counted") | (F.col("speed_samples") > 0))
        .groupBy(*WINDOW_KEY, "direction")
        .agg(
            F.count_if("counted").alias("flow_count"),
            F.sum("speed_samples").alias("speed_samples"),
            mps_to_kmh(F.try_divide(F.sum("speed_sum"), F.sum("speed_samples"))).alias(
                "speed_mean_kmh"
            ),
        )
    )


def traffic_by_vehicle_class(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Compute vehicle count, flow, mean speed and mean confidence per window and class.

    Each track must have a single ``class_id``.
    """
    roi_tracks = filter_roi(tracks, camera_config)
    join_keys = [*TRACK_KEY, WINDOW_START]
    motion = with_window_start(track_steps(roi_tracks), "time_sec").groupBy(join_keys)
    motion = motion.agg(
        F.bool_or("crosses").alias("crosses"), _sum_and_count("speed_mps")
    )
    confidences = (
        with_window_start(roi_tracks, "time_sec")
        .groupBy(*join_keys, vehicle_class())
        .agg(_sum_and_count("confidence"))
    )
    running_window = Window.partitionBy(*TRACK_KEY).orderBy(WINDOW_START)
    return (
        motion.join(confidences, join_keys)
        .withColumn(
            "counted",
            F.col("crosses") & (F.count_if("crosses").over(running_window) == 1),
        )
        .groupBy(*WINDOW_KEY, "vehicle_class")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if("counted").alias("flow_count"),
            mps_to_kmh(_mean_of_totals("speed_mps")).alias("speed_mean_kmh"),
            _mean_of_totals("confidence").alias("confidence_mean"),
        )
    )


def vehicle_passages(steps: DataFrame) -> DataFrame:
    """Return one row per vehicle with its first and last observation times, crossing time, speeds and stopped time."""
    stopped_sec = F.when(
        F.col("y_center") == F.col("prev_y"), F.col("time_sec") - F.col("prev_t")
    ).otherwise(0.0)
    return steps.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("observations"),
        F.min("time_sec").alias("first_sec"),
        F.max("time_sec").alias("last_sec"),
        F.min(F.when(F.col("crosses"), F.col("time_sec"))).alias("cross_time_sec"),
        mps_to_kmh(F.avg("speed_mps")).alias("speed_mean_kmh"),
        mps_to_kmh(F.max("speed_mps")).alias("speed_max_kmh"),
        F.sum(stopped_sec).alias("stopped_sec"),
    )


def counting_line_sweep(
    steps: DataFrame, camera_config: DataFrame, positions: int = 7
) -> DataFrame:
    """Count the vehicles that cross the current counting line and each of ``positions`` evenly spaced candidates."""
    top = F.col("roi.y_min")
    bottom = F.col("roi.y_max")
    lines = {
        n: top + n * (bottom - top) / (positions + 1) for n in range(1, positions + 1)
    }
    crossing_exprs = {
        f"caught_{n}": crosses_up(F.col("prev_y"), F.col("y_center"), line)
        for n, line in lines.items()
    }
    crossing_exprs["current_vehicles"] = F.col("crosses")
    camera_rois = camera_config.select("camera_id", "roi")
    per_camera = (
        join_lookup(steps, camera_rois, "camera_id")
        .groupBy(*TRACK_KEY)
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in crossing_exprs.items()
            )
        )
        .groupBy("camera_id")
        .agg(*(F.count_if(name).alias(name) for name in crossing_exprs))
    )
    candidates = [
        F.struct(
            F.lit(n).alias("position"),
            line.alias("line_y"),
            F.col(f"caught_{n}").alias("vehicles"),
        )
        for n, line in lines.items()
    ]
    rank_window = Window.partitionBy("camera_id").orderBy(
        F.desc("vehicles"), "position"
    )
    return (
        per_camera.join(camera_rois, "camera_id")
        .select("camera_id", F.inline(F.array(*candidates)), "current_vehicles")
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def audit_track_quality(tracks: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Count the rows and steps excluded from the indicators, by recording and reason."""
    calibrated = with_calibration(tracks, camera_config)
    is_usable = (
        is_usable_time("time_sec")
        & nan_to_null("x_center").isNotNull()
        & nan_to_null("y_center").isNotNull()
    )
    is_dropped = ~F.coalesce(is_in_roi(), F.lit(False))
    # track_steps deduplicates the retained rows below, so only dropped rows need their keys shuffled here.
    dedup_keys = [
        F.when(is_dropped, F.col(name)).alias(name)
        for name in ("track_id", "frame_idx")
    ]
    row_counts = (
        calibrated.groupBy(
            *RECORDING_KEY,
            is_usable.alias("usable"),
            is_dropped.alias("dropped"),
            *dedup_keys,
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(*RECORDING_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count_if(~F.col("usable")).alias("unusable_rows"),
            F.count_if(F.col("usable") & F.col("dropped")).alias("outside_rows"),
        )
    )
    count_exprs = {
        "kept_rows": F.count("*"),
        "zero_time_pairs": F.count_if(F.col("time_sec") == F.col("prev_t")),
        "still_pairs": F.count_if(F.col("raw_speed_mps") <= 0),
        "too_fast_pairs": F.count_if(F.col("raw_speed_mps") >= MAX_SPEED_MPS),
        "speed_samples": F.count("speed_mps"),
        "recrossings": F.greatest(F.count_if("crosses") - 1, F.lit(0)),
    }
    step_counts = (
        track_steps(filter_roi(tracks, camera_config))
        .groupBy(*TRACK_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(*RECORDING_KEY)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    duplicates = (
        F.col("raw_rows")
        - F.col("unusable_rows")
        - F.col("outside_rows")
        - F.col("kept_rows")
    )
    return (
        row_counts.join(step_counts, list(RECORDING_KEY), "left")
        .fillna(0)
        .select(
            *RECORDING_KEY,
            "raw_rows",
            duplicates.alias("repeated_rows"),
            "unusable_rows",
            "outside_rows",
            *count_exprs,
        )
    )


def speed_percentiles(steps: DataFrame) -> DataFrame:
    """Estimate each camera's 15th, 50th and 85th percentile speeds, the percentiles used to set speed limits."""
    percents = (15, 50, 85)
    estimates = percentiles(mps_to_kmh("speed_mps"), percents)
    return (
        instantaneous_speeds(steps)
        .groupBy("camera_id")
        .agg(F.count("*").alias("samples"), estimates.alias("kmh"))
        .select(
            "camera_id",
            "samples",
            *(F.col("kmh")[i].alias(f"p{p}_kmh") for i, p in enumerate(percents)),
        )
    )


def daily_vehicle_sketches(tracks: DataFrame, videos: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the tracked vehicles per camera and UTC day."""
    vehicle_hash = F.xxhash64("video_path", "track_id")
    return (
        join_lookup(tracks, videos.select("video_path", "started_at"), "video_path")
        .groupBy(
            "camera_id",
            calendar_day(to_event_time("started_at", "time_sec")).alias("day"),
        )
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg(vehicle_hash, SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches, from any number of runs, into estimates per day and for the period ``all``."""
    periods = F.array_compact(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("camera_id", "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )
    )
