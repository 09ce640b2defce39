"""Reports on the indicator history. Every ``windows`` argument must be deduplicated and free of NaN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.clock import hour_of_day
from lanewatch.functions.numeric import is_finite, ratio_or_zero
from lanewatch.operators.calibration import with_window_length
from lanewatch.operators.labels import (
    ACCIDENT_TIME,
    deduplicate_accidents,
    label_risky_windows,
)
from lanewatch.operators.ordered import (
    join_range,
    time_block,
    with_previous,
    with_rank,
    with_running_total,
)
from lanewatch.operators.recordings import with_window_time
from lanewatch.schemas import LABEL_COLUMN, RECORDING_KEY, WINDOW_KEY, WINDOW_START
from lanewatch.storage import materialize

SPEED_DROP_THRESHOLD_KMH = 20
FLOW_CHANGE_THRESHOLD = 8
CONGESTION_SPEED_MPS = 15
# Accident severities, most severe first.
SEVERITIES = ("high", "medium", "low")


def _with_deltas(windows: DataFrame) -> DataFrame:
    return with_previous(
        windows, RECORDING_KEY, WINDOW_START, ("speed_mean_kmh", "flow_count")
    ).withColumns(
        {
            "speed_delta_1": F.col("speed_mean_kmh")
            - F.col("previous_1.speed_mean_kmh"),
            "flow_delta_1": F.col("flow_count") - F.col("previous_1.flow_count"),
        }
    )


def _is_sharp_change(speed_drop_kmh: float, flow_change: float) -> Column:
    return (F.col("speed_delta_1") <= -speed_drop_kmh) | (
        F.abs("flow_delta_1") >= flow_change
    )


def detect_sharp_changes(
    windows: DataFrame,
    speed_drop_kmh: float = SPEED_DROP_THRESHOLD_KMH,
    flow_change: float = FLOW_CHANGE_THRESHOLD,
) -> DataFrame:
    """Return windows with a sudden speed drop or flow change, ranked per recording by largest speed drop."""
    changes = _with_deltas(windows).filter(
        _is_sharp_change(speed_drop_kmh, flow_change)
    )
    order_by = [F.asc_nulls_last("speed_delta_1"), WINDOW_START]
    return with_rank(
        changes.select(*WINDOW_KEY, "speed_delta_1", "flow_delta_1"),
        "drop_rank",
        RECORDING_KEY,
        order_by,
    )


def evaluate_sharp_change_baseline(
    windows: DataFrame,
    accidents: DataFrame,
    speed_drop_kmh: float = SPEED_DROP_THRESHOLD_KMH,
    flow_change: float = FLOW_CHANGE_THRESHOLD,
) -> DataFrame:
    """Compute per-camera precision and recall of warning on every sharp change, as a baseline for models."""
    is_flagged = _is_sharp_change(speed_drop_kmh, flow_change)
    is_risky = F.col(LABEL_COLUMN) == 1
    return (
        _with_deltas(label_risky_windows(windows, accidents))
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("windows"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_risky).alias("risky"),
            F.count_if(is_flagged & is_risky).alias("hits"),
        )
        .withColumns(
            {
                "precision": ratio_or_zero("hits", "flagged"),
                "recall": ratio_or_zero("hits", "risky"),
            }
        )
    )


def find_series_gaps(windows: DataFrame, camera_config: DataFrame) -> DataFrame:
    """Find gaps between a recording's consecutive windows. Rolling features silently span these gaps."""
    lagged = with_previous(
        with_window_length(windows, camera_config),
        RECORDING_KEY,
        WINDOW_START,
        [WINDOW_START],
    )
    length = F.col("time_window_sec")
    gap_start = F.col("previous_1")[WINDOW_START] + length
    gap_end = F.col(WINDOW_START)
    return lagged.filter(gap_end > gap_start).select(
        *RECORDING_KEY,
        gap_start.alias("gap_start_sec"),
        gap_end.alias("gap_end_sec"),
        F.ceil((gap_end - gap_start) / length).alias("missing_windows"),
    )


def find_congestion_episodes(
    windows: DataFrame,
    camera_config: DataFrame,
    accidents: DataFrame,
    slow_mps: float = CONGESTION_SPEED_MPS,
) -> DataFrame:
    """Group consecutive slow windows into episodes and count their accidents. A null speed counts as a standstill."""
    start = F.col(WINDOW_START)
    length = F.col("time_window_sec")
    flagged = with_window_length(windows, camera_config).select(
        *WINDOW_KEY,
        length,
        "speed_mean_mps",
        F.coalesce(F.col("speed_mean_mps") < slow_mps, F.lit(True)).alias("slow"),
    )
    previous = F.col("previous_1")
    new_episode_flag = F.when(
        previous["slow"] & (previous[WINDOW_START] + length == start), 0
    ).otherwise(1)
    slow_windows = with_previous(
        flagged, RECORDING_KEY, WINDOW_START, (WINDOW_START, "slow")
    ).filter("slow")
    episodes = materialize(
        with_running_total(
            slow_windows,
            "episode",
            new_episode_flag,
            RECORDING_KEY,
            [start],
            time_block(start),
        )
        .groupBy(*RECORDING_KEY, "episode")
        .agg(
            F.min(start).alias("start_sec"),
            F.max(start + length).alias("end_sec"),
            F.count("*").alias("windows"),
            F.min("speed_mean_mps").alias("speed_min_mps"),
        )
        .drop("episode")
    )
    per_second = (
        deduplicate_accidents(accidents)
        .groupBy(*RECORDING_KEY, F.floor(ACCIDENT_TIME).alias("second"))
        .count()
    )
    matched = join_range(
        episodes,
        F.col("start_sec"),
        F.col("end_sec") - 1,
        per_second,
        "second",
        RECORDING_KEY,
        900,
    )
    accident_counts = matched.groupBy(*RECORDING_KEY, "start_sec").agg(
        F.sum("count").alias("accidents")
    )
    return episodes.join(accident_counts, [*RECORDING_KEY, "start_sec"], "left").fillna(
        {"accidents": 0}
    )


def pre_accident_profile(
    windows: DataFrame,
    accidents: DataFrame,
    minutes_before: int = 15,
    minutes_after: int = 10,
) -> DataFrame:
    """Compute mean flow, speed and occupancy by minute offset from an accident.

    A window is counted once for each accident in range.
    """
    accident_time = F.col(ACCIDENT_TIME)
    # Pad the join range by one second; the filter on minute_offset applies the exact bounds.
    low = accident_time - (60 * minutes_before + 1)
    high = accident_time + (60 * minutes_after + 1)
    span_sec = 60 * (minutes_before + minutes_after)
    mean_cols = {
        "flow_mean": "flow_count",
        "speed_mean_kmh": "speed_mean_kmh",
        "occupancy_mean": "occupancy_mean",
    }
    return (
        join_range(
            deduplicate_accidents(accidents),
            low,
            high,
            windows,
            WINDOW_START,
            RECORDING_KEY,
            span_sec,
        )
        .withColumn(
            "minute_offset",
            F.floor((F.col(WINDOW_START) - accident_time) / 60).cast("int"),
        )
        .filter(F.col("minute_offset").between(-minutes_before, minutes_after - 1))
        .groupBy("minute_offset")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct(*RECORDING_KEY, ACCIDENT_TIME).alias("accidents"),
            *(F.avg(source_col).alias(name) for name, source_col in mean_cols.items()),
        )
    )


def hourly_traffic_profile(
    windows: DataFrame,
    videos: DataFrame,
    camera_config: DataFrame,
    accidents: DataFrame,
) -> DataFrame:
    """Compute mean traffic indicators and the share of risky windows per camera and UTC hour of day."""
    labelled = label_risky_windows(windows, accidents)
    return (
        with_window_time(with_window_length(labelled, camera_config), videos)
        .groupBy("camera_id", hour_of_day("window_time").alias("hour_utc"))
        .agg(
            F.count("*").alias("windows"),
            F.avg(F.zeroifnull("flow_count") * 60.0 / F.col("time_window_sec")).alias(
                "flow_per_min"
            ),
            F.avg("speed_mean_kmh").alias("speed_mean_kmh"),
            F.avg("occupancy_mean").alias("occupancy_mean"),
            F.avg(LABEL_COLUMN).alias("risky_share"),
        )
    )


def camera_accident_rates(windows: DataFrame, accidents: DataFrame) -> DataFrame:
    """Compute each camera's accident counts by severity and its rate per 10,000 counted vehicles.

    Duplicate reports of an accident count once, with the highest reported severity.
    """
    severity_rank = F.nullifzero(
        F.array_position(F.lit(list(SEVERITIES)), F.lower(F.trim("severity")))
    )
    count_exprs = {
        "accidents": F.count("*"),
        **{
            f"{name}_count": F.count_if(F.col("grade") == rank)
            for rank, name in enumerate(SEVERITIES, 1)
        },
        "unknown_count": F.count_if(F.col("grade").isNull()),
    }
    per_recording = (
        accidents.filter(is_finite(ACCIDENT_TIME) & (F.col(ACCIDENT_TIME) >= 0))
        .groupBy(*RECORDING_KEY, ACCIDENT_TIME)
        .agg(F.min(severity_rank).alias("grade"))
        .groupBy(*RECORDING_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        windows.groupBy(*RECORDING_KEY)
        .agg(F.sum("flow_count").alias("vehicles"))
        .join(per_recording, list(RECORDING_KEY), "left")
        .groupBy("camera_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("vehicles", *count_exprs)
            )
        )
        .withColumn(
            "per_10k_vehicles", F.try_divide(F.col("accidents") * 10_000, "vehicles")
        )
    )
