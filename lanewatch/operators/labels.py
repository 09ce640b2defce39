"""Label time windows by whether an accident follows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.functions.numeric import is_finite, is_positive
from lanewatch.operators.calibration import with_window_length
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.ordered import join_asof
from lanewatch.schemas import LABEL_COLUMN, RECORDING_KEY, WINDOW_KEY, WINDOW_START

# A window is risky if an accident happens within five minutes of its start.
LEAD_TIME_SEC = 300

ACCIDENT_TIME = "accident_time_sec"


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def deduplicate_accidents(accidents: DataFrame) -> DataFrame:
    """Deduplicate accident reports by recording and time, dropping those without a finite time."""
    return (
        accidents.filter(is_finite(ACCIDENT_TIME))
        .select(*RECORDING_KEY, ACCIDENT_TIME)
        .distinct()
    )


def label_risky_windows(
    windows: DataFrame,
    accidents: DataFrame,
    lead_time_sec: float = LEAD_TIME_SEC,
    start_column: str = WINDOW_START,
) -> DataFrame:
    """Add ``risk_label``: 1 if the recording has an accident in ``[start_column, start_column + lead_time_sec]``.

    Time is bucketed by the horizon length, so each horizon spans the rest of one bucket and the start of the
    next. The label depends only on the last accident in the current bucket and the first in the next, so each
    window joins to at most one row regardless of how many accidents its recording has.
    """
    if lead_time_sec <= 0:
        raise InputError(f"The lead time must be positive, not {lead_time_sec}")
    accident_time = F.col(ACCIDENT_TIME)
    accident_bucket = F.floor(accident_time / lead_time_sec)
    accident_bounds = (
        accidents.filter(is_finite(accident_time))
        .withColumn(
            "_bucket",
            F.explode(
                F.array(accident_bucket, F.try_subtract(accident_bucket, F.lit(1)))
            ),
        )
        .groupBy(*RECORDING_KEY, "_bucket")
        .agg(
            F.max(F.when(F.col("_bucket") == accident_bucket, accident_time)).alias(
                "_last_here"
            ),
            F.min(F.when(F.col("_bucket") < accident_bucket, accident_time)).alias(
                "_first_next"
            ),
        )
    )
    horizon_start = F.col(start_column)
    is_risky = (F.col("_last_here") >= horizon_start) | (
        F.col("_first_next") <= horizon_start + lead_time_sec
    )
    return (
        windows.withColumn("_bucket", F.floor(horizon_start / lead_time_sec))
        .join(accident_bounds, [*RECORDING_KEY, "_bucket"], "left")
        .withColumn(LABEL_COLUMN, _flag(is_risky))
        .drop("_bucket", "_last_here", "_first_next")
    )


def with_next_accident(windows: DataFrame, accidents: DataFrame) -> DataFrame:
    """Add ``next_accident_sec``, the recording's first accident at or after each window's start."""
    # Windows start on whole seconds, so only the first accident in each second can match.
    first_per_second = (
        accidents.filter(is_finite(ACCIDENT_TIME))
        .groupBy(*RECORDING_KEY, F.floor(ACCIDENT_TIME))
        .agg(F.min(ACCIDENT_TIME).alias(ACCIDENT_TIME))
    )
    joined = join_asof(
        windows, F.col(WINDOW_START), first_per_second, ACCIDENT_TIME, RECORDING_KEY
    )
    return joined.drop("mark_before").withColumnRenamed(
        "mark_after", "next_accident_sec"
    )


def with_multi_lead_labels(
    windows: DataFrame,
    accidents: DataFrame,
    lead_times_sec: Sequence[int] = (60, LEAD_TIME_SEC, 900),
) -> DataFrame:
    """Return each window's time to the next accident and one label per lead time."""
    time_to_accident = F.col("next_accident_sec") - F.col(WINDOW_START)
    return with_next_accident(windows.select(*WINDOW_KEY), accidents).select(
        *WINDOW_KEY,
        time_to_accident.alias("seconds_to_accident"),
        *(
            _flag(time_to_accident <= lead).alias(f"label_{lead}")
            for lead in lead_times_sec
        ),
    )


def with_forward_labels(
    windows: DataFrame,
    accidents: DataFrame,
    camera_config: DataFrame,
    videos: DataFrame,
    lead_time_sec: float = LEAD_TIME_SEC,
) -> DataFrame:
    """Compute advance-warning labels, with a prediction horizon that starts at the end of the window.

    ``has_accident`` flags an accident inside the window itself. ``forward_label`` is null (right-censored) if no
    accident was observed but the video ends before the horizon does.
    """
    window_end = F.col("window_end_sec")
    window_bounds = with_window_length(windows, camera_config).select(
        *WINDOW_KEY,
        (F.col(WINDOW_START) + F.col("time_window_sec")).alias("window_end_sec"),
    )
    video_durations = videos.filter(is_positive("fps") & is_finite("fps")).select(
        "video_path", F.try_divide("frame_count", "fps").alias("length_sec")
    )
    labelled = label_risky_windows(
        with_next_accident(window_bounds, accidents),
        accidents,
        lead_time_sec,
        "window_end_sec",
    )
    return join_lookup(labelled, video_durations, "video_path", "left").select(
        *WINDOW_KEY,
        window_end,
        F.coalesce(F.col("next_accident_sec") < window_end, F.lit(False)).alias(
            "has_accident"
        ),
        F.when(F.col(LABEL_COLUMN) == 1, 1)
        .when(F.col("length_sec") >= window_end + lead_time_sec, 0)
        .alias("forward_label"),
    )
