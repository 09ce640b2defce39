"""Video catalogue operators: validate recordings, derive event times and flag late rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.clock import is_within_lateness, to_event_time
from lanewatch.functions.numeric import ColumnOrName, all_of, is_positive, nan_to_null
from lanewatch.operators.calibration import with_config_status
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import RECORDING_KEY, WINDOW_START

# Allowed lateness: the maximum delay between a row's event time and the time it is sent.
TRACK_LATENESS_SEC = 120
WINDOW_LATENESS_SEC = 600


def is_readable() -> Column:
    """Return whether a video has the positive fps, frame count and width needed to time and scale its frames."""
    return all_of(map(is_positive, ("fps", "frame_count", "frame_width")))


def in_video() -> Column:
    """Return whether the video is readable and the 1-based ``frame_idx`` is within its bounds."""
    return is_readable() & F.col("frame_idx").between(1, F.col("frame_count"))


def frame_seconds() -> Column:
    """Return a frame's time in seconds. Frame indices are 1-based, so the first frame is not at 0."""
    return F.try_divide("frame_idx", F.when(is_positive("fps"), F.col("fps")))


def video_seconds() -> Column:
    """Return a video's duration in seconds, or null if it is unknown."""
    return F.when(
        is_positive("fps") & is_positive("frame_count"),
        F.try_divide("frame_count", "fps"),
    )


def with_frame_time(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Keep the rows that lie within a readable video, and add ``time_sec`` and the catalogue columns."""
    return (
        join_lookup(df, videos, "video_path")
        .filter(in_video())
        .withColumn("time_sec", frame_seconds())
    )


def _video_status() -> Column:
    return F.when(is_readable(), "ok").otherwise("unreadable").alias("video_status")


def unreadable_videos(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Count the skipped rows of each video that is ``missing`` from the catalogue or ``unreadable``."""
    return (
        df.groupBy("video_path")
        .agg(F.count("*").alias("skipped_rows"))
        .join(videos.select("video_path", _video_status()), "video_path", "left")
        .fillna({"video_status": "missing"})
        .filter(F.col("video_status") != "ok")
    )


def with_window_time(windows: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``window_time``, the wall-clock start of each window, dropping videos that are not in the catalogue."""
    return (
        join_lookup(windows, videos.select("video_path", "started_at"), "video_path")
        .withColumn("window_time", to_event_time("started_at", WINDOW_START))
        .drop("started_at")
    )


def with_on_time_flag(
    df: DataFrame, videos: DataFrame, time_sec: ColumnOrName, lateness_sec: float
) -> DataFrame:
    """Add the catalogue's timing columns and ``on_time``. Rows with no catalogue match are never on time."""
    joined = join_lookup(df, videos.drop("camera_id"), "video_path", "left")
    return joined.withColumn(
        "on_time",
        is_within_lateness(
            "sent_at", to_event_time("started_at", time_sec), lateness_sec
        ),
    )


def validate_recordings(
    videos: DataFrame,
    camera_config: DataFrame,
    tracks: DataFrame,
    windows: DataFrame,
    accidents: DataFrame,
) -> DataFrame:
    """Report the calibration status, video status and row counts of every recording found in the inputs.

    ``stray_accidents`` counts accidents whose time is missing, negative or past the end of a readable video.
    """
    catalogue = videos.select(
        *RECORDING_KEY,
        _video_status(),
        F.when(is_readable(), F.try_divide("frame_count", "fps")).alias("length_sec"),
    )
    accident_time = nan_to_null("accident_time_sec")
    has_invalid_time = (
        accident_time.isNull()
        | (accident_time < 0)
        | (accident_time > F.col("length_sec"))
    )
    source_counts = [
        tracks.groupBy(*RECORDING_KEY).agg(F.count("*").alias("track_rows")),
        windows.groupBy(*RECORDING_KEY).agg(F.count("*").alias("window_rows")),
        join_lookup(accidents, catalogue, RECORDING_KEY, "left")
        .groupBy(*RECORDING_KEY)
        .agg(
            F.count("*").alias("accident_rows"),
            F.count_if(has_invalid_time).alias("stray_accidents"),
        ),
    ]
    combined = catalogue
    for counts in source_counts:
        combined = combined.unionByName(counts, allowMissingColumns=True)
    count_cols = ("track_rows", "window_rows", "accident_rows", "stray_accidents")
    recordings = combined.groupBy(*RECORDING_KEY).agg(
        F.coalesce(F.max("video_status"), F.lit("missing")).alias("video_status"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
    )
    return with_config_status(recordings, camera_config).select(
        *RECORDING_KEY, "config_status", "video_status", *count_cols
    )
