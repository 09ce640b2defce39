"""Look up windows by time and format their readings for display."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import InputError, require_columns
from lanewatch.functions.formatting import format_metric, format_mmss
from lanewatch.functions.numeric import is_finite, nan_to_null
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.ordered import join_asof
from lanewatch.operators.recordings import with_window_time
from lanewatch.schemas import MEASURE_COLUMNS, RECORDING_KEY, WINDOW_KEY, WINDOW_START
from lanewatch.storage import materialize

# Default assessment time: three minutes into the video.
TARGET_SEC = 180

# Fallback measure to display for each signal whose column is missing.
RAW_MEASURES = {
    "flow_t": "flow_count",
    "speed_t": "speed_mean_kmh",
    "occ_t": "occupancy_mean",
}


def find_nearest_window(
    windows: DataFrame, target_sec: float | None = TARGET_SEC
) -> DataFrame:
    """Return each recording's window nearest ``target_sec`` (the earlier on a tie), or its latest if the target is None."""
    require_columns(windows, WINDOW_KEY, "the windows")
    start = F.col(WINDOW_START)
    if target_sec is None:
        selected_start = F.max(start)
    else:
        before = F.max(F.when(start <= target_sec, start))
        after = F.min(F.when(start >= target_sec, start))
        selected_start = _pick_nearest(F.lit(target_sec), before, after)
    return windows.join(
        windows.groupBy(*RECORDING_KEY).agg(selected_start.alias(WINDOW_START)),
        list(WINDOW_KEY),
        "left_semi",
    )


def _pick_nearest(target: Column, before: Column, after: Column) -> Column:
    return F.when(after - target < target - before, after).otherwise(
        F.coalesce(before, after)
    )


def match_requests_to_windows(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Match each request to the key of the window nearest its ``target_sec``.

    A request without a finite target matches the latest window. The window start is null if the recording has no windows.
    """
    target = F.when(is_finite("target_sec"), F.col("target_sec")).otherwise(
        float("inf")
    )
    joined = join_asof(requests, target, windows, WINDOW_START, RECORDING_KEY)
    nearest_start = _pick_nearest(target, F.col("mark_before"), F.col("mark_after"))
    return joined.select(
        "request_id", *RECORDING_KEY, nearest_start.alias(WINDOW_START)
    )


def enrich_requests(
    matched_requests: DataFrame,
    windows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join materialized, matched requests to the output of ``transform``, which processes each requested window once."""
    requested_windows = windows.join(
        matched_requests.select(*WINDOW_KEY).distinct(), list(WINDOW_KEY), "left_semi"
    )
    return join_lookup(
        matched_requests, transform(requested_windows), WINDOW_KEY, "left"
    )


def lookup_request_readings(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the formatted readings of each request's window. A null reading in that window is shown as 0."""
    text_columns = {
        "mmss": format_mmss(WINDOW_START),
        "flow_text": format_metric(F.zeroifnull("flow_count"), 2),
        "speed_text": format_metric(F.zeroifnull("speed_mean_kmh"), 2),
        "occ_text": format_metric(F.zeroifnull("occupancy_mean"), 3),
    }
    matched_requests = materialize(match_requests_to_windows(requests, windows))
    enriched_requests = enrich_requests(
        matched_requests, windows, lambda df: df.withColumns(text_columns)
    )
    return enriched_requests.select("request_id", WINDOW_START, *text_columns)


def latest_reading_agg() -> Column:
    """Build an aggregate for the latest reading struct by ``window_time``, breaking ties by greatest ``video_path``."""
    measures = [nan_to_null(name).alias(name) for name in MEASURE_COLUMNS]
    reading = F.struct("video_path", WINDOW_START, "window_time", *measures)
    return F.max_by(reading, F.struct("window_time", "video_path"))


def get_latest_windows(windows: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each camera's latest window by wall-clock time, across its possibly overlapping recordings."""
    latest_readings = (
        with_window_time(windows, videos)
        .groupBy("camera_id")
        .agg(latest_reading_agg().alias("newest"))
    )
    return latest_readings.select("camera_id", "newest.*")


def with_display_signals(windows: DataFrame) -> DataFrame:
    """Add missing signal columns from their raw measures. Flow is required; speed and occupancy default to null."""
    if not {"flow_t", "flow_count"} & set(windows.columns):
        raise InputError(
            "The windows have no flow column: they need flow_t or flow_count"
        )
    fallback_columns = {
        signal: (F.col(measure) if measure in windows.columns else F.lit(None)).cast(
            "double"
        )
        for signal, measure in RAW_MEASURES.items()
        if signal not in windows.columns
    }
    return windows.withColumns(fallback_columns)


def format_assessment() -> Column:
    """Format an assessment row as a single line of text."""
    decimal_places = {"flow_t": 2, "speed_t": 2, "occ_t": 3, "risk_prob": 3}
    metrics = [
        F.coalesce(format_metric(name, places), F.lit("unknown"))
        for name, places in decimal_places.items()
    ]
    template = (
        "%s %s at %s: flow %s vehicles, speed %s km/h, occupancy %s, risk %s (%s)"
    )
    return F.format_string(template, *RECORDING_KEY, "mmss", *metrics, "risk_class")
