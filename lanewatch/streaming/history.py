"""Rolling features and running totals on a stream of indicator windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.clock import to_event_time
from lanewatch.functions.numeric import nan_to_null
from lanewatch.operators.features import (
    ROLLING_ROWS,
    with_base_signals,
    fill_missing,
    with_rolling_statistics,
)
from lanewatch.operators.lookup import latest_reading_agg
from lanewatch.operators.ordered import with_previous_in_block
from lanewatch.operators.recordings import WINDOW_LATENESS_SEC
from lanewatch.schemas import (
    MEASURE_COLUMNS,
    RECORDING_KEY,
    SIGNAL_COLUMNS,
    WINDOW_KEY,
    WINDOW_START,
)
from lanewatch.streaming import intake
from lanewatch.streaming.service import Service, Stage, drop_heartbeats
from lanewatch.streaming.state import (
    WATERMARK_COLUMNS,
    with_heartbeat_watermark,
    with_series_state,
)

_LOOKBACK_ROWS = ROLLING_ROWS - 1
_PREVIOUS_SIGNALS_TYPE = (
    f"array<struct<{', '.join(f'{signal}: double' for signal in SIGNAL_COLUMNS)}>>"
)


def ingest_ordered_windows(service: Service) -> Stage:
    """Deduplicate the feed's on-time windows, emitting each once no earlier window of its recording can arrive."""
    due_at = intake.due_after(F.col(WINDOW_START) + WINDOW_LATENESS_SEC).alias("due_at")
    accepted = intake.add_intake(
        service,
        intake.WINDOW_ROWS,
        lambda df: df.select(*WINDOW_KEY, *MEASURE_COLUMNS, due_at),
    )
    measures = [F.first(nan_to_null(name)).alias(name) for name in MEASURE_COLUMNS]
    return Stage(
        "windows",
        with_heartbeat_watermark(accepted)
        .groupBy(*WATERMARK_COLUMNS, *WINDOW_KEY)
        .agg(*measures)
        .drop("due_at"),
    )


def _update_window_state(latest: list | None, windows: list[dict]) -> tuple[list, dict]:
    """Return a recording's updated state and the signals preceding each window.

    The state holds the signals of the most recent windows, newest first, with nulls preserved.
    """
    latest, previous_signals = latest or [], {}
    for window in windows:
        previous_signals[window["piece"]] = latest
        latest = [window["signals"], *latest][:_LOOKBACK_ROWS]
    return latest, previous_signals


def _compute_rolling_features(windows: DataFrame) -> DataFrame:
    lag_columns = {
        f"previous_{n + 1}": F.coalesce(f"previous_{n + 1}", F.get("before", n))
        for n in range(_LOOKBACK_ROWS)
    }
    lagged = windows.withColumns(lag_columns).drop(
        "before", "_values", "_opens", "_closes"
    )
    return fill_missing(with_rolling_statistics(lagged))


def live_window_features(service: Service, windows: Stage) -> Stage:
    """Add signals and rolling features to deduplicated windows that arrive in order across batches.

    Most lag values come from the same block of a micro-batch. Only block boundary rows access the recording's state.
    """

    def with_lagged_signals(df: DataFrame) -> DataFrame:
        return with_previous_in_block(
            with_base_signals(df),
            RECORDING_KEY,
            WINDOW_START,
            SIGNAL_COLUMNS,
            _LOOKBACK_ROWS,
        )

    boundary_signals = F.when(
        F.col("_opens") | F.col("_closes"), F.struct(F.col("_values").alias("signals"))
    )
    blocks = windows.then(with_lagged_signals)
    stage = with_series_state(
        service,
        blocks,
        "recordings",
        RECORDING_KEY,
        WINDOW_START,
        boundary_signals,
        _update_window_state,
        _PREVIOUS_SIGNALS_TYPE,
    )
    return stage.then(_compute_rolling_features)


def live_camera_status(service: Service) -> DataFrame:
    """Compute each camera's latest reading and running totals over the feed's catalogued recordings, for update mode.

    A window is counted once regardless of how late it was sent, so its deduplication key stays in state for as long as
    its recording is retained. Windows that arrive after that are rejected as overdue.
    """
    retention_sec = service.feed.retention_sec
    dedup_key = ["video_path", WINDOW_START]
    due_at = (
        F.lit(None).cast("timestamp")
        if retention_sec is None
        else intake.state_expiry_time(retention_sec)
    )
    reason = F.when(F.col("started_at").isNull(), "not_on_time").when(
        due_at <= F.col("clock"), "overdue"
    )
    columns = (
        *WINDOW_KEY,
        *MEASURE_COLUMNS,
        to_event_time("started_at", WINDOW_START).alias("window_time"),
        due_at.alias("due_at"),
    )
    windows = intake.add_intake(
        service,
        intake.WINDOW_ROWS,
        lambda df: df.select(*columns),
        lambda df: df.withColumn("reason", reason),
    )
    deduplicated = (
        windows.dropDuplicates(dedup_key)
        if retention_sec is None
        else with_heartbeat_watermark(windows).dropDuplicates([*dedup_key, "due_at"])
    )
    return (
        drop_heartbeats(deduplicated)
        .groupBy("camera_id")
        .agg(
            latest_reading_agg().alias("newest"),
            F.count("*").alias("windows"),
            F.sum(F.zeroifnull("flow_count")).alias("vehicles"),
        )
        .select("camera_id", "newest.*", "windows", "vehicles")
    )
