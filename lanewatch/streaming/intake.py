"""The first query of a service, which validates incoming rows and maintains the clock.

The clock is a monotonic watermark that determines which rows are still expected. Because it never moves back, only
trusted rows advance it: those that were sent on time, fall within a catalogued video of known duration, and have no
``sent_at`` later than their file's delivery. A feed's ``clock_quorum`` can also require several cameras to agree. A
heartbeat always advances the clock. Other on-time rows are processed normally once the clock reaches them.

Rejected rows are written to the ``late_rows`` table, where a batch correction can pick them up. Their ``reason`` is
``not_on_time`` if their video is not in the catalogue or they were sent too late or too early, and ``overdue`` if they
were sent on time but their file arrived after their deadline, as can happen when a file is redelivered.
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from lanewatch import schemas
from lanewatch.functions.clock import to_event_time
from lanewatch.operators.recordings import (
    TRACK_LATENESS_SEC,
    WINDOW_LATENESS_SEC,
    frame_seconds,
    video_seconds,
    with_on_time_flag,
)
from lanewatch.storage import cached
from lanewatch.streaming.clock import Clock, get_latest_ticks
from lanewatch.streaming.feed import HEARTBEAT
from lanewatch.streaming.service import (
    Batch,
    Service,
    Transform,
    empty_batch,
    drop_heartbeats,
)

# A camera running at most this far ahead of the file system still advances the clock, capped at the file's timestamp.
CLOCK_SKEW_SEC = 60

_STAGE = "intake"


@dataclass(frozen=True)
class RowKind:
    """A feed's row type: its schema, the expression for a row's offset into its video, and the allowed lateness."""

    schema: StructType
    time_sec: Callable[[], Column]
    lateness_sec: int = TRACK_LATENESS_SEC


FRAME_ROWS = RowKind(schemas.FRAMES, frame_seconds)
DETECTION_ROWS = RowKind(schemas.DETECTIONS, frame_seconds)
TRACK_ROWS = RowKind(schemas.TRACKS, partial(F.col, "time_sec"))
WINDOW_ROWS = RowKind(
    schemas.TIMESERIES, partial(F.col, schemas.WINDOW_START), WINDOW_LATENESS_SEC
)


def due_after(offset_sec: Column) -> Column:
    """Return the first whole millisecond after ``offset_sec`` into a video. Watermarks have millisecond precision."""
    return F.timestamp_millis(
        F.unix_millis(to_event_time("started_at", offset_sec)) + 1
    )


def state_expiry_time(retention_sec: int) -> Column:
    """Return when the state for a catalogue row's recording expires, or null if its duration is unknown."""
    return due_after(video_seconds() + WINDOW_LATENESS_SEC + retention_sec)


def _validate_rows(
    batch_df: DataFrame, kind: RowKind, service: Service, clock_ms: int
) -> DataFrame:
    """Add the catalogue's timing columns, the current ``clock``, and the rejection ``reason``, if any.

    Trusted rows also get ``tick_ms``, the progress of their camera, which is identified by ``witness``.
    """
    offset_sec = kind.time_sec()
    sent_at = F.col("sent_at")
    clock = F.timestamp_millis(F.lit(clock_ms))
    reason = F.when(~F.col("on_time"), "not_on_time").when(
        due_after(offset_sec + kind.lateness_sec) <= clock, "overdue"
    )
    sent_ms = F.unix_millis(sent_at)
    delivered_ms = F.unix_millis(F.least("delivered_at", F.current_timestamp()))
    is_trusted = (
        F.col("on_time")
        & (offset_sec <= video_seconds())
        & (sent_ms <= delivered_ms + 1000 * CLOCK_SKEW_SEC)
    )
    tick_ms = F.when(
        is_trusted, F.least(sent_ms, delivered_ms) - 1000 * service.feed.disorder_sec
    )
    catalogue = service.catalogue(batch_df).withColumn(
        "witness", F.coalesce("camera_id", F.lit(""))
    )
    return (
        with_on_time_flag(batch_df, catalogue, offset_sec, kind.lateness_sec)
        .withColumns(
            {
                "clock": clock,
                "reason": reason,
                "tick_ms": F.coalesce(F.unix_millis(HEARTBEAT), tick_ms),
            }
        )
        .drop("delivered_at")
    )


def add_intake(
    service: Service,
    kind: RowKind,
    prepare: Transform,
    validate: Transform = lambda df: df,
) -> DataFrame:
    """Add the intake query to a service and return the stream of accepted rows, transformed by ``prepare``.

    Each micro-batch is validated against the current catalogue. ``validate`` may override a row's ``reason`` before
    filtering; it must return every row at least once, including heartbeats. Images are read and validated only once.
    """
    input_schema = schemas.with_sent_at(kind.schema)
    input_stream = service.feed.open(
        service.spark,
        schemas.extend_schema(input_schema, **{HEARTBEAT: TimestampType()}),
    )
    input_stream = input_stream.withColumn(
        "delivered_at", F.col("_metadata.file_modification_time")
    )
    late_row_columns = [name for name in input_schema.names if name != "image"]
    is_rejected = F.col("reason").isNotNull()
    # Rows without images are faster to reread than to cache, and would take many times their file size in memory.
    maybe_cached = cached if "image" in input_schema.names else nullcontext

    def prepare_accepted_rows(df: DataFrame) -> DataFrame:
        return prepare(drop_heartbeats(df).filter(~is_rejected))

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        clock = Clock.before(batch)
        quorum = service.feed.clock_quorum
        with maybe_cached(
            validate(_validate_rows(batch_df, kind, service, clock.now_ms))
        ) as df:
            # Write rejected rows first, so they are still processed if their video is catalogued before a batch retry.
            batch.append(
                "late_rows",
                drop_heartbeats(df)
                .filter(is_rejected)
                .select(*late_row_columns, "reason")
                .distinct(),
            )
            heartbeat = clock.after(get_latest_ticks(df, quorum), quorum).as_heartbeat(
                df.sparkSession
            )
            batch.pass_on(
                prepare_accepted_rows(df).unionByName(
                    heartbeat, allowMissingColumns=True
                )
            )

    service.add(_STAGE, input_stream, process_batch)
    return service.passed_on(
        _STAGE,
        prepare_accepted_rows(
            validate(_validate_rows(empty_batch(input_stream), kind, service, 0))
        ).schema,
    )
