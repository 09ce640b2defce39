"""A service's event-time clock: the time up to which all rows are assumed to have arrived.

The clock is stored in the heartbeat emitted by each ingestion micro-batch, so it commits with that batch's rows.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.streaming.feed import HEARTBEAT
from lanewatch.streaming.service import Batch

_LEADING_TICKS_TYPE = "map<string, long>"


@dataclass(frozen=True)
class Clock:
    """The current time in milliseconds, and the latest timestamps of the cameras that are furthest ahead."""

    now_ms: int = 0
    leaders: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def before(cls, batch: Batch) -> "Clock":
        """Restore the clock from the previous micro-batch's heartbeat."""
        if not batch.number:
            return cls()
        heartbeat_df = batch.passed_on_before(
            f"{HEARTBEAT} timestamp, leaders {_LEADING_TICKS_TYPE}"
        ).dropna(subset=HEARTBEAT)
        ((now_ms, leaders),) = heartbeat_df.select(
            F.unix_millis(HEARTBEAT), "leaders"
        ).collect()
        return cls(now_ms, leaders or {})

    def after(self, ticks: Mapping[str | None, int], quorum: int) -> "Clock":
        """Return the clock advanced monotonically to the latest time that ``quorum`` cameras have reached so far.

        ``ticks`` maps each camera to its latest timestamp. The None key is the heartbeat time, which needs no quorum.
        """
        cameras = sorted({*self.leaders, *ticks} - {None})
        latest_ticks = {
            camera: max(self.leaders.get(camera, 0), ticks.get(camera, 0))
            for camera in cameras
        }
        leaders = {
            camera: latest_ticks[camera]
            for camera in heapq.nlargest(quorum, cameras, key=latest_ticks.get)
        }
        quorum_ms = min(leaders.values()) if len(leaders) == quorum else 0
        return Clock(max(self.now_ms, quorum_ms, ticks.get(None, 0)), leaders)

    def as_heartbeat(self, spark: SparkSession) -> DataFrame:
        """Build the heartbeat row that sends the time downstream and lets the next micro-batch restore the clock."""
        leaders = F.create_map(
            *(F.lit(part) for leader in self.leaders.items() for part in leader)
        ).cast(_LEADING_TICKS_TYPE)
        now = F.timestamp_millis(F.lit(self.now_ms))
        return spark.range(1, numPartitions=1).select(
            now.alias(HEARTBEAT), leaders.alias("leaders")
        )


def get_latest_ticks(df: DataFrame, quorum: int) -> dict[str | None, int]:
    """Return the maximum ``tick_ms`` for heartbeats and for each of the ``quorum`` cameras that are furthest ahead.

    ``witness`` holds a row's camera and is null for heartbeats. Other cameras cannot affect :meth:`Clock.after`.
    """
    ticks_df = (
        df.dropna(subset="tick_ms")
        .groupBy("witness")
        .agg(F.max("tick_ms").alias("tick_ms"))
    )
    return dict(
        ticks_df.orderBy(F.col("witness").isNotNull(), F.desc("tick_ms"), "witness")
        .limit(quorum + 1)
        .collect()
    )
