"""Streaming file sources (feeds): folders where Parquet files arrive in roughly the order their rows were sent."""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.errors import InputError
from lanewatch.session import estimate_size_bytes
from lanewatch.storage import exists, move

REPLAY_FILE_BYTES = 64 * 2**20
# Minimum target file size when splitting a replay slice to increase read parallelism.
_MIN_FILE_BYTES = 2**20
END_OF_TIME = "2200-01-01 00:00:00Z"
# A heartbeat's only column. It signals that all rows sent before this timestamp have arrived.
HEARTBEAT = "heartbeat"


@dataclass(frozen=True)
class Feed:
    """A service's source configuration: input path, rate limits, allowed lateness and state retention."""

    path: str
    # Size limit for a micro-batch.
    bytes_per_batch: int | None = 2**30
    # File count limit that overrides ``bytes_per_batch``, for feeds whose files are of bounded size.
    files_per_batch: int | None = None
    # Allowed lateness in ``sent_at`` time. Results are delayed by this much to tolerate out-of-order files.
    # Rows that arrive even later are quarantined as overdue.
    disorder_sec: int = 10
    # State TTL, measured from a recording's end. By default state never expires. Whether expiry is enabled is fixed
    # when the service first starts. If it is enabled, a recording's end time in the catalogue must not change.
    retention_sec: int | None = None
    # Stop once all available files are processed instead of waiting for more.
    stop_when_drained: bool = False
    # Number of cameras that must reach a time before the clock advances to it. This guards against old files copied
    # without their original timestamps. While fewer cameras are sending, results wait for a heartbeat.
    clock_quorum: int = 1

    def __post_init__(self):
        if self.clock_quorum < 1:
            raise InputError("The clock needs a quorum of at least one camera")

    def open(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        max_files = self.files_per_batch
        max_bytes = self.bytes_per_batch
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        )
        return (
            spark.readStream.schema(schema)
            .options(**rate_limit)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def deliver_more(self, spark: SparkSession) -> bool:
        """Publish the next pending files once earlier ones have been ingested. Return whether there were any."""
        return False


@dataclass(frozen=True, kw_only=True)
class Replay(Feed):
    """A feed that replays stored rows, publishing ``pending`` slices one at a time as the service ingests them."""

    pending: deque[str]
    before_slice: Callable[[DataFrame], object] | None

    def deliver_more(self, spark: SparkSession) -> bool:
        if not self.pending:
            return False
        if self.before_slice:
            self.before_slice(spark.read.parquet(self.pending[0], mergeSchema=True))
        move(spark, self.pending.popleft(), self.path)
        return True


def send_heartbeat(spark: SparkSession, path: str, complete_until: str) -> None:
    """Signal that all rows sent before ``complete_until`` have arrived, so an idle feed does not delay results."""
    heartbeat_df = spark.range(1, numPartitions=1).select(
        F.lit(complete_until).cast("timestamp").alias(HEARTBEAT)
    )
    heartbeat_df.write.parquet(path, mode="append")


def close_feed(spark: SparkSession, path: str) -> None:
    """Send a final, far-future heartbeat so that services flush all buffered rows."""
    send_heartbeat(spark, path, END_OF_TIME)


def replay(
    df: DataFrame,
    path: str,
    order_column: str = "sent_at",
    batches: int = 3,
    file_bytes: int = REPLAY_FILE_BYTES,
    before_slice: Callable[[DataFrame], object] | None = None,
) -> Replay:
    """Create a feed in a new folder that replays a stored table's rows unchanged, for backfills and test runs.

    Rows are written once, in at least ``batches`` time slices. Each slice is a micro-batch with at most one file per
    core, each up to about ``file_bytes``. The last slice closes the feed. ``before_slice`` is called with each slice
    just before it is published, and can publish any other data that was available at that time.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    min_files = math.ceil(size_bytes / file_bytes)
    target_files_per_batch = (
        max(min_files, size_bytes // _MIN_FILE_BYTES, batches) // batches
    )
    files_per_batch = min(target_files_per_batch, spark.sparkContext.defaultParallelism)
    batches = max(batches, math.ceil(min_files / files_per_batch))
    # Salt with a row hash so that many rows with the same timestamp can be split across files.
    partitioned_df = df.repartitionByRange(
        batches * files_per_batch, order_column, F.xxhash64(*df.columns)
    )
    sliced_df = partitioned_df.withColumn(
        "slice", F.floor(F.spark_partition_id() / files_per_batch)
    )
    sliced_df.write.parquet(f"{path}/_pending", partitionBy="slice")
    slice_paths = [
        f"{path}/_pending/slice={slice_index}" for slice_index in range(batches)
    ]
    close_feed(spark, slice_paths[-1])
    pending = deque(folder for folder in slice_paths if exists(spark, folder))
    return Replay(
        path,
        bytes_per_batch=None,
        stop_when_drained=True,
        pending=pending,
        before_slice=before_slice,
    )
