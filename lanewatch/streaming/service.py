"""A chain of streaming queries, and the tables that their micro-batches append to."""

from collections import defaultdict, deque
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewatch.errors import InputError
from lanewatch.operators.joins import prune_lookup
from lanewatch.schemas import extend_schema
from lanewatch.session import setting, task_count
from lanewatch.sources.readers import read_videos
from lanewatch.storage import (
    CleanupCallback,
    cached,
    drafted,
    exists,
    intermediates,
    make_folder,
    glob_paths,
)
from lanewatch.streaming.feed import HEARTBEAT, Feed

Transform = Callable[[DataFrame], DataFrame]

# Backpressure: a query waits for its downstream query after this many micro-batches, which bounds both the downstream
# batch size and the intermediate data stored between the two.
MAX_BATCHES_AHEAD = 4

# Defaults, applied unless set on the session. State is kept off-heap, and each batch checkpoints only its changes.
_QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    "spark.sql.unionOutputPartitioning": "false",
    # Micro-batches are cached too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A Python worker holds several copies of the current Arrow batch, and one row may pack thousands of records.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The byte limit excludes the state entries sent with the rows, so the record count needs its own limit.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def select_heartbeats(df: DataFrame) -> DataFrame:
    """Return only the heartbeats from a query's input."""
    return df.select(HEARTBEAT).filter(F.col(HEARTBEAT).isNotNull())


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Remove heartbeat rows and the heartbeat column."""
    return df.filter(F.col(HEARTBEAT).isNull()).drop(HEARTBEAT)


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty micro-batch with the stream's schema, for inferring the output schema of batch transforms."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


@dataclass(frozen=True)
class Stage:
    """One query of a service: a stream with heartbeats, and the batch operations applied to each micro-batch."""

    name: str
    stream: DataFrame
    # Each action is either a transform or the name of a table to append the intermediate result to.
    actions: tuple[Transform | str, ...] = ()
    # Derives the feedback rows that a micro-batch writes for later ones. The stream aggregates them in update mode.
    notes: Transform | None = None

    def then(self, transform: Transform) -> "Stage":
        """Return a copy of this stage with an additional transform."""
        return replace(self, actions=(*self.actions, transform))

    def appended_to(self, table: str) -> "Stage":
        """Return a copy of this stage that also appends its rows to one of the service's tables."""
        return replace(self, actions=(*self.actions, table))

    def finish(
        self, df: DataFrame, append: Callable[[str, DataFrame], DataFrame]
    ) -> DataFrame:
        """Drop heartbeats from a micro-batch and apply the actions in order."""
        df = drop_heartbeats(df)
        for action in self.actions:
            df = append(action, df) if isinstance(action, str) else action(df)
        return df


class Service:
    """Streaming queries that write tables under ``output`` and resume from their checkpoints there on restart.

    As with any streaming checkpoint, the file system must support atomic renames.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, output: str, videos: str | None = None
    ):
        if not exists(spark, f"{output}/_stages") and glob_paths(
            spark, f"{output}/*/batch=0"
        ):
            raise InputError(
                f"{output} holds the tables of a service, but not its checkpoints. Choose another folder"
            )
        self.spark = spark
        self.feed = feed
        self.output = output
        self._videos = videos
        self.queries: dict[str, StreamingQuery] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        # Per query, cleanup callbacks for the batches sent downstream in this run that are still stored, oldest first.
        self.in_transit: dict[str, deque[CleanupCallback]] = defaultdict(deque)
        # The same for each query's feedback batches.
        self.notes_kept: dict[str, deque[CleanupCallback]] = defaultdict(deque)

    def catalogue(self, df: DataFrame) -> DataFrame:
        """Read the current video catalogue, possibly pruned to the videos in a micro-batch."""
        return prune_lookup(read_videos(self.spark, self._videos), df, "video_path")

    def folder(self, stage: str, subdir: str) -> str:
        """Return a query's directory for its ``checkpoint``, feedback (``notes``) or downstream output (``rows``)."""
        return f"{self.output}/_stages/{stage}/{subdir}"

    def add(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[["Batch", DataFrame], object],
        mode: str = "append",
    ) -> "Service":
        """Add a query that calls ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

        @intermediates()
        def handle_batch(df: DataFrame, batch_id: int) -> None:
            handler(Batch(self, name, batch_id), df)

        self._writers[name] = stream.writeStream.outputMode(mode).foreachBatch(
            handle_batch
        )
        return self

    def _written(self, name: str, subdir: str, schema: StructType) -> DataFrame:
        make_folder(self.spark, self.folder(name, subdir))
        read_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        reader = self.spark.readStream.schema(read_schema)
        # Listing tolerates the concurrent deletion of a glob-matched directory, but not of one under an explicit path.
        return reader.parquet(
            f"{self.folder(name, subdir)}/batch=*", recursiveFileLookup=True
        )

    def passed_on(self, name: str, schema: StructType) -> DataFrame:
        """Return a query's output, including heartbeats, as the input stream for the next query added."""
        return self._written(
            name, "rows", extend_schema(schema, **{HEARTBEAT: TimestampType()})
        )

    def noted(self, name: str, schema: StructType) -> DataFrame:
        """Return a stage's own feedback rows as a stream. Rows written by one micro-batch arrive in the very next."""
        return self._written(name, "notes", schema)

    def _add_stage(
        self, stage: Stage, write_output: Callable[["Batch", DataFrame], object]
    ) -> "Service":
        def process_batch(batch: Batch, df: DataFrame) -> None:
            with cached(df):
                if stage.notes:
                    batch.note(stage.notes(drop_heartbeats(df)))
                write_output(batch, df)

        return self.add(
            stage.name,
            stage.stream,
            process_batch,
            "update" if stage.notes else "append",
        )

    def relay(self, stage: Stage) -> DataFrame:
        """Add an intermediate stage and return its output rows and heartbeats as a stream."""

        def write_output(batch: Batch, df: DataFrame) -> None:
            batch.pass_on(
                stage.finish(df, batch.append).unionByName(
                    select_heartbeats(df), allowMissingColumns=True
                )
            )

        if stage.actions or stage.notes:
            self._add_stage(stage, write_output)
        else:
            self.add(stage.name, stage.stream, Batch.pass_on)
        return self.passed_on(
            stage.name, stage.finish(empty_batch(stage.stream), lambda _, df: df).schema
        )

    def end_with(self, stage: Stage) -> "Service":
        """Add the last stage of the chain."""
        return self._add_stage(stage, lambda batch, df: stage.finish(df, batch.append))

    def start(self) -> "Service":
        """Start all queries, downstream first."""
        # Adaptive execution cannot repartition state, so a query keeps the partition count from its first start.
        settings = _QUERY_SETTINGS | {
            "spark.sql.shuffle.partitions": str(task_count(self.spark))
        }
        with ExitStack() as settings_stack, ExitStack() as on_failure:
            on_failure.callback(self.stop)
            for name, value in settings.items():
                settings_stack.enter_context(setting(self.spark, name, value))
            for name, writer in reversed(self._writers.items()):
                self.queries = {
                    name: writer.start(
                        checkpointLocation=self.folder(name, "checkpoint")
                    )
                } | self.queries
            on_failure.pop_all()
        return self

    def catch_up_with(self, name: str) -> None:
        """Wait until the downstream query has committed all of the named query's output, then delete those batches.

        This keeps storage and file listing time from growing with uptime. The latest batch is retained because the
        clock is read from it. The few batches left by an earlier run also remain.
        """
        names = list(self._writers)
        downstream_query = self.queries[names[names.index(name) + 1]]
        cleanups = self.in_transit[name]
        downstream_query.processAllAvailable()
        # The wait also returns when the downstream query is stopped, in which case it may still have unread rows.
        while downstream_query.isActive and len(cleanups) > 1:
            cleanups.popleft()()

    def read(self, table: str) -> DataFrame:
        """Read all rows appended to a table so far."""
        return self.spark.read.parquet(
            f"{self.output}/{table}", recursiveFileLookup=True
        )

    def drain(self) -> "Service":
        """Block until every query has processed all data currently available from the feed."""
        first_query, *other_queries = self.queries.values()
        first_query.processAllAvailable()
        while first_query.isActive and self.feed.deliver_more(self.spark):
            first_query.processAllAvailable()
        for query in other_queries:
            query.processAllAvailable()
        return self

    def wait(self) -> "Service":
        """Block until the feed is drained, the service is stopped, or a query fails. Then stop all queries."""
        try:
            if self.feed.stop_when_drained:
                return self.drain()
            while not any(query.awaitTermination(1) for query in self.queries.values()):
                pass
            return self
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the queries. Uncommitted batches are replayed on the next start."""
        for query in self.queries.values():
            query.stop()


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a query. Writes are atomic and idempotent: a replay leaves existing output unchanged."""

    service: Service
    stage: str
    number: int

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to one of the service's tables and return them as read back from storage."""
        table_dir = f"{self.service.output}/{table}"
        partition = f"batch={self.number}"
        with drafted(df.sparkSession, table_dir, partition) as staging_dir:
            df.write.parquet(f"{staging_dir}/{partition}")
        return df.sparkSession.read.schema(df.schema).parquet(
            f"{table_dir}/{partition}"
        )

    def pass_on(self, df: DataFrame) -> None:
        """Write rows and heartbeats for the downstream query. A batch with neither does not trigger that query."""
        output_dir = self.service.folder(self.stage, "rows")
        batch_name = _ordered_batch_name(self.number)
        with drafted(
            df.sparkSession,
            output_dir,
            f"batch={batch_name}",
            self.service.in_transit[self.stage].append,
        ) as staging_dir:
            df.withColumn("batch", F.lit(batch_name)).write.parquet(
                staging_dir, partitionBy="batch"
            )
            if self.number and self.number % MAX_BATCHES_AHEAD == 0:
                self.service.catch_up_with(self.stage)

    def note(self, df: DataFrame) -> None:
        """Write feedback rows for this query's next micro-batch, and delete those consumed by committed batches."""
        feedback_dir = self.service.folder(self.stage, "notes")
        batch_name = _ordered_batch_name(self.number)
        cleanups = self.service.notes_kept[self.stage]
        with drafted(
            df.sparkSession, feedback_dir, f"batch={batch_name}", cleanups.append
        ) as staging_dir:
            df.withColumn("batch", F.lit(batch_name)).write.parquet(
                staging_dir, partitionBy="batch"
            )
        # Retain the previous batch's feedback too, since a replay of this batch reads it again.
        while len(cleanups) > 2:
            cleanups.popleft()()

    def passed_on_before(self, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from the previous batch's downstream output."""
        previous_batch_dir = f"{self.service.folder(self.stage, 'rows')}/batch={_ordered_batch_name(self.number - 1)}"
        return self.service.spark.read.schema(schema).parquet(previous_batch_dir)


def _ordered_batch_name(batch_id: int) -> str:
    """Zero-pad a batch ID so that even a slow directory listing never includes a batch without its predecessors."""
    return f"{batch_id:012d}"
