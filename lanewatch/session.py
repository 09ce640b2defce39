"""Spark session configuration and partitioning helpers used by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("lanewatch")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the call site of every column expression makes building a plan several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Spark 4.1 can plan a union of co-partitioned inputs as partitioned, then not preserve that at execution.
        .config("spark.sql.unionOutputPartitioning", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU- or file-bound steps, which AQE would otherwise coalesce by data size.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, with the number of cores as a lower bound.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size for a scan, but a large overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if its files are too small to give every core a split; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config for the duration of the block, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
