"""Skew-aware joins to lookup tables with one or a few rows per camera, recording or other high-volume key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.numeric import any_of
from lanewatch.session import estimate_size_bytes, task_count
from lanewatch.storage import materialize

MAX_BROADCAST_BYTES = 8 * 2**20

# Columns that distinguish rows with the same join key. Those present in the table are hashed into the salt.
_SALT_SOURCE_COLUMNS = (
    "frame_idx",
    "track_id",
    "window_start_sec",
    "accident_time_sec",
    "node_id",
    "request_id",
)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than the per-task average. ``_salts`` is how many buckets of that size each needs.

    Regardless of table size, there are fewer hot keys than tasks, and ``_salts`` sums to less than twice the task count.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_task = F.ceil(
        key_counts.agg(F.sum("_rows")).scalar() / task_count(df.sparkSession)
    )
    num_salts = F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts")
    return key_counts.select(*keys, num_salts).filter(F.col("_salts") > 1)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = _SALT_SOURCE_COLUMNS,
) -> DataFrame:
    """Perform a shuffle join, salting only the keys returned by :func:`find_hot_keys`.

    A hot key's rows are salted by a hash of ``spread_by``, so task retries are deterministic, and its lookup rows are
    replicated once per salt. All other lookup rows are shuffled once. Finding hot keys costs a scan of the keys of ``df``.
    """
    spark, keys, hot_keys_df = df.sparkSession, list(keys), find_hot_keys(df, keys)
    if not (hot_keys_arrow := hot_keys_df.toArrow()):
        return df.join(lookup, keys, how)
    hot_keys = F.broadcast(spark.createDataFrame(hot_keys_arrow, hot_keys_df.schema))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Null keys never match, so their rows can be spread across all partitions.
    num_buckets = F.when(
        any_of(F.col(key).isNull() for key in keys), task_count(spark)
    ).otherwise(num_salts)
    row_hash = F.xxhash64(*keys, *(name for name in spread_by if name in df.columns))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, num_buckets).cast("int")
    )
    return (
        salted_df.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table while avoiding partition skew. ``how`` must be ``inner`` or a left join type.

    The lookup is broadcast if its estimated size allows; otherwise :func:`join_salted` is used. Besides overloading one
    task, a plain join would leave the output partitioned by the join key, and Spark would reuse that partitioning for
    later aggregations on a superset of the key. A plain join is therefore chosen only when ``df`` is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), keys, how)
    if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES:
        return df.join(lookup, keys, how)
    return join_salted(df, lookup, keys, how)


def prune_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter ``lookup`` to the keys in ``df`` if it is too large to broadcast; otherwise return it unchanged.

    This costs a scan of those keys, but can let a subset of a table be joined without shuffling its rows and images.
    """
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return lookup
    return materialize(
        join_lookup(lookup, materialize(df.select(key).distinct()), key, "left_semi")
    )
