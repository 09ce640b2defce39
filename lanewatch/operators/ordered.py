"""Order-dependent operators that stay parallel when the data is skewed towards one series.

A window function partitioned by recording would put the longest recording into one task. These operators split
each series into blocks, process the blocks independently, and combine only a row or two per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewatch.functions.numeric import ColumnOrName, as_column, named
from lanewatch.operators.joins import join_lookup
from lanewatch.session import task_count
from lanewatch.storage import materialize

BLOCK_SEC = 4 * 3600


def time_block(time_sec: ColumnOrName) -> Column:
    """Return the index of the time block that contains ``time_sec``."""
    return F.floor(as_column(time_sec) / BLOCK_SEC)


def _lag_columns(window: WindowSpec, depth: int) -> dict[str, Column]:
    return {
        f"previous_{n}": F.lag("_values", n).over(window) for n in range(1, depth + 1)
    }


def with_previous_in_block(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add the lag columns of :func:`with_previous` within each block, plus the current row's ``_values``.

    ``_opens`` flags rows with fewer than ``depth`` predecessors in their block. ``_closes`` flags rows that a
    later block may need.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    lagged = df.withColumns(
        {"_block": time_block(time_col), "_values": F.struct(*value_cols)}
    ).withColumns(
        {
            **_lag_columns(block_window, depth),
            "_closes": F.lead(time_col, depth).over(block_window).isNull(),
        }
    )
    return lagged.withColumn("_opens", F.col(f"previous_{depth}").isNull()).drop(
        "_block"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add lag columns ``previous_1`` to ``previous_<depth>``, each a struct of an earlier row's ``value_cols``.

    ``time_col`` must be unique within a series. The lookback is not limited in time.
    """
    lagged = with_previous_in_block(df, keys, time_col, value_cols, depth)
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_rows = lagged.filter(F.col("_opens") | F.col("_closes")).withColumns(
        _lag_columns(series_window, depth)
    )
    combined = lagged.filter(~F.col("_opens")).unionByName(
        boundary_rows.filter("_opens")
    )
    return combined.drop("_values", "_opens", "_closes")


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each series, including the current row.

    ``block`` must be non-null and non-decreasing when sorted by ``order_by``. ``df`` is read twice.
    """
    blocked = df.withColumns({"_block": block, "_amount": amount})
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *keys,
            "_block",
            F.zeroifnull(F.sum("_amount").over(offset_window)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocked.join(offsets, [*keys, "_block"]).select(
        *map(named, df.columns),
        (F.col("_offset") + F.sum("_amount").over(running_window)).alias(output_col),
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each series. If ``block`` is omitted, use range partitions as blocks."""
    if block is None:
        partitioned = df.repartitionByRange(
            task_count(df.sparkSession), *keys, *order_by
        )
        df = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
        block = F.col("_range")
    return with_running_total(df, output_col, F.lit(1), keys, order_by, block).drop(
        "_range"
    )


def _bisect_right(sorted_values: Column, target: Column) -> Column:
    """Count a block's sorted timestamps that are at most ``target``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) <= target, count + stride
        ).otherwise(count)

    strides = [2**n for n in reversed(range((BLOCK_SEC + 2).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def join_asof(
    left: DataFrame,
    time: Column,
    right: DataFrame,
    right_time_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """As-of join: add ``mark_before`` and ``mark_after``, the series' nearest ``right`` timestamps around ``time``.

    Both directions include exact matches and have no distance limit. ``right`` must have at most one timestamp
    per second in a series, which bounds the block size. Left rows join only to their own block, and skewed blocks
    are spread across tasks.
    """
    blocked_left = left.withColumn("_block", time_block(time))
    blocks = (
        right.select(*keys, time_block(right_time_col).alias("_block"), right_time_col)
        .unionByName(blocked_left.select(*keys, "_block"), allowMissingColumns=True)
        .groupBy(*keys, "_block")
        .agg(F.collect_set(right_time_col).alias("_marks"))
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjacent_times = F.array(
        F.max(F.array_max("_marks")).over(preceding_window.orderBy("_block")),
        F.min(F.array_min("_marks")).over(preceding_window.orderBy(F.desc("_block"))),
    )
    index = blocks.withColumn(
        "_marks", F.sort_array(F.concat("_marks", F.array_compact(adjacent_times)))
    )
    joined = join_lookup(blocked_left, index, [*keys, "_block"], "left")
    joined = joined.withColumn("_passed", _bisect_right(F.col("_marks"), time))
    before = F.get("_marks", F.col("_passed") - 1)
    after = F.get("_marks", "_passed")
    return joined.select(
        *left.columns,
        before.alias("mark_before"),
        F.when(before == time, before).otherwise(after).alias("mark_after"),
    )


def join_range(
    ranges: DataFrame,
    low: Column,
    high: Column,
    points: DataFrame,
    time_col: str,
    keys: Sequence[str],
    bucket_sec: float,
) -> DataFrame:
    """Range join: match each range to the points in its series between ``low`` and ``high``, inclusive.

    A point is compared only with ranges that overlap its bucket, so ``bucket_sec`` should be about a range's length.
    """
    buckets = F.sequence(F.floor(low / bucket_sec), F.floor(high / bucket_sec))
    return (
        ranges.withColumn("_bucket", F.explode(buckets))
        .join(
            points.withColumn("_bucket", F.floor(F.col(time_col) / bucket_sec)),
            [*keys, "_bucket"],
        )
        .filter(F.col(time_col).between(low, high))
        .drop("_bucket")
    )
