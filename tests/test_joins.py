"""Tests for joins with lookup tables too large to broadcast, where only detected hot keys are salted."""

import pytest
from pyspark.sql import functions as F

from lanewatch.operators.joins import find_hot_keys, join_lookup, prune_lookup
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("nothing_is_broadcast")

ROWS, VIDEOS = 30_000, 2_000


@pytest.fixture
def tables(spark):
    """Return skewed frames (a third in one video, some with a null join key) and a video lookup missing some keys."""
    video_expr = (
        f"CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % {VIDEOS + 99} END"
    )
    frames_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "id AS frame_idx", f"string({video_expr}) AS video_path"
    )
    return frames_df, spark.range(VIDEOS, numPartitions=2).selectExpr(
        "string(id) AS video_path", "id % 30 AS fps"
    )


@pytest.fixture(params=[8, 200])
def partitions(request, spark):
    """Set the shuffle partition count and disable AQE so partitions are neither coalesced nor split."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.enabled")


def count_shuffled_rows(plan, column: str) -> int:
    """Count the shuffle records written by an executed plan's exchanges whose schema includes ``column``."""
    is_matching_exchange = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if is_matching_exchange
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(n), column)
        for n in range(plan.children().size())
    )


def test_salts_hot_key_without_replicating_other_lookup_rows(tables, partitions):
    frames_df, videos_df = tables
    salt_counts = dict(find_hot_keys(frames_df, ["video_path"]).collect())
    assert (
        set(salt_counts) - {None} == {"7"}
        and partitions / 3 <= salt_counts["7"] <= partitions / 3 + 1
    )

    joined_df = join_lookup(frames_df, videos_df, "video_path", "left").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = joined_df.toPandas().groupby("task").size()
    assert (
        count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan(), "fps")
        == VIDEOS + salt_counts["7"] - 1
    )
    assert (
        partition_sizes.sum() == ROWS and partition_sizes.max() < 4 * ROWS / partitions
    )
    assert (
        joined_df.where("video_path = '7'").select("task").distinct().count()
        > salt_counts["7"] / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(tables, how):
    frames_df, videos_df = tables
    duplicate_keys_df = videos_df.union(videos_df.where("video_path in ('7', '8')"))
    for lookup_df in (duplicate_keys_df, videos_df.where("video_path <> '7'")):
        assert_same_rows(
            join_lookup(frames_df, lookup_df, "video_path", how),
            frames_df.join(lookup_df, "video_path", how),
        )


def test_skips_salting_without_hot_keys(tables):
    frames_df, videos_df = tables
    for df in (frames_df.where("video_path <> '7'"), frames_df.limit(0)):
        assert (
            "_salt"
            not in join_lookup(df, videos_df, "video_path")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )


def test_pruned_lookup_avoids_shuffle_for_few_join_keys(tables, monkeypatch):
    monkeypatch.setattr("lanewatch.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    frames_df = tables[0].where("frame_idx < 50")
    videos_df = tables[1]
    joined_df = join_lookup(
        frames_df,
        prune_lookup(videos_df, frames_df, "video_path"),
        "video_path",
        "left",
    )
    assert_same_rows(joined_df, frames_df.join(videos_df, "video_path", "left"))
    assert (
        "Exchange hash" not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "Exchange hash"
        in join_lookup(frames_df, videos_df, "video_path")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
