"""Block-wise operators match an equivalent window function or loop over the full series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanewatch.operators.components import connected_components
from lanewatch.operators.ordered import (
    BLOCK_SEC,
    join_range,
    time_block,
    join_asof,
    with_previous,
    with_rank,
    with_running_total,
)
from tests.support import assert_same_rows

chance = random.Random(3)
# Densities range from many rows per block to fewer than one.
ROWS = [
    (key, time, chance.choice([None, 1, 2, 3]))
    for key, size in (("dense", 400), ("thin", 30), ("sparse", 6), ("single", 1))
    for time in chance.sample(range(-5 * BLOCK_SEC, 15 * BLOCK_SEC, 100), size)
]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(ROWS, "key string, time long, value long")


def make_series_window(*order_by):
    return Window.partitionBy("key").orderBy(*order_by)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_with_previous_matches_lag_across_blocks(series, depth):
    lags = [
        F.lag(F.struct("time", "value"), n)
        .over(make_series_window("time"))
        .alias(f"{n}")
        for n in range(1, depth + 1)
    ]
    assert_same_rows(
        with_previous(series, ["key"], "time", ["time", "value"], depth),
        series.select("*", *lags),
    )


def test_running_totals_carry_across_blocks(series):
    amount = F.zeroifnull("value")
    totals_df = with_running_total(
        series, "total", amount, ["key"], ["time"], time_block("time")
    )
    assert_same_rows(
        totals_df, series.select("*", F.sum(amount).over(make_series_window("time")))
    )


def test_with_rank_matches_row_number_for_custom_ordering(series):
    order_by = [F.desc_nulls_first("value"), "time"]
    assert_same_rows(
        with_rank(series, "rank", ["key"], order_by),
        series.select("*", F.row_number().over(make_series_window(*order_by))),
    )


def test_asof_join_finds_neighbours_at_any_distance(spark, series):
    probes = [
        (key, at)
        for key in ("dense", "sparse", "single", "absent")
        for at in range(-100_000, 300_000, 7_300)
    ]
    probes += [(key, time) for key, time, _ in ROWS[::20]]
    expected = [
        (
            key,
            at,
            max((time for k, time, _ in ROWS if k == key and time <= at), default=None),
            min((time for k, time, _ in ROWS if k == key and time >= at), default=None),
        )
        for key, at in probes
    ]
    probes_df = spark.createDataFrame(probes, "key string, at long")
    assert_same_rows(
        join_asof(probes_df, F.col("at"), series, "time", ["key"]), expected
    )


def test_range_join_matches_each_point_once_per_interval(spark, series):
    intervals = [
        (key, time, time + length)
        for key, time, _ in ROWS[::15]
        for length in (0, 700, 50_000)
    ]
    expected = [
        (*interval, time, value)
        for interval in intervals
        for k, time, value in ROWS
        if k == interval[0] and interval[1] <= time <= interval[2]
    ]
    intervals_df = spark.createDataFrame(intervals, "key string, low long, high long")
    assert_same_rows(
        join_range(
            intervals_df, F.col("low"), F.col("high"), series, "time", ["key"], 1_000
        ),
        expected,
    )


def test_chain_across_many_spans_forms_one_component(spark):
    nodes = chance.sample(range(1_000), 600)
    edges = [
        ("chain", a, b, 3_000 * n - 50_000)
        for n, (a, b) in enumerate(zip(nodes, nodes[1:]))
        if n != 399
    ]
    edges.append(("other", nodes[0], -1, 0))
    expected = [
        ("chain", node, min(component))
        for component in (nodes[:400], nodes[400:])
        for node in component
    ]
    expected += [("other", nodes[0], -1), ("other", -1, -1)]
    edges_df = spark.createDataFrame(
        edges, "graph string, a long, b long, position long"
    )
    assert_same_rows(connected_components(edges_df, ["graph"], span=5_000), expected)
