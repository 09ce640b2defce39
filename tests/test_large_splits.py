"""Tests for train/test splitting without a full shuffle."""

import pytest

from lanewatch.ml.splits import SEED, shuffle_key, stratified_split
from tests.test_joins import count_shuffled_rows
from tests.test_splits import places

NUM_ROWS = 20_000


@pytest.fixture
def rows(spark):
    """Synthetic windows, each repeated three times. Some have a null video_path."""
    keys = (
        "if(n % 5 = 0, 'north', 'east') AS camera_id",
        "if(n % 9 = 0, NULL, 'road') AS video_path",
    )
    numbers = spark.range(NUM_ROWS).selectExpr("id div 3 AS n")
    return numbers.selectExpr(
        *keys, "n AS window_start_sec", "int(n % 7 = 0) AS risk_label", "n / 2 AS speed"
    )


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.usefixtures("fixed_plans")
def test_split_shuffles_features_for_under_one_percent_of_rows(rows):
    split_df = stratified_split(rows)
    assert len(split_df.collect()) == NUM_ROWS
    assert (
        0
        < count_shuffled_rows(split_df._jdf.queryExecution().executedPlan(), "speed")
        < NUM_ROWS / 100
    )


@pytest.mark.parametrize("by", [[], ["camera_id"]])
def test_holds_out_exactly_the_rows_with_lowest_shuffle_keys(rows, by):
    split_pdf = (
        stratified_split(rows, by=by).withColumn("draw", shuffle_key(SEED)).toPandas()
    )
    assert len(split_pdf) == NUM_ROWS
    for _, group in split_pdf.sort_values(
        ["draw", "is_test"], ascending=[True, False]
    ).groupby(by or (lambda _: 0)):
        strata = [stratum for _, stratum in group.groupby("risk_label")]
        for stratum, quota in zip(strata, places(*map(len, strata)), strict=True):
            assert list(stratum.is_test) == [True] * quota + [False] * (
                len(stratum) - quota
            )
