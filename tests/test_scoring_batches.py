"""Tests for scoring the small Arrow batches that streaming services produce."""

import pyarrow as pa

from lanewatch.ml.forest import Forest
from lanewatch.ml.scoring import coalesce_batches, predict_risk
from lanewatch.schemas import FOREST_NODES
from lanewatch.session import setting
from tests.support import assert_same_rows
from tests.test_forests import STUMP


def test_coalesce_batches_preserves_order_and_bounds_size():
    coalesced = list(
        coalesce_batches(
            (pa.array(range(start, start + 3)) for start in range(0, 21, 3)), 8
        )
    )
    assert [batch.to_pylist() for batch in coalesced] == [
        list(range(9)),
        list(range(9, 18)),
        [18, 19, 20],
    ]
    assert not list(coalesce_batches([], 8))


def test_two_forests_score_small_batches_in_one_query(spark):
    speed_forest = Forest(spark.createDataFrame(STUMP, FOREST_NODES), ("speed",))
    noise_forest = Forest(speed_forest.nodes.replace("speed", "noise"), ("noise",))
    df = spark.range(10_000, numPartitions=2).selectExpr(
        "id", "id % 101 AS speed", "id % 67 AS noise"
    )
    scored_df = predict_risk(
        noise_forest,
        predict_risk(speed_forest, df).withColumnRenamed("risk_prob", "first_prob"),
    )
    expected = [
        (n, 0.9 if n % 101 <= 50 else 0.2, 0.9 if n % 67 <= 50 else 0.2)
        for n in range(10_000)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        assert_same_rows(scored_df.select("id", "first_prob", "risk_prob"), expected)
