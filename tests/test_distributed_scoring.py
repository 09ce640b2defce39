"""Tests for scoring with forests that are not broadcast."""

from pyspark.sql import functions as F

from lanewatch.ml.forest import Forest
from lanewatch.ml.scoring import predict_risk
from lanewatch.schemas import FOREST_NODES, WINDOW_KEY
from tests.support import assert_same_rows
from tests.test_forests import STUMP, windows


def test_trees_are_shuffled_in_batches_even_if_nodes_span_partitions(spark):
    nodes_df = spark.createDataFrame(
        [*STUMP, (9, 2, True, None, None, None, None, 0.7)], FOREST_NODES
    )
    repartitioned_df = nodes_df.withColumn(
        "camera_id", F.explode(F.lit(["north", "east"]))
    ).repartition(5)
    test_df = windows(spark, 2, north=20, east=20)
    scored_df = predict_risk(
        Forest(repartitioned_df, ("speed",), ("camera_id",)), test_df
    ).select(*WINDOW_KEY, "risk_prob")
    assert_same_rows(
        scored_df,
        predict_risk(Forest(nodes_df, ("speed",)), test_df).select(
            *WINDOW_KEY, "risk_prob"
        ),
        tolerance=0,
    )
    plan = scored_df._jdf.queryExecution().optimizedPlan().toString()
    (cogroup_line,) = [
        line for line in plan.splitlines() if "FlatMapCoGroupsInArrow" in line
    ]
    assert "node_id" not in cogroup_line
