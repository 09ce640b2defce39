"""Tests for task-parallel forest training: tree splits, training data sampling, and Spark job count."""

import uuid
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.ml.scoring import pack_trees, predict_risk
from lanewatch.ml.splits import stratified_sample, stratified_subsamples
from lanewatch.ml.training import ForestSettings, fit_forest
from lanewatch.ml.trees import grow_trees
from tests.support import assert_same_rows, brute_force_auc
from tests.test_forests import FEATURES, SMALL_FOREST_SETTINGS, windows


def make_noisy_windows(spark, seed: int, **rows_per_camera: int):
    """Build synthetic windows with every tenth label flipped, so that trees grow deep."""
    label = F.when(
        F.col("window_start_sec") % 10 == 0, 1 - F.col("risk_label")
    ).otherwise(F.col("risk_label"))
    return windows(spark, seed, **rows_per_camera).withColumn("risk_label", label)


def count_spark_jobs(spark, action) -> int:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture(scope="module")
def training(spark):
    return make_noisy_windows(spark, 1, north=6_000).cache()


def test_node_splits_match_brute_force_search():
    rng = np.random.default_rng(0)
    features = ["a", "b", "c"]
    class_weights = (0.6, 3.0)
    values = rng.integers(0, 7, (400, 3)).astype(float)
    labels = (rng.random(400) < 0.2).astype(int)
    table = pa.Table.from_batches(
        grow_trees(values, labels, class_weights, features, 3, np.array([5]), seed=1)
    )
    nodes = {node["node_id"]: node for node in table.to_pylist()}

    def impurity(mask: np.ndarray) -> float:
        neg, pos = np.bincount(labels[mask], minlength=2) * class_weights
        return 2 * neg * pos / (neg + pos) if mask.any() else 0.0

    def check_and_count_nodes(node: dict, mask: np.ndarray) -> int:
        splits = [column <= threshold for column in values.T for threshold in range(7)]
        best_gain = impurity(mask) - min(
            impurity(mask & split) + impurity(mask & ~split) for split in splits
        )
        if node["feature"] is None:
            neg, pos = np.bincount(labels[mask], minlength=2) * class_weights
            assert (best_gain, node["leaf_prob"]) == pytest.approx(
                (0, pos / (neg + pos)), abs=1e-9
            )
            return 1
        left = values[:, features.index(node["feature"])] <= node["threshold"]
        assert node["gain"] == pytest.approx(
            impurity(mask) - impurity(mask & left) - impurity(mask & ~left)
        )
        assert node["gain"] == pytest.approx(best_gain)
        children = (nodes[node["left_id"]], mask & left), (
            nodes[node["right_id"]],
            mask & ~left,
        )
        return 1 + sum(check_and_count_nodes(*child) for child in children)

    (root,) = [node for node in nodes.values() if node["is_root"]]
    assert check_and_count_nodes(root, np.full(400, True)) == len(table) > 100


def test_splits_separate_infinite_and_adjacent_floats():
    values = np.array(
        [
            [-np.inf, -np.inf],
            [1.0, np.inf],
            [np.nextafter(1, 2), np.inf],
            [np.inf, np.inf],
        ]
    )
    batches = grow_trees(
        values,
        np.array([0, 1, 0, 1]),
        (1.0, 1.0),
        ["a", "b"],
        2,
        np.array([1]),
        seed=-1,
    )
    trees = pack_trees(pa.Table.from_batches(batches), ["a", "b"])
    assert sorted(trees["leaf_prob"][trees["is_leaf"]]) == [0, 0, 1, 1]


def test_large_forest_does_not_run_one_job_per_tree_level(spark, training):
    assert count_spark_jobs(spark, lambda: fit_forest(training, FEATURES)) < 30


def test_task_parallel_forest_auc_is_comparable_to_mllib(spark, training, monkeypatch):
    test_df = make_noisy_windows(spark, 2, north=1_500)
    settings = ForestSettings(trees=40)
    parallel_forest = fit_forest(training, FEATURES, settings)
    assert sorted(
        root.tree_id for root in parallel_forest.nodes.filter("is_root").collect()
    ) == list(range(1, 41))
    monkeypatch.setattr("lanewatch.ml.training.MLLIB_ROWS", 6_000)
    forests = parallel_forest, fit_forest(training, FEATURES, settings)
    parallel_auc, mllib_auc = (
        brute_force_auc(predict_risk(forest, test_df).collect()) for forest in forests
    )
    assert parallel_auc > max(0.8, mllib_auc - 0.02)


def test_training_uses_all_rows_when_input_exceeds_rows_per_tree(spark):
    # `number` is the only feature of these synthetic windows, so a tree's thresholds reveal which rows it trained on.
    keys = "'north' AS camera_id", "'road' AS video_path", "id AS window_start_sec"
    df = spark.range(90).selectExpr(
        *keys, "int(id < 6) AS risk_label", "if(id < 6, 2 * id + 2, 0) AS number"
    )
    nodes = fit_forest(df, ["number"], ForestSettings(trees=6, rows_per_tree=10)).nodes
    assert sorted(node.threshold for node in nodes.filter("is_root").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert ForestSettings().rows_used(10**9) == 10**9


def test_subsamples_meet_label_quotas_and_cover_all_rows(spark, training):
    counts = Counter(row.risk_label for row in training.collect())
    plan = [(0, counts[0], 7, 1_000), (1, counts[1], 7, 300)]
    subsamples = stratified_subsamples(
        training, spark.createDataFrame(plan, ["risk_label", "rows", "shares", "quota"])
    )
    expected = [
        (subsample_id, label, quota)
        for subsample_id in range(7)
        for label, _, _, quota in plan
    ]
    assert_same_rows(subsamples.groupBy("share", "risk_label").count(), expected)
    assert subsamples.select("window_start_sec").distinct().count() == 6_000


def test_subsampled_forest_is_independent_of_partitioning_and_respects_max_training_rows(
    training,
):
    counts = Counter(row.risk_label for row in training.collect())
    settings = replace(SMALL_FOREST_SETTINGS, rows_per_tree=700)
    sample, _ = stratified_sample(training, (counts[0], counts[1]), 2_000)
    capped_forest = fit_forest(
        training, FEATURES, replace(settings, max_training_rows=2_000)
    )
    assert_same_rows(
        capped_forest.nodes,
        fit_forest(sample.repartition(5), FEATURES, settings).nodes,
        tolerance=0,
    )
