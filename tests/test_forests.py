from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lanewatch.errors import InputError, ModelError
from lanewatch.ml.camera_forests import fit_camera_forests
from lanewatch.ml.forest import (
    Forest,
    load_model,
    publish_model,
    save_model,
    top_importances,
)
from lanewatch.ml.scoring import make_scorer, predict_risk
from lanewatch.ml.splits import stratified_sample
from lanewatch.ml.training import ForestSettings, fit_forest
from lanewatch.schemas import FOREST_NODES, WINDOW_KEY
from tests.support import assert_same_rows, brute_force_auc

FEATURES = ("speed", "noise", "constant", "lanes")
SMALL_FOREST_SETTINGS = ForestSettings(trees=12)
STUMP = [
    (1, 1, True, "speed", 50.0, 2, 3, None),
    (2, 1, False, None, None, None, None, 0.9),
    (3, 1, False, None, None, None, None, 0.2),
]


def windows(spark, seed: int, **rows_per_camera: int):
    """Generate synthetic windows. Slow traffic is risky on camera ``north``; fast traffic is risky on the others."""
    rows = []
    for camera, count in rows_per_camera.items():
        rng = np.random.default_rng([seed, len(camera), count])
        for n, (speed, noise) in enumerate(rng.uniform(0, 100, (count, 2)).tolist()):
            label = speed < 25 if camera == "north" else speed > 75
            rows.append((camera, "road", n, int(label), speed, noise, 1.0, n % 3))
    schema = (
        "camera_id string, video_path string, window_start_sec long, risk_label int"
    )
    return spark.createDataFrame(
        rows, f"{schema}, speed double, noise double, constant double, lanes int"
    )


@pytest.fixture(scope="module")
def training(spark):
    return windows(spark, 1, north=300).cache()


@pytest.fixture(scope="module")
def unseen(spark):
    return windows(spark, 2, north=200, east=200, newcomer=5).cache()


@pytest.fixture(scope="module")
def forest(training):
    return fit_forest(training, FEATURES, SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def mllib_model(forest):
    return RandomForestClassificationModel.load(
        forest.nodes.inputFiles()[0].rsplit("/data/", 1)[0]
    )


def test_value_equal_to_threshold_goes_left_and_leaves_are_averaged(spark):
    nodes_df = spark.createDataFrame(
        [*STUMP, (9, 2, True, None, None, None, None, 0.7)], FOREST_NODES
    )
    scored_df = predict_risk(
        Forest(nodes_df, ("speed",)),
        spark.createDataFrame([(50.0,), (50.5,), (None,)], "speed double"),
    )
    assert_same_rows(
        scored_df,
        [(50.0, 0.8, 1, "High"), (50.5, 0.45, 0, "Medium"), (None, 0.8, 1, "High")],
    )


INVALID_FORESTS = {
    "has no trees": [],
    "exactly one root": [(1, 1, False, *STUMP[0][3:]), *STUMP[1:]],
    "have exactly one root": [*STUMP, (4, 1, True, None, None, None, None, 0.5)],
    "lacks a child": STUMP[:2],
    "Tree 1 of the forest lacks a child": [*STUMP[:2], (3, 2, True, *STUMP[2][3:])],
    "lacks a threshold": [(1, 1, True, "speed", None, 2, 3, None), *STUMP[1:]],
    "lacks a leaf_prob": [*STUMP[:2], (*STUMP[2][:-1], None)],
    "unknown feature": [(1, 1, True, "colour", 50.0, 2, 3, None), *STUMP[1:]],
    "has a cycle": [*STUMP[:2], (3, 1, False, "speed", 70.0, 2, 1, None)],
}


@pytest.mark.parametrize("fault", INVALID_FORESTS)
def test_rejects_invalid_forest_before_scoring(spark, fault):
    with pytest.raises(ModelError, match=fault):
        make_scorer(
            Forest(
                spark.createDataFrame(INVALID_FORESTS[fault], FOREST_NODES), ("speed",)
            )
        )


def test_rejects_invalid_forest_too_large_to_broadcast(spark, unseen):
    scorer = make_scorer(
        Forest(
            spark.createDataFrame(INVALID_FORESTS["has a cycle"], FOREST_NODES),
            ("speed",),
        ),
        max_nodes=1,
    )
    with pytest.raises(PythonException, match="has a cycle"):
        scorer(unseen).collect()


def test_rejects_input_with_missing_feature_column(forest, unseen):
    with pytest.raises(InputError, match="lanes"):
        predict_risk(forest, unseen.drop("lanes"))


def test_node_table_scores_match_mllib(forest, mllib_model, unseen):
    scored_df = mllib_model.transform(
        unseen.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    expected_df = scored_df.select(*WINDOW_KEY, vector_to_array("probability")[1])
    assert_same_rows(
        predict_risk(forest, unseen).select(*WINDOW_KEY, "risk_prob"), expected_df
    )


def test_feature_importances_match_mllib(forest, mllib_model):
    ranked = sorted(
        zip(FEATURES, mllib_model.featureImportances.toArray().tolist()),
        key=lambda pair: -pair[1],
    )
    assert (ranked[0][0], ranked[-1]) == ("speed", ("constant", 0))
    assert_same_rows(
        top_importances(forest, 3),
        [(rank, *pair) for rank, pair in enumerate(ranked[:3], 1)],
    )


def test_distributed_scoring_matches_broadcast_scoring(forest, unseen):
    assert_same_rows(
        make_scorer(forest, max_nodes=40, rows_per_group=150)(unseen),
        predict_risk(forest, unseen),
    )


def test_fit_is_independent_of_row_order_and_partitioning(forest, training):
    assert_same_rows(
        fit_forest(
            training.orderBy("noise").repartition(5), FEATURES, SMALL_FOREST_SETTINGS
        ).nodes,
        forest.nodes,
        tolerance=0,
    )


def test_batched_fits_merge_into_one_forest_of_distinct_trees(training, monkeypatch):
    monkeypatch.setattr("lanewatch.ml.training.ROWS_TIMES_TREES_PER_FIT", 8_000)
    roots = (
        fit_forest(training, FEATURES, ForestSettings(trees=70))
        .nodes.filter("is_root")
        .collect()
    )
    assert sorted(root.tree_id for root in roots) == list(range(1, 71))
    root_gains = [root.gain for root in roots if root.gain]
    assert len(set(root_gains)) > 0.7 * len(root_gains)


@pytest.fixture(scope="module")
def many_windows(spark):
    """Generate windows with exactly one positive label, which only a single-row leaf can isolate."""
    keys = "'north' AS camera_id", "'road' AS video_path", "id AS window_start_sec"
    features = "id % 2 AS a", "int(id % 2 = 0 AND id > 0) AS b"
    return spark.range(120_000).selectExpr(
        *keys, "int(id = 0) AS risk_label", *features
    )


def test_large_training_set_yields_fully_grown_trees_regardless_of_shuffle_partitions(
    spark, many_windows
):
    nodes_df = fit_forest(many_windows, ["a", "b"] * 2, SMALL_FOREST_SETTINGS).nodes
    assert nodes_df.filter("leaf_prob = 1").count()
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert_same_rows(
            fit_forest(many_windows, ["a", "b"] * 2, SMALL_FOREST_SETTINGS).nodes,
            nodes_df,
            tolerance=0,
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_max_training_rows_preserves_class_ratio(training, many_windows):
    label_counts = Counter(row.risk_label for row in training.collect())
    sample_df, (num_negative, num_positive) = stratified_sample(
        training, (label_counts[0], label_counts[1]), 100
    )
    assert Counter(row.risk_label for row in sample_df.collect()) == {
        0: num_negative,
        1: num_positive,
    }
    assert (num_negative + num_positive, num_positive) == (
        100,
        round(label_counts[1] / 3),
    )
    capped_forest = fit_forest(
        training, FEATURES, replace(SMALL_FOREST_SETTINGS, max_training_rows=100)
    )
    assert_same_rows(
        capped_forest.nodes,
        fit_forest(sample_df, FEATURES, SMALL_FOREST_SETTINGS).nodes,
        tolerance=0,
    )
    assert stratified_sample(many_windows, (119_999, 1), 10)[1] == (9, 1)


def test_load_model_ignores_partially_published_version(spark, forest, folder):
    publish_model(
        Forest(spark.createDataFrame(STUMP, FOREST_NODES), ("speed",)), folder
    )
    Path(folder, "version-000002/nodes").mkdir(parents=True)
    assert load_model(spark, folder).features == ("speed",)
    publish_model(forest, folder)
    assert load_model(spark, folder).features == FEATURES


def test_save_model_overwrites_previous_model_and_preserves_scores(
    spark, forest, unseen, folder
):
    with pytest.raises(FileNotFoundError, match="No model"):
        load_model(spark, folder)
    save_model(Forest(spark.createDataFrame(STUMP, FOREST_NODES), ("speed",)), folder)
    save_model(forest, folder)
    loaded_forest = load_model(spark, folder)
    assert loaded_forest.features == FEATURES
    assert_same_rows(
        predict_risk(loaded_forest, unseen),
        predict_risk(forest, unseen.repartition(3)),
        tolerance=0,
    )


def test_camera_forests_learn_camera_specific_rules(spark, unseen, folder):
    save_model(
        fit_camera_forests(
            windows(spark, 1, north=300, east=150), FEATURES, SMALL_FOREST_SETTINGS
        ),
        folder,
    )
    scored_rows = predict_risk(load_model(spark, folder), unseen).collect()
    for camera in ("north", "east"):
        assert (
            brute_force_auc([row for row in scored_rows if row.camera_id == camera])
            > 0.97
        )
    assert [row.risk_class for row in scored_rows if row.camera_id == "newcomer"] == [
        None
    ] * 5


def test_camera_forest_matches_standalone_fit(spark, forest):
    camera_forests = fit_camera_forests(
        windows(spark, 1, east=150, north=300).repartition(3),
        FEATURES,
        SMALL_FOREST_SETTINGS,
    )
    assert_same_rows(
        camera_forests.nodes.filter("camera_id = 'north'").drop("camera_id"),
        forest.nodes,
        tolerance=0,
    )
