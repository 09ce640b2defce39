"""Tests for the compact forest representation that tasks store and traverse."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.ml.forest import Forest
from lanewatch.ml.routes import SCORING_BATCH_ROWS, RoutingTable
from lanewatch.ml.scoring import make_scorer, pack_trees
from lanewatch.ml.trees import grow_trees

FEATURE_NAMES = ("a", "b", "c", "d")


def train_trees_on_noise(share_risky: float) -> pa.Table:
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, len(FEATURE_NAMES)))
    labels = rng.random(2_000) < share_risky
    return pa.Table.from_batches(
        grow_trees(
            features,
            labels.astype(int),
            (1.0, 3.0),
            FEATURE_NAMES,
            2,
            np.arange(1, 8),
            seed=1,
        )
    )


def reference_leaf_sum(trees: dict, row: np.ndarray) -> float:
    total = 0.0
    for node in trees["roots"]:
        while not trees["is_leaf"][node]:
            node = trees["children"][
                2 * node + (row[trees["feature"][node]] > trees["threshold"][node])
            ]
        total += trees["leaf_prob"][node]
    return total


@pytest.mark.parametrize("share_risky", [0.3, 0.0])
def test_leaf_sum_matches_reference_traversal(share_risky):
    rng = np.random.default_rng(1)
    trees = pack_trees(train_trees_on_noise(share_risky), FEATURE_NAMES)
    node_count = len(trees["is_leaf"])
    edge_values = [-np.inf, -0.0, 0.0, np.inf]
    trees["threshold"] = np.where(
        rng.random(node_count) < 0.05,
        rng.choice(edge_values, node_count),
        trees["threshold"],
    )
    trees["leaf_prob"] = rng.random(node_count).round(2)
    thresholds = np.unique(
        np.append(trees["threshold"][~trees["is_leaf"]], edge_values)
    )
    boundary_values = np.concatenate(
        [
            thresholds,
            np.nextafter(thresholds, np.inf),
            np.nextafter(thresholds, -np.inf),
        ]
    )
    features = rng.choice(boundary_values, (SCORING_BATCH_ROWS + 3, len(FEATURE_NAMES)))
    assert RoutingTable(trees, len(FEATURE_NAMES)).leaf_sum(features).tolist() == [
        reference_leaf_sum(trees, row) for row in features
    ]


def test_broadcast_size_is_under_ten_bytes_per_node(spark, monkeypatch):
    nodes = train_trees_on_noise(0.3)
    broadcast_sizes = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(pickle.dumps(value))),
    )
    make_scorer(Forest(spark.createDataFrame(nodes), FEATURE_NAMES))
    assert 0 < sum(broadcast_sizes) < 10 * len(nodes)
