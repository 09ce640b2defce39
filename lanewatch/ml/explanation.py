"""Explain a window's risk score as the mean risk plus contributions from flow, speed and occupancy.

A *coalition* is a set of signals, and its *value* is the forest's predicted probability when only their features are
known. A split on any other feature averages its two branches, weighted by the fraction of input windows that take each.
A signal's effect is its exact Shapley value, so the effects sum to the window's probability minus the mean.

This takes two passes over the windows, neither of which shuffles them: the first counts the windows at each split, and
the second computes all coalition values in a single tree traversal.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import ModelError
from lanewatch.functions.numeric import total
from lanewatch.ml.forest import Forest
from lanewatch.ml.scoring import NODES_PER_GROUP, Trees, make_scorer, pack_trees
from lanewatch.operators.features import feature_array
from lanewatch.schemas import FOREST_NODES, SIGNAL_NAMES
from lanewatch.storage import materialize

_SIGNALS = range(len(SIGNAL_NAMES))
_COALITIONS = [
    members
    for size in range(len(_SIGNALS) + 1)
    for members in combinations(_SIGNALS, size)
]
# Number of (node, window) pairs to process per chunk.
_MAX_CHUNK_CELLS = 4_000_000


def _map_features_to_signals(feature_cols: Sequence[str]) -> np.ndarray:
    """Return the signal index of each feature, matched by name prefix."""
    signal_indices = [
        next((i for i in _SIGNALS if feature.startswith(SIGNAL_NAMES[i])), None)
        for feature in feature_cols
    ]
    if None in signal_indices:
        raise ModelError(
            f"The feature {feature_cols[signal_indices.index(None)]} belongs to none of {', '.join(SIGNAL_NAMES)}"
        )
    return np.array(signal_indices)


def _chunk_features(trees: Trees, features: pa.Array) -> list[np.ndarray]:
    """Split a batch of feature vectors into matrices of bounded size, with one column per window."""
    values = pc.list_flatten(features).to_numpy().reshape(len(features), -1).T
    return np.array_split(
        values,
        min(
            math.ceil(len(features) * len(trees["is_leaf"]) / _MAX_CHUNK_CELLS),
            len(features),
        ),
        axis=1,
    )


def _compute_branch_counts(trees: Trees, feature_matrix: np.ndarray) -> np.ndarray:
    """Count the windows that take each branch during normal scoring. Node ``n`` has branches ``2n`` and ``2n + 1``."""
    branches = [np.zeros(0, dtype=int)]
    num_windows = feature_matrix.shape[1]
    node_idx = np.repeat(trees["roots"], num_windows)
    window_idx = np.tile(np.arange(num_windows), len(trees["roots"]))
    while (is_split := ~trees["is_leaf"][node_idx]).any():
        node_idx = node_idx[is_split]
        window_idx = window_idx[is_split]
        branches.append(
            2 * node_idx
            + (
                feature_matrix[trees["feature"][node_idx], window_idx]
                > trees["threshold"][node_idx]
            )
        )
        node_idx = trees["children"][branches[-1]]
    return np.bincount(np.concatenate(branches), minlength=len(trees["children"]))


def _compute_branch_fractions(
    features_df: DataFrame, trees_bc: Broadcast
) -> np.ndarray:
    """Compute the fraction of windows going left and right at each split, or 0.5 each if no window reaches it."""

    def count_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trees_bc.value["children"]), dtype=np.int64)
        for batch in batches:
            for chunk in _chunk_features(trees_bc.value, batch[0]):
                counts += _compute_branch_counts(trees_bc.value, chunk)
        yield pa.record_batch(
            {"branch": np.flatnonzero(counts), "windows": counts[counts > 0]}
        )

    totals = (
        features_df.mapInArrow(count_branches, "branch long, windows long")
        .groupBy("branch")
        .sum("windows")
        .toArrow()
    )
    counts = np.zeros((len(trees_bc.value["is_leaf"]), 2))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[~counts.any(axis=1)] = 1
    return counts / counts.sum(axis=1, keepdims=True)


def _compute_coalition_values(
    trees: Trees, branch_fractions: np.ndarray, feature_matrix: np.ndarray
) -> np.ndarray:
    """Compute each coalition's value for each window, summed over the trees.

    Each path tracks two things per signal: a mask of the windows that satisfy that signal's splits, and a weight equal
    to the product of those splits' branch fractions. A leaf's contribution uses the masks for signals in the coalition
    and the weights for all other signals.
    """
    node_idx = trees["roots"]
    coalition_values = np.zeros((len(_COALITIONS), feature_matrix.shape[1]))
    masks = np.ones((len(_SIGNALS), len(node_idx), feature_matrix.shape[1]), bool)
    weights = np.ones((len(_SIGNALS), len(node_idx)))
    while len(node_idx):
        is_leaf = trees["is_leaf"][node_idx]
        leaf_masks = masks[:, is_leaf]
        leaf_weights = weights[:, is_leaf]
        leaf_prob = trees["leaf_prob"][node_idx[is_leaf]]
        for value, coalition in zip(coalition_values, map(list, _COALITIONS)):
            value += (
                leaf_prob * np.delete(leaf_weights, coalition, axis=0).prod(axis=0)
            ) @ leaf_masks[coalition].all(axis=0)
        split_nodes = node_idx[~is_leaf]
        parent_idx = np.tile(np.flatnonzero(~is_leaf), 2)
        goes_right = (
            feature_matrix[trees["feature"][split_nodes]]
            > trees["threshold"][split_nodes, None]
        )
        update_idx = trees["signal"][node_idx[parent_idx]], np.arange(len(parent_idx))
        masks = masks[:, parent_idx]
        weights = weights[:, parent_idx]
        masks[update_idx] &= np.vstack([~goes_right, goes_right])
        weights[update_idx] *= branch_fractions[split_nodes].T.ravel()
        node_idx = trees["children"].reshape(-1, 2)[split_nodes].T.ravel()
    return coalition_values.T


def _coalition_values_column(
    nodes_df: DataFrame, feature_cols: Sequence[str], windows_df: DataFrame
) -> Column:
    """Build a column that applies :func:`_compute_coalition_values` to each window for a size-limited group of trees.

    Branch fractions are computed from all of ``windows_df``.
    """
    sc = windows_df.sparkSession.sparkContext
    packed_trees = pack_trees(nodes_df.toArrow(), feature_cols)
    trees_bc = sc.broadcast(
        packed_trees
        | {"signal": _map_features_to_signals(feature_cols)[packed_trees["feature"]]}
    )
    fractions_bc = sc.broadcast(
        _compute_branch_fractions(
            windows_df.select(feature_array(feature_cols).alias("features")), trees_bc
        )
    )

    @F.arrow_udf("array<double>")
    def coalition_values_udf(batch: pa.Array) -> pa.Array:
        values = np.vstack(
            [
                _compute_coalition_values(trees_bc.value, fractions_bc.value, chunk)
                for chunk in _chunk_features(trees_bc.value, batch)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(_COALITIONS), dtype=np.int32),
            values.ravel(),
        )

    return coalition_values_udf(feature_array(feature_cols))


def _shapley_value(values: Column, signal: int) -> Column:
    def compute_contribution(coalition: tuple[int, ...]) -> Column:
        weight = math.factorial(len(coalition)) * math.factorial(
            len(_SIGNALS) - len(coalition) - 1
        )
        return weight * (
            values[_COALITIONS.index(tuple(sorted((*coalition, signal))))]
            - values[_COALITIONS.index(coalition)]
        )

    return total(
        compute_contribution(coalition)
        for coalition in _COALITIONS
        if signal not in coalition
    ) / math.factorial(len(_SIGNALS))


def explain_risk(
    forest: Forest, windows_df: DataFrame, nodes_per_group: int = NODES_PER_GROUP
) -> DataFrame:
    """Score windows and add ``base_prob`` (their mean risk) and a ``<signal>_effect`` column for each signal.

    ``windows_df`` must be deduplicated and materialized. Coalition values are additive across trees, so a large forest
    is broadcast sequentially in groups of about ``nodes_per_group`` nodes.
    """
    if forest.keys:
        raise ModelError("Ratings can be explained for a single forest only")
    score = make_scorer(forest)
    num_groups = math.ceil(forest.nodes.count() / nodes_per_group)
    nodes_df = forest.nodes.select(
        *FOREST_NODES.names, F.pmod(F.xxhash64("tree_id"), num_groups).alias("group")
    )
    tree_counts = dict(nodes_df.filter("is_root").groupBy("group").count().collect())
    summed_df = windows_df.withColumn(
        "_worths", F.array_repeat(F.lit(0.0), len(_COALITIONS))
    )
    for i, group in enumerate(sorted(tree_counts)):
        group_values = _coalition_values_column(
            nodes_df.filter(F.col("group") == group), forest.features, windows_df
        )
        summed_df = (materialize(summed_df) if i else summed_df).withColumn(
            "_more", group_values
        )
        summed_df = summed_df.withColumn(
            "_worths", F.zip_with("_worths", "_more", lambda a, b: a + b)
        ).drop("_more")
    coalition_values = F.col("_worths")
    num_trees = sum(tree_counts.values())
    effects = {
        f"{SIGNAL_NAMES[signal]}_effect": _shapley_value(coalition_values, signal)
        / num_trees
        for signal in _SIGNALS
    }
    return (
        score(summed_df)
        .withColumns({"base_prob": coalition_values[0] / num_trees, **effects})
        .drop("_worths")
    )
