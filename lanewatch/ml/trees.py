"""Grow a subset of a forest's trees, level by level, on the rows assigned to one Spark task.

The algorithm follows MLlib: features are binned at weighted quantiles, and each node takes the split that most reduces
weighted Gini impurity over a random feature subset. A node becomes a leaf if it is pure, has no gain, or is at max depth.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
BINS = 32
# A node id stores its tree id in the upper bits.
NODE_BITS = 32
# Number of (row, tree) pairs per batch: enough to amortize NumPy's overhead, few enough to stay in the CPU cache.
_SAMPLES_PER_BATCH = 131_072


def _compute_bin_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``BINS - 1`` ascending thresholds between adjacent values, padded with infinity."""
    distinct, inverse = np.unique(values, return_inverse=True)
    cut_idx = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        cum_weights = np.cumsum(np.bincount(inverse, weights))
        cut_idx = np.unique(
            np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, BINS) / BINS
            ).clip(max=cut_idx[-1])
        )
    low = distinct[cut_idx]
    high = distinct[cut_idx + 1]
    with np.errstate(invalid="ignore"):
        midpoint = low / 2 + high / 2
    return np.append(
        np.where(midpoint < high, midpoint, low),
        np.full(BINS - 1 - len(cut_idx), np.inf),
    )


def _weighted_gini(
    negatives: np.ndarray, positives: np.ndarray, class_weights: Sequence[float]
) -> np.ndarray:
    """Return the Gini impurity for the given class counts, multiplied by their total weight."""
    return (
        negatives
        * positives
        / (
            negatives * (0.5 / class_weights[1])
            + positives * (0.5 / class_weights[0])
            + 1e-30
        )
    )


def _sample_features(
    rng: np.random.Generator, num_nodes: int, num_features: int, max_features: int
) -> np.ndarray:
    """Sample feature indices without replacement using Floyd's algorithm. Returns one column per node."""
    sampled = np.empty((max_features, num_nodes), np.intp)
    for i, max_idx in enumerate(range(num_features - max_features, num_features)):
        candidate = rng.integers(max_idx + 1, size=num_nodes)
        sampled[i] = np.where(
            (sampled[:i] == candidate).any(axis=0), max_idx, candidate
        )
    return sampled


def _grow_levels(
    bins: np.ndarray,
    labels: np.ndarray,
    class_weights: Sequence[float],
    bootstrap_counts: np.ndarray,
    max_features: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per level, each node's tree index, feature (-1 for a leaf), last left bin, and negative and positive counts.

    ``bootstrap_counts`` holds how often each tree sampled each row. A level contains both children of every split in
    the previous level, in order.
    """
    (node_idx, row_idx), tree_idx, num_features = (
        np.nonzero(bootstrap_counts),
        np.arange(len(bootstrap_counts)),
        bins.shape[1],
    )
    # A row's slot is its flat index into a (label, node) array.
    slot = labels[row_idx] * len(tree_idx) + node_idx
    offset = row_idx * num_features
    sample_counts = bootstrap_counts[node_idx, row_idx].astype(float)
    class_counts = np.bincount(slot, sample_counts, 2 * len(tree_idx)).reshape(2, -1)
    bins = bins.ravel()
    for _ in range(MAX_DEPTH):
        impure_nodes = np.flatnonzero(class_counts.all(axis=0))
        if not (num_nodes := len(impure_nodes)):
            break
        slot_map = np.full(class_counts.size + 1, -1)
        slot_map[np.append(impure_nodes, impure_nodes + len(tree_idx))] = np.arange(
            2 * num_nodes
        )
        slot = slot_map.take(slot)
        active = np.flatnonzero(slot >= 0)
        slot = slot.take(active)
        offset = offset.take(active)
        sample_counts = sample_counts.take(active)

        candidates = _sample_features(rng, num_nodes, num_features, max_features)
        left = np.empty((BINS, 2, max_features, num_nodes), np.float32)
        for i, candidate in enumerate(np.tile(candidates, 2)):
            hist_idx = (
                bins.take(offset + candidate.take(slot)) * np.intp(2 * num_nodes) + slot
            )
            left[:, :, i] = np.bincount(
                hist_idx, sample_counts, BINS * 2 * num_nodes
            ).reshape(BINS, 2, num_nodes)
        for i in range(1, BINS):
            left[i] += left[i - 1]
        right = left[-1] - left
        child_impurity = _weighted_gini(
            left[:, 0], left[:, 1], class_weights
        ) + _weighted_gini(right[:, 0], right[:, 1], class_weights)
        best_bin, best_idx = np.divmod(
            child_impurity.reshape(-1, num_nodes).argmin(axis=0), max_features
        )
        best_feature = candidates[best_idx, np.arange(num_nodes)]
        left_counts = left[best_bin, :, best_idx, np.arange(num_nodes)].T
        right_counts = class_counts[:, impure_nodes] - left_counts
        has_gain = left_counts[0] * right_counts[1] != left_counts[1] * right_counts[0]

        split_nodes = impure_nodes[has_gain]
        feature_idx = np.full(len(tree_idx), -1)
        split_bin = np.zeros(len(tree_idx), np.intp)
        feature_idx[split_nodes], split_bin[split_nodes] = (
            best_feature[has_gain],
            best_bin[has_gain],
        )
        yield tree_idx, feature_idx, split_bin, *class_counts
        goes_right = bins.take(offset + np.tile(best_feature, 2).take(slot)) > np.tile(
            best_bin.astype(np.uint8), 2
        ).take(slot)
        child_slots = np.full((2 * num_nodes, 2), -1)
        child_slots[np.tile(has_gain, 2)] = np.arange(4 * len(split_nodes)).reshape(
            -1, 2
        )
        slot = child_slots.take(2 * slot + goes_right)
        tree_idx = np.repeat(tree_idx[split_nodes], 2)
        class_counts = np.stack(
            [left_counts[:, has_gain], right_counts[:, has_gain]], axis=2
        ).reshape(2, -1)
    yield tree_idx, np.full(len(tree_idx), -1), np.zeros(
        len(tree_idx), np.intp
    ), *class_counts


def _levels_to_nodes(
    levels: Iterator[tuple],
    tree_ids: np.ndarray,
    features: Sequence[str],
    thresholds: np.ndarray,
    class_weights: Sequence[float],
) -> pa.RecordBatch:
    tree_idx, feature_idx, split_bin, negatives, positives = map(
        np.concatenate, zip(*levels)
    )
    is_leaf = feature_idx < 0
    tree_order = np.argsort(tree_idx, kind="stable")
    impurity = _weighted_gini(negatives, positives, class_weights)
    left = np.where(is_leaf, 0, len(tree_ids) + 2 * np.cumsum(~is_leaf) - 2)
    right = left + ~is_leaf
    node_id = tree_ids[tree_idx] << NODE_BITS
    node_id[tree_order] += np.concatenate(
        [np.arange(size) for size in np.bincount(tree_idx)]
    )
    nodes = {
        "node_id": node_id,
        "tree_id": tree_ids[tree_idx],
        "is_root": np.arange(len(tree_idx)) < len(tree_ids),
        "feature": pa.array(features).take(pa.array(feature_idx, mask=is_leaf)),
        "threshold": pa.array(thresholds[feature_idx, split_bin], mask=is_leaf),
        "left_id": pa.array(node_id[left], mask=is_leaf),
        "right_id": pa.array(node_id[right], mask=is_leaf),
        "leaf_prob": pa.array(
            positives
            * class_weights[1]
            / (negatives * class_weights[0] + positives * class_weights[1]),
            mask=~is_leaf,
        ),
        "gain": pa.array(impurity - impurity[left] - impurity[right], mask=is_leaf),
    }
    return pa.record_batch(nodes).take(tree_order)


def grow_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    class_weights: Sequence[float],
    features: Sequence[str],
    max_features: int,
    tree_ids: np.ndarray,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Grow trees in batches and yield their nodes, with the ``FOREST_NODES`` columns and each split's ``gain``.

    ``feature_matrix`` has one column per feature, of which each node considers ``max_features``. ``class_weights`` is
    indexed by label. The bootstrap is balanced: every row is sampled equally often across the trees, so none is unused.
    """
    rng = np.random.default_rng([seed % 2**64, int(tree_ids[0])])
    num_rows = len(labels)
    labels, row_weights = labels.astype(np.intp), np.take(class_weights, labels)
    thresholds = np.array(
        [_compute_bin_thresholds(column, row_weights) for column in feature_matrix.T]
    )
    bins = np.column_stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(thresholds, feature_matrix.T)
        ]
    )
    samples = np.tile(np.arange(num_rows, dtype=np.int32), (len(tree_ids), 1))
    rng.shuffle(samples.reshape(-1))
    batch_size = max(1, _SAMPLES_PER_BATCH // num_rows)
    for start in range(0, len(tree_ids), batch_size):
        bootstrap_counts = np.array(
            [
                np.bincount(sample, minlength=num_rows)
                for sample in samples[start : start + batch_size]
            ]
        )
        levels = _grow_levels(
            bins, labels, class_weights, bootstrap_counts, max_features, rng
        )
        yield _levels_to_nodes(
            levels,
            tree_ids[start : start + batch_size],
            features,
            thresholds,
            class_weights,
        )
