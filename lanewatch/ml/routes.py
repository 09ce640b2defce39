"""Checked trees in the form in which a task walks them: one whole number for each branch.

A branch's number describes the node that it leads to. From the top, its bits hold the place of that node's left branch,
a bias, and its feature. A value is replaced by how many of its feature's thresholds lie below it. Added to the bias,
that count carries over into the place exactly if the value exceeds the node's threshold, and so selects the right
branch. A leaf has no bias, and leads to itself. Leaves with equal probabilities share a place.
"""

from collections.abc import Mapping

import numpy as np

# How many rows, and how many (row, tree) pairs, descend together: enough to hide NumPy's overhead, few enough that
# they and their trees stay in cache.
SCORING_BATCH_ROWS = 4_096
_TRAVERSALS_PER_BATCH = 16_384
# How many levels they descend before those that have reached a leaf are taken out.
_STRIDE = 6


class RoutingTable:
    """The branches of packed trees that split on ``width`` features."""

    def __init__(self, trees: Mapping[str, np.ndarray], width: int):
        is_leaf = trees["is_leaf"]
        feature = trees["feature"]
        place, rank = np.zeros((2, len(is_leaf)), np.int64)
        self.leaf_prob, place[is_leaf] = np.unique(
            trees["leaf_prob"][is_leaf], return_inverse=True
        )
        place[~is_leaf] = len(self.leaf_prob) + 2 * np.arange(
            np.count_nonzero(~is_leaf)
        )
        self.thresholds = []
        for number in range(width):
            splits = np.flatnonzero(~is_leaf & (feature == number))
            distinct, rank[splits] = np.unique(
                trees["threshold"][splits], return_inverse=True
            )
            self.thresholds.append(distinct)
        self.feature_bits, self.rank_bits = (
            width.bit_length(),
            max(map(len, self.thresholds), default=0).bit_length(),
        )
        bias = np.where(is_leaf, 0, 2**self.rank_bits - 1 - rank)
        nodes = (place << self.rank_bits | bias) << self.feature_bits | feature
        leaves = np.arange(len(self.leaf_prob)) << (self.rank_bits + self.feature_bits)
        self.roots = nodes[trees["roots"]]
        self.branches = np.append(
            leaves, nodes[trees["children"].reshape(-1, 2)[~is_leaf]]
        )

    def leaf_sum(self, values: np.ndarray) -> np.ndarray:
        """Each row's sum of the leaves it reaches. Trees are added in order, so batching never changes a bit of it."""
        total = np.zeros(len(values))
        for first in range(0, len(values), SCORING_BATCH_ROWS):
            rows = slice(first, first + SCORING_BATCH_ROWS)
            ranks = self._ranks(values[rows])
            together = _TRAVERSALS_PER_BATCH // len(ranks)
            for tree in range(0, len(self.roots), together):
                for leaves in self._leaves(ranks, self.roots[tree : tree + together]):
                    total[rows] += self.leaf_prob.take(leaves)
        return total

    def _ranks(self, values: np.ndarray) -> np.ndarray:
        ranks = np.zeros((len(values), max(len(self.thresholds), 1)), np.int64)
        for number, thresholds in enumerate(self.thresholds):
            ranks[:, number] = np.searchsorted(thresholds, values[:, number])
        return ranks << self.feature_bits

    def _leaves(self, ranks: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """For each of some trees, the place of the leaf that each row reaches."""
        feature_mask = 2**self.feature_bits - 1
        shift = self.rank_bits + self.feature_bits
        node = np.repeat(roots, len(ranks))
        offset = np.tile(np.arange(0, ranks.size, ranks.shape[1]), len(roots))
        reached = np.empty_like(node)
        walking = np.arange(len(node))
        ranks = ranks.ravel()
        while len(node):
            for _ in range(_STRIDE):
                cell = node & feature_mask
                cell += offset
                # No index is out of range, and this mode is the cheapest.
                node += ranks.take(cell, mode="wrap")
                node >>= shift
                node = self.branches.take(node, mode="wrap")
            reached[walking] = node
            going = np.flatnonzero(node >= len(self.leaf_prob) << shift)
            walking = walking.take(going)
            node = node.take(going)
            offset = offset.take(going)
        return (reached >> shift).reshape(len(roots), -1)
