"""Array-based isolation forest (Liu, Ting and Zhou, 2008) with vectorized batch scoring."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * float(np.sum(1 / np.arange(2, n_rows + 1)))


class IsolationForest(NamedTuple):
    """Arrays with a row per tree and a column per node; node ``i`` has children ``2i``, ``2i + 1``.

    Traversal continues left past a leaf, so every sample takes the same number of steps. ``paths``
    stores each leaf's path length, normalized by the expected length, at the final node reached.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    def anomaly_scores(self, rows: np.ndarray) -> np.ndarray:
        """Score each row from 0 to 1: 0.5 for an average path length, higher for shorter paths."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)[:, None]
        row_indices = np.arange(len(rows))
        nodes = np.ones((n_trees, len(rows)), np.int64)
        for _ in range(n_nodes.bit_length() - 2):
            goes_right = (
                rows[row_indices, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
            nodes = 2 * nodes + goes_right
        return 2 ** -self.paths[trees, nodes].mean(axis=0)


def fit_forest(
    rows: np.ndarray, n_trees: int, tree_rows: int, seed: int = 0
) -> IsolationForest:
    """Fit each tree on ``tree_rows`` sampled rows. With fewer than two, nothing is anomalous."""
    rng = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(rows))
    max_depth = max(tree_rows - 1, 0).bit_length()
    shape = (n_trees, 2 ** (max_depth + 1))
    forest = IsolationForest(
        np.zeros(shape, np.int16), np.full(shape, np.inf), np.ones(shape)
    )

    def split_node(tree: int, node: int, samples: np.ndarray) -> None:
        depth = node.bit_length() - 1
        mins = samples.min(axis=0)
        maxs = samples.max(axis=0)
        varying_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(varying_features):
            path_length = depth + expected_path_length(len(samples))
            forest.paths[tree, node << (max_depth - depth)] = (
                path_length / expected_path_length(tree_rows)
            )
            return
        feature = varying_features[rng.integers(len(varying_features))]
        low, high = mins[feature], maxs[feature]
        threshold = min(rng.uniform(low, high), np.nextafter(high, low))
        forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
        split_node(tree, 2 * node, samples[samples[:, feature] <= threshold])
        split_node(tree, 2 * node + 1, samples[samples[:, feature] > threshold])

    for tree in range(n_trees if max_depth else 0):
        split_node(tree, 1, rows[rng.choice(len(rows), tree_rows, replace=False)])
    return forest
