"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as arrays indexed by ``[tree, node]``.

    The root is node 1, and node n has children 2n and 2n + 1. ``low`` and ``high`` are the minimum
    and maximum training values of a node's split ``feature``. ``rest`` is the expected remaining
    path length at a leaf, and NaN for internal nodes.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    rows_per_tree: int

    @classmethod
    def fit(
        cls, rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on a random subsample of ``rows_per_tree`` rows of the feature matrix."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(rows))
        last_level_start = 2 ** math.ceil(math.log2(max(rows_per_tree, 1)))
        feature = np.zeros((n_trees, 2 * last_level_start), np.int64)
        split, low, high, remaining_length = (
            np.full(feature.shape, np.nan) for _ in range(4)
        )
        for tree in range(n_trees):
            stack = [(1, rows[rng.choice(len(rows), rows_per_tree, replace=False)])]
            while stack:
                node, samples = stack.pop()
                splittable_features = np.flatnonzero(
                    (samples != samples[:1]).any(axis=0)
                )
                index = tree, node
                if node >= last_level_start or not len(splittable_features):
                    remaining_length[index] = _mean_path_length(len(samples))
                    continue
                feature[index] = rng.choice(splittable_features)
                values = samples[:, feature[index]]
                low[index], high[index] = values.min(), values.max()
                split[index] = rng.uniform(low[index], high[index])
                right_mask = values > split[index]
                stack += [
                    (2 * node, samples[~right_mask]),
                    (2 * node + 1, samples[right_mask]),
                ]
        return cls(feature, split, low, high, remaining_length, rows_per_tree)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: 0.5 or less for inliers, and up to 1 for outliers."""
        n_trees = len(self.feature)
        mean_length = (
            sum(self._path_lengths(tree, rows) for tree in range(n_trees)) / n_trees
        )
        return 2 ** (-mean_length / max(_mean_path_length(self.rows_per_tree), 1))

    def _path_lengths(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's expected path length as if it were in the tree's training sample.

        A value outside a node's bounds would have widened them, and the split would have isolated
        it with probability equal to its distance from the bounds divided by the widened range.
        Rows further out of range therefore get shorter paths.
        """
        lengths = np.zeros(len(rows))
        active_rows = np.arange(len(rows))
        nodes = np.ones(len(rows), int)
        survival_prob = 1 + lengths
        while len(active_rows):
            remaining_length = self.rest[tree, nodes]
            is_internal = np.isnan(remaining_length)
            lengths[active_rows] += survival_prob * np.where(
                is_internal, 1, remaining_length
            )
            active_rows = active_rows[is_internal]
            nodes = nodes[is_internal]
            survival_prob = survival_prob[is_internal]
            values = rows[active_rows, self.feature[tree, nodes]]
            low = self.low[tree, nodes]
            high = self.high[tree, nodes]
            survival_prob *= (high - low) / (
                np.maximum(high, values) - np.minimum(low, values)
            )
            nodes = 2 * nodes + (values > self.split[tree, nodes])
        return lengths


def _mean_path_length(n_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a random binary search tree."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))
