"""A generalised additive classifier with pairwise interactions.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
Features are binned. Cyclic boosting fits a shallow tree to each term in turn and adds it to that
term's lookup table. A sample's log odds are then a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 128
# Interaction tables merge this many adjacent bins of each feature into one.
_PAIR_STRIDE = 4
_TREE_DEPTH = 2
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A model with per-feature bin ``edges`` and a lookup table per main effect and interaction."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 8,
        n_rounds: int = 40,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With no training samples, the model always predicts a probability of 0.5.
        """
        quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
        edges = [
            np.unique(np.quantile(values, quantiles) if len(features) else [])
            for values in features.T
        ]
        model = cls(edges, np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), {})
        bins = model._binned(features)
        feature_indices = range(len(edges))
        model._boost(
            bins, labels, [(i,) for i in feature_indices], n_rounds, learning_rate
        )
        logits = model._log_odds(bins)

        def score_interaction(pair: tuple[int, ...]) -> float:
            return _fit_interaction_tree(
                _gradient_histograms(_cell_indices(bins, pair), pair, labels, logits)
            )[0]

        pairs = sorted(
            combinations(feature_indices, 2), key=score_interaction, reverse=True
        )[:n_pairs]
        model._boost(bins, labels, pairs, n_rounds, learning_rate)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        return _sigmoid(self._log_odds(self._binned(features)))

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                edges.searchsorted(values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        logits = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            logits += table.take(_cell_indices(bins, term))
        return logits

    def _boost(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        terms: list,
        n_rounds: int,
        learning_rate: float,
    ) -> None:
        logits = self._log_odds(bins)
        cells = {term: _cell_indices(bins, term) for term in terms}
        for term in terms * n_rounds:
            histograms = _gradient_histograms(cells[term], term, labels, logits)
            tree = (
                _fit_single_feature_tree(histograms)
                if len(term) == 1
                else _fit_interaction_tree(histograms)[1]
            )
            self.tables[term] = self.tables.get(term, 0) + learning_rate * tree
            logits += learning_rate * tree.take(cells[term])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _term_shape(term: tuple[int, ...]) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_BINS // _PAIR_STRIDE,) * 2


def _cell_indices(bins: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
    stride = 1 if len(term) == 1 else _PAIR_STRIDE
    return np.ravel_multi_index([bins[i] // stride for i in term], _term_shape(term))


def _gradient_histograms(
    cells: np.ndarray, term: tuple[int, ...], labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients and the Hessians of the log loss per cell of a term's table."""
    predicted = _sigmoid(logits)
    shape = _term_shape(term)
    derivatives = labels - predicted, predicted * (1 - predicted)
    return np.array(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _leaf_value(grad_stats: np.ndarray) -> np.ndarray:
    return grad_stats[0] / (grad_stats[1] + _L2_PENALTY)


def _leaf_gain(grad_stats: np.ndarray) -> np.ndarray:
    return grad_stats[0] * _leaf_value(grad_stats)


def _fit_single_feature_tree(
    histograms: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    total = histograms.sum(axis=1, keepdims=True)
    n_bins = histograms.shape[1]
    if depth == 0 or n_bins == 1:
        return np.repeat(_leaf_value(total), n_bins)
    left = histograms.cumsum(axis=1)[:, :-1]
    split = np.argmax(_leaf_gain(left) + _leaf_gain(total - left)) + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.hsplit(histograms, [split])
        ]
    )


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and cell values."""
    prefix = histograms.cumsum(axis=1).cumsum(axis=2)
    above = prefix[:, :, -1:]
    left = prefix[:, -1:, :]
    total = prefix[:, -1:, -1:]
    quadrants = np.stack(
        [prefix, above - prefix, left - prefix, total - above - left + prefix], 1
    )
    gains = _leaf_gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    values = _leaf_value(quadrants[:, :, row, column])
    return gains[row, column], values[2 * (rows > row) + (columns > column)]
