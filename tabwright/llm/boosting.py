"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row, in heap order. Values above a threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of ``x``."""
        row_idx = np.arange(len(x))[:, None]
        tree_idx = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        node = np.zeros((len(x), len(tree_idx)), np.int64)
        for _ in range(n_internal.bit_length()):
            go_right = (
                x[row_idx, self.features[tree_idx, node]]
                > self.thresholds[tree_idx, node]
            )
            node = 2 * node + 1 + go_right
        return self.bias + self.leaves[tree_idx, node - n_internal].sum(axis=1)


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting on the log loss, with splits chosen from histograms of quantile bins."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 48
    l2: float = 1.0
    min_gain: float = 2.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> TreeEnsemble:
        edges = np.array([self._edges(values) for values in x.T])
        binned = np.array(list(map(np.searchsorted, edges, x.T)))
        n_internal = (1 << self.depth) - 1
        ensemble = TreeEnsemble(
            bias=float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))),
            features=np.zeros((self.trees, n_internal), np.int64),
            thresholds=np.zeros((self.trees, n_internal)),
            leaves=np.zeros((self.trees, n_internal + 1)),
        )
        margins = np.full(len(y), ensemble.bias)
        row_idx = np.arange(len(y))
        for tree in range(self.trees):
            probability = 1 / (1 + np.exp(-margins))
            grad_hess = y - probability, probability * (1 - probability)
            node = np.zeros(len(y), np.int64)
            for width in (1 << level for level in range(self.depth)):
                feature, split_bin = self._best_splits(binned, node, width, grad_hess)
                ensemble.features[tree, width - 1 : 2 * width - 1] = feature
                ensemble.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
            gradient, hessian = (
                np.bincount(node, stat, n_internal + 1) for stat in grad_hess
            )
            ensemble.leaves[tree] = self.learning_rate * gradient / (hessian + self.l2)
            margins += ensemble.leaves[tree, node]
        return ensemble

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return a feature's upper bin edges, midway between its values. The last is infinite."""
        distinct = np.unique(values)
        edges = (distinct[1:] + distinct[:-1]) / 2
        if len(edges) >= self.bins:
            # Most features are sparse, so exclude the minimum from the quantiles. Zero then gets
            # a single bin instead of most of them.
            levels = np.linspace(0, 1, self.bins - 1)
            quantiles = np.quantile(
                values[values > distinct[0]], levels, method="lower"
            )
            edges = edges[np.searchsorted(distinct, quantiles) - 1]
        return np.pad(edges, (0, self.bins - len(edges)), constant_values=np.inf)

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        width: int,
        grad_hess: tuple[np.ndarray, ...],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and the last bin assigned to its left child.

        If no split reaches ``min_gain``, all of the node's rows go left.
        """
        histogram_idx = binned + node * self.bins
        gradient, hessian = (
            np.array(
                [
                    np.bincount(indices, stat, width * self.bins)
                    for indices in histogram_idx
                ]
            )
            .reshape(len(binned), width, self.bins)
            .cumsum(axis=2)
            for stat in grad_hess
        )
        left = gradient**2 / (hessian + self.l2)
        right = (gradient[..., -1:] - gradient) ** 2 / (
            hessian[..., -1:] - hessian + self.l2
        )
        gains = (left + right - left[..., -1:]).transpose(1, 0, 2).reshape(width, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) >= self.min_gain, split_bin, self.bins - 1
        )


class Calibration(NamedTuple):
    """A monotonically increasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, y: np.ndarray) -> Calibration:
    """Fit an isotonic calibration with the pool adjacent violators algorithm (PAVA).

    The result interpolates between pool centroids. With empty input, every margin maps to 0.
    """
    if not len(y):
        return Calibration(np.zeros(1), np.zeros(1))
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float]] = []
    for n_rows, n_pos, margin_sum in zip(
        counts, np.bincount(inverse, y), values * counts, strict=True
    ):
        while pools and pools[-1][1] * n_rows >= n_pos * pools[-1][0]:
            n_rows, n_pos, margin_sum = np.add(pools.pop(), (n_rows, n_pos, margin_sum))
        pools.append((n_rows, n_pos, margin_sum))
    n_rows, n_pos, margin_sums = np.array(pools).T
    return Calibration(margin_sums / n_rows, n_pos / n_rows)
