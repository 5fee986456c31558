"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays and scored in batches.

MLlib's boosted trees don't support these constraints, so trees are trained here on histograms of a bounded sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. A row goes ``left`` if its ``feature`` is at most the ``threshold``, else ``right``.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 penalty, which shrinks leaves with few rows towards 0."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    ridge: float = 1.0
    bins: int = 64

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> Forest:
        """Fit a forest by minimizing the logistic loss on binary (0/1) ``labels``.

        Predictions are non-decreasing in features with a constraint of 1 and non-increasing in those with -1.
        With no training rows, the model always predicts 0.5.
        """
        edges = [self._edges(column) for column in features.T]
        binned = np.column_stack(
            [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
        )
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins = np.full(len(labels), bias)
        nodes: list[_Node] = []

        def grow(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            """Add a subtree with leaf steps bounded by ``low`` and ``high``, and update its rows' margins."""
            predicted = _logistic(margins[rows])
            residuals = labels[rows] - predicted
            hessians = predicted * (1 - predicted)
            node_id = len(nodes)
            value = (
                self.learning_rate
                * self._step(residuals.sum(), hessians.sum(), low, high)[0]
            )
            nodes.append(_Node(0, 0.0, node_id, node_id, value))
            split = (
                self._best_split(
                    binned[rows], residuals, hessians, constraints, low, high
                )
                if depth
                else None
            )
            if split is None:
                margins[rows] += value
                return node_id
            feature, split_bin, midpoint = split
            # Preserve monotonicity: the midpoint bounds all leaves of one subtree from above and the other from below.
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
                constraints[feature]
            ]
            goes_left = binned[rows, feature] <= split_bin
            left = grow(rows[goes_left], depth - 1, *bounds[0])
            right = grow(rows[~goes_left], depth - 1, *bounds[1])
            nodes[node_id] = _Node(feature, edges[feature][split_bin], left, right, 0.0)
            return node_id

        roots = [
            grow(np.arange(len(labels)), self.depth, -math.inf, math.inf)
            for _ in range(self.trees)
        ]
        return Forest(*map(np.array, zip(*nodes)), np.array(roots), self.depth, bias)

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges: midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
        values = np.unique(column)
        if len(values) < 2:
            return values[:0]
        n_gaps = self.bins // 4
        quantiles = np.quantile(
            column, np.linspace(0, 1, self.bins - n_gaps - 1), method="lower"
        )
        quantile_indices = np.searchsorted(values, quantiles).clip(max=len(values) - 2)
        lower_indices = np.union1d(
            quantile_indices, np.diff(values).argsort()[-n_gaps:]
        )
        return (values[lower_indices] + values[lower_indices + 1]) / 2

    def _step(
        self, residual: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leaf's Newton step, clipped to its bounds, and the resulting loss reduction."""
        step = np.clip(residual / (hessian + self.ridge), low, high)
        return step, residual * step - (hessian + self.ridge) * step**2 / 2

    def _best_split(
        self,
        binned: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        constraints: np.ndarray,
        *bounds: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, last left bin and midpoint of the two leaf steps for the best valid split, if any."""
        weights = (residuals, hessians, None)
        left = np.cumsum(
            [
                [np.bincount(column, w, self.bins) for column in binned.T]
                for w in weights
            ],
            axis=2,
        )
        right = left[:, :, -1:] - left
        left_step, left_gain = self._step(*left[:2], *bounds)
        right_step, right_gain = self._step(*right[:2], *bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        is_valid &= constraints[:, None] * (right_step - left_step) >= 0
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gains[best] > 1e-9
            else None
        )


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
