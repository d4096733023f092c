"""Gradient-boosted trees on histograms, for two classes.

Every tree is complete and stored in flat arrays: the children of node ``i``
are ``2 i + 1`` and ``2 i + 2``, so all rows descend one level at a time in a
few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        score = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
               ridge: float = 1.0, least: float = 3.0) -> Forest:
    """Fit ``trees`` trees of ``depth`` levels to rows ``x`` and labels ``y`` (0 or 1).

    Values are binned at quantiles once; a split is chosen from the sums of
    gradients by node and bin.  ``least`` is the smallest curvature on either
    side of a split.  Without rows of both classes the result is constant.
    """
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                    float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return forest
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    score = np.full(len(y), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, np.maximum(p * (1 - p), 1e-9)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            local = node - first
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = local * bins + binned[f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
                gain[(h < least) | (total_h - h < least)] = 0
                gain = gain[:, :len(e)]
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                better = np.flatnonzero(value > best + 1e-9)
                best[better] = value[better]
                forest.feature[t, first + better] = f
                forest.threshold[t, first + better] = e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.threshold[t, node])
        leaf = node - inner
        forest.value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        score += forest.value[t, leaf]
    return forest
