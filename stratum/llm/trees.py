"""Gradient-boosted trees over binned features, stored as arrays that numpy walks for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: the children of node k are 2k + 1 and 2k + 2, leaves come last."""

    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # trees x inner nodes; a value above the limit goes right
    leaves: np.ndarray  # trees x leaves
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - len(features)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost ``rounds`` trees on logistic loss; splits are sought between the quantile bins of each feature.

    Without rows, or with one label only, no tree splits and all scores are the smoothed share of label 1.
    """
    n, wide = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for f in range(wide)]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1) if wide else np.zeros((n, 0), int)
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    total, inner = np.full(n, start), 2**depth - 1
    features, limits, leaves = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    for t in range(rounds if 0 < y.sum() < n else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * wide + np.arange(wide)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(w, wide), count * wide * bins).reshape(count, wide, bins).cumsum(2) for w in (slope, curve)]
            left, right = ((g, h) for g, h in (sums, [s[:, :, -1:] - s for s in sums]))
            gain = sum(g**2 / (h + ridge) for g, h in (left, right)) - sums[0][:, :, -1:] ** 2 / (sums[1][:, :, -1:] + ridge)
            best = gain.reshape(count, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[k, f, b] > 1e-6 and b < len(cuts[f]):
                    features[t, first + k], limits[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > limits[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += leaves[t][leaf]
    return Trees(features, limits, leaves, start)
