"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Full binary trees of equal depth: each inner node sends rows above its threshold to the right.

    ``features`` and ``thresholds`` have a row per tree and a column per inner node, breadth
    first; ``leaves`` are what a tree adds to the log-odds, and ``base`` is what they start from.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = self.features.shape
        node = np.zeros((len(rows), trees), dtype=np.int64)
        every, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            right = rows[row, self.features[every, node]] > self.thresholds[every, node]
            node = 2 * node + 1 + right
        return self.base + self.leaves[every, node - inner].sum(axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Second-order boosting of the logistic loss, with splits at quantiles of the features."""
    count, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)]) + BINS * np.arange(width)
    inner = (1 << depth) - 1
    features, thresholds = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    share = np.clip(labels.mean(), 0.01, 0.99)
    odds = np.full(count, np.log(share / (1 - share)))
    base = float(odds[0])

    def sums(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        weights = np.repeat(values[chosen], width)
        return np.bincount(binned[chosen].ravel(), weights, BINS * width).reshape(width, BINS)

    for tree in range(trees):
        probability = 1 / (1 + np.exp(-odds))
        slope, bend = labels - probability, probability * (1 - probability)
        node = np.zeros(count, dtype=np.int64)
        for at in range(inner):
            chosen = np.flatnonzero(node == at)
            if len(chosen):
                left_slope, left_bend = np.cumsum(sums(slope, chosen), axis=1), np.cumsum(sums(bend, chosen), axis=1)
                total_slope, total_bend = left_slope[:, -1:], left_bend[:, -1:]
                gain = left_slope**2 / (left_bend + penalty) + (total_slope - left_slope) ** 2 / (total_bend - left_bend + penalty)
                gain -= total_slope**2 / (total_bend + penalty)
                feature, bin_ = np.unravel_index(int(np.argmax(gain)), gain.shape)
                if gain[feature, bin_] > 1e-6 and bin_ < len(edges[feature]):
                    features[tree, at], thresholds[tree, at] = feature, edges[feature][bin_]
                node[chosen] = 2 * at + 1 + (rows[chosen, features[tree, at]] > thresholds[tree, at])
        leaf = node - inner
        top, bottom = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        leaves[tree] = rate * top / (bottom + penalty)
        odds += leaves[tree][leaf]
    return BoostedTrees(features, thresholds, leaves, base)
