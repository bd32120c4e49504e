"""Gradient-boosted trees over binned features, stored as flat arrays.

All trees have the same depth and are complete: node ``i`` has the children
``2i + 1`` and ``2i + 2``.  Scoring moves all rows down one level of a tree at a
time with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` have a row per tree and a column per inner node, ``value`` a column per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 2.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss.

    Each feature is cut into at most ``BINS`` bins at its quantiles; a split is
    chosen from per-bin sums of the loss's derivatives.  Without rows of both
    labels the model gives every row the same score.
    """
    count, features = rows.shape
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return model

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
    cells = binned + BINS * np.arange(features)
    total = np.full(count, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (features * BINS) + cells).ravel()
            shape = (width, features, BINS)
            slopes = np.bincount(at, np.repeat(slope, features), width * features * BINS).reshape(shape).cumsum(axis=2)
            bends = np.bincount(at, np.repeat(bend, features), width * features * BINS).reshape(shape).cumsum(axis=2)
            all_slope, all_bend = slopes[:, :, -1:], bends[:, :, -1:]
            gain = slopes**2 / (bends + ridge) + (all_slope - slopes) ** 2 / (all_bend - bends + ridge) - all_slope**2 / (all_bend + ridge)
            gain[(bends < 1) | (all_bend - bends < 1)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, cell in enumerate(best.tolist()):
                feature, bin_ = divmod(cell, BINS)
                if gain[i, feature, bin_] > 1e-9:
                    model.feature[tree, first + i] = feature
                    model.threshold[tree, first + i] = cuts[feature][bin_]
            node = 2 * node + 1 + (rows[np.arange(count), model.feature[tree, node]] > model.threshold[tree, node])
        leaf = node - inner
        slopes, bends = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.value[tree] = rate * slopes / (bends + ridge)
        total += model.value[tree][leaf]
    return model
