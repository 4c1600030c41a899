"""Gradient-boosted decision trees for a few thousand rows and a binary label."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, LEAST_ROWS = 3, 60, 0.3, 10


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    """Trees fitted one after another to the gradient of the log loss.

    A tree is complete: node ``n`` sends a row to ``2n + 1`` when its feature
    is at most the cut, else to ``2n + 2``.
    """

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        score = np.zeros(len(x))
        for _ in range(TREES):
            p = _sigmoid(score)
            tree = self._tree(x, y - p, p * (1 - p))
            self.trees.append(tree)
            score += self._leaf(tree, x)
        return self

    def _tree(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2 ** DEPTH - 1
        feature, cut = np.zeros(inner, dtype=int), np.full(inner, np.inf)
        node = np.zeros(len(x), dtype=int)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = 0.0
            for f in range(x.shape[1]) if len(rows) >= 2 * LEAST_ROWS else ():
                order = rows[np.argsort(x[rows, f], kind="stable")]
                g, w, v = gradient[order].cumsum(), weight[order].cumsum(), x[order, f]
                gain = g ** 2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
                at = np.flatnonzero(v[LEAST_ROWS - 1:-LEAST_ROWS] < v[LEAST_ROWS:len(v) - LEAST_ROWS + 1]) + LEAST_ROWS - 1
                if len(at) and gain[at].max() > best + 1e-9:
                    k = at[gain[at].argmax()]
                    best, feature[n], cut[n] = gain[k], f, (v[k] + v[k + 1]) / 2
            node[rows] = 2 * n + 1 + (x[rows, feature[n]] > cut[n])
        leaves = node - inner
        sums = np.bincount(leaves, gradient, 2 ** DEPTH) / (np.bincount(leaves, weight, 2 ** DEPTH) + 1)
        return feature, cut, RATE * sums

    @staticmethod
    def _leaf(tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(x), dtype=int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return value[node - len(feature)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds before calibration."""
        return sum((self._leaf(tree, x) for tree in self.trees), np.zeros(len(x)))


def platt(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton steps."""
    a, b = 1.0, 0.0
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x = np.column_stack([score, np.ones(len(score))])
    for _ in range(50):
        p = _sigmoid(a * score + b)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (target - p))
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-9:
            break
    return float(a), float(b)


def probability(score: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return _sigmoid(scale[0] * score + scale[1])
