"""Gradient-boosted trees for small tables, with monotonic constraints.

Trees are kept as flat numpy arrays, one entry per node, so that a whole batch
of rows walks down all trees with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Node arrays of all trees.  A node sends rows with ``x[feature] <= limit``
    to ``left`` and others to ``left + 1``; leaves point at themselves."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_right = x[rows, self.feature[node]] > self.limit[node]
                node = np.where(self.left[node] < 0, node, self.left[node] + goes_right)
            total += self.value[node]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 64, ridge: float = 1.0, least_weight: float = 2.0) -> Forest:
    """Fit trees for the log odds of ``y`` (0 or 1).

    ``monotone`` has 1 where the score may only rise with the feature, -1 where
    it may only fall and 0 where it is free.  A split on such a feature is taken
    only if its two values keep the order, and their mean then bounds all values
    below either side, so that the order holds for the whole tree.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    margin = np.full(len(y), np.log(share / (1 - share)))
    roots, feature, limit, left, value = [], [], [], [], []

    def add(v: float) -> int:
        for column, item in zip((feature, limit, left, value), (0, 0.0, -1, v)):
            column.append(item)
        return len(value) - 1

    base = float(margin[0]) if len(margin) else 0.0
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        root = add(float(slope.sum() / (weight.sum() + ridge)) * rate)
        roots.append(root)
        open_ = [(root, np.arange(len(y)), -np.inf, np.inf)]
        for _ in range(depth):
            below = []
            for node, rows, low, high in open_:
                best = (1e-6, None)
                g_all, h_all = slope[rows].sum(), weight[rows].sum()
                for f, c in enumerate(cuts):
                    g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(c) + 1))[:-1]
                    h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(c) + 1))[:-1]
                    a = np.clip(g / (h + ridge), low, high)
                    b = np.clip((g_all - g) / (h_all - h + ridge), low, high)
                    gain = (2 * g * a - (h + ridge) * a**2) + (2 * (g_all - g) * b - (h_all - h + ridge) * b**2)
                    gain -= g_all**2 / (h_all + ridge)
                    gain[(h < least_weight) | (h_all - h < least_weight) | (monotone[f] * (b - a) < 0)] = -np.inf
                    if len(gain) and gain.max() > best[0]:
                        k = int(gain.argmax())
                        best = (gain[k], (f, k, a[k], b[k]))
                if best[1] is None:
                    continue
                f, k, a, b = best[1]
                feature[node], limit[node] = f, float(cuts[f][k])
                left[node] = add(float(a) * rate)
                add(float(b) * rate)
                goes_left, middle = binned[rows, f] <= k, (a + b) / 2
                bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[int(monotone[f])]
                below += [(left[node], rows[goes_left], *bounds[0]), (left[node] + 1, rows[~goes_left], *bounds[1])]
            open_ = below
        forest = Forest(np.array([root]), *map(np.array, (feature, limit, left, value)), depth, 0.0)
        margin += forest.margins(x)
    return Forest(np.array(roots, np.int64), *map(np.array, (feature, limit, left, value)), depth, base)
