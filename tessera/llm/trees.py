"""Gradient-boosted trees with monotonic constraints, as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows descending one level at a time."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            margin += self.value[node]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], n_trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 64, penalty: float = 1.0, least: int = 10) -> Trees:
    """Fit log-loss on ``x`` (rows, features) and 0/1 labels.

    ``signs``: -1, 0 or 1 per feature; the score never rises (-1) or never falls (1)
    with that feature.  A split that would break this is not taken, and the values
    below a constrained split stay on their side of its middle.
    """
    nodes: list[list[float]] = []
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for column in x.T]
    binned = [np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)]
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    margin, roots = np.full(len(y), base), []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], hessian[rows]
        value = float(np.clip(-g.sum() / (h.sum() + penalty), low, high))
        at = len(nodes)
        nodes.append([0, np.inf, at, at, rate * value])
        best = (1e-6, None)
        for f, sign in enumerate(signs if level < depth else []):
            if not len(edges[f]):
                continue
            size = len(edges[f]) + 1
            gl, hl, nl = (np.cumsum(np.bincount(binned[f][rows], w, size))[:-1] for w in (g, h, None))
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = np.clip(-gl / (hl + penalty), low, high), np.clip(-gr / (hr + penalty), low, high)
            fall = lambda v, gs, hs: -(gs * v + 0.5 * (hs + penalty) * v * v)
            gain = fall(vl, gl, hl) + fall(vr, gr, hr) - fall(value, g.sum(), h.sum())
            gain[(nl < least) | (len(rows) - nl < least) | (sign * (vr - vl) < 0)] = -np.inf
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, sign, (vl[k] + vr[k]) / 2))
        if best[1]:
            f, k, sign, middle = best[1]
            below = binned[f][rows] <= k
            left = grow(rows[below], level + 1, middle if sign < 0 else low, middle if sign > 0 else high)
            right = grow(rows[~below], level + 1, middle if sign > 0 else low, middle if sign < 0 else high)
            nodes[at][:4] = [f, edges[f][k], left, right]
        else:
            margin[rows] += rate * value
        return at

    for _ in range(n_trees if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    flat = np.array(nodes, float).reshape(-1, 5).T
    return Trees(flat[0].astype(int), flat[1], flat[2].astype(int), flat[3].astype(int), flat[4], np.array(roots, int), base, depth)
