"""A small leaf-wise gradient-boosted regression tree learner for one short
series at a time.

It runs inside ``applyInPandas`` tasks, where each group is a single series
of at most a few hundred months, so exact split search over sorted values is
cheap. Settings follow the forecasting defaults: squared loss, start from the
mean, shrink each tree by the learning rate, grow the leaf with the best gain
first up to a leaf limit, and keep a minimum number of rows per leaf.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np

# Forecasting defaults: 100 trees, learning rate 0.07, at most 60 leaves,
# at least 4 rows per leaf.
N_TREES = 100
LEARNING_RATE = 0.07
MAX_LEAVES = 60
MIN_LEAF_ROWS = 4


@dataclass
class _Tree:
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.value) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(len(x))
        stack = [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            f = self.feature[node]
            if f < 0:
                out[rows] = self.value[node]
                continue
            go_left = x[rows, f] <= self.threshold[node]
            stack.append((self.left[node], rows[go_left]))
            stack.append((self.right[node], rows[~go_left]))
        return out


@cache
def _cuts(n: int, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows left and right of every cut of ``n`` sorted rows that leaves enough on both sides."""
    left = np.arange(min_leaf, n - min_leaf + 1, dtype=float)
    return left, n - left


def _ranks(x: np.ndarray) -> np.ndarray:
    """Rank of every value within its feature, one line per feature.

    Equal values share a rank. Small whole numbers sort much faster than floats.
    """
    ranks = np.array([np.unique(column, return_inverse=True)[1] for column in x.T])
    return ranks.astype(np.int16 if len(x) < 2**15 else np.int64)


def _best_split(x: np.ndarray, ranks: np.ndarray, r: np.ndarray, rows: np.ndarray, min_leaf: int):
    """Best (gain, feature, threshold, left rows, right rows) of one leaf, or None.

    ``r`` has the residuals of ``rows``.

    All features are searched at once: the leaf's rows are sorted per feature,
    residuals are summed cumulatively, and the gain of every cut that leaves
    ``min_leaf`` rows on each side is scored in one array.
    """
    n = len(rows)
    if n < 2 * min_leaf:
        return None
    own = ranks[:, rows]
    order = own.argsort(axis=1, kind="stable")
    own.sort(axis=1)
    sums = r[order].cumsum(axis=1)
    total = sums[0, -1]
    n_left, n_right = _cuts(n, min_leaf)
    left = sums[:, min_leaf - 1:n - min_leaf]
    gain = left * left / n_left + (total - left) ** 2 / n_right - total * total / n
    gain[own[:, min_leaf - 1:n - min_leaf] == own[:, min_leaf:n - min_leaf + 1]] = -np.inf
    # Of equal gains the one with fewer rows on the left wins, then the first feature.
    i, f = divmod(int(gain.T.argmax()), len(gain))
    if not gain[f, i] > 1e-12:
        return None
    cut = min_leaf + i
    part = rows[order[f]]
    return float(gain[f, i]), f, float((x[part[cut - 1], f] + x[part[cut], f]) / 2.0), part[:cut], part[cut:]


def _grow(x: np.ndarray, ranks: np.ndarray, r: np.ndarray, max_leaves: int, min_leaf: int) -> tuple[_Tree, np.ndarray]:
    """A tree for the residuals ``r``, and what it predicts for its own rows."""
    tree = _Tree()
    rows = np.arange(len(r))
    root = tree.add_leaf(float(r.mean()))
    fitted, apart = np.full(len(r), tree.value[root]), True
    # Leaves that can be split, and how.
    frontier = {root: split} if (split := _best_split(x, ranks, r, rows, min_leaf)) else {}
    leaves = 1
    while frontier and leaves < max_leaves:
        node = max(frontier, key=lambda k: (frontier[k][0], k))
        _, f, thr, lrows, rrows = frontier.pop(node)
        tree.feature[node], tree.threshold[node] = f, thr
        # The middle of two neighbouring floats can be the upper one.
        apart = apart and thr < x[rrows[0], f]
        for side, part in ((tree.left, lrows), (tree.right, rrows)):
            own = r[part]
            side[node] = child = tree.add_leaf(float(np.add.reduce(own) / len(own)))
            fitted[part] = tree.value[child]
            if split := _best_split(x, ranks, own, part, min_leaf):
                frontier[child] = split
        leaves += 1
    return tree, fitted if apart else tree.predict(x)


class BoostedTrees:
    """Squared-loss gradient boosting with leaf-wise trees."""

    def __init__(self, n_trees: int = N_TREES, learning_rate: float = LEARNING_RATE,
                 max_leaves: int = MAX_LEAVES, min_leaf: int = MIN_LEAF_ROWS):
        self.n_trees = n_trees
        self.learning_rate = learning_rate
        self.max_leaves = max_leaves
        self.min_leaf = min_leaf
        self.init = 0.0
        self.trees: list[_Tree] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        x = np.asarray(x, dtype=float)
        y = np.asarray(y, dtype=float)
        self.init = float(y.mean())
        pred = np.full(len(y), self.init)
        self.trees = []
        ranks = _ranks(x)
        for _ in range(self.n_trees):
            tree, fitted = _grow(x, ranks, y - pred, self.max_leaves, self.min_leaf)
            pred = pred + self.learning_rate * fitted
            self.trees.append(tree)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        out = np.full(len(x), self.init)
        for tree in self.trees:
            out = out + self.learning_rate * tree.predict(x)
        return out
