"""A hierarchical k-means tree that is searched best bin first."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

BRANCHES = 8


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _k_means(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(centres, cluster of each row); clusters left empty are dropped."""
    centres = x[random.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        used = np.unique(near)
        centres = np.stack([x[near == c].mean(axis=0) for c in used])
    return centres, _nearest(x, centres)


@dataclass
class VectorTree:
    """Inner nodes by number (the root is 0): their children's centres and numbers.

    A child below 0 is a leaf: ``-1 - child`` is its number.
    """

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    @staticmethod
    def fit(x: np.ndarray, leaf_rows: int, seed: int = 0) -> VectorTree:
        """Split rows into clusters, and these again, down to ``leaf_rows``.

        Equal rows can't be split and stay in one leaf.
        """
        tree, random = VectorTree(), np.random.default_rng(seed)

        def grow(rows: np.ndarray) -> int:
            centres, near = rows[:1], np.zeros(len(rows), np.int64)
            if len(rows) > leaf_rows:
                centres, near = _k_means(rows, min(BRANCHES, len(rows)), random)
            if len(np.unique(near)) < 2 and tree.centres:
                tree.leaves += 1
                return -tree.leaves
            node = len(tree.centres)
            tree.centres.append(centres)
            tree.children.append(np.zeros(len(centres), np.int64))
            for c in range(len(centres)):
                tree.children[node][c] = grow(rows[near == c])
            return node

        grow(x if len(x) else np.zeros((1, 1)))
        return tree

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row descends to."""
        at = np.zeros(len(x), np.int64)
        while (inner := np.unique(at[at >= 0])).size:
            for node in inner:
                rows = np.flatnonzero(at == node)
                at[rows] = self.children[node][_nearest(x[rows], self.centres[node])]
        return -1 - at

    def visit(self, query: np.ndarray, leaves: int, rows: int = 0, sizes: np.ndarray | None = None) -> list[int]:
        """The leaves to search, nearest bin first.

        A queue holds every branch not taken, by its centre's distance.  At
        least ``leaves`` are visited, and more until they hold ``rows`` rows.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < rows):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                held += int(sizes[-1 - node]) if sizes is not None else rows
                continue
            away = ((self.centres[node] - query) ** 2).sum(axis=1)
            for distance, child in zip(away.tolist(), self.children[node].tolist()):
                heapq.heappush(queue, (distance, child))
        return found
