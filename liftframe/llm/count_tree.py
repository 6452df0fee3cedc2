"""R-tree over count vectors, which finds sets that may overlap enough.

A set of 64-bit hashes becomes a point: the number of its members in each of
``width`` equal hash ranges.  Two sets share at most the sum of the coordinate
minima of their points, and no member of a tree node can share more with a query
than the node's upper corner allows.  The width grows with the set, since a fixed
one would say nothing about long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

LEAF = 32
LEAST_WIDTH = 8


def width_level(size: int) -> int:
    """log2 of the number of hash ranges for a set of that size: half its size to its size."""
    return max(LEAST_WIDTH.bit_length() - 1, int(size - 1).bit_length() - 1 if size > 1 else 0)


def count_vector(hashes: np.ndarray) -> np.ndarray:
    level = width_level(len(hashes))
    at = (hashes >> np.uint64(64 - level)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=1 << level), 255).astype(np.uint8)


def least_overlap(a: int | np.ndarray, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The smallest intersection with which sets of sizes ``a`` and ``b`` are ``percent`` alike."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """Points of one width, packed into leaves and levels of bounding boxes; found points can be removed."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        order = np.lexsort((points[:, 0], points.argmax(1), sizes))
        self.points, self.sizes, self.ids = points[order], sizes[order], order
        self.alive = np.ones(len(order), bool)
        self.levels = []
        low, high, corner = self.sizes, self.sizes, self.points
        while len(low) > LEAF:
            cuts = np.arange(0, len(low), LEAF)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            corner = np.maximum.reduceat(corner, cuts, axis=0)
            self.levels.append((low, high, corner))

    def _keep(self, at: np.ndarray, low: np.ndarray, high: np.ndarray, corner: np.ndarray, point, size) -> np.ndarray:
        at = at[(high[at] * 100 >= size * self.percent) & (low[at] * self.percent <= size * 100)]
        shared = np.minimum(corner[at], point).sum(1, dtype=np.int64)
        return at[shared >= least_overlap(low[at], size, self.percent)]

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """The remaining points that may be alike, as row numbers of the input."""
        at = np.arange(len(self.levels[-1][0]) if self.levels else len(self.sizes))
        for depth in range(len(self.levels) - 1, -1, -1):
            at = self._keep(at, *self.levels[depth], point, size)
            below = len(self.levels[depth - 1][0]) if depth else len(self.sizes)
            at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
            at = at[at < below]
        at = at[self.alive[at]]
        return self._rows(self._keep(at, self.sizes, self.sizes, self.points, point, size))

    def _rows(self, at: np.ndarray) -> np.ndarray:
        self._last = at
        return self.ids[at]

    def remove_found(self, chosen: np.ndarray) -> None:
        """Take the chosen ones of the last search out of the tree."""
        self.alive[self._last[chosen]] = False


def forest(
    vectors: list[np.ndarray],
    sizes: np.ndarray,
    percent: int,
    verify: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which are, or without ``verify`` may be, ``percent`` alike.

    A point that is reached leaves the tree, so a group of copies gives one link
    for each member and not one for each pair.  Sets of neighbouring widths meet
    in the tree of the smaller width: halves of a range add up.
    """
    levels = np.array([len(v).bit_length() - 1 for v in vectors])
    for level in np.unique(levels).tolist():
        rows = np.flatnonzero((levels == level) | (levels == level + 1))
        if len(rows) < 2:
            continue
        points = np.stack(
            [
                vectors[i] if levels[i] == level else np.minimum(vectors[i].reshape(-1, 2).sum(1, dtype=np.int64), 255).astype(np.uint8)
                for i in rows
            ]
        )
        own = sizes[rows].astype(np.int64)
        tree = CountTree(points, own, percent)
        place = np.empty(len(rows), np.int64)
        place[tree.ids] = np.arange(len(rows))
        for first in range(len(rows)):
            if not tree.alive[place[first]]:
                continue
            tree.alive[place[first]] = False
            queue = [first]
            while queue:
                here = queue.pop()
                near = tree.search(points[here], own[here])
                if not len(near):
                    continue
                chosen = np.ones(len(near), bool) if verify is None else verify(int(rows[here]), rows[near])
                tree.remove_found(chosen)
                for other in near[chosen].tolist():
                    yield int(rows[here]), int(rows[other])
                    queue.append(other)
