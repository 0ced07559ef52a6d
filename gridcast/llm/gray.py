"""A hierarchical index of 64-bit fingerprints in Gray order.

Neighbours in Gray order differ in few bits, so runs of them agree on many. Each upper
node stands for a run of nodes below it and factors out the bits on which all its
fingerprints agree, as a mask and a pattern. Two nodes whose patterns already differ in
more bits than allowed hold no close pair, and their whole groups are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gridcast.llm.components import local_components

FAN_OUT = 8
#: Node pairs looked at together; bounds the memory of a search.
BLOCK = 1 << 20


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each value in the order of the reflected binary code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _where(keep: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(keep)
    return a[at], b[at]


class GrayIndex:
    """Fingerprints of many cells; only pairs of one cell are ever compared."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprints), cells))
        values = fingerprints[self.order]
        cells = np.unique(cells[self.order], return_inverse=True)[1]
        level = (np.full(len(values), 2**64 - 1, np.uint64), values, cells, cells)
        self.levels = [level]
        while len(level[0]) > FAN_OUT:
            at = np.arange(0, len(level[0]), FAN_OUT)
            mask, pattern, low, high = level
            ones, zeros = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
            mask = np.bitwise_and.reduceat(mask, at) & ~(ones ^ zeros)
            level = (mask, ones & mask, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))
            self.levels.append(level)

    def _close(self, depth: int, a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that may hold fingerprints of one cell and ``most`` differing bits; each test sees what the last left."""
        mask, pattern, low, high = self.levels[depth]
        if depth:
            a, b = _where(low[b] <= high[a], a, b)
            return _where(np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= most, a, b)
        a, b = _where(np.bitwise_count(pattern[a] ^ pattern[b]) <= most, a, b)
        return _where(low[a] == low[b], a, b)

    def _united(self, depth: int, labels: np.ndarray) -> np.ndarray:
        """Per node the component that holds all its fingerprints, or -1."""
        size = FAN_OUT**depth
        at = np.arange(0, len(labels), size)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        return np.where(low == high, low, -1)

    def _linked(self, a: np.ndarray, b: np.ndarray, labels: np.ndarray, same: Callable | None) -> np.ndarray:
        """Labels after linking close pairs; those that need a check get it while their ends are apart."""
        if same is None:
            return local_components(len(labels), a, b, labels)
        while True:
            apart = labels[a] != labels[b]
            a, b = a[apart], b[apart]
            if not len(a):
                return labels
            x, y = labels[a], labels[b]
            _, once = np.unique(np.minimum(x, y) * len(labels) + np.maximum(x, y), return_index=True)
            good = once[same(self.order[a[once]], self.order[b[once]])]
            labels = local_components(len(labels), a[good], b[good], labels)
            a, b = np.delete(a, once), np.delete(b, once)

    def components(self, most: int, same: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """Per fingerprint the position of one in its component, linked by ``most`` bits or fewer.

        ``same`` checks pairs of positions; only those it confirms are links.
        """
        n = len(self.order)
        if not n:
            return np.zeros(0, np.int64)
        labels = self._linked(*self._close(0, np.arange(n - 1), np.arange(1, n), most), np.arange(n), same)
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][0]))
        waiting = [(top, a, b)]
        while waiting:
            depth, a, b = waiting.pop()
            a, b = self._close(depth, a, b, most)
            if depth:
                united = self._united(depth, labels)
                a, b = _where((united[a] != united[b]) | (united[a] < 0), a, b)
            else:
                labels = self._linked(a, b, labels, same)
                continue
            below = len(self.levels[depth - 1][0])
            for at in range(0, len(a), BLOCK // FAN_OUT**2):
                x, y = (v[at : at + BLOCK // FAN_OUT**2, None] * FAN_OUT + np.arange(FAN_OUT) for v in (a, b))
                x, y = np.repeat(x, FAN_OUT, axis=1).ravel(), np.tile(y, FAN_OUT).ravel()
                inside = (x < below) & (y < below) & ((x < y) if depth == 1 else (x <= y))
                waiting.append((depth - 1, x[inside], y[inside]))
        out = np.empty(n, np.int64)
        out[self.order] = self.order[labels]
        return out
