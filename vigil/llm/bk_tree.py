"""BK-trees over 64-bit fingerprints: many small trees are built and searched at once with array operations.

A child hangs below its parent under the number of bits in which the two differ. Anything within `radius` bits of a
fingerprint lies, by the triangle inequality, below edges that are within `radius` of its own distance to the parent.
"""

from __future__ import annotations

import numpy as np

#: Pairs of a fingerprint and a tree node that are compared at once, about.
PAIRS_AT_ONCE = 2_000_000


class Forest:
    """One tree for each group. Fingerprints are distinct within their group, and rows are sorted by group."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        firsts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        self.sizes = np.repeat(np.diff(np.append(firsts, len(groups))), np.diff(np.append(firsts, len(groups))))
        self.roots = np.repeat(firsts, np.diff(np.append(firsts, len(groups))))
        at, waiting, edges, children = self.roots.copy(), np.flatnonzero(self.roots != np.arange(len(groups))), [], []
        while len(waiting):
            edge = at[waiting] * 128 + np.bitwise_count(prints[waiting] ^ prints[at[waiting]])
            distinct, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(distinct)
            children.append(waiting[first])
            at[waiting] = waiting[first][which]
            waiting = np.delete(waiting, first)
        edges, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def within(self, rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of `rows` and another row of its group that differ in at most `radius` bits."""
        found, nodes = [], self.roots[rows]
        while len(rows):
            bits = np.bitwise_count(self.prints[rows] ^ self.prints[nodes]).astype(np.int64)
            near = (bits <= radius) & (rows != nodes)
            found.append((rows[near], nodes[near]))
            low = np.searchsorted(self.edges, nodes * 128 + np.maximum(bits - radius, 0))
            n = np.searchsorted(self.edges, nodes * 128 + bits + radius, side="right") - low
            ends = np.cumsum(n)
            nodes = self.children[np.repeat(low - ends + n, n) + np.arange(ends[-1])]
            rows = np.repeat(rows, n)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def components(self, radius: int) -> np.ndarray:
        """For each row, the first row that it reaches over steps of at most `radius` bits."""
        root, start = np.arange(len(self.prints)), 0
        room = np.cumsum(self.sizes)
        while start < len(root):
            before = room[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(room, before + PAIRS_AT_ONCE, side="right")))
            _link(root, *self.within(np.arange(start, stop), radius))
            start = stop
        return root


def _link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; root points each row to the first of its set."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
