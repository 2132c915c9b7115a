"""Exact cosine search over sparse vectors: a matrix for common terms, postings for all others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Terms that more than this share of the examples have are kept as rows of a matrix.
COMMON = 0.08
_QUERIES_AT_ONCE = 128


def unit_rows(rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Weights divided by the length of their row's vector."""
    return weights / np.sqrt(np.bincount(rows, weights**2, n)).astype(weights.dtype)[rows]


class CosineIndex:
    """Unit vectors of examples, by term."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int, n_terms: int) -> None:
        weights, self.n_rows = unit_rows(rows, weights, n_rows).astype("f4", copy=False), n_rows
        common = np.bincount(terms, minlength=n_terms) > COMMON * n_rows
        self.place = np.where(common, np.cumsum(common) - 1, -1).astype("i4")
        self.matrix = np.zeros((int(common.sum()), n_rows), "f4")
        inside = common[terms]
        self.matrix[self.place[terms[inside]], rows[inside]] = weights[inside]
        rows, terms, weights = rows[~inside], terms[~inside], weights[~inside]
        order = np.argsort(terms, kind="stable")
        self.rows, self.weights = rows[order].astype("i4"), weights[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=n_terms))))

    def nearest(self, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, without: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the k examples with the highest cosine above 0, highest first, ties in the examples' order.

        Query i is the unit vector of terms[bounds[i]:bounds[i + 1]] with their weights; example without[i] is left out.
        """
        for first in range(0, len(bounds) - 1, _QUERIES_AT_ONCE):
            ends = bounds[first : first + _QUERIES_AT_ONCE + 1]
            place, query = self.place[terms[ends[0] : ends[-1]]], np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            common = np.zeros((len(ends) - 1, len(self.matrix)), "f4")
            common[query[place >= 0], place[place >= 0]] = weights[ends[0] : ends[-1]][place >= 0]
            for i, cosines in enumerate(common @ self.matrix):
                own = slice(ends[i], ends[i + 1])
                low, n = self.starts[terms[own]], self.starts[terms[own] + 1] - self.starts[terms[own]]
                stops = np.cumsum(n)
                at = np.repeat(low - stops + n, n) + np.arange(stops[-1] if len(stops) else 0)
                cosines = cosines + np.bincount(self.rows[at], np.repeat(weights[own], n) * self.weights[at], self.n_rows)
                if without is not None:
                    cosines[without[first + i]] = 0
                least = np.partition(cosines, -k)[-k] if k < self.n_rows else 0
                rows = np.flatnonzero((cosines >= least - 1e-6) & (cosines > 0))
                rows = rows[np.lexsort((rows, -np.round(cosines[rows], 6)))[:k]]
                yield rows, cosines[rows]
