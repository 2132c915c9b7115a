"""Whitening of vectors: projections on principal components, scaled to unit variance, by shifted Cholesky QR.

Entries become whole numbers on a grid, so that sums are exact. The centred distinct vectors are the rows of X = Q R.
Each pass over them adds up the Gram matrix of the rows after triangular solves with the factors found so far; its
Cholesky factor is the next one. The first is taken with a small shift, so that it exists however alike some dimensions
are. After three passes the rows of Q are orthogonal to rounding, and the singular values and vectors of the small matrix
R are those of X. Tasks send sums over their rows, never rows.

Vectors that are null or hold null or non-finite entries take no part, nor do those of another length than most. Entries
beyond the grid's limit count as the limit. Repeated vectors count once in the fit, and each gets its row. Components
without any variance give 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.frames import free_name
from vigil.session import materialize

#: Steps of the grid between two whole numbers, and the largest value on it.
GRID, LIMIT = 256, 1 << 28
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """What a fit over n distinct vectors found. Components are columns, by falling variance."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums]) if self.n else np.zeros(0)

    @property
    def explained(self) -> np.ndarray:
        """Share of each component in the whole variance."""
        return self.variances / (self.variances.sum() or 1.0)

    def project(self, rows: np.ndarray, components: int) -> np.ndarray:
        """Whitened coordinates of grid vectors."""
        spread = np.sqrt(self.variances[:components])
        seen = self.variances[:components] > self.variances.max(initial=0) * np.finfo(float).eps * len(self.variances)
        return (rows - self.mean) @ (self.components[:, :components] * np.where(seen, 1 / np.where(seen, spread, 1), 0))


def on_grid(vector: Column) -> Column:
    """A vector's entries as whole numbers of grid steps, rounded down. Null if the vector takes no part."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.least(F.greatest(c * GRID, F.lit(float(-LIMIT))), F.lit(float(LIMIT)))).cast("long")
    return F.when(fine & (F.size(vector) > 0), F.transform(F.when(fine, entries), step))


def with_grid(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, str]:
    """Rows whose vector takes part, with its grid form in a new column, and that column's name."""
    name = free_name(vectors, "grid")
    found = materialize(vectors.withColumn(name, on_grid(F.col(vector))).where(F.col(name).isNotNull()))
    sizes = found.groupBy(F.size(name).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size(name) == (sizes["size"] if sizes else 0)), name


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def gram(rows: DataFrame, grid: str, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all rows, each changed first. Tasks' matrices are added up entry by entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                changed = change(_matrix(batch.column(0)).astype(float))
                total = changed.T @ changed + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    sums = rows.select(grid).mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    found = np.array([r[1] for r in sums.groupBy("at").agg(F.sum("value")).orderBy("at").collect()])
    return found.reshape(round(len(found) ** 0.5), -1)


def _factor(matrix: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with RᵀR = matrix + shift. A matrix that rounding leaves without one gets a larger shift."""
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            shift = max(2 * shift, np.finfo(float).eps * np.trace(matrix), np.finfo(float).tiny)


def fit_whitening(vectors: DataFrame, grid: str) -> tuple[Whitening, DataFrame]:
    """The components of the distinct vectors in the column `grid`, and a table of those vectors."""
    distinct = materialize(vectors.select(grid).distinct())
    entries = distinct.select(F.posexplode(grid).alias("at", "value"))
    sums = [int(r[1]) for r in entries.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).orderBy("at").collect()]
    n, d = distinct.count(), len(sums)
    if not n:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0)), distinct
    mean, factors = np.array([s / n for s in sums]), []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    whole = np.eye(d)
    for _ in range(PASSES):
        matrix = gram(distinct, grid, orthogonal)
        shift = 0.0 if factors else 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(matrix)
        factors.append(_factor(matrix, shift))
        whole = factors[-1] @ whole
    _, spread, components = np.linalg.svd(whole)
    return Whitening(n, tuple(sums), components.T, spread**2 / n), distinct


def identity_error(distinct: DataFrame, grid: str, model: Whitening, components: int) -> float:
    """Largest absolute entry of the whitened distinct vectors' covariance minus the identity."""
    if not model.n:
        return 0.0
    found = gram(distinct, grid, lambda rows: model.project(rows, components)) / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, grid: str, model: Whitening, components: int) -> DataFrame:
    """Each row with `whitened`, its coordinates, and `deviation`, its exact squared distance from the mean times n².

    deviation is a whole number of up to 38 digits. Underscores go before a name that vectors has already.
    """

    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def run(column: pa.Array) -> pa.Array:
        rows = _matrix(column)
        furthest = np.abs(rows * float(model.n) - np.array(model.sums, float)).max(initial=0)
        kind = np.int64 if furthest**2 * len(model.sums) < 2**62 else object  # Python's integers have no limit
        apart = rows.astype(kind) * model.n - np.array(model.sums, kind)
        deviation = pa.array([int(v) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
        whitened = pa.array(list(model.project(rows.astype(float), components)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([whitened, deviation], ["whitened", "deviation"])

    both = free_name(vectors, "both")
    found = vectors.withColumn(both, run(F.col(grid)))
    return found.withColumns({free_name(vectors, c): F.col(both)[c] for c in ("whitened", "deviation")}).drop(both)
