"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import whitening


def whitened(spark, rows, schema="vec_id long, embedding array<double>", components=3):
    table = spark.createDataFrame(rows, schema).withColumn("grid", F.lit("mine"))
    vectors, grid = whitening.with_grid(table)
    model, distinct = whitening.fit_whitening(vectors, grid)
    found = whitening.whiten(vectors, grid, model, components).collect()
    return model, found, whitening.identity_error(distinct, grid, model, components)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 0.1, 0.01]) @ random.normal(size=(6, 6)) + 7
    vectors[200:260] = vectors[0]  # copies count once in the fit
    model, found, error = whitened(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    grid = np.floor(vectors * 256).astype(int)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    expected = (grid - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    result = np.array([r["whitened"] for r in sorted(found, key=lambda r: r["vec_id"])])
    assert model.n == n == 340 and error < 1e-9
    assert np.allclose(result * np.sign((result * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.explained, variances[::-1] / variances.sum(), rtol=1e-9)
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {i: int(((n * x - sums) ** 2).sum()) for i, x in enumerate(grid)}


def test_dimensions_that_repeat_or_never_change(spark):
    random = np.random.default_rng(4)
    one, two = random.normal(size=(2, 200))
    rows = [(i, [a, a, b, 1.0, a + b]) for i, (a, b) in enumerate(zip(one.tolist(), two.tolist()))]
    model, found, _ = whitened(spark, rows, components=5)
    assert np.isfinite([r["whitened"] for r in found]).all() and np.allclose(model.explained[3:], 0, atol=1e-6)
    assert np.allclose(np.var([r["whitened"][:2] for r in found], axis=0), 1)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [float("inf"), 0.0]), (5, []), (6, [1.0, 2.0, 3.0]), (0, [1.0, 2.0]), (None, [-0.001, 1e300]), (7, [0.5, 0.5])]
    model, found, _ = whitened(spark, rows)
    assert [r["vec_id"] for r in sorted(found, key=str)] and sorted(str(r["vec_id"]) for r in found) == ["0", "0", "7", "None"] and model.n == 3
    assert all(r["grid"] == "mine" and np.isfinite(r["whitened"]).all() for r in found)
    model, found, error = whitened(spark, [(1, [3.0, 4.0])] * 2)
    assert model.n == 1 and error == 1.0 and [(r["whitened"], int(r["deviation"])) for r in found] == [([0.0, 0.0], 0)] * 2
    assert whitened(spark, [])[1:] == ([], 0.0)
