"""Whitening against numpy's own eigenvectors, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from creditpanel.llm import embedding_whitening as ew
from creditpanel.llm.eigenpairs import leading_eigenpairs


@pytest.mark.parametrize("values", [np.arange(1.0, 301.0), np.repeat([5.0, 3.0, 1.0], 40), 0.9 ** np.arange(200), np.zeros(20)])
def test_eigenpairs_are_exact(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda b: matrix @ b, len(values), 12)
    assert np.allclose(found, np.sort(values)[::-1][:12], rtol=0, atol=1e-12 * (1 + values.max()))
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-12 * (1 + values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_whitening_equals_dense_algebra(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((400, 20)) @ random.standard_normal((20, 20))).round(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, [float(x) for x in vectors[0]]) for i in range(300)]
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("inf")] + [0.0] * 19),
           (2004, [1.0]), (2005, []), (2006, [1e30] * 20)]
    grid = ew.grid_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("grid", ew.F.lit(1)))
    fitted = ew.fit_whitening(grid, 6)
    x = np.floor(64 * np.array([v for _, v in rows]))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
    assert fitted.rows == len(fit) and fitted.identity_error < 1e-10
    assert np.allclose(fitted.variances, values[::-1][:6], rtol=1e-12) and np.isclose(fitted.total, values.sum())
    wanted = (x - fit.mean(axis=0)) @ turn[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = {r.vec_id: r for r in ew.whitened_vectors(grid, fitted).collect()}
    assert sorted(got) == sorted(i for i, _ in rows)
    found = np.array([got[i].whitened for i, _ in rows])
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-8)
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    assert [got[i].deviation for i, _ in rows] == exact


def test_equal_vectors_and_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    grid = ew.grid_vectors(same)
    fitted = ew.fit_whitening(grid)
    assert (fitted.rows, len(fitted.variances)) == (1, 0)
    assert [r.whitened for r in ew.whitened_vectors(grid, fitted).collect()] == [[], []]
    nothing = ew.grid_vectors(same.limit(0))
    assert ew.fit_whitening(nothing).rows == 0 and ew.whitened_vectors(nothing, ew.fit_whitening(nothing)).count() == 0
