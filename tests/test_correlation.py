"""Correlations of all pairs against a pair-by-pair computation."""

from __future__ import annotations

import numpy as np
import pytest

from creditpanel.operators.correlation import pairwise_correlations


def test_all_pairs_equal_plain_pearson(spark):
    random = np.random.default_rng(2)
    values = random.standard_normal((300, 9)) * 10.0 ** np.arange(9) + 1e4
    values[:, 1] += values[:, 0] * 5
    values[random.random(values.shape) < 0.3] = np.nan
    values[5, 2], values[:, 7] = np.inf, 3.1
    values[:, 8] = np.where(np.isnan(values[:, 0]), values[:, 8], 0.1)  # constant where the first column is known
    names = [f"f{i}" for i in range(9)]
    rows = [([None if np.isnan(v) else float(v) for v in row],) for row in values] + [([float("nan")] * 9,)]
    table = spark.createDataFrame(rows, "values array<double>").repartition(5)
    found = {(r.feature_a, r.feature_b): r for r in pairwise_correlations(table, names).collect()}
    assert len(found) == 36
    for (a, b), r in found.items():
        x, y = values[:, names.index(a)], values[:, names.index(b)]
        both = np.isfinite(x) & np.isfinite(y)
        assert r.rows == both.sum()
        if len(set(x[both])) < 2 or len(set(y[both])) < 2:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], abs=1e-9)
    assert found["f0", "f8"].correlation is None and found["f1", "f8"].correlation is not None


def test_no_rows(spark):
    none = spark.createDataFrame([], "values array<double>")
    assert [(r.rows, r.correlation) for r in pairwise_correlations(none, ["a", "b"]).collect()] == [(0, None)]
