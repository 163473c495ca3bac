"""Monthly snapshots against plain SQL, with and without customers of very many rows."""

from __future__ import annotations

import pytest

from creditpanel.operators.snapshots import monthly_snapshots
from creditpanel.plans.backtest import BACKTEST_FEATURES_SQL
from creditpanel.sources.tables import feature_set, read_statements
from tests.compare import duck, mismatches


@pytest.mark.parametrize("folder,threshold", [("odd", 100_000), ("odd", 20)])
def test_snapshots_equal_all_rows_known_by_then(spark, request, folder, threshold):
    tables = request.getfixturevalue(folder)
    found = monthly_snapshots(read_statements(spark, tables), feature_set(spark, tables, "train_final"),
                              heavy_threshold=threshold, rows_per_bucket=100)
    problems = mismatches(found, duck(tables), BACKTEST_FEATURES_SQL, ["snapshot", "customer_ID"])
    assert not problems, problems


def test_no_rows(spark, odd):
    assert monthly_snapshots(read_statements(spark, odd).limit(0), ["B_1_median", "B_2_sum"]).count() == 0
