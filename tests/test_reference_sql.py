"""Jobs compared with their DuckDB reference queries on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from creditpanel.plans import feature_review, landing, metrics, model_review, profiles, quality, selection_reports
from tests.compare import duck, mismatches

CASES = [
    (profiles, "observed_counts", ["customer_ID"]),
    (profiles, "customer_mean", ["customer_ID"]),
    (profiles, "customer_median", ["customer_ID"]),
    (profiles, "customer_sum", ["customer_ID"]),
    (profiles, "customer_range", ["customer_ID"]),
    (profiles, "customer_iqr", ["customer_ID"]),
    (profiles, "trend_correlation", ["customer_ID"]),
    (profiles, "trend_correlation_positional", ["customer_ID"]),
    (profiles, "trend_correlation_date_axis", ["customer_ID"]),
    (profiles, "uniform_profile", ["customer_ID", "feature"]),
    (profiles, "selective_profile", ["customer_ID"]),
    (profiles, "payment_spend_profile", ["customer_ID", "feature"]),
    (profiles, "candidate_profile", ["customer_ID"]),
    (metrics, "align_scores", ["model_id", "customer_ID"]),
    (metrics, "class_weight_totals", None),
    (metrics, "running_weight", ["model_id", "customer_ID"]),
    (metrics, "budget_rows", ["model_id", "customer_ID"]),
    (metrics, "lorenz_curve", ["model_id", "customer_ID"]),
    (metrics, "top_capture", ["model_id"]),
    (metrics, "weighted_gini", ["model_id"]),
    (metrics, "normalized_gini", ["model_id"]),
    (metrics, "model_ranking_metric", ["model_id"]),
    (quality, "family_projection", ["row_id", "measure"]),
    (quality, "half_precision_measures", ["row_id", "measure"]),
    (quality, "label_statements", None),
    (quality, "history_summary", ["customer_ID"]),
    (quality, "missing_value_report", ["column_name"]),
    (quality, "monthly_missing_rates", ["month", "column_name"]),
    (quality, "label_coverage", None),
    (landing, "statement_landing", ["row_id", "measure"]),
    (landing, "label_landing", ["customer_ID"]),
    (landing, "prediction_upsert", ["model_id", "customer_ID"]),
    (landing, "typed_csv_roundtrip", ["row_id", "measure"]),
    (landing, "inferred_csv_roundtrip", None),
    (selection_reports, "selection_frequency", ["experiment_id", "Variable"]),
    (selection_reports, "top_features", ["experiment_id", "rank"]),
    (selection_reports, "selection_consensus", ["feature"]),
    (selection_reports, "selection_run_agreement", ["experiment_id"]),
    (model_review, "gains_table", ["model_id", "decile"]),
    (model_review, "metric_by_month", ["model_id", "month"]),
    (model_review, "blended_scores", ["customer_ID"]),
    (feature_review, "feature_shortlist", ["feature"]),
    (feature_review, "feature_stability", ["feature"]),
    (profiles, "custom_statistic_profile", ["customer_ID", "feature"]),
]


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, module, name, key):
    tables = request.getfixturevalue(folder)
    df = getattr(module, name)(spark, tables)
    sql = getattr(module, name.upper() + "_SQL")
    problems = mismatches(df, duck(tables), sql, key)
    assert not problems, problems
