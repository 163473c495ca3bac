"""Exactness on odd values: many rank buckets with missing and infinite keys, NaN results, CSV text."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditpanel.operators import profile
from creditpanel.operators.custom import custom_profile
from creditpanel.operators.metrics import rank_population
from creditpanel.operators.ranking import ranked
from creditpanel.plans.profiles import approx_quantile_profile
from creditpanel.session import scratch_path
from creditpanel.sources import csv


def test_many_buckets_with_infinities_equal_one_window(spark):
    rng = random.Random(3)
    values = [rng.choice([math.inf, -math.inf, 0.5, rng.random(), rng.random()]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    found = ranked(df, ["v", "id"], range_key="v", tie_key="id", rows_per_bucket=40)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy("v", "id")).cast("long"))
    assert sorted(map(tuple, found.select("id", "rank").collect())) == sorted(map(tuple, expected.select("id", "rank").collect()))


def test_missing_scores_rank_last_in_many_buckets(spark):
    rows = [("m", f"{i:064x}", int(i % 4 == 0), None if i % 3 == 0 else i / 300) for i in range(300)]
    population = spark.createDataFrame(rows, "model_id string, customer_ID string, target long, prediction double")
    columns = ["customer_ID", "rank", "cum_weight", "cum_positives", "W", "P", "customers"]
    many, one = (sorted(map(tuple, rank_population(population, rows_per_bucket=n).select(columns).collect()))
                 for n in (10, 10_000))
    assert many == one


def test_opposite_infinities_give_null(spark):
    rows = [("a", 1, math.inf), ("a", 2, -math.inf), ("b", 3, 1.0)]
    st = spark.createDataFrame(rows, "customer_ID string, row_id long, B_1 double")
    row = {r[0]: r for r in profile.customer_features(st, ["B_1_mean", "B_1_sum"]).collect()}
    assert tuple(row["a"])[1:] == (None, None) and tuple(row["b"])[1:] == (1.0, 1.0)


@pytest.mark.parametrize("text", [" padded ", "", None, 'quote " and, comma', "two\nlines", "\\", "NA"])
def test_csv_text_is_exact(spark, text):
    df = spark.createDataFrame([(1, text), (2, "x")], "id long, t string")
    path = scratch_path(spark, "csv-test")
    csv.write_csv(df, path)
    assert sorted(map(tuple, csv.read_csv_typed(spark, path, df.schema).collect())) == [(1, text), (2, "x")]


def test_approximate_quantiles_stay_within_their_rank_error(spark, sf001):
    st = spark.read.parquet(f"{sf001}/statements.parquet")
    found = {tuple(r[:2]): r[2] for r in approx_quantile_profile(spark, sf001).collect()}
    values = {}
    for key, value in st.select("customer_ID", "B_1").dropna().collect():
        values.setdefault(key, []).append(value)
    for key, held in values.items():
        median, n = found[key, "B_1_median"], len(held)
        low, high = sum(v < median for v in held) + 1, sum(v <= median for v in held)
        assert low <= high and low - (0.01 * n + 1) <= 0.5 * n <= high + 0.01 * n + 1


def test_caller_defined_statistics(spark):
    rows = [("a", 1, "2025-03-01", 5.0), ("a", 2, "2025/04/01", 8.0), ("a", 3, None, 1.0), ("a", 4, "2025-05-01", None),
            ("b", 5, "2025-03-01", float("nan")), (None, 6, "2025-03-01", 2.0)]
    st = spark.createDataFrame(rows, "customer_ID string, row_id long, S_2 string, B_1 double")
    found = custom_profile(st, ["B_1"], {"top": F.max, "spread": lambda v: F.max(v) - F.min(v)},
                           {"step": lambda recent: F.get(recent, 0) - F.get(recent, 1)})
    assert {tuple(r) for r in found.collect()} == {
        ("a", "B_1_top", 8.0), ("a", "B_1_spread", 7.0), ("a", "B_1_step", 3.0),
        ("b", "B_1_top", None), ("b", "B_1_spread", None), ("b", "B_1_step", None)}


def test_every_score_ranks_before_missing_ones(spark):
    from creditpanel.operators.metrics import rank_population
    scores = [0.5, float("-inf"), None, float("inf")] * 600
    rows = [("m", f"c{i:04d}", i % 2, s) for i, s in enumerate(scores)]
    table = spark.createDataFrame(rows, "model_id string, customer_ID string, target int, prediction double")
    ranks = {r.rank: r.prediction for r in rank_population(table, rows_per_bucket=100).collect()}
    assert [ranks[i] for i in (1, 600, 601, 1200, 1201, 1800, 1801, 2400)] == [
        float("inf")] * 2 + [0.5] * 2 + [float("-inf")] * 2 + [None] * 2
