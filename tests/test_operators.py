"""Small exact cases and laws for the operators, on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditpanel.functions.columns import half_precision, parse_statement_date
from creditpanel.operators import metrics, profile
from creditpanel.operators.ranking import ranked
from creditpanel.sources import csv


def test_ranked_equals_global_window_with_many_buckets_and_ties(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.choice([0.0, 0.5, 1.0, rnd.random()]), f"k{i:05d}", rnd.randint(0, 1)) for i in range(1500)]
    rows += [("b", rnd.random(), f"k{i:05d}", rnd.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, s double, k string, y int")
    r = ranked(df, [F.col("s"), F.col("k")], range_key=F.col("s"),
               tie_key=F.col("k").substr(2, 5).cast("double"), partition_by=["g"],
               sums={"cy": F.col("y")}, totals=True, rows_per_bucket=100)
    w = Window.partitionBy("g").orderBy("s", "k").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("rank2", F.row_number().over(w)).withColumn("cy2", F.sum("y").over(w))
    j = r.join(ref, ["g", "k"])
    assert j.count() == 1800
    assert j.where((F.col("rank") != F.col("rank2")) | (F.col("cy") != F.col("cy2"))).count() == 0


# Values in file order per group, with the expected statistics (correlation
# against positions 0..n-1 of the group's rows).
GROUPS = {
    "c1": ([1, 2, 4, 8], dict(count=4, mean=3.75, median=3, sum=15, data_range=7, iqr=3.25, correlation=0.959166)),
    "c2": ([3, 1], dict(count=2, mean=2, median=2, sum=4, data_range=2, iqr=1, correlation=-1)),
    "c3": ([0.1, 0.1, 0.1], dict(count=3, mean=0.1, median=0.1, sum=0.3, data_range=0, iqr=0, correlation=None)),
    "c4": ([1], dict(count=1, mean=1, median=1, sum=1, data_range=0, iqr=0, correlation=None)),
    "c5": ([1, None, 2, 6], dict(count=3, mean=3, median=2, sum=9, data_range=5, iqr=None, correlation=0.866025)),
    "c6": ([None, None], dict(count=0, mean=None, median=None, sum=0, data_range=None, iqr=None, correlation=None)),
    "c7": ([1, float("nan"), float("inf")], dict(count=2, mean=math.inf, median=math.inf, sum=math.inf,
                                                  data_range=math.inf, iqr=None, correlation=None)),
}


def _statements(spark):
    rows, rid = [], 0
    for key, (values, _) in GROUPS.items():
        for v in values:
            rows.append((key, rid, None if v is None else float(v)))
            rid += 1
    rows.append((None, rid, 5.0))  # a keyless row: dropped, but it takes a file position
    return spark.createDataFrame(rows, "customer_ID string, row_id long, B_1 double")


@pytest.mark.parametrize("heavy_threshold", [100_000, 1])
def test_profile_small_exact_cases(spark, heavy_threshold):
    stats = ["count", "mean", "median", "sum", "data_range", "iqr", "correlation"]
    st = _statements(spark)
    table = profile.profile_statements(st, ["B_1"], [s for s in stats if s != "count"], axis="history",
                                       heavy_threshold=heavy_threshold, rows_per_bucket=2)
    got = {r["customer_ID"]: r for r in table.collect()}
    assert set(got) == set(GROUPS)
    for key, (_, expected) in GROUPS.items():
        for stat, value in expected.items():
            if stat == "count":
                continue
            actual = got[key][stat]
            if value is None:
                assert actual is None, (key, stat, actual)
            elif math.isinf(value):
                assert actual == value, (key, stat, actual)
            else:
                assert actual == pytest.approx(value, abs=1e-6), (key, stat, actual)


def test_correlation_on_file_positions_differs_for_interleaved_rows(spark):
    # Values 1, 2, 3 at table rows 0, 1, 5 (others belong to another customer).
    rows = [("a", 0, 1.0), ("a", 1, 2.0), ("b", 2, 0.0), ("b", 3, 0.0), ("b", 4, 1.0), ("a", 5, 3.0)]
    st = spark.createDataFrame(rows, "customer_ID string, row_id long, B_1 double")
    file_axis = profile.customer_features(st, ["B_1_correlation"], axis="file").where("customer_ID = 'a'")
    hist_axis = profile.customer_features(st, ["B_1_correlation"], axis="history").where("customer_ID = 'a'")
    assert file_axis.first()[1] == pytest.approx(0.944911, abs=1e-6)
    assert hist_axis.first()[1] == pytest.approx(1.0)


def test_heavy_quantiles_match_in_memory_quantiles(spark):
    rnd = random.Random(7)
    rows = [("hot", i, float(rnd.choice([0.0, 0.25, 0.5, rnd.random()]))) for i in range(400)]
    rows += [(f"c{i % 20}", 1000 + i, rnd.random()) for i in range(200)]
    st = spark.createDataFrame(rows, "customer_ID string, row_id long, B_1 double")
    names = ["B_1_median", "B_1_iqr", "B_1_mean"]
    light = {r[0]: r for r in profile.customer_features(st, names).collect()}
    heavy = {r[0]: r for r in profile.customer_features(st, names, heavy_threshold=50, rows_per_bucket=40).collect()}
    for key in light:
        for i in range(1, 4):
            assert heavy[key][i] == pytest.approx(light[key][i], rel=1e-12, abs=1e-12)


def test_half_precision_matches_numpy(spark):
    values = [0.1, 2049.0, 65519.9, 65520.0, -65520.0, 1e-8, -3.3e-6, 6.1e-5, 1.0, 0.0, 1234.5678,
              -0.3333, 2.0 ** -24, 3.0 * 2.0 ** -25, 65504.0, float("inf"), float("-inf"), 7.9e4]
    rnd = random.Random(1)
    values += [rnd.uniform(-70000, 70000) for _ in range(300)] + [rnd.uniform(-1, 1) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(half_precision("x")).collect()]
    with np.errstate(over="ignore"):
        expected = [float(np.float16(v)) for v in values]
    assert got[-2:] == [None, None]
    assert got[:-2] == expected
    assert got[:4] == [0.0999755859375, 2048.0, 65504.0, math.inf]


def test_statement_dates(spark):
    texts = ["2025-03-06", "2025/04/20", "2025-02-30", "2025-3-6", "06/03/2025", "2025-04/20", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "S_2 string")
    got = [r[0] for r in df.select(parse_statement_date("S_2")).collect()]
    assert [None if g is None else g.isoformat() for g in got] == \
        ["2025-03-06", "2025-04-20", None, None, None, None, None, None]


# Labels in descending score order with W, cutoff, top capture, Gini, best Gini, metric.
METRIC_CASES = [
    ([1, 1, 0, 1, 0, 0, 1, 0, 0, 0], 124, 4, 0.5, 955 / 31, 1575 / 31, 0.553175),
    ([1, 1, 1, 1, 0, 0, 0, 0, 0, 0], 124, 4, 1.0, 1575 / 31, 1575 / 31, 1.0),
    ([0, 0, 0, 0, 0, 0, 1, 1, 1, 1], 124, 4, 0.0, -2145 / 31, 1575 / 31, -0.680952),
    ([1, 0], 21, 0, 0.0, 20 / 21, 20 / 21, 0.5),
]


@pytest.mark.parametrize("labels,W,cutoff,capture,gini,best,metric", METRIC_CASES)
def test_ranking_metric_small_cases(spark, labels, W, cutoff, capture, gini, best, metric):
    n = len(labels)
    rows = [("m", f"c{i:02d}", y, float(n - i)) for i, y in enumerate(labels)]
    pop = spark.createDataFrame(rows, "model_id string, customer_ID string, target long, prediction double")
    out = metrics.summarize(metrics.rank_population(pop, rows_per_bucket=3)).first()
    assert out["top_capture"] == pytest.approx(capture)
    assert out["gini"] == pytest.approx(gini)
    assert out["gini_best"] == pytest.approx(best)
    assert out["metric"] == pytest.approx(metric, abs=1e-6)


def test_ranking_metric_ties_missing_scores_and_single_class(spark):
    rows = [("m", "a", 1, 0.5), ("m", "b", 0, 0.5), ("m", "c", 0, None), ("m", "d", 1, 0.9),
            ("one", "a", 0, 0.1), ("one", "b", 0, 0.2)]
    pop = spark.createDataFrame(rows, "model_id string, customer_ID string, target long, prediction double")
    r = {(x.model_id, x.customer_ID): x for x in metrics.rank_population(pop).collect()}
    # Ties break by customer_ID, missing scores rank last.
    assert [r[("m", k)]["rank"] for k in "dabc"] == [1, 2, 3, 4]
    summary = {x.model_id: x for x in metrics.summarize(metrics.rank_population(pop)).collect()}
    assert summary["one"]["metric"] is None and summary["one"]["gini"] is None
    assert summary["m"]["metric"] is not None


def _cells(spark):
    rnd = random.Random(5)
    rows = []
    for rid in range(400):
        rows.append((rid, "full", rnd.random()))
        rows.append((rid, "sparse", rnd.random() if rid % 9 == 0 else None))
        rows.append((rid, "one", 7.0 if rid == 13 else None))
        rows.append((rid, "empty", None))
    return spark.createDataFrame(rows, "row_id long, measure string, value double")


def test_typed_csv_goes_by_header_and_fails_on_bad_numbers(spark, tmp_path):
    path = str(tmp_path / "typed")
    with open(tmp_path / "typed.csv", "w") as fh:
        fh.write("b,a,name\n1.5,7,x\n,8,NA\nNaN,9,\nnan,10,y\ninf,11,z\nnull,12,w\n-inf,13,v\n")
    import os
    os.makedirs(path)
    os.replace(tmp_path / "typed.csv", os.path.join(path, "part-0.csv"))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                           T.StructField("name", T.StringType())])
    rows = csv.read_csv_typed(spark, path, schema).orderBy("a").collect()
    assert [r.b for r in rows] == [1.5, None, None, None, math.inf, None, -math.inf]
    assert [r.name for r in rows][:2] == ["x", "NA"]
    bad = str(tmp_path / "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w") as fh:
        fh.write("a,b,name\n1,abc,x\n")
    with pytest.raises(Exception):
        csv.read_csv_typed(spark, bad, schema).collect()
