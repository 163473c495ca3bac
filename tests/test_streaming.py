"""Streaming jobs that stop, fail and start again neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditpanel.operators import profile
from creditpanel.schema import STATISTICS
from creditpanel.sources.landing import clean_statements
from creditpanel.streaming import jobs

SCHEMA = "row_id long, customer_ID string, S_2 string, P_2 double, loaded_at timestamp"
RAW = ["customer_ID", "S_2", "P_2"]
# Made-up deliveries: re-delivered rows within a file and across files, missing keys, bad dates, NaN and NULL.
DELIVERIES = [
    [(0, "a", "2017-03-01", 1.0), (1, "a", "2017-03-01", 1.0), (2, None, "2017-03-01", 1.0), (3, "b", "2017-04-01", None)],
    [(4, "a", "2017-03-01", 1.0), (5, "b", "2017-04-01", None), (6, "b", "2017-04-01", float("nan")), (7, "c", "soon", 2.0)],
    [(8, "b", "2017-04-01", float("nan")), (9, "c", "2017/05/01", 2.0), (10, "a", "2017-03-01", 1.5)],
]


def delivered(spark, number):
    rows = spark.createDataFrame([(*row, None) for row in DELIVERIES[number]], SCHEMA)
    return rows.withColumn("loaded_at", F.timestamp_seconds(F.lit(number)))


@pytest.fixture
def arrivals(spark, tmp_path):
    def arrive(number):
        delivered(spark, number).coalesce(1).write.parquet(f"{tmp_path}/arrivals/part={number}")
    return arrive


def kept_rows(df):
    return sorted(map(str, df.select("row_id", "customer_ID", "statement_date", "P_2", "loaded_at").collect()))


def whole_table(spark):
    rows = delivered(spark, 0).union(delivered(spark, 1)).union(delivered(spark, 2))
    return kept_rows(clean_statements(rows, RAW)[0])


def land(spark, folder):
    schema = delivered(spark, 0).schema
    jobs.land_statement_stream(spark, f"{folder}/arrivals/*", schema, RAW, f"{folder}/out", f"{folder}/checkpoint")
    return kept_rows(jobs.landed_statements(spark, f"{folder}/out"))


def test_landing_goes_on_where_it_stopped(spark, tmp_path, arrivals):
    arrivals(0)
    assert len(land(spark, tmp_path)) == 2
    assert len(land(spark, tmp_path)) == 2  # nothing new arrived
    arrivals(1)
    arrivals(2)
    assert land(spark, tmp_path) == whole_table(spark)
    rejected = jobs.read_batches(spark, f"{tmp_path}/out/quarantine")
    assert sorted(r["row_id"] for r in rejected.collect()) == [2, 7]


@pytest.mark.parametrize("written", [False, True])
def test_landing_repeats_a_batch_that_failed(spark, tmp_path, arrivals, monkeypatch, written):
    """A batch fails before it is written, or after that but before the stream has noted it."""
    for number in range(3):
        arrivals(number)
    finished, calls = jobs.read_batches, []

    def failing(session, folder, below=None, schema=None):
        calls.append(below)
        if below == 1 and not written:
            raise OSError("made-up loss of the folder")
        if below == 2 and written:
            clean_statements(delivered(spark, 2), RAW)[0].selectExpr("*", "0L _fp1", "0L _fp2").write.parquet(f"{folder}/batch=2")
            raise OSError("made-up loss of the driver")
        return finished(session, folder, below, schema)

    monkeypatch.setattr(jobs, "read_batches", failing)
    with pytest.raises(Exception, match="made-up loss"):
        land(spark, tmp_path)
    monkeypatch.setattr(jobs, "read_batches", finished)
    assert calls and land(spark, tmp_path) == whole_table(spark)


def test_running_counts_survive_a_restart(spark, tmp_path, arrivals):
    def counts():
        found = jobs.stream_observed_counts(spark, f"{tmp_path}/arrivals/*", delivered(spark, 0).schema, ["P_2"],
                                            f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return {r["customer_ID"]: r["P_2_count"] for r in found.collect()}

    arrivals(0)
    assert counts() == {"a": 2, "b": 0}
    arrivals(1)
    arrivals(2)
    assert counts() == {"a": 4, "b": 0, "c": 2}


def test_refreshed_features_equal_those_of_the_whole_table(spark, tmp_path):
    columns, statistics = ["P_2", "B_1"], [*STATISTICS, "count"]
    parts = [delivered(spark, number).withColumn("B_1", F.col("row_id") % 3 / 2) for number in range(3)]

    def long(df):
        return sorted(map(str, df.select("customer_ID", "feature", F.round("value", 9)).collect()))

    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/arrivals/part={number}")
        for _ in range(2):  # the second time nothing new has arrived
            found = jobs.incremental_feature_refresh(spark, f"{tmp_path}/arrivals/*", part.schema, ["P_2"], f"{tmp_path}/out",
                                                     f"{tmp_path}/checkpoint", columns=columns)
    whole = profile.profile_statements(parts[0].union(parts[1]).union(parts[2]), columns, statistics)
    assert long(found) == long(profile.features_long(whole, statistics).where("feature <> 'B_1_count'"))
    # A refreshed customer has one row per measure, not one per feature: a, b; a, b, c; a, b, c.
    assert jobs.read_batches(spark, f"{tmp_path}/out/statistics").count() == len(columns) * (2 + 3 + 3)
