"""Landing CSV exports: types by name, exact texts, and publication that never shows a part."""

from __future__ import annotations

import datetime
import os

import pytest

from creditpanel.session import scratch_path
from creditpanel.sources import csv, landing
from creditpanel.sources.publish import latest_version, publish

LAYOUT = "position int, column_name string, declared_type string"
DECLARED = [(1, "customer_ID", "object"), (2, "S_2", "object"), (3, "P_2", "float16"), (4, "D_63", "object"),
            (5, "B_31", "int64")]
LOADED = datetime.datetime(2025, 4, 1, 10, 0, 0, 123456, datetime.timezone.utc)
TEXTS = ["CO", " CO ", 'say "hi",\nthen go', "", None, "co"]


def export(spark, rows, reverse=False):
    path = scratch_path(spark, "export")
    columns = "customer_ID string, S_2 string, P_2 string, D_63 string, B_31 long, row_id long, loaded_at timestamp"
    csv.write_csv(spark.createDataFrame(rows, columns), path, reverse=reverse)
    return path


def test_export_keeps_texts_and_survives_a_bad_number(spark):
    dictionary, out = spark.createDataFrame(DECLARED, LAYOUT), scratch_path(spark, "landed")
    numbers = ["0.5", "NaN", None, "Infinity", "-inf", "1e3"]
    rows = [("a", "2025-03-07", n, t, 1, i, LOADED) for i, (n, t) in enumerate(zip(numbers, TEXTS))]
    rows += [("a", "2025-03-07", "0.5", "CO", 1, 90, LOADED), (None, "2025-03-07", "1", "x", 0, 91, LOADED),
             ("b", "2025-02-30", "1", "x", 0, 92, LOADED), ("b", None, "1", "x", 0, 93, LOADED)]
    seen = []
    for reverse in (False, True):
        clean, quarantine = landing.land_export(spark, export(spark, rows, reverse), dictionary, out)
        seen.append(sorted(map(str, spark.read.parquet(clean).collect())))
        reasons = {r.row_id: r.reason for r in spark.read.parquet(quarantine).collect()}
        assert reasons == {91: "missing customer_ID", 92: "invalid statement date", 93: "missing statement date"}
    assert seen[0] == seen[1]
    landed = {r.row_id: r for r in spark.read.parquet(clean).collect()}
    assert [landed[i].D_63 for i in range(6)] == TEXTS and sorted(landed) == list(range(6))
    assert [landed[i].P_2 for i in range(6)] == [0.5, None, None, float("inf"), float("-inf"), 1000.0]

    bad = export(spark, [("a", "2025-03-07", "12,5", "CO", 1, 0, LOADED)])
    with pytest.raises(Exception, match="12,5"):
        landing.land_export(spark, bad, dictionary, out)
    latest = latest_version(spark, out)
    assert f"{latest}/clean" == clean and spark.read.parquet(clean).count() == 6
    assert len([f for f in os.listdir(out) if f.startswith("version=")]) == 2


def test_a_version_counts_only_when_complete(spark):
    root = scratch_path(spark, "published")
    assert latest_version(spark, root) is None
    first = publish(spark, root, lambda folder: spark.range(3).write.parquet(f"{folder}/rows"))
    os.makedirs(f"{root}/version=7")  # what a killed job leaves behind
    assert latest_version(spark, root) == first
    assert publish(spark, root, lambda folder: None).endswith("version=8")
