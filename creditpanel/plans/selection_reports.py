"""Reports over the log of past feature-selection experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.operators import selection
from creditpanel.session import output_root
from creditpanel.sources import csv
from creditpanel.sources.tables import read_table


def _frequency(spark: SparkSession, tables: str) -> DataFrame:
    return selection.selection_frequency(read_table(spark, tables, "selection_log"))


def selection_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Percent of each experiment's runs that kept each feature; the report is
    written as headed CSV sorted by Selected descending."""
    report = _frequency(spark, tables).orderBy(F.desc("Selected"), "experiment_id", "Variable")
    path = f"{output_root(spark, tables)}/selection_frequency/report_csv"
    csv.write_csv(report, path)
    return csv.read_csv_typed(spark, path, report.schema)


def top_features(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most often kept features of each experiment."""
    return selection.top_features(_frequency(spark, tables), 10)


def selection_consensus(spark: SparkSession, tables: str) -> DataFrame:
    """Across experiments: how often each feature is logged, ranked top, and kept."""
    freq = _frequency(spark, tables)
    return selection.selection_consensus(freq, selection.top_features(freq, 10))


def selection_run_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per experiment, the mean overlap of the feature sets that its runs kept."""
    return selection.run_agreement(read_table(spark, tables, "selection_log"))


_FREQ = """
WITH log AS (SELECT DISTINCT experiment_id, run, feature, selected FROM selection_log),
runs AS (SELECT experiment_id, count(DISTINCT run) AS runs FROM log GROUP BY experiment_id),
freq AS (
  SELECT l.experiment_id, l.feature AS Variable,
         100.0 * count(DISTINCT CASE WHEN l.selected THEN l.run END) / any_value(r.runs) AS Selected
  FROM log l JOIN runs r USING (experiment_id) GROUP BY l.experiment_id, l.feature),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id
                                              ORDER BY Selected DESC, Variable) AS rank FROM freq)
  WHERE rank <= 10)
"""

SELECTION_FREQUENCY_SQL = _FREQ + "SELECT experiment_id, Variable, CAST(Selected AS DOUBLE) AS Selected FROM freq"

TOP_FEATURES_SQL = _FREQ + """
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, Variable, CAST(Selected AS DOUBLE) AS Selected FROM top
"""

SELECTION_CONSENSUS_SQL = _FREQ + """
SELECT f.Variable AS feature, CAST(count(DISTINCT f.experiment_id) AS BIGINT) AS experiments,
       CAST(coalesce(any_value(t.n), 0) AS BIGINT) AS top_count, avg(CAST(f.Selected AS DOUBLE)) AS mean_selected
FROM freq f LEFT JOIN (SELECT Variable, count(DISTINCT experiment_id) AS n FROM top GROUP BY Variable) t
  ON f.Variable = t.Variable
GROUP BY f.Variable
"""

SELECTION_RUN_AGREEMENT_SQL = """
WITH runs AS (
  SELECT experiment_id, run, coalesce(list(DISTINCT feature) FILTER (WHERE selected), []) AS kept
  FROM selection_log GROUP BY experiment_id, run),
pairs AS (
  SELECT a.experiment_id, len(list_intersect(a.kept, b.kept)) AS shared, len(a.kept) + len(b.kept) AS total
  FROM runs a JOIN runs b ON a.experiment_id = b.experiment_id AND a.run < b.run)
SELECT r.experiment_id, r.runs, p.agreement
FROM (SELECT experiment_id, count(*) AS runs FROM runs GROUP BY experiment_id) r
LEFT JOIN (SELECT experiment_id, avg(CASE WHEN total = 0 THEN 1 ELSE shared / (total - shared) END) AS agreement
           FROM pairs GROUP BY experiment_id) p USING (experiment_id)
"""
