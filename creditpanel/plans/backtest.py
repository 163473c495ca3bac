"""Features as they were known in the past, for backtests without look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpanel.operators.snapshots import monthly_snapshots
from creditpanel.sources.tables import feature_set, read_statements


def backtest_features(spark: SparkSession, tables: str) -> DataFrame:
    """The ten chosen features of every customer at the start of every month."""
    return monthly_snapshots(read_statements(spark, tables), feature_set(spark, tables, "train_final"))


BACKTEST_FEATURES_SQL = """
WITH positions AS (
  SELECT *, row_number() OVER (ORDER BY row_id) AS pos FROM statements),
rows AS (
  SELECT customer_ID, pos, loaded_at, CASE WHEN NOT isnan(B_1) THEN B_1 END AS B_1, CASE WHEN NOT isnan(B_2) THEN B_2 END AS B_2,
         CASE WHEN NOT isnan(B_3) THEN B_3 END AS B_3, CASE WHEN NOT isnan(B_4) THEN B_4 END AS B_4,
         CASE WHEN NOT isnan(B_9) THEN B_9 END AS B_9, CASE WHEN NOT isnan(B_18) THEN B_18 END AS B_18,
         CASE WHEN NOT isnan(B_26) THEN B_26 END AS B_26
  FROM positions WHERE customer_ID IS NOT NULL),
snapshots AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS snapshot
  FROM rows)
SELECT CAST(snapshot AS DATE) AS snapshot, customer_ID, median(B_1) AS B_1_median, coalesce(sum(B_9), 0) AS B_9_sum,
       avg(B_9) AS B_9_mean, avg(B_2) AS B_2_mean, coalesce(sum(B_2), 0) AS B_2_sum, max(B_3) - min(B_3) AS B_3_data_range,
       median(B_9) AS B_9_median, coalesce(sum(B_18), 0) AS B_18_sum,
       CASE WHEN count(B_4) > 1 AND min(B_4) < max(B_4) THEN corr(B_4, pos) END AS B_4_correlation, avg(B_26) AS B_26_mean
FROM snapshots JOIN rows ON loaded_at < snapshot
GROUP BY snapshot, customer_ID
"""
