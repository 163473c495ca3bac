"""Per-customer profile jobs over the statement table.

Every job drops rows without a customer key (after file positions are taken)
and counts every other row, re-deliveries included.  Wide jobs return one row
per customer; the ``*_profile`` jobs return ``(customer_ID, feature, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.functions.columns import nan_to_null
from creditpanel.operators import profile as prof
from creditpanel.operators.custom import custom_profile
from creditpanel.plans import sqlgen
from creditpanel.schema import BALANCE_COLUMNS, COUNTED_COLUMNS, KEY, PAYMENT_COLUMNS, SPEND_COLUMNS, STATISTICS
from creditpanel.sources.tables import counted_columns, feature_set, read_table


def _names(stat: str) -> list[str]:
    return [f"{c}_{stat}" for c in BALANCE_COLUMNS]


def _statements(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "statements").withColumn("B_31", F.col("B_31").cast("double"))


def observed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Observed (non-NULL, non-NaN) values per customer in each counted column."""
    cols = counted_columns(spark, tables)
    st = read_table(spark, tables, "statements")
    return prof.customer_features(st, [f"{c}_count" for c in cols])


def customer_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Average of each balance column per customer."""
    return prof.customer_features(_statements(spark, tables), _names("mean"))


def customer_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median of each balance column per customer."""
    return prof.customer_features(_statements(spark, tables), _names("median"))


def customer_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Total of each balance column per customer (0 without values)."""
    return prof.customer_features(_statements(spark, tables), _names("sum"))


def customer_range(spark: SparkSession, tables: str) -> DataFrame:
    """Largest minus smallest value of each balance column per customer."""
    return prof.customer_features(_statements(spark, tables), _names("data_range"))


def customer_iqr(spark: SparkSession, tables: str) -> DataFrame:
    """Interquartile range per customer; NULL when any of its rows lacks the value."""
    return prof.customer_features(_statements(spark, tables), _names("iqr"))


def trend_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r of each balance column against the row's position in the file."""
    return prof.customer_features(_statements(spark, tables), _names("correlation"), axis="file")


def trend_correlation_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r against the row's position within the customer's own history."""
    return prof.customer_features(_statements(spark, tables), _names("correlation"), axis="history")


def trend_correlation_date_axis(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r against the statement date (invalid dates left out)."""
    return prof.customer_features(_statements(spark, tables), _names("correlation"), axis="date")


def uniform_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Six statistics of every balance column per customer: 240 features, long."""
    table = prof.profile_statements(_statements(spark, tables), BALANCE_COLUMNS, STATISTICS)
    return prof.features_long(table, STATISTICS)


def payment_spend_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Six statistics of the payment and spend measures: 144 features, long."""
    table = prof.profile_statements(read_table(spark, tables, "statements"),
                                    PAYMENT_COLUMNS + SPEND_COLUMNS, STATISTICS)
    return prof.features_long(table, STATISTICS)


def selective_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The ``score_final`` features of the scoring statements, each column with its own statistics."""
    names = feature_set(spark, tables, "score_final")
    st = read_table(spark, tables, "scoring_statements").withColumn("B_31", F.col("B_31").cast("double"))
    return prof.customer_features(st, names)


def candidate_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The 29 ``candidates`` features straight from raw statements."""
    return prof.customer_features(_statements(spark, tables), feature_set(spark, tables, "candidates"))


def approx_quantile_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and interquartile range of each balance column, long.

    A quantile is an observed value whose rank is off by at most 0.1% of the
    customer's values.  Sketches merge before the shuffle, so a customer with very
    many rows costs no more than others.
    """
    st = _statements(spark, tables).where(F.col(KEY).isNotNull())
    sketches = st.groupBy(KEY).agg(*[
        F.percentile_approx(nan_to_null(c), [0.25, 0.5, 0.75], 1000).alias(c) for c in BALANCE_COLUMNS])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("q")) for c in BALANCE_COLUMNS])).alias("_c")
    q = F.col("_c.q")
    iqr = F.nanvl(q[2] - q[0], F.lit(None).cast("double"))
    table = sketches.select(KEY, cells).select(KEY, "_c.measure", q[1].alias("median"), iqr.alias("iqr"))
    return prof.features_long(table, ["median", "iqr"])


def custom_statistic_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, spread, latest value and latest change of each balance column, long."""
    return custom_profile(
        _statements(spark, tables), BALANCE_COLUMNS, overall={"mean": F.avg, "std": F.stddev_samp},
        latest={"last": lambda recent: F.get(recent, 0), "change": lambda recent: F.get(recent, 0) - F.get(recent, 1)})


SCORE_FINAL = ["B_1_median", "B_2_mean", "B_2_sum", "B_3_data_range", "B_4_correlation",
               "B_9_mean", "B_9_median", "B_9_sum", "B_18_sum", "B_26_mean"]
CANDIDATES = [
    "B_1_median", "B_26_sum", "B_7_mean", "B_18_sum", "B_9_median", "B_8_mean", "B_23_mean", "B_9_sum",
    "B_28_correlation", "B_5_median", "B_2_sum", "B_40_median", "B_26_mean", "B_40_mean", "B_3_data_range",
    "B_5_mean", "B_3_mean", "B_18_mean", "B_8_median", "B_8_sum", "B_11_correlation", "B_2_mean", "B_10_sum",
    "B_30_mean", "B_9_mean", "B_26_data_range", "B_4_correlation", "B_5_sum", "B_7_median",
]

OBSERVED_COUNTS_SQL = sqlgen.per_customer_wide([f"{c}_count" for c in COUNTED_COLUMNS])
CUSTOMER_MEAN_SQL = sqlgen.per_customer_wide(_names("mean"))
CUSTOMER_MEDIAN_SQL = sqlgen.per_customer_wide(_names("median"))
CUSTOMER_SUM_SQL = sqlgen.per_customer_wide(_names("sum"))
CUSTOMER_RANGE_SQL = sqlgen.per_customer_wide(_names("data_range"))
CUSTOMER_IQR_SQL = sqlgen.per_customer_wide(_names("iqr"))
TREND_CORRELATION_SQL = sqlgen.per_customer_wide(_names("correlation"), axis="file")
TREND_CORRELATION_POSITIONAL_SQL = sqlgen.per_customer_wide(_names("correlation"), axis="history")
TREND_CORRELATION_DATE_AXIS_SQL = sqlgen.per_customer_wide(_names("correlation"), axis="date")
UNIFORM_PROFILE_SQL = sqlgen.per_customer_long(BALANCE_COLUMNS, STATISTICS)
PAYMENT_SPEND_PROFILE_SQL = sqlgen.per_customer_long(PAYMENT_COLUMNS + SPEND_COLUMNS, STATISTICS)
SELECTIVE_PROFILE_SQL = sqlgen.per_customer_wide(SCORE_FINAL, table="scoring_statements")
CANDIDATE_PROFILE_SQL = sqlgen.per_customer_wide(CANDIDATES)

_CUSTOM = {
    "mean": "avg(value)",
    "std": "CASE WHEN isinf(max(value)) OR isinf(min(value)) THEN NULL ELSE stddev_samp(value) END",
    "last": "max(value) FILTER (WHERE place = 1)",
    "change": "max(value) FILTER (WHERE place = 1) - max(value) FILTER (WHERE place = 2)",
}
CUSTOM_STATISTIC_PROFILE_SQL = f"""
WITH cells AS (
  SELECT customer_ID, column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, day, row_id
  FROM (SELECT customer_ID, row_id, {sqlgen.PARSED_DATE} AS day, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in BALANCE_COLUMNS)}
        FROM statements WHERE customer_ID IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(BALANCE_COLUMNS)}))),
placed AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN row_number() OVER (
    PARTITION BY customer_ID, column_name, value IS NULL ORDER BY day DESC NULLS LAST, row_id DESC) END AS place FROM cells),
wide AS (SELECT customer_ID, column_name, {", ".join(f"{sql} AS {name}" for name, sql in _CUSTOM.items())}
         FROM placed GROUP BY customer_ID, column_name)
SELECT customer_ID, column_name || '_' || statistic AS feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM wide UNPIVOT INCLUDE NULLS (value FOR statistic IN ({", ".join(_CUSTOM)}))
"""

__all__ = ["KEY"]
