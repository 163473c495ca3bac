"""Data-quality, projection and labelling jobs over raw statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.functions.columns import half_precision, nan_to_null
from creditpanel.operators import reports
from creditpanel.operators.joins import skew_safe_join
from creditpanel.operators.profile import stack_measures
from creditpanel.plans.sqlgen import PARSED_DATE, clean
from creditpanel.schema import (
    BALANCE_COLUMNS, DOUBLE_MEASURES, INTEGER_COLUMNS, KEY, PAYMENT_COLUMNS, RAW_LAYOUT, ROW_ID, SPEND_COLUMNS,
    TEXT_COLUMNS,
)
from creditpanel.sources.tables import raw_columns, read_table

PROJECTED_DOUBLES = [c for c in BALANCE_COLUMNS if c != "B_31"] + PAYMENT_COLUMNS + SPEND_COLUMNS


def family_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Key, row id, B_31 and the 63 double balance/payment/spend measures, long."""
    st = read_table(spark, tables, "statements")
    return stack_measures(st, PROJECTED_DOUBLES, [ROW_ID, KEY, "B_31"])


def half_precision_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Every double measure rounded to IEEE half precision, long."""
    st = read_table(spark, tables, "statements")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("raw"))
                                for c in DOUBLE_MEASURES])).alias("_c")
    # Stack first, then round one column: one small expression instead of 185 copies.
    return (st.select(ROW_ID, KEY, cells)
            .select(ROW_ID, KEY, "_c.measure", half_precision("_c.raw").alias("value")))


def label_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Statement rows with their label rows (left join; unlabelled rows kept)."""
    st = read_table(spark, tables, "statements").select(ROW_ID, KEY)
    labels = read_table(spark, tables, "default_labels").select(KEY, F.col("target").cast("long"))
    return skew_safe_join(st, labels, KEY, "left").select(ROW_ID, KEY, "target")


def history_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: rows, distinct rows, date span, months and load times."""
    st = read_table(spark, tables, "statements")
    return reports.history_summary(st, raw_columns(spark, tables))


def missing_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw column: NULL, NaN, infinite, half-overflowing cells and customers without a value."""
    return reports.missing_value_report(read_table(spark, tables, "statements"),
                                        read_table(spark, tables, "column_dictionary"))


def monthly_missing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per statement month and double measure: the share of missing cells."""
    st = read_table(spark, tables, "statements")
    return reports.monthly_missing_rates(st, reports.double_columns(st))


def label_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Statement customers against the label file, in one row."""
    return reports.label_coverage(read_table(spark, tables, "statements"),
                                  read_table(spark, tables, "default_labels"))


def _unpivot(select_sql: str, columns, keep: str, name="measure", value="value") -> str:
    cols = ", ".join(columns)
    return (f"SELECT {keep}, {name}, CAST({value} AS DOUBLE) AS {value} FROM ({select_sql}) "
            f"UNPIVOT INCLUDE NULLS ({value} FOR {name} IN ({cols}))")


def _half(c: str) -> str:
    ulp = f"pow(2.0, greatest(floor(log2(abs({c}))), -14) - 10)"
    return (f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} = 0 THEN {c} "
            f"WHEN abs({c}) >= 65520 THEN sign({c}) * CAST('inf' AS DOUBLE) "
            f"ELSE round_even({c} / {ulp}, 0) * {ulp} END")


FAMILY_PROJECTION_SQL = _unpivot(
    "SELECT row_id, customer_ID, B_31, " + ", ".join(f"{clean(c)} AS {c}" for c in PROJECTED_DOUBLES)
    + " FROM statements", PROJECTED_DOUBLES, "row_id, customer_ID, B_31")

HALF_PRECISION_MEASURES_SQL = _unpivot(
    "SELECT row_id, customer_ID, " + ", ".join(f"{_half(c)} AS {c}" for c in DOUBLE_MEASURES)
    + " FROM statements", DOUBLE_MEASURES, "row_id, customer_ID")

LABEL_STATEMENTS_SQL = """
SELECT s.row_id, s.customer_ID, CAST(l.target AS BIGINT) AS target
FROM statements s LEFT JOIN default_labels l ON s.customer_ID = l.customer_ID
"""

HISTORY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT customer_ID, S_2, count(*) AS n, min(loaded_at) AS f, max(loaded_at) AS l
  FROM (SELECT * EXCLUDE (row_id, loaded_at), loaded_at FROM statements WHERE customer_ID IS NOT NULL)
  GROUP BY {", ".join(RAW_LAYOUT)}),
p AS (SELECT *, {PARSED_DATE} AS dt FROM d)
SELECT customer_ID, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       min(dt) AS first_statement, max(dt) AS last_statement,
       CAST(count(DISTINCT date_trunc('month', dt)) AS BIGINT) AS months,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM p GROUP BY customer_ID
"""


def _missing_row(c: str) -> str:
    is_double = c not in TEXT_COLUMNS and c not in INTEGER_COLUMNS
    observed = f"count(CASE WHEN NOT isnan({c}) THEN 1 END)" if is_double else f"count({c})"
    nans = f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0"
    infs = f"count(*) FILTER (WHERE isinf({c}))" if is_double else "0"
    half = (f"count(*) FILTER (WHERE NOT isnan({c}) AND NOT isinf({c}) AND abs({c}) >= 65520)"
            if is_double else "0")
    return (f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({infs} AS BIGINT) AS infinities, CAST({half} AS BIGINT) AS half_overflow, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_ID FROM statements "
            f"WHERE customer_ID IS NOT NULL GROUP BY customer_ID HAVING {observed} = 0)) "
            f"AS customers_without_value FROM statements")


MISSING_VALUE_REPORT_SQL = (
    "SELECT r.column_name, d.family, d.declared_type, r.rows, r.nulls, r.nans, r.infinities, r.half_overflow, "
    "r.customers_without_value FROM ("
    + " UNION ALL ".join(_missing_row(c) for c in RAW_LAYOUT if c not in (KEY, "S_2"))
    + ") r LEFT JOIN column_dictionary d ON r.column_name = d.column_name"
)

MONTHLY_MISSING_RATES_SQL = f"""
SELECT month, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS BIGINT) AS missing,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) / count(*) AS missing_share
FROM (SELECT CAST(date_trunc('month', {PARSED_DATE}) AS DATE) AS month, {", ".join(DOUBLE_MEASURES)}
      FROM statements) s
UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(DOUBLE_MEASURES)}))
WHERE month IS NOT NULL
GROUP BY month, column_name
"""

LABEL_COVERAGE_SQL = """
WITH sc AS (SELECT DISTINCT customer_ID FROM statements WHERE customer_ID IS NOT NULL),
ls AS (SELECT customer_ID, min(target) AS lo, max(target) AS hi, count(*) AS n,
              count(DISTINCT target) AS d FROM default_labels GROUP BY customer_ID)
SELECT
  CAST((SELECT count(*) FROM sc) AS BIGINT) AS statement_customers,
  CAST((SELECT count(*) FROM sc JOIN ls USING (customer_ID) WHERE lo = hi) AS BIGINT) AS labelled,
  CAST((SELECT count(*) FROM sc WHERE customer_ID NOT IN (SELECT customer_ID FROM ls)) AS BIGINT) AS unlabelled,
  CAST((SELECT count(*) FROM ls WHERE lo <> hi) AS BIGINT) AS contradictory,
  CAST((SELECT count(*) FROM ls WHERE customer_ID NOT IN (SELECT customer_ID FROM sc)) AS BIGINT) AS orphan_labels,
  CAST((SELECT sum(n) - sum(d) FROM ls) AS BIGINT) AS repeated_label_rows
"""
