"""Landing and round-trip jobs: clean typed tables written under the output folder.

Output folders come from the session (``spark.creditpanel.output.dir``, else a
folder beside ``spark.checkpoint.dir``); a rerun overwrites a job's own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.operators.profile import stack_measures
from creditpanel.plans.sqlgen import PARSED_DATE, clean
from creditpanel.schema import DOUBLE_MEASURES, KEY, RAW_LAYOUT, ROW_ID
from creditpanel.session import output_root
from creditpanel.sources import csv
from creditpanel.sources.landing import land_export, land_labels, land_statements, merge_scores, read_latest
from creditpanel.sources.tables import raw_columns, read_statements, read_table

LANDED_KEEP = [ROW_ID, KEY, "statement_date", "D_63", "D_64", "B_31", "loaded_at"]


def landed_long(clean: DataFrame) -> DataFrame:
    """A landed statements table shown long: one row per row_id and double measure."""
    return stack_measures(clean, DOUBLE_MEASURES, LANDED_KEEP)


def statement_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, type and de-duplicate statements; quarantine unusable rows."""
    out = f"{output_root(spark, tables)}/statement_landing"
    clean_path, _ = land_statements(read_statements(spark, tables), raw_columns(spark, tables), out)
    return landed_long(spark.read.parquet(clean_path))


def landed_export(spark: SparkSession, export: str, tables: str) -> DataFrame:
    """Land the CSV export in folder ``export`` by the column dictionary of ``tables``, shown long."""
    out = f"{output_root(spark, tables)}/export_landing"
    clean_path, _ = land_export(spark, export, read_table(spark, tables, "column_dictionary"), out)
    return landed_long(spark.read.parquet(clean_path))


def label_landing(spark: SparkSession, tables: str) -> DataFrame:
    """One label per customer; customers with both targets are quarantined."""
    out = f"{output_root(spark, tables)}/label_landing"
    clean_path, _ = land_labels(read_table(spark, tables, "default_labels"), out)
    return spark.read.parquet(clean_path).select(KEY, F.col("target").cast("long"))


def prediction_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the score rows into the current-scores table, later scores replacing earlier.

    The table of a source persists across runs; merging the same rows again
    leaves it unchanged.
    """
    table = f"{output_root(spark, tables)}/prediction_upsert/current_scores"
    merge_scores(spark, read_table(spark, tables, "predictions"), table)
    return read_latest(spark, table).select("model_id", KEY, "prediction", "scored_at")


def typed_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Statements written as headed CSV (columns reversed) and read back typed by name."""
    st = read_table(spark, tables, "statements")
    path = f"{output_root(spark, tables)}/typed_csv_roundtrip/statements_csv"
    csv.write_csv(st, path, reverse=True, short_inf=True)
    back = csv.read_csv_typed(spark, path, st.schema)
    return stack_measures(back, DOUBLE_MEASURES, [ROW_ID, KEY, "S_2", "D_63", "D_64", "B_31", "loaded_at"])


def inferred_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The label file written as headed CSV and read back with inferred types."""
    path = f"{output_root(spark, tables)}/inferred_csv_roundtrip/default_labels_csv"
    csv.write_csv(read_table(spark, tables, "default_labels"), path)
    return csv.read_csv_inferred(spark, path).select(KEY, "target")


def _long_sql(select_sql: str, keep: str) -> str:
    cols = ", ".join(DOUBLE_MEASURES)
    return (f"SELECT {keep}, measure, CAST(value AS DOUBLE) AS value FROM ({select_sql}) "
            f"UNPIVOT INCLUDE NULLS (value FOR measure IN ({cols}))")


_CLEANED = ", ".join(f"{clean(c)} AS {c}" for c in DOUBLE_MEASURES)

STATEMENT_LANDING_SQL = _long_sql(f"""
WITH good AS (SELECT * FROM statements WHERE customer_ID IS NOT NULL AND ({PARSED_DATE}) IS NOT NULL),
firsts AS (SELECT min(row_id) AS row_id FROM good GROUP BY {", ".join(RAW_LAYOUT)})
SELECT g.row_id, g.customer_ID, {PARSED_DATE.replace("S_2", "g.S_2")} AS statement_date, g.D_63, g.D_64,
       g.B_31, g.loaded_at, {", ".join(f"{clean('g.' + c)} AS {c}" for c in DOUBLE_MEASURES)}
FROM good g JOIN firsts f ON g.row_id = f.row_id
""", "row_id, customer_ID, statement_date, D_63, D_64, B_31, loaded_at")

LABEL_LANDING_SQL = """
SELECT customer_ID, CAST(min(target) AS BIGINT) AS target FROM default_labels
GROUP BY customer_ID HAVING min(target) = max(target)
"""

PREDICTION_UPSERT_SQL = """
SELECT model_id, customer_ID, prediction, scored_at FROM (
  SELECT model_id, customer_ID, scored_at,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
         row_number() OVER (PARTITION BY model_id, customer_ID
                            ORDER BY scored_at DESC, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END
                            DESC NULLS LAST) AS rn
  FROM predictions) WHERE rn = 1
"""

TYPED_CSV_ROUNDTRIP_SQL = _long_sql(
    f"SELECT row_id, customer_ID, S_2, D_63, D_64, B_31, loaded_at, {_CLEANED} FROM statements",
    "row_id, customer_ID, S_2, D_63, D_64, B_31, loaded_at")

INFERRED_CSV_ROUNDTRIP_SQL = "SELECT customer_ID, CAST(target AS BIGINT) AS target FROM default_labels"
