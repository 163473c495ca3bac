"""Landing raw inputs into clean tables, with quarantine and idempotent reruns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.functions.columns import nan_to_null, parse_statement_date
from creditpanel.operators.labels import clean_labels, contradictory_labels, current_scores
from creditpanel.schema import KEY, LOADED_AT, ROW_ID
from creditpanel.sources.csv import read_csv_typed
from creditpanel.sources.publish import publish
from creditpanel.sources.tables import declared_schema


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions present under ``table`` (folders ``version=<n>``), ascending."""
    fs, p = _hadoop_fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"version=(\d+)", st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    versions = list_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/version={versions[-1]}")


def bad_statement_reason(key: str = KEY, date_col: str = "S_2"):
    """Why a statement row cannot be used, or NULL when it can."""
    return (F.when(F.col(key).isNull(), F.lit("missing customer_ID"))
            .when(F.col(date_col).isNull(), F.lit("missing statement date"))
            .when(parse_statement_date(date_col).isNull(), F.lit("invalid statement date")))


def clean_statements(statements: DataFrame, raw_columns: list[str], key: str = KEY,
                     date_col: str = "S_2") -> tuple[DataFrame, DataFrame]:
    """Split raw statements into (clean, quarantine).

    Clean rows have ``statement_date``, NaN measures as NULL and re-deliveries
    removed: rows equal in every raw column (NULLs equal) keep the lowest
    ``row_id`` and its ``loaded_at``.  Copies are folded by a grouping on the
    raw columns, which aggregates partially, so a block of many copies does not
    land on one task.
    """
    reason = bad_statement_reason(key, date_col)
    tagged = statements.withColumn("_reason", reason)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        ROW_ID, key, date_col, LOADED_AT, F.col("_reason").alias("reason"))
    good = tagged.where(F.col("_reason").isNull())
    first = F.min(F.struct(F.col(ROW_ID).alias("r"), F.col(LOADED_AT).alias("t")))
    folded = good.groupBy(*raw_columns).agg(first.alias("_first"))
    doubles = {f.name for f in statements.schema.fields if f.dataType.typeName() == "double"}
    others = [c for c in raw_columns if c not in (key, date_col)]
    clean = folded.select(
        key,
        parse_statement_date(date_col).alias("statement_date"),
        *[(nan_to_null(c) if c in doubles else F.col(c)).alias(c) for c in others],
        F.col("_first.r").alias(ROW_ID),
        F.col("_first.t").alias(LOADED_AT),
    )
    return clean, quarantine


def _publish_landed(clean: DataFrame, quarantine: DataFrame, out: str) -> tuple[str, str]:
    def write(folder: str) -> None:
        clean.write.parquet(f"{folder}/clean")
        quarantine.write.parquet(f"{folder}/quarantine")

    folder = publish(clean.sparkSession, out, write)
    return f"{folder}/clean", f"{folder}/quarantine"


def land_statements(statements: DataFrame, raw_columns: list[str], out: str) -> tuple[str, str]:
    """Publish the clean and the quarantined statements below ``out``; a rerun replaces both whole."""
    return _publish_landed(*clean_statements(statements, raw_columns), out)


def land_export(spark: SparkSession, export: str, dictionary: DataFrame, out: str) -> tuple[str, str]:
    """Land a folder of headed CSV files, typed by ``dictionary`` (``column_name``, ``declared_type``, ``position``).

    Columns are found by their header, in whatever order they stand.  Missing numbers and
    NaN become NULL, infinities and texts stay as they are.  A number that cannot be read
    ends the load, and what was landed before stays the published table.
    """
    schema = declared_schema(dictionary)
    raw = [f.name for f in schema.fields if f.name not in (ROW_ID, LOADED_AT)]
    return land_statements(read_csv_typed(spark, export, schema), raw, out)


def land_labels(labels: DataFrame, out: str) -> tuple[str, str]:
    """Publish one label per agreeing customer, and the contradictory ones as quarantine."""
    return _publish_landed(clean_labels(labels), contradictory_labels(labels), out)


def merge_scores(spark: SparkSession, new_rows: DataFrame, table: str, version: int | None = None) -> int:
    """Merge score rows into the current-scores table kept as versioned folders.

    The next version is the current one plus ``new_rows``, reduced to one row
    per (model, customer) -- the latest ``scored_at``, then the highest
    prediction.  Merging the same rows again changes nothing, so reruns and
    replays are safe.  Returns the version written.
    """
    versions = list_versions(spark, table)
    if version is None:
        version = (versions[-1] + 1) if versions else 1
    base_versions = [v for v in versions if v < version]
    rows = new_rows.select("model_id", KEY, "prediction", "scored_at")
    if base_versions:
        rows = rows.unionByName(spark.read.parquet(f"{table}/version={base_versions[-1]}"))
    current_scores(rows).write.mode("overwrite").parquet(f"{table}/version={version}")
    return version
