"""Data-quality reports over raw statements and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.functions.columns import HALF_OVERFLOW, nan_to_null, parse_statement_date
from creditpanel.operators.labels import label_summary
from creditpanel.schema import KEY, LOADED_AT


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]


def history_summary(statements: DataFrame, raw_columns: Sequence[str], key: str = KEY,
                    date_col: str = "S_2") -> DataFrame:
    """Per customer: rows, distinct rows, statement date span, months, load times.

    Copies are folded first by grouping on all raw columns (NULLs and NaNs equal),
    a partial aggregation that collapses re-deliveries before they move.
    """
    distinct = (statements.where(F.col(key).isNotNull())
                .groupBy(*raw_columns)
                .agg(F.count(F.lit(1)).alias("_n"), F.min(LOADED_AT).alias("_first"),
                     F.max(LOADED_AT).alias("_last")))
    d = parse_statement_date(date_col)
    return (distinct.select(key, "_n", "_first", "_last", d.alias("_d"))
            .groupBy(key)
            .agg(F.sum("_n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                 F.min("_d").alias("first_statement"),
                 F.max("_d").alias("last_statement"),
                 F.count_distinct(F.trunc("_d", "month")).cast("long").alias("months"),
                 F.min("_first").alias("first_loaded_at"),
                 F.max("_last").alias("last_loaded_at")))


def missing_value_report(statements: DataFrame, dictionary: DataFrame, key: str = KEY) -> DataFrame:
    """Per raw column: NULL, NaN, infinite and half-overflowing cells, and
    customers with no value at all.

    Two aggregations over the table: a global one for the cell counts and a
    per-customer one (partial, skew-safe) for customers without a value.
    """
    skip = {key, "S_2"}
    names = [r[0] for r in dictionary.orderBy("position").select("column_name").collect() if r[0] not in skip]
    doubles = set(double_columns(statements))
    # Cell counts: stack every cell as (column, value, is_null) and aggregate per
    # column -- a handful of small expressions instead of one per column.
    cells = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.col(c) if c in doubles else F.lit(None).cast("double")).alias("v"),
        F.col(c).isNull().alias("null"),
    ) for c in names])).alias("c")
    v = F.col("c.v")
    infinite = v.isin(float("inf"), float("-inf"))
    per_column = (statements.select(cells).groupBy("c.column_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("c.null")).cast("long").alias("nulls"),
        F.count_if(F.isnan(v)).cast("long").alias("nans"),
        F.count_if(infinite).cast("long").alias("infinities"),
        F.count_if(~F.isnan(v) & ~infinite & (F.abs(v) >= HALF_OVERFLOW)).cast("long").alias("half_overflow"),
    ))
    observed = {c: (nan_to_null(c) if c in doubles else F.col(c)) for c in names}
    per_customer = (statements.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(*[F.count(observed[c]).alias(c) for c in names]))
    without = per_customer.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in names])
    without_rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("long").alias("customers_without_value"))
        for c in names])).alias("r")
    # Both sides have one row per column (a fixed-size list), so one is broadcast.
    long = per_column.join(F.broadcast(without.select(without_rows).select("r.*")), "column_name")
    meta = F.broadcast(dictionary.select("column_name", "family", "declared_type"))
    return long.join(meta, "column_name", "left").select(
        "column_name", "family", "declared_type", "rows", "nulls", "nans", "infinities", "half_overflow",
        "customers_without_value")


def monthly_missing_rates(statements: DataFrame, measures: Sequence[str], date_col: str = "S_2") -> DataFrame:
    """Per statement month and measure: rows, missing cells, missing share."""
    month = F.trunc(parse_statement_date(date_col), "month")
    agg = (statements.select(month.alias("month"), *measures).where(F.col("month").isNotNull())
           .groupBy("month")
           .agg(F.count(F.lit(1)).alias("_rows"),
                *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in measures]))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                                for c in measures])).alias("m")
    return (agg.select("month", "_rows", cells)
            .select("month", "m.column_name", F.col("_rows").cast("long").alias("rows"),
                    F.col("m.missing").cast("long").alias("missing"))
            .withColumn("missing_share", F.col("missing") / F.col("rows")))


def label_coverage(statements: DataFrame, labels: DataFrame, key: str = KEY, target: str = "target") -> DataFrame:
    """One row reconciling statement customers with the label file."""
    sc = statements.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_st", F.lit(True))
    ls = (labels.where(F.col(key).isNotNull()).groupBy(key)
          .agg(F.min(target).alias("_lo"), F.max(target).alias("_hi"), F.count(F.lit(1)).alias("_rows"),
               F.count_distinct(target).alias("_distinct")))
    j = sc.join(ls, key, "full_outer")
    st = F.col("_st").isNotNull()
    has_label = F.col("_rows").isNotNull()
    agg = j.agg(
        F.count_if(st).alias("statement_customers"),
        F.count_if(st & has_label & (F.col("_lo") == F.col("_hi"))).alias("labelled"),
        F.count_if(st & ~has_label).alias("unlabelled"),
        F.count_if(has_label & (F.col("_lo") != F.col("_hi"))).alias("contradictory"),
        F.count_if(has_label & ~st).alias("orphan_labels"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct"), F.lit(0))).alias("repeated_label_rows"),
    )
    return agg.select(*[F.col(c).cast("long") for c in agg.columns])


__all__ = ["history_summary", "label_coverage", "label_summary", "missing_value_report", "monthly_missing_rates"]
