"""Per-customer statistics that the caller defines."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.functions.columns import parse_statement_date
from creditpanel.operators.profile import features_long, stack_measures
from creditpanel.schema import DATE, KEY, ROW_ID

Definition = Callable[[Column], Column]


def custom_profile(statements: DataFrame, columns: Sequence[str], overall: Mapping[str, Definition],
                   latest: Mapping[str, Definition] | None = None, depth: int = 2) -> DataFrame:
    """``(customer_ID, feature, value)`` with a feature ``<column>_<name>`` for every definition.

    A definition in ``overall`` maps the values of a column to an aggregate, such as
    ``F.stddev_samp``.  One in ``latest`` gets an array of the customer's ``depth`` latest
    values, newest first, and returns a value; ``F.get`` gives NULL beyond its end.
    Values are neither NULL nor NaN, and a result that is NaN becomes NULL.  Rows are
    ordered by statement date, invalid ones first, then by row id.
    """
    latest = dict(latest or {})
    rows = statements.where(F.col(KEY).isNotNull()).withColumn("_day", parse_statement_date(DATE))
    cells = stack_measures(rows, columns, [KEY, ROW_ID, "_day"])
    group = [KEY, "measure"]
    table = cells.groupBy(*group).agg(*[define(F.col("value")).alias(name) for name, define in overall.items()])
    if latest:
        # Spark keeps only `depth` rows a group on each side of the shuffle, however many a customer has.
        newest = Window.partitionBy(*group).orderBy(F.desc_nulls_last("_day"), F.desc(ROW_ID))
        recent = (cells.where("value IS NOT NULL").withColumn("_place", F.row_number().over(newest))
                  .where(F.col("_place") <= depth).groupBy(*group)
                  .agg(F.array_sort(F.collect_list(F.struct("_place", "value"))).alias("_recent"))
                  .select(*group, F.transform("_recent", lambda r: r["value"]).alias("_recent")))
        table = table.join(recent, group, "left").select(
            *group, *overall, *[define(F.col("_recent")).alias(name) for name, define in latest.items()])
    found = features_long(table, [*overall, *latest])
    return found.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
