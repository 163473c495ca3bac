"""Customer features as they were known at the start of each month.

Every row is summed up once, in the month that first knows it.  A customer's monthly
partial results then merge forwards in time, so rows are never copied per snapshot.
Medians do not merge; each takes the middle of the values that were known, from the
customer's sorted values or, for customers with very many rows, from running counts over
one distributed ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.functions.columns import nan_to_null
from creditpanel.operators.profile import DEFAULT_HEAVY_THRESHOLD, heavy_keys, stack_measures
from creditpanel.operators.ranking import DEFAULT_ROWS_PER_BUCKET, ranked, with_position
from creditpanel.schema import KEY, LOADED_AT, ROW_ID, split_feature

MERGING = ("count", "mean", "sum", "data_range", "correlation")
_MICROS_A_DAY = 86_400_000_000


def first_snapshot(loaded_at: str = LOADED_AT) -> Column:
    """The first month start, midnight UTC, after a row was loaded."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(loaded_at) / _MICROS_A_DAY).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def _partials(column: str) -> list[Column]:
    v, x = F.col(column), F.col("_position")
    return [F.count(v).alias(f"{column}_n"), F.sum(v).alias(f"{column}_s"), F.min(v).alias(f"{column}_lo"),
            F.max(v).alias(f"{column}_hi"), F.regr_avgx(v, x).alias(f"{column}_mx"), F.regr_avgy(v, x).alias(f"{column}_my"),
            F.regr_sxx(v, x).alias(f"{column}_xx"), F.regr_syy(v, x).alias(f"{column}_yy"),
            F.regr_sxy(v, x).alias(f"{column}_xy")]


def _merged(known: DataFrame, column: str, statistics: Sequence[str], key: str) -> DataFrame:
    """Adds ``<column>_<statistic>`` over the months up to each row's."""
    so_far = Window.partitionBy(key).orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def part(name: str) -> Column:
        return F.col(f"{column}_{name}")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(so_far), F.lit(0.0))

    n, low, high = total(part("n")), F.min(part("lo")).over(so_far), F.max(part("hi")).over(so_far)
    out = {"count": n.cast("long"), "sum": total(part("s")), "mean": F.try_divide(total(part("s")), n), "data_range": high - low}
    if "correlation" in statistics:
        # Moments about the customer's first known means: close to the data, so nothing cancels.
        for axis in "xy":
            known = known.withColumn(f"_{axis}", part(f"m{axis}") - F.first(part(f"m{axis}"), ignorenulls=True).over(so_far))
        x, y, count = F.col("_x"), F.col("_y"), part("n")

        def moment(inner: str, a: Column, b: Column) -> Column:
            return total(part(inner) + count * a * b) - F.try_divide(total(count * a) * total(count * b), n)

        spread = F.sqrt(moment("xx", x, x) * moment("yy", y, y))
        out["correlation"] = F.when((n > 1) & (low < high), F.try_divide(moment("xy", x, y), spread))
    return known.select("*", *[
        (out[s] if s == "count" else nan_to_null(out[s])).alias(f"{column}_{s}") for s in statistics]).drop("_x", "_y")


def _middle(values: Column) -> Column:
    n = F.size(values)
    low, high = F.get(values, F.floor((n - 1) / 2).cast("int")), F.get(values, F.floor(n / 2).cast("int"))
    return F.when(n > 0, F.when(low == high, low).otherwise((low + high) / 2))


def _medians_of_few(rows: DataFrame, spine: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    values = rows.groupBy(key).agg(*[F.sort_array(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(
        F.col(c).alias("value"), F.col("snapshot").alias("known"))))).alias(c) for c in columns])

    def at_snapshot(column: str) -> Column:
        known = F.filter(column, lambda v: v["known"] <= F.col("snapshot"))
        return nan_to_null(_middle(F.transform(known, lambda v: v["value"]))).alias(f"{column}_median")

    return spine.join(values, key).select(key, "snapshot", *map(at_snapshot, columns))


def _medians_of_many(rows: DataFrame, snapshots: Sequence, columns: Sequence[str], key: str, rows_per_bucket: int) -> DataFrame:
    long = stack_measures(rows, columns, [key, ROW_ID, "snapshot"]).where(F.col("value").isNotNull())
    known = {f"k{i}": (F.col("snapshot") <= F.lit(s)).cast("long") for i, s in enumerate(snapshots)}
    order = ranked(long, ["value", ROW_ID], range_key="value", tie_key=ROW_ID, partition_by=[key, "measure"], sums=known,
                   totals=True, rows_per_bucket=rows_per_bucket)
    middles = []
    for i, s in enumerate(snapshots):
        at, n = F.col(f"k{i}"), F.col(f"total_k{i}")
        middle = (F.col("snapshot") <= F.lit(s)) & at.isin(F.floor((n + 1) / 2), F.floor(n / 2) + 1)
        middles.append(F.when(middle, F.lit(s)))
    picked = order.select(key, "measure", "value", F.explode(F.array_compact(F.array(*middles))).alias("snapshot"))
    return (picked.groupBy(key, "snapshot").pivot("measure", list(columns)).agg(nan_to_null(F.avg("value")))
            .select(key, "snapshot", *[F.col(c).alias(f"{c}_median") for c in columns]))


def monthly_snapshots(statements: DataFrame, names: Sequence[str], key: str = KEY,
                      heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``snapshot, key`` and the named features, for every month start and customer known by then.

    A snapshot knows the rows loaded before it, whatever their statement date; a repeated
    row counts again once loaded.  Correlation is against the row's position in the whole
    table.  Rows without a key count for positions only.
    """
    wanted: dict[str, list[str]] = {}
    for name in names:
        column, statistic = split_feature(name, (*MERGING, "median"))
        wanted.setdefault(column, []).append(statistic)
    rows = with_position(statements.select(key, ROW_ID, LOADED_AT, *wanted), ROW_ID, "_position", rows_per_bucket)
    rows = rows.where(F.col(key).isNotNull()).select(
        key, ROW_ID, F.col("_position").cast("double").alias("_position"), first_snapshot().alias("snapshot"),
        *[nan_to_null(c).alias(c) for c in wanted])
    first, last = rows.agg(F.min("snapshot"), F.max("snapshot")).first()
    if first is None:
        return statements.select(F.lit(None).cast("date").alias("snapshot"), key,
                                 *[F.lit(None).cast("double").alias(n) for n in names]).limit(0)

    partials = rows.groupBy(key, "snapshot").agg(*[p for c in wanted for p in _partials(c)])
    months = F.sequence(F.min("snapshot"), F.lit(last), F.expr("interval 1 month"))
    spine = partials.groupBy(key).agg(months.alias("_months")).select(key, F.explode("_months").alias("snapshot"))
    out = spine.join(partials, [key, "snapshot"], "left")
    for column, statistics in wanted.items():
        out = _merged(out, column, [s for s in statistics if s != "median"], key)

    middle = [c for c, statistics in wanted.items() if "median" in statistics]
    if middle:
        heavy = heavy_keys(rows, key, heavy_threshold)
        medians = _medians_of_few(rows.where(~F.col(key).isin(heavy)), spine, middle, key)
        if heavy:
            snapshots = [r[0] for r in statements.sparkSession.range(1).select(F.explode(F.sequence(
                F.lit(first), F.lit(last), F.expr("interval 1 month")))).collect()]
            medians = medians.unionByName(_medians_of_many(
                rows.where(F.col(key).isin(heavy)), snapshots, middle, key, rows_per_bucket))
        out = out.join(medians, [key, "snapshot"], "left")
    return out.select("snapshot", key, *names)
