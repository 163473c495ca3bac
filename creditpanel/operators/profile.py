"""Per-customer statistics of statement measures: level, spread and trend.

The statement table is turned long -- one row per (row, measure) -- and grouped
by ``(customer, measure)``.  Statistics:

``count``        observed (non-NULL, non-NaN) values
``mean``         average of observed values; NULL without values
``median``       exact; the two middle values are averaged
``sum``          total; 0 without values
``data_range``   max - min; NULL without values or when not a number
``iqr``          75th minus 25th percentile, linearly interpolated at zero-based
                 rank (n-1)p; NULL when any of the group's rows lacks the value
``correlation``  Pearson r between values and an axis (file position, position
                 in the customer's history, or statement date); NULL below two
                 pairs or when either side is constant

Mean, sum, range and correlation are algebraic and use partial aggregation, so
a customer holding a large share of all rows costs no more than any other.
Exact quantiles are holistic: customers up to ``heavy_threshold`` rows use
Spark's exact ``percentile`` aggregate (memory bounded by the threshold), and
customers above it are ranked with the bucketed global ranking of
:mod:`creditpanel.operators.ranking` and interpolated from the selected ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpanel.functions.columns import nan_to_null, parse_statement_date
from creditpanel.operators.ranking import DEFAULT_ROWS_PER_BUCKET, ranked, with_position
from creditpanel.schema import KEY, ROW_ID, STATISTICS, split_feature

DEFAULT_HEAVY_THRESHOLD = 100_000
QUANTILES = (0.25, 0.5, 0.75)
AXES = ("file", "history", "date")

_QUANTILE_STATS = {"median", "iqr"}


def _not_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def stack_measures(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and measure: ``keep`` columns, ``measure``, ``value``.

    NaN becomes NULL; rows whose value is missing are kept.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), nan_to_null(c).alias("value")) for c in columns
    ])).alias("_cell")
    return df.select(*keep, cells).select(*keep, "_cell.measure", "_cell.value")


def heavy_keys(df: DataFrame, key: str, threshold: int) -> list:
    """Keys with more than ``threshold`` rows.

    At most ``rows / threshold`` keys qualify, so the list is bounded by the
    threshold, not by the data.
    """
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > threshold).select(key).collect())
    return [r[0] for r in rows]


def _algebraic(value: str, axis: str | None) -> list[Column]:
    v = F.col(value)
    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("count"),
        _not_nan(F.avg(v)).alias("mean"),
        _not_nan(F.coalesce(F.sum(v), F.lit(0.0))).alias("sum"),
        _not_nan(F.max(v) - F.min(v)).alias("data_range"),
    ]
    if axis is not None:
        x = F.col(axis)
        sxy = F.regr_sxy(v, x)
        sxx = F.regr_sxx(v, x)
        syy = F.regr_syy(v, x)
        aggs.append(_not_nan(F.try_divide(sxy, F.sqrt(sxx * syy))).alias("correlation"))
    return aggs


def _from_quartiles(q25: Column, q50: Column, q75: Column) -> list[Column]:
    iqr = F.when(F.col("count") == F.col("_rows"), _not_nan(q75 - q25))
    return [_not_nan(q50).alias("median"), iqr.alias("iqr")]


def _heavy_quantiles(long_heavy: DataFrame, group: list[str], value: str, order_key: str,
                     rows_per_bucket: int) -> DataFrame:
    """Exact quartiles of large groups without holding a group in one task."""
    observed = long_heavy.where(F.col(value).isNotNull())
    r = ranked(observed, [F.col(value), F.col(order_key)], range_key=F.col(value),
               tie_key=F.col(order_key), partition_by=group, totals=True,
               rows_per_bucket=rows_per_bucket)
    n = F.col("group_rows")
    picks = []
    cols = []
    for p in QUANTILES:
        h = (n - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        tag = str(int(p * 100))
        cols += [h.alias(f"_h{tag}"), lo.alias(f"_lo{tag}"), hi.alias(f"_hi{tag}")]
        picks.append(tag)
    r = r.select(*group, value, (F.col("rank") - 1).alias("_r"), n.alias("_n"), *cols)
    keep = None
    for tag in picks:
        cond = (F.col("_r") == F.col(f"_lo{tag}")) | (F.col("_r") == F.col(f"_hi{tag}"))
        keep = cond if keep is None else keep | cond
    r = r.where(keep)
    aggs = []
    for tag in picks:
        v_lo = F.max(F.when(F.col("_r") == F.col(f"_lo{tag}"), F.col(value)))
        v_hi = F.max(F.when(F.col("_r") == F.col(f"_hi{tag}"), F.col(value)))
        h, lo, hi = F.first(f"_h{tag}"), F.first(f"_lo{tag}"), F.first(f"_hi{tag}")
        # Same interpolation as Spark's exact percentile aggregate.
        q = (F.when(lo == hi, v_lo).when(v_lo == v_hi, v_lo)
             .otherwise((hi - h) * v_lo + (h - lo) * v_hi))
        aggs.append(q.alias(f"_q{tag}"))
    return r.groupBy(*group).agg(*aggs)


def aggregate_long(long: DataFrame, key: str = KEY, measure: str = "measure", value: str = "value",
                   axis: str | None = None, statistics: Sequence[str] = STATISTICS,
                   order_key: str = ROW_ID, heavy: Sequence | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Statistics per ``(key, measure)`` of long input rows.

    ``axis`` names the numeric column correlation is taken against (``None``
    skips correlation).  ``heavy`` lists keys whose quantiles are computed by
    distributed ranking; ``order_key`` is a unique row id used to break ties
    there.  Returns ``key, measure`` and one column per requested statistic.
    """
    stats = list(statistics)
    group = [key, measure]
    need_q = bool(_QUANTILE_STATS & set(stats))
    if "correlation" in stats and axis is None:
        raise ValueError("correlation needs an axis column")
    alg = _algebraic(value, axis if "correlation" in stats else None)
    out_cols = [*group] + stats

    if not need_q:
        return long.groupBy(*group).agg(*alg).select(*out_cols)

    v = F.col(value)
    qs = F.percentile(v, F.array(*[F.lit(p) for p in QUANTILES]))
    heavy = list(heavy or [])
    light = long if not heavy else long.where(~F.col(key).isin(heavy))
    light_out = (light.groupBy(*group).agg(*alg, qs.alias("_q"))
                 .select("*", *_from_quartiles(F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]))
                 .select(*out_cols))
    if not heavy:
        return light_out
    heavy_long = long.where(F.col(key).isin(heavy))
    heavy_alg = heavy_long.groupBy(*group).agg(*alg)
    heavy_q = _heavy_quantiles(heavy_long, group, value, order_key, rows_per_bucket)
    heavy_out = (heavy_alg.join(heavy_q, group, "left")
                 .select("*", *_from_quartiles(F.col("_q25"), F.col("_q50"), F.col("_q75")))
                 .select(*out_cols))
    return light_out.unionByName(heavy_out)


def with_axis(statements: DataFrame, axis: str, key: str = KEY, row_id: str = ROW_ID,
              date_col: str = "S_2", out: str = "_axis",
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Attach the correlation axis to raw statement rows.

    ``file``: 0-based position in the whole table ordered by ``row_id`` (keyless
    rows count); ``history``: 1-based position among the customer's own rows by
    ``row_id``; ``date``: day number of the statement date (NULL if invalid).
    """
    if axis == "file":
        return with_position(statements, row_id, out, rows_per_bucket).withColumn(out, F.col(out).cast("double"))
    if axis == "history":
        keyed = statements.where(F.col(key).isNotNull())
        r = ranked(keyed, [F.col(row_id)], range_key=F.col(row_id), partition_by=[key], rank_col=out,
                   rows_per_bucket=rows_per_bucket)
        return r.withColumn(out, F.col(out).cast("double"))
    if axis == "date":
        return statements.withColumn(out, F.unix_date(parse_statement_date(date_col)).cast("double"))
    raise ValueError(f"axis must be one of {AXES}")


def profile_statements(statements: DataFrame, columns: Sequence[str], statistics: Sequence[str] = STATISTICS,
                       axis: str = "file", key: str = KEY, row_id: str = ROW_ID,
                       heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Statistics per customer and measure of raw statements.

    Keyless rows are dropped after the axis is attached (they still count for
    file positions).  Returns ``customer_ID, measure`` and one column per
    statistic.
    """
    stats = list(statistics)
    base = statements.select(key, row_id, *([c for c in ["S_2"] if axis == "date" and "correlation" in stats]),
                             *columns)
    axis_col = None
    if "correlation" in stats:
        base = with_axis(base, axis, key, row_id, rows_per_bucket=rows_per_bucket)
        axis_col = "_axis"
    base = base.where(F.col(key).isNotNull())
    heavy = heavy_keys(base, key, heavy_threshold) if _QUANTILE_STATS & set(stats) else []
    keep = [key, row_id] + ([axis_col] if axis_col else [])
    long = stack_measures(base, columns, keep)
    return aggregate_long(long, key=key, axis=axis_col, statistics=stats, order_key=row_id,
                          heavy=heavy, rows_per_bucket=rows_per_bucket)


def features_long(stats_table: DataFrame, statistics: Sequence[str], key: str = KEY) -> DataFrame:
    """``(key, feature, value)`` rows with feature ``<measure>_<statistic>``."""
    cells = F.explode(F.array(*[
        F.struct(F.concat(F.col("measure"), F.lit("_" + s)).alias("feature"),
                 F.col(s).cast("double").alias("value"))
        for s in statistics
    ])).alias("_f")
    return stats_table.select(key, cells).select(key, "_f.feature", "_f.value")


def features_wide(long_features: DataFrame, names: Sequence[str], key: str = KEY,
                  dtype: str = "double") -> DataFrame:
    """Pivot ``(key, feature, value)`` to one column per name, in ``names`` order."""
    wide = long_features.groupBy(key).pivot("feature", list(names)).agg(F.first("value"))
    return wide.select(key, *[F.col(n).cast(dtype).alias(n) for n in names])


def spec_from_names(names: Sequence[str]) -> dict[str, list[str]]:
    """``{column: [statistics]}`` for feature names, keeping first-seen order."""
    spec: dict[str, list[str]] = {}
    for n in names:
        col, stat = split_feature(n)
        spec.setdefault(col, [])
        if stat not in spec[col]:
            spec[col].append(stat)
    return spec


def selected_features(statements: DataFrame, names: Sequence[str], axis: str = "file",
                      key: str = KEY, row_id: str = ROW_ID,
                      heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Only the named features per customer, wide, in ``names`` order."""
    spec = spec_from_names(names)
    stats = [s for s in STATISTICS if any(s in v for v in spec.values())]
    table = profile_statements(statements, list(spec), stats, axis, key, row_id,
                               heavy_threshold, rows_per_bucket)
    return features_wide(features_long(table, stats, key), names, key)


def _wide_stat(c: str, stat: str, axis: str | None) -> Column:
    v = nan_to_null(c)
    if stat == "mean":
        return _not_nan(F.avg(v))
    if stat == "sum":
        return _not_nan(F.coalesce(F.sum(v), F.lit(0.0)))
    if stat == "data_range":
        return _not_nan(F.max(v) - F.min(v))
    if stat == "count":
        return F.count(v)
    if stat == "correlation":
        x = F.col(axis)
        return _not_nan(F.try_divide(F.regr_sxy(v, x), F.sqrt(F.regr_sxx(v, x) * F.regr_syy(v, x))))
    raise ValueError(stat)


def customer_features(statements: DataFrame, names: Sequence[str], axis: str = "file",
                      key: str = KEY, row_id: str = ROW_ID,
                      heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Named features per customer, one column each, in ``names`` order.

    Without quantile statistics this is a single wide ``groupBy`` with partial
    aggregation; with them it goes through the long form so that quantiles of
    heavy customers are ranked in a distributed way.
    """
    statistics = STATISTICS + ["count"]
    pairs = [split_feature(n, statistics) for n in names]
    if any(s in _QUANTILE_STATS for _, s in pairs):
        spec = spec_from_names(names)
        stats = [s for s in STATISTICS if any(s in v for v in spec.values())]
        table = profile_statements(statements, list(spec), stats, axis, key, row_id,
                                   heavy_threshold, rows_per_bucket)
        return features_wide(features_long(table, stats, key), names, key)
    columns = list(dict.fromkeys(c for c, _ in pairs))
    base = statements.select(key, row_id, *(["S_2"] if axis == "date" else []), *columns)
    axis_col = None
    if any(s == "correlation" for _, s in pairs):
        base = with_axis(base, axis, key, row_id, rows_per_bucket=rows_per_bucket)
        axis_col = "_axis"
    base = base.where(F.col(key).isNotNull())
    return base.groupBy(key).agg(*[_wide_stat(c, s, axis_col).alias(f"{c}_{s}") for c, s in pairs]) \
        .select(key, *names)
