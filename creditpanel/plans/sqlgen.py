"""Builders of the DuckDB reference SQL that the tests compare jobs against.

Each job module keeps its reference query as a module-level constant; these
helpers only spell out the repetitive per-column parts.
"""

from __future__ import annotations

from creditpanel.schema import BALANCE_COLUMNS


def clean(c: str) -> str:
    """NaN to NULL, as a DuckDB expression."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def nonan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


PARSED_DATE = (
    "CASE WHEN regexp_full_match(S_2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(S_2, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(S_2, '[0-9]{4}/[0-9]{2}/[0-9]{2}') "
    "THEN CAST(try_strptime(S_2, '%Y/%m/%d') AS DATE) END"
)


def stat_sql(c: str, stat: str, axis: str = "pos") -> str:
    """DuckDB aggregate for one statistic of cleaned column ``c``."""
    if stat == "mean":
        return f"avg({c})"
    if stat == "median":
        return f"quantile_cont({c}, 0.5)"
    if stat == "sum":
        return f"coalesce(sum({c}), 0.0)"
    if stat == "data_range":
        return nonan(f"max({c}) - min({c})")
    if stat == "iqr":
        return (f"CASE WHEN count({c}) = count(*) THEN "
                f"{nonan(f'quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)')} END")
    if stat == "correlation":
        return f"CASE WHEN regr_count({c}, {axis}) >= 2 THEN {nonan(f'corr({c}, {axis})')} END"
    if stat == "count":
        return f"count({c})"
    raise ValueError(stat)


def cleaned_statements(columns, table: str = "statements", axis: str = "file") -> str:
    """A subquery of statements with NaN cleaned and the correlation axis ``pos``."""
    cols = ", ".join(f"{clean(c)} AS {c}" for c in columns)
    if axis == "file":
        pos = "CAST(row_number() OVER (ORDER BY row_id) - 1 AS DOUBLE)"
    elif axis == "history":
        pos = "CAST(row_number() OVER (PARTITION BY customer_ID ORDER BY row_id) AS DOUBLE)"
    elif axis == "date":
        pos = f"CAST(date_diff('day', DATE '1970-01-01', {PARSED_DATE}) AS DOUBLE)"
    else:
        raise ValueError(axis)
    if axis == "history":
        return (f"(SELECT customer_ID, {pos} AS pos, {cols} FROM {table} WHERE customer_ID IS NOT NULL)")
    return (f"(SELECT * FROM (SELECT customer_ID, {pos} AS pos, {cols} FROM {table}) "
            f"WHERE customer_ID IS NOT NULL)")


def per_customer_wide(names, table: str = "statements", axis: str = "file") -> str:
    """One row per customer with the named ``<column>_<stat>`` features."""
    from creditpanel.schema import split_feature
    pairs = [split_feature(n, ["mean", "median", "sum", "data_range", "iqr", "correlation", "count"])
             for n in names]
    columns = list(dict.fromkeys(c for c, _ in pairs))
    sel = ", ".join(f"{stat_sql(c, s)} AS {c}_{s}" for c, s in pairs)
    return f"SELECT customer_ID, {sel} FROM {cleaned_statements(columns, table, axis)} GROUP BY customer_ID"


def per_customer_long(columns, stats, table: str = "statements", axis: str = "file") -> str:
    """``(customer_ID, feature, value)`` rows, NULL values included."""
    names = [f"{c}_{s}" for c in columns for s in stats]
    wide = per_customer_wide(names, table, axis)
    cols = ", ".join(names)
    return (f"SELECT customer_ID, feature, CAST(value AS DOUBLE) AS value FROM ({wide}) "
            f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({cols}))")


BALANCE = list(BALANCE_COLUMNS)
