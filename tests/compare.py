"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain values; NULL and NaN stay different."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def mismatches(spark_df, con, sql, key=None, limit=5):
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = list(spark_df.columns)
    result = con.execute(sql)
    expected_cols = [c[0] for c in result.description]
    problems = []
    if [c.lower() for c in expected_cols] != [c.lower() for c in cols]:
        return [f"columns differ: {cols} vs {expected_cols}"]
    got = [tuple(map(_norm, r)) for r in spark_df.collect()]
    exp = [tuple(map(_norm, r)) for r in result.fetchall()]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    if key:
        idx = [cols.index(k) for k in key]
        def sort_key(r):
            return tuple((x is None, str(x)) for x in (r[i] for i in idx))
    else:
        def sort_key(r):
            return tuple((x is None, str(x)) for x in r)
    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            bad = [(cols[i], a, b) for i, (a, b) in enumerate(zip(g, e)) if not _close(a, b)]
            problems.append(f"row {g[:2]}: {bad[:4]}")
            if len(problems) >= limit:
                break
    return problems
