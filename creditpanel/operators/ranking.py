"""Exact ranks and running sums over a global order, without a one-task window.

A bare ``Window.orderBy(...)`` or a window partitioned by a handful of values
(a model, a class, a column name) sends every row of a group to one task.  This
module splits the order into contiguous *range buckets*:

1. ``approxQuantile`` on a numeric *range key* (non-decreasing along the order)
   gives cut points; every cut value also gets a bucket of its own, so a value
   shared by many rows is isolated.  ``Bucketizer`` (a JVM binary search)
   assigns buckets.
2. A bucket that is still too large is a single tied value; it is split again
   on a second numeric *tie key* (non-decreasing along the order among equal
   range keys), with per-bucket cut points from ``percentile_approx``.
3. A window partitioned by ``(bucket, group)`` yields local ranks and running
   sums; the small table of per-bucket totals gives each bucket its offset,
   which is joined back (broadcast when the table is small, checked by count).

The result is exact: ranks and running sums equal those of a single global
window, whatever the partitioning of the input.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
#: Rows are spread over all shuffle partitions unless that leaves a bucket fewer than this.
LEAST_ROWS_PER_BUCKET = 1_000
BROADCAST_ROW_LIMIT = 2_000_000

_BUCKET = "_rank_bucket"
_COARSE = "_rank_coarse"
_RANGE = "_rank_range_key"
_TIE = "_rank_tie_key"
_FINITE = "_rank_finite_key"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _range_cuts(df: DataFrame, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    if not probs:
        return []
    cuts = df.stat.approxQuantile(_RANGE, probs, 1.0 / (4 * buckets))
    splits = set()
    for c in cuts:
        if c is None or math.isnan(c) or math.isinf(c):
            continue
        splits.add(c)
        # Every cut value gets a bucket of its own: [c, next double after c).
        after = math.nextafter(c, math.inf)
        if after < math.inf:
            splits.add(after)
    return sorted(splits)


def _in_buckets(df: DataFrame, range_key, tie_key, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Add the bucket column, contiguous ranges of the order of bounded size each; also gives the row count.

    ``range_key`` must be a numeric column without NULL or NaN that never
    decreases along the order; ``tie_key`` orders rows that share a range key.
    """
    work = df.withColumn(_RANGE, _as_col(range_key).cast("double"))
    if tie_key is not None:
        work = work.withColumn(_TIE, _as_col(tie_key).cast("double"))
    n = work.count()
    share = math.ceil(n / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows_per_bucket = min(rows_per_bucket, max(share, LEAST_ROWS_PER_BUCKET))
    buckets = max(1, math.ceil(n / rows_per_bucket))

    splits = [-math.inf] + (_range_cuts(work, buckets) or [0.0]) + [math.inf]
    # Infinities get buckets of their own at both ends, so that a bucket which is
    # still too large after the cuts can only hold one tied value.
    finite = F.greatest(F.least(_RANGE, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max))
    coarse = Bucketizer(splits=splits, inputCol=_FINITE, outputCol=_COARSE).transform(work.withColumn(_FINITE, finite))
    coarse = coarse.withColumn(_COARSE, F.when(F.col(_RANGE) == -math.inf, 0).when(F.col(_RANGE) == math.inf, len(splits))
                               .otherwise(F.col(_COARSE).cast("long") + 1).cast("long")).drop(_FINITE)

    refined = {}
    if tie_key is not None and n > 2 * rows_per_bucket:
        # Buckets that still hold too many rows can only be one tied value.
        sizes = (coarse.groupBy(_COARSE).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 2 * rows_per_bucket).collect())
        big = {r[_COARSE]: r["n"] for r in sizes}
        if big:
            parts = max(math.ceil(v / rows_per_bucket) for v in big.values())
            probs = [i / parts for i in range(1, parts)]
            rows = (coarse.where(F.col(_COARSE).isin(list(big)))
                    .groupBy(_COARSE)
                    .agg(F.percentile_approx(_TIE, probs, 4 * parts).alias("q"))
                    .collect())
            for r in rows:
                refined[r[_COARSE]] = sorted({q for q in r["q"] if q is not None})
    if refined:
        width = 1 + max(len(v) for v in refined.values())
        mapping = F.create_map(*[x for k, v in refined.items()
                                 for x in (F.lit(k), F.array(*[F.lit(float(s)) for s in v]))])
        sub_cuts = F.try_element_at(mapping, F.col(_COARSE))
        sub = F.coalesce(F.size(F.filter(sub_cuts, lambda s: s <= F.col(_TIE))), F.lit(0))
        bucket = F.col(_COARSE) * width + sub
    else:
        bucket = F.col(_COARSE)
    return coarse.withColumn(_BUCKET, bucket.cast("long")).drop(_COARSE, _RANGE, _TIE), n


def ranked(df: DataFrame, order_by: Sequence, range_key, partition_by: Sequence[str] = (),
           sums: dict | None = None, tie_key=None, rank_col: str = "rank",
           totals: bool = False, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rank rows (1-based) within ``partition_by`` groups in ``order_by`` order.

    ``order_by`` must be a total order within each group (append a unique key).
    ``sums`` maps output names to numeric columns; each output is the inclusive
    running sum in rank order.  With ``totals=True`` the group's row count
    (``group_rows``) and the group totals (``total_<name>``) are added too.
    """
    sums = dict(sums or {})
    groups = list(partition_by)
    work = df
    for name, expr in sums.items():
        work = work.withColumn(f"_v_{name}", _as_col(expr))
    bucketed, rows = _in_buckets(work, range_key, tie_key, rows_per_bucket)
    work = bucketed

    local = Window.partitionBy(_BUCKET, *groups).orderBy(*[_as_col(o) for o in order_by]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    work = work.withColumn("_local_rank", F.row_number().over(local))
    for name in sums:
        work = work.withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(local))

    agg = [F.count(F.lit(1)).alias("_n")] + [F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums]
    per_bucket = bucketed.groupBy(_BUCKET, *groups).agg(*agg)
    # The offsets table is small: at most one row per (bucket, group) present.
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = by_group.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = by_group
    offs = per_bucket.withColumn("_off_n", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cols = [_BUCKET, *groups, "_off_n"]
    for name in sums:
        offs = offs.withColumn(f"_off_{name}", F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)))
        cols.append(f"_off_{name}")
    if totals:
        offs = offs.withColumn("group_rows", F.sum("_n").over(whole))
        cols.append("group_rows")
        for name in sums:
            offs = offs.withColumn(f"total_{name}", F.sum(f"_s_{name}").over(whole))
            cols.append(f"total_{name}")
    offs = offs.select(*cols)
    # The offsets table has one row per (bucket, group) present, so never more than the
    # input; beyond that bound its size is checked before it is broadcast.
    if rows <= BROADCAST_ROW_LIMIT or offs.count() <= BROADCAST_ROW_LIMIT:
        offs = F.broadcast(offs)
    out = work.join(offs, [_BUCKET, *groups], "inner")
    out = out.withColumn(rank_col, (F.col("_off_n") + F.col("_local_rank")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    drop = [_BUCKET, "_local_rank", "_off_n"] + [x for name in sums
                                                for x in (f"_v_{name}", f"_local_{name}", f"_off_{name}")]
    return out.drop(*drop)


def with_position(df: DataFrame, order_col: str = "row_id", out: str = "position",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """0-based position of every row in the whole table ordered by ``order_col``.

    ``order_col`` must be unique and numeric (a file row number).
    """
    r = ranked(df, [order_col], range_key=F.col(order_col), rank_col=out,
               rows_per_bucket=rows_per_bucket)
    return r.withColumn(out, F.col(out) - 1)
