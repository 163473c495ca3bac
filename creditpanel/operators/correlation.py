"""Pearson correlation of every pair of many columns, each over the rows that have both values.

A block of rows is one matrix with a mask for missing values, and products of the two hold
the sums of all pairs at once.  Tasks add up their blocks; only sums, a few numbers per
pair, are collected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 4096

# Functions that run on executors travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_sums(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """``[a, :, b]``: over rows with both, their number, sums of a, of a squared and of a times b, least and greatest a."""
    held = np.isfinite(values)
    mask = held.astype(float)
    x = np.where(held, values - centres, 0.0)
    least, greatest = np.empty((2, x.shape[1], x.shape[1]))
    known = np.where(held, values, np.nan)
    # Columns that are missing in the same rows share their extremes.
    patterns, same = np.unique(held, axis=1, return_inverse=True)
    for p in range(patterns.shape[1]):
        rows = known[patterns[:, p]]
        columns = same.ravel() == p
        least[:, columns] = np.fmin.reduce(rows, axis=0, initial=np.inf)[:, None]
        greatest[:, columns] = np.fmax.reduce(rows, axis=0, initial=-np.inf)[:, None]
    return np.stack([mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x, least, greatest], axis=1)


def _add(total: np.ndarray | None, more: np.ndarray) -> np.ndarray:
    """Sums add up; the last two of the second-last axis are a minimum and a maximum."""
    if total is None:
        return more.copy()
    total[..., :4, :] += more[..., :4, :]
    total[..., 4, :] = np.minimum(total[..., 4, :], more[..., 4, :])
    total[..., 5, :] = np.maximum(total[..., 5, :], more[..., 5, :])
    return total


def _all_pair_sums(vectors: DataFrame, columns: int, centres: np.ndarray) -> np.ndarray:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), _BLOCK):
                rows = batch.column(0).slice(first, _BLOCK).flatten()
                total = _add(total, pair_sums(rows.to_numpy(zero_copy_only=False).reshape(-1, columns), centres))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(columns)), pa.array([t.tobytes() for t in total])],
                                             names=["place", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, held in zip(*(c.to_pylist() for c in batch.columns)):
                totals[place] = _add(totals.get(place), np.frombuffer(held).reshape(6, columns))
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(
            [t.tobytes() for t in totals.values()], pa.binary())], names=["place", "sums"])

    layout = "place long, sums binary"
    found = vectors.mapInArrow(sums, layout).repartition("place").mapInArrow(merge, layout).toArrow().sort_by("place")
    out = np.frombuffer(b"".join(found["sums"].to_pylist())).reshape(-1, 6, columns)
    return out if len(out) else np.zeros((columns, 6, columns))


def pairwise_correlations(vectors: DataFrame, names: Sequence[str], column: str = "values") -> DataFrame:
    """``(feature_a, feature_b, rows, correlation)`` for every two of ``names``, in the order given.

    ``vectors`` is a stored table with one array of doubles, one per name.  Null, NaN and
    infinite values are missing.  The correlation is null below two rows and where either
    side is constant.
    """
    vectors = vectors.select(F.col(column).alias("values"))
    finite = F.abs("value") < float("inf")
    means = vectors.select(F.posexplode("values").alias("place", "value")).where(finite).groupBy("place").agg(F.avg("value"))
    centres = np.zeros(len(names))
    for place, mean in means.collect():
        centres[place] = mean
    rows, a_sum, a_square, product, least, greatest = _all_pair_sums(vectors, len(names), centres).transpose(1, 0, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        variance = a_square - a_sum * a_sum / rows
        correlation = (product - a_sum * a_sum.T / rows) / np.sqrt(variance * variance.T)
    varies = (rows > 1) & (least < greatest)
    defined = varies & varies.T & np.isfinite(correlation)
    first, second = np.triu_indices(len(names), 1)
    labels = np.array(names, object)
    return vectors.sparkSession.createDataFrame(pa.table({
        "feature_a": pa.array(labels[first], pa.string()), "feature_b": pa.array(labels[second], pa.string()),
        "rows": rows[first, second].astype(np.int64),
        "correlation": pa.array(np.clip(correlation, -1, 1)[first, second], mask=~defined[first, second])}))
