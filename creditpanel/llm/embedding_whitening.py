"""Whitening of embeddings: rotate and scale them so that their components are uncorrelated with variance 1.

The covariance matrix is never built.  Its products with a block of vectors are sums over
the rows, one distributed job each, and a Jacobi-Davidson iteration finds the leading
components from such products alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpanel.llm.eigenpairs import leading_eigenpairs
from creditpanel.llm.storage import stored

#: Entries are rounded down to this fraction of 1, so that their sums are exact.
STEPS = 64
#: Larger entries count as not finite: their sums would not be exact.
LARGEST = 2.0 ** 31
_LARGEST_LONG = 2.0 ** 63


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``part(matrix)``, summed within each task first; only the result is collected."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                more = part(_matrix(batch.column(0)))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    rows = table.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toArrow().sort_by("place")["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """``vectors`` are unit columns, largest variance first; ``total`` is the variance over all dimensions."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (self.rows * grid - self.sums) / self.rows

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.vectors / np.sqrt(self.variances))


def grid_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id_column, grid)``: the usable vectors in whole steps.

    Rows whose vector is null, empty or holds a null, a non-finite or a too large entry are
    dropped, and so are those of another length than most (of two equally common lengths,
    the shorter counts).
    """
    def usable(entry: Column) -> Column:
        return F.coalesce(F.abs(entry) < LARGEST, F.lit(False))

    rows = vectors.select(id_column, F.col(vector_column).cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", usable))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common["length"] if common else 0)).select(
        id_column, F.transform("vector", lambda x: F.floor(x * STEPS)).alias("grid"))


def fit_whitening(grid: DataFrame, components: int = 16) -> Whitening:
    """Fit on the different vectors of ``grid_vectors``, each counted once however many rows hold it.

    Components without variance are left out, so equal vectors alone, or no rows, give none.
    """
    fit = stored(grid.select("grid").distinct(), "distinct-vectors")
    rows = fit.count()
    sums = _total(fit, lambda x: x.sum(axis=0), "long")
    start = Whitening(rows, sums, np.empty(0), np.empty((len(sums), 0)), 0.0, 0.0)
    if not rows:
        return start

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = start.centred(x)
            return (centred.T @ (centred @ block)).ravel()

        return _total(fit, part).reshape(block.shape) / rows

    total = float(_total(fit, lambda x: (start.centred(x) ** 2).sum(axis=0)).sum() / rows)
    variances, directions = leading_eigenpairs(product, len(sums), components)
    kept = variances > 1e-12 * total
    found = Whitening(rows, sums, variances[kept], directions[:, kept], total, 0.0)
    if not kept.any():
        return found

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([found.apply(x), np.ones((len(x), 1))])
        return (white.T @ white).ravel()

    square = _total(fit, moments).reshape(kept.sum() + 1, -1) / rows
    covariance = square[:-1, :-1] - np.outer(square[-1, :-1], square[-1, :-1])
    return Whitening(rows, sums, found.variances, found.vectors, total, float(np.abs(covariance - np.eye(kept.sum())).max()))


def whitened_vectors(grid: DataFrame, whitening: Whitening, id_column: str = "vec_id") -> DataFrame:
    """``(id_column, deviation, whitened)`` for every row of ``grid_vectors``.

    ``deviation`` is the squared distance from the mean, times the square of the number of
    fitted vectors, which makes it a whole number; null if it does not fit in 64 bits.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                apart = whitening.rows * x - whitening.sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < _LARGEST_LONG
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((apart * apart).sum(axis=1), mask=~fits),
                     pa.array(list(whitening.apply(x)), pa.list_(pa.float64()))], names=[id_column, "deviation", "whitened"])

    key_type = grid.schema[id_column].dataType.simpleString()
    return grid.select(id_column, "grid").mapInArrow(apply, f"`{id_column}` {key_type}, deviation long, whitened array<double>")
