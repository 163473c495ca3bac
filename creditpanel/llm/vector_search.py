"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are stored in blocks of neighbouring ids with the largest and the least
value of every component.  For a query these give an upper bound on any score in
a block.  Blocks are visited from the highest bound down, and the visit ends as
soon as the bound falls below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.llm.storage import stored

BLOCK_VECTORS = 512
#: Blocks that one task holds for one batch of queries.
SHELF_BLOCKS = 16
QUERY_BATCH = 256


def _padded(values: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks are 0."""
    lengths = np.asarray(values.value_lengths())
    out = np.zeros((len(values), width))
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``(ids, vectors, high, low)`` for each block of neighbouring ids."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                rows = _padded(part.column("vector"), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_numpy().tobytes()]), pa.array([rows.tobytes()]),
                     pa.array([rows.max(axis=0).tobytes()]), pa.array([rows.min(axis=0).tobytes()])],
                    names=["ids", "vectors", "high", "low"])

    return (vectors.repartitionByRange("id").sortWithinPartitions("id")
            .mapInArrow(gather, "ids binary, vectors binary, high binary, low binary"))


def _search(k: int, width: int):
    def search(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        ids = [np.frombuffer(b, np.int64) for b in blocks.column("ids").to_pylist()]
        rows = [np.frombuffer(b).reshape(-1, width) for b in blocks.column("vectors").to_pylist()]
        high, low = (np.stack([np.frombuffer(b) for b in blocks.column(c).to_pylist()]) if ids else np.empty((0, width))
                     for c in ("high", "low"))
        wanted = _padded(queries.column("vector").combine_chunks(), width)
        bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
        found = []
        for query, vector, bound in zip(queries.column("id").to_pylist(), wanted, bounds):
            best, best_ids = np.empty(0), np.empty(0, np.int64)
            for b in np.argsort(-bound, kind="stable"):
                if len(best) == k and bound[b] < best[-1]:
                    break
                others = ids[b] != query
                scores = np.append(best, (rows[b] @ vector)[others])
                names = np.append(best_ids, ids[b][others])
                top = np.lexsort((names, -scores))[:k]
                best, best_ids = scores[top], names[top]
            found.append((np.full(len(best), query), best_ids, best.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other vectors.

    A component ``x`` counts as ``floor(scale * x)``; scores are exact while they
    stay below 2**53.  Equal scores go to the smaller id.  Rows without an id, and
    vectors that are null or hold a null, NaN or infinite component, take no part.
    Shorter vectors count as padded with 0.  A repeated id is one row per repeat.
    """
    def whole(table: DataFrame) -> DataFrame:
        vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        fit = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
        return table.where(F.col(id_column).isNotNull() & fit).select(F.col(id_column).cast("long").alias("id"),
                                                                      vector.alias("vector"))

    rows = whole(vectors)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    asked = stored(whole(queries), "queries")
    batches = max(1, -(-asked.count() // QUERY_BATCH))
    blocks = stored(_blocks(rows, width), "vector-blocks")
    shelves = max(1, -(-blocks.count() // SHELF_BLOCKS))
    blocks = (blocks.withColumn("shelf", F.pmod(F.xxhash64("ids"), F.lit(shelves)))
              .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))))
    asked = (asked.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
             .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)))).withColumn("shelf", F.col("shelf").cast("long")))
    best = (blocks.groupBy("batch", "shelf").cogroup(asked.groupBy("batch", "shelf"))
            .applyInArrow(_search(k, width), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
