"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.llm.storage import stored


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with the least of ``u`` and all its neighbours; hubs are pre-aggregated."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("u", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_least_neighbour(both).where("v > u")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    near = _with_least_neighbour(edges)
    return (near.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(near.select("u", F.col("least").alias("v"))).where("u <> v").distinct())


def _state(edges: DataFrame) -> tuple:
    # Subsets of bits are summed so that the sum of many hashes cannot overflow.
    mark = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))),
                           F.bit_xor(mark)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component's name is its least id.

    Each round is written to the shared folder.  Rounds grow with the logarithm
    of the longest chain of links, and nothing but a row count and a checksum
    reaches the driver.  Links with a null end or from an id to itself are ignored.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
