"""Bootstrap intervals of the ranking metric, from one ranking.

A resample draws as many customers as there are, with replacement.  Drawing customers
does not change their order, so the ranked population is cut into blocks once, and every
block counts how often each resample draws each of its rows.  How many draws fall into a
block is split binomially from the whole down to the block, from seeds that any task can
repeat.  A block adds up its running sums for all resamples; the sums of the blocks before
it are added afterwards.
"""

from __future__ import annotations

import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.schema import DEFAULT_SEED, NEGATIVE_WEIGHT, TOP_SHARE

RESAMPLES = 2000
BLOCK_ROWS = 10_000
#: Resamples whose sums travel together.
TOGETHER = 100

# Functions that run on executors travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _draws_in_block(seed: int, group: int, rows: int, block: int, resamples: int, block_rows: int) -> np.ndarray:
    """For every resample, how many of its ``rows`` draws fall into the block."""
    first, last = 0, -(-rows // block_rows)
    draws = np.full(resamples, rows)
    while last - first > 1:
        middle = (first + last) // 2
        below, all_rows = (middle - first) * block_rows, min(last * block_rows, rows) - first * block_rows
        left = np.random.default_rng([seed, group, first, last]).binomial(draws, below / all_rows)
        first, last, draws = (first, middle, left) if block < middle else (middle, last, draws - left)
    return draws


def _times_drawn(seed: int, group: int, block: int, resample: int, size: int, draws: int) -> np.ndarray:
    random = np.random.default_rng([seed, group, block, resample])
    return np.bincount(random.integers(size, size=draws), minlength=size)


def _block(rows: pa.Table) -> tuple:
    """Group, its number, all rows, block and the targets and weights in rank order."""
    order = np.argsort(rows["rank"].to_numpy())
    group = rows["group"][0].as_py()
    target = rows["target"].to_numpy()[order]
    return (group, crc32(str(group).encode()), rows["customers"][0].as_py(), rows["block"][0].as_py(), target,
            np.where(target == 0, NEGATIVE_WEIGHT, 1))


def _block_sums(seed: int, resamples: int, block_rows: int):
    """Weight, positives, and both parts of the Gini sum of a block, for every resample."""
    def sums(rows: pa.Table) -> pa.Table:
        group, number, customers, block, target, weight = _block(rows)
        draws = _draws_in_block(seed, number, customers, block, resamples, block_rows)
        out = []
        for first in range(0, resamples, TOGETHER):
            times = np.stack([_times_drawn(seed, number, block, r, len(target), draws[r])
                              for r in range(first, min(first + TOGETHER, resamples))])
            heavy, found = times * weight, times * target
            before_weight, before_found = heavy.cumsum(axis=1) - heavy, found.cumsum(axis=1) - found
            repeats = times * (times + 1) // 2
            held = [heavy.sum(axis=1), found.sum(axis=1), ((times * before_found + repeats * target) * weight).sum(axis=1),
                    ((times * before_weight + repeats * weight) * weight).sum(axis=1)]
            out.append((group, first, block, customers, np.array(held, float).tobytes()))
        names = ["group", "first", "block", "customers", "sums"]
        return pa.table({name: list(column) for name, column in zip(names, zip(*out))})

    return sums


def _joined_sums(share: float):
    """Per resample: its totals, Gini, and the block in which the weight budget ends."""
    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        sums = np.frombuffer(b"".join(rows["sums"].to_pylist())).reshape(len(rows), 4, -1)
        weight, found, found_part, weight_part = sums.transpose(1, 0, 2)
        before_weight, before_found = weight.cumsum(axis=0) - weight, found.cumsum(axis=0) - found
        all_weight, positives = weight.sum(axis=0), found.sum(axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gini = ((found_part + before_found * weight).sum(axis=0) / positives
                    - (weight_part + before_weight * weight).sum(axis=0) / all_weight)
        budget = np.floor(share * all_weight)
        at = ((before_weight + weight) <= budget).sum(axis=0).clip(max=len(rows) - 1)
        each = np.arange(len(gini))
        return pa.table({
            "group": rows["group"].take(pa.array(np.zeros(len(gini), int))), "resample": each + rows["first"][0].as_py(),
            "customers": np.full(len(gini), rows["customers"][0].as_py()), "weight": all_weight, "positives": positives,
            "gini": gini, "block": rows["block"].to_numpy()[at], "before": before_found[at, each],
            "room": budget - before_weight[at, each]})

    return join


def _captured(seed: int, resamples: int, block_rows: int):
    """Adds the positives that the last block within the budget still captures."""
    def capture(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked):
            return asked
        _, number, customers, block, target, weight = _block(rows)
        draws = _draws_in_block(seed, number, customers, block, resamples, block_rows)
        captured = asked["before"].to_numpy().copy()
        for i, (resample, room) in enumerate(zip(asked["resample"].to_pylist(), asked["room"].to_pylist())):
            times = _times_drawn(seed, number, block, resample, len(target), draws[resample])
            free = room - ((times * weight).cumsum() - times * weight)
            captured[i] += (np.clip(free, 0, times) * target).sum()
        return asked.set_column(asked.schema.get_field_index("before"), "before", pa.array(captured))

    return capture


def resampled_metrics(ranked: DataFrame, group: str = "model_id", resamples: int = RESAMPLES, seed: int = DEFAULT_SEED,
                      share: float = TOP_SHARE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(group, resample, metric)`` for every resample in which the metric is defined.

    ``ranked`` is a stored result of ``rank_population``.  The result depends on the ranks
    and the seed alone, not on partitions.
    """
    rows = ranked.select(F.col(group).alias("group"), "rank", "customers", F.col("target").cast("long").alias("target"),
                         F.floor((F.col("rank") - 1) / block_rows).alias("block"))
    kind = rows.schema["group"].dataType.simpleString()
    sums = rows.groupBy("group", "block").applyInArrow(
        _block_sums(seed, resamples, block_rows), f"group {kind}, first long, block long, customers long, sums binary")
    joined = sums.groupBy("group", "first").applyInArrow(
        _joined_sums(share), f"group {kind}, resample long, customers long, weight double, positives double, gini double, "
                             "block long, before double, room double")
    defined = joined.where((F.col("positives") > 0) & (F.col("positives") < F.col("customers")))
    ends = rows.join(F.broadcast(defined.select("group", "block").distinct()), ["group", "block"], "left_semi")
    captured = ends.groupBy("group", "block").cogroup(defined.groupBy("group", "block")).applyInArrow(
        _captured(seed, resamples, block_rows), defined.schema)
    w, p = F.col("weight"), F.col("positives")
    best = (w - p) * (w - NEGATIVE_WEIGHT + 1) / (2 * w)
    return captured.select(F.col("group").alias(group), "resample",
                           ((F.col("gini") / best + F.col("before") / p) / 2).alias("metric"))


def metric_interval(resampled: DataFrame, group: str = "model_id", level: float = 0.95) -> DataFrame:
    """``(group, lower, upper)``: the middle ``level`` of the resampled metrics."""
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    return (resampled.groupBy(group).agg(F.percentile("metric", tails).alias("_q"))
            .select(group, F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper")))
