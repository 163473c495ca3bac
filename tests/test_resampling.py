"""Bootstrap intervals against a plain bootstrap."""

from __future__ import annotations

import numpy as np
import pytest

from creditpanel.operators import metrics, resampling


def plain_metric(target: np.ndarray) -> float:
    weight = np.where(target == 0, 20, 1)
    running, found = weight.cumsum(), target.cumsum()
    total, positives = running[-1], found[-1]
    if positives in (0, len(target)):
        return np.nan
    gini = ((found / positives - running / total) * weight).sum()
    top = target[running <= np.floor(0.04 * total)].sum() / positives
    return (gini / ((total - positives) * (total - 19) / (2 * total)) + top) / 2


@pytest.fixture(scope="module")
def population():
    random = np.random.default_rng(4)
    score = random.random(700)
    return score, (random.random(700) < score * 0.6).astype(int)


def test_interval_lies_within_a_plain_bootstrap(spark, population):
    score, target = population
    rows = [("m", f"c{i:04d}", int(t), float(s)) for i, (s, t) in enumerate(zip(score, target))]
    rows += [("one class", f"c{i}", 1, 0.5) for i in range(9)]
    table = spark.createDataFrame(rows, "model_id string, customer_ID string, target int, prediction double")
    random, ordered = np.random.default_rng(9), target[np.argsort(-score)]
    plain = np.sort([plain_metric(ordered[np.sort(random.integers(700, size=700))]) for _ in range(20_000)])
    seen = []
    for partitions, block in ((1, 90), (7, 90), (3, 10_000)):
        ranked = metrics.rank_population(table.repartition(partitions))
        found = {r.model_id: r for r in resampling.metric_interval(resampling.resampled_metrics(ranked, block_rows=block)).collect()}
        assert list(found) == ["m"]
        lower, upper = np.searchsorted(plain, [found["m"].lower, found["m"].upper]) / len(plain)
        assert 0.005 < lower < 0.045 and 0.955 < upper < 0.995
        seen.append((found["m"].lower, found["m"].upper))
    assert seen[0] == seen[1]


def test_every_resample_draws_all_customers():
    draws = sum(resampling._draws_in_block(1, 2, 95, block, 50, 10) for block in range(10))
    assert (draws == 95).all()


def test_blocks_add_up_to_the_metric_of_the_resample(spark, population):
    score, target = population
    ordered = target[np.argsort(-score)]
    rows = [("m", i + 1, 700, int(t)) for i, t in enumerate(ordered)]
    ranked = spark.createDataFrame(rows, "model_id string, rank long, customers long, target int")
    found = {r.resample: r.metric for r in resampling.resampled_metrics(ranked, resamples=30, seed=5, block_rows=90).collect()}
    number = resampling.crc32(b"m")
    draws = [resampling._draws_in_block(5, number, 700, block, 30, 90) for block in range(8)]
    for r in range(30):
        times = np.concatenate([resampling._times_drawn(5, number, b, r, min(90, 700 - 90 * b), draws[b][r]) for b in range(8)])
        assert found[r] == pytest.approx(plain_metric(np.repeat(ordered, times)), abs=1e-12)
