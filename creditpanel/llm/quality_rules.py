"""A sparse ensemble of rules that scores how good a text is.

Shallow trees are grown on text statistics.  Each path from a root is a rule, a
conjunction of comparisons.  A lasso logistic regression keeps few of the rules and
weighs them, and the kept rules compile into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpanel.llm.storage import stored
from creditpanel.llm.text_statistics import STATISTICS, text_statistics

_COMPARISON = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

#: ``(statistic, "<=" or ">", threshold)`` comparisons that must all hold.
Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> list[Rule]:
    """Every distinct path of the trees in a forest's ``toDebugString``."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        if found := _COMPARISON.match(line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[3])], found[4], float(found[5]))))
            rules[tuple(sorted({step for _, step in path}))] = None
    return list(rules)


def _holds(rule: Rule) -> Column:
    test = F.lit(True)
    for name, sign, value in rule:
        test = test & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return test.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of a good text."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + _holds(rule) * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              seed: int = 17) -> RuleEnsemble:
    """Learn from rows with ``STATISTICS`` and a ``label`` of 0 or 1.

    With labels of one kind only there is nothing to tell apart: every text then
    scores close to that label, and 0.5 when there are no labels at all.  If the
    statistics tell nothing about the labels, every text scores the share of good ones.
    """
    seen = {r["label"] for r in labelled.select(F.col("label").cast("int")).distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({frozenset(): 0.0, frozenset({0}): -5.0}.get(frozenset(seen), 5.0), ())
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        good = rows.agg(F.avg("label")).first()[0]
        rows.unpersist()
        return RuleEnsemble(math.log(good / (1 - good)), ())
    marks = rows.select("label", F.array(*map(_holds, rules)).alias("held"))
    from pyspark.ml.functions import array_to_vector
    marks = marks.select("label", array_to_vector("held").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(marks)
    rows.unpersist()
    kept = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleEnsemble(float(lasso.intercept), kept)


def quality_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                   text_column: str = "text") -> DataFrame:
    """``(id_column, held_out, score)`` for every document.

    A fifth of the ids, those whose text form has a CRC-32 divisible by 5, is held
    out: their labels are never learned from.  Null labels and labels without a
    document are ignored.  A null or empty text scores as one with all statistics 0.
    """
    held_out = F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0
    measured = stored(text_statistics(documents, id_column, text_column), "text-statistics")
    known = labels.select(F.col(id_column).cast("long"), F.col(label_column).cast("double").alias("label")).dropna()
    model = fit_rules(measured.where(~held_out).join(known, id_column))
    return measured.select(id_column, F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score().alias("score"))
