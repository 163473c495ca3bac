"""Labels and scores: one clean label per customer, the current score per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.functions.columns import nan_to_null
from creditpanel.schema import KEY, TARGET

# Beyond this many models the population is built by a join instead of a literal list.
MODEL_LIST_LIMIT = 10_000


def label_summary(labels: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Per customer: lowest and highest target and the number of label rows."""
    return (labels.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(target).alias("_lo"), F.max(target).alias("_hi"), F.count(F.lit(1)).alias("_rows")))


def clean_labels(labels: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """One row per customer whose label rows all agree; repeats count once.

    A partial aggregation (min/max per customer), so a customer with many
    repeated rows costs nothing extra.
    """
    s = label_summary(labels, key, target)
    return s.where(F.col("_lo") == F.col("_hi")).select(key, F.col("_lo").cast("long").alias(target))


def contradictory_labels(labels: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Customers with both targets, with how many label rows they have."""
    s = label_summary(labels, key, target)
    return s.where(F.col("_lo") != F.col("_hi")).select(
        key, F.lit("contradictory target").alias("reason"), F.col("_rows").alias("label_rows"))


def current_scores(predictions: DataFrame, key: str = KEY, model: str = "model_id") -> DataFrame:
    """The current score per (model, customer).

    The row with the latest ``scored_at`` wins; among equal times the highest
    prediction, NULL and NaN lowest.  NaN is stored as NULL.  ``max`` of an
    ordering struct is algebraic, so duplicates are folded before the shuffle.
    """
    p = nan_to_null("prediction")
    best = F.max(F.struct(
        F.col("scored_at").alias("t"),
        p.isNotNull().cast("int").alias("has"),
        F.coalesce(p, F.lit(float("-inf"))).alias("o"),
        p.alias("prediction"),
    ))
    return (predictions.where(F.col(model).isNotNull() & F.col(key).isNotNull())
            .groupBy(model, key).agg(best.alias("_b"))
            .select(model, key, F.col("_b.prediction").alias("prediction"), F.col("_b.t").alias("scored_at")))


def per_model(labels_clean: DataFrame, models: DataFrame, model: str = "model_id") -> DataFrame:
    """Every clean label once per model.

    The model list is a small dimension; it is read to the driver (its size is
    checked) and expanded with a generator instead of a join.
    """
    names = [r[0] for r in models.select(model).distinct().limit(MODEL_LIST_LIMIT + 1).collect()]
    if len(names) <= MODEL_LIST_LIMIT:
        return labels_clean.select(F.explode(F.array(*[F.lit(n) for n in sorted(names)])).alias(model), "*")
    return models.select(model).distinct().join(labels_clean, how="cross")
