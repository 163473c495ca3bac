"""Ranking-metric jobs over ``default_labels`` and ``predictions``.

Labels: one per customer, repeats counted once, customers with contradictory
rows left out.  Scores: per model, each customer's latest row (then the highest
prediction, NULL and NaN lowest), NaN as NULL.  Each model ranks all labelled
customers by score descending, missing scores last, ties by customer_ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.operators import labels as lab
from creditpanel.operators import metrics as met
from creditpanel.operators.resampling import metric_interval, resampled_metrics
from creditpanel.schema import KEY, NEGATIVE_WEIGHT, TOP_SHARE
from creditpanel.session import stored
from creditpanel.sources.tables import read_table


def _inputs(spark: SparkSession, tables: str):
    labels = lab.clean_labels(read_table(spark, tables, "default_labels"))
    scores = lab.current_scores(read_table(spark, tables, "predictions"))
    return labels, scores


def population(spark: SparkSession, tables: str) -> DataFrame:
    """(model_id, customer_ID, target, prediction) for every model and labelled customer."""
    labels, scores = _inputs(spark, tables)
    pop = lab.per_model(labels, scores.select("model_id"))
    return pop.join(scores.select("model_id", KEY, "prediction"), ["model_id", KEY], "left")


def ranked_population(spark: SparkSession, tables: str) -> DataFrame:
    return met.rank_population(population(spark, tables))


def align_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled or scored customer per model with its label and current score."""
    labels, scores = _inputs(spark, tables)
    pop = lab.per_model(labels, scores.select("model_id"))
    out = pop.join(scores.select("model_id", KEY, "prediction"), ["model_id", KEY], "full_outer")
    return out.select("model_id", KEY, F.col("target").cast("long"), "prediction")


def class_weight_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled customers by class, the weighted total and the 4% weight budget."""
    labels = lab.clean_labels(read_table(spark, tables, "default_labels"))
    agg = labels.agg(F.count(F.lit(1)).alias("customers"),
                     F.count_if(F.col("target") == 1).alias("positives"),
                     F.count_if(F.col("target") == 0).alias("negatives"))
    w = F.col("negatives") * NEGATIVE_WEIGHT + F.col("positives")
    return agg.select(F.col("customers").cast("long"), F.col("positives").cast("long"),
                      F.col("negatives").cast("long"), w.cast("long").alias("total_weight"),
                      met.budget(w, TOP_SHARE).alias("cutoff"))


def running_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's labelled population in rank order with running weight and defaulters."""
    r = ranked_population(spark, tables)
    return r.select("model_id", KEY, "rank", F.col("target").cast("long"), "weight",
                    F.col("cum_weight").cast("long"), F.col("cum_positives").cast("long"))


def budget_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the top-ranked customers within 4% of the total weight."""
    r = ranked_population(spark, tables)
    return r.where(F.col("cum_weight") <= met.budget(F.col("W"))).select(
        "model_id", KEY, "rank", F.col("target").cast("long"), F.col("cum_weight").cast("long"))


def lorenz_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the weighted Lorenz curve row by row."""
    r = met.lorenz_terms(ranked_population(spark, tables))
    return r.select("model_id", KEY, "rank", "random_share", "lorenz", "gini_term")


def _summary(spark, tables):
    return met.summarize(ranked_population(spark, tables))


def top_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the share of all defaulters found within the top 4% of weight."""
    r = ranked_population(spark, tables)
    found = F.count_if((F.col("target") == 1) & (F.col("cum_weight") <= met.budget(F.col("W"))))
    agg = r.groupBy("model_id").agg(found.alias("_f"), F.first("P").alias("_p"))
    return agg.select("model_id", F.when(F.col("_p") > 0, F.col("_f") / F.col("_p")).alias("top_capture"))


def weighted_gini(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the weighted Gini of its ranking."""
    r = met.lorenz_terms(ranked_population(spark, tables))
    agg = r.groupBy("model_id").agg(F.sum("gini_term").alias("_g"), F.first("P").alias("_p"))
    return agg.select("model_id", F.when(F.col("_p") > 0, F.col("_g")).alias("gini"))


def normalized_gini(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, weighted Gini over the Gini of a perfect ranking."""
    return _summary(spark, tables).select("model_id", "gini", "gini_best", "normalized_gini")


def model_ranking_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the mean of normalized weighted Gini and top-4% capture."""
    return _summary(spark, tables).select("model_id", "customers", "positives", "top_capture", "gini",
                                          "gini_best", "normalized_gini", "metric")


def metric_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the ranking metric with its 95% bootstrap interval."""
    ranked = stored(ranked_population(spark, tables), "ranked-population")
    limits = metric_interval(resampled_metrics(ranked))
    return (met.summarize(ranked).select("model_id", "metric").join(limits, "model_id", "left")
            .select("model_id", "metric", *[F.when(F.col("metric").isNotNull(), F.col(c)).alias(c) for c in ("lower", "upper")]))


def approx_ranking_metric(spark: SparkSession, tables: str) -> DataFrame:
    """The metric estimated from 10,000 score bins per model, without a global ordering."""
    return met.binned_summary(population(spark, tables)).select(
        "model_id", "customers", "positives", "top_capture", "gini", "gini_best", "normalized_gini",
        "metric", "bins")


_BASE = """
WITH labels AS (
  SELECT customer_ID, min(target) AS target FROM default_labels WHERE customer_ID IS NOT NULL
  GROUP BY customer_ID HAVING min(target) = max(target)),
preds AS (
  SELECT model_id, customer_ID, scored_at,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
  FROM predictions WHERE customer_ID IS NOT NULL),
scores AS (
  SELECT model_id, customer_ID, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, customer_ID
                                 ORDER BY scored_at DESC, prediction DESC NULLS LAST) AS rn
    FROM preds) WHERE rn = 1),
models AS (SELECT DISTINCT model_id FROM scores),
pop AS (
  SELECT m.model_id, l.customer_ID, l.target, s.prediction
  FROM labels l CROSS JOIN models m
  LEFT JOIN scores s ON s.model_id = m.model_id AND s.customer_ID = l.customer_ID),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_id
                  ORDER BY prediction DESC NULLS LAST, customer_ID) AS BIGINT) AS rank,
         CAST(CASE WHEN target = 0 THEN 20 ELSE 1 END AS BIGINT) AS weight
  FROM pop),
cum AS (
  SELECT *,
    CAST(sum(weight) OVER (PARTITION BY model_id ORDER BY rank) AS BIGINT) AS cum_weight,
    CAST(sum(target) OVER (PARTITION BY model_id ORDER BY rank) AS BIGINT) AS cum_positives,
    CAST(sum(weight) OVER (PARTITION BY model_id) AS BIGINT) AS W,
    CAST(sum(target) OVER (PARTITION BY model_id) AS BIGINT) AS P,
    CAST(count(*) OVER (PARTITION BY model_id) AS BIGINT) AS N
  FROM ranked),
terms AS (
  SELECT *, cum_weight / W AS random_share,
         CASE WHEN P > 0 THEN cum_positives / P END AS lorenz,
         (CASE WHEN P > 0 THEN cum_positives / P END - cum_weight / W) * weight AS gini_term,
         CAST(floor(CAST(0.04 AS DOUBLE) * W) AS BIGINT) AS cutoff
  FROM cum),
summary AS (
  SELECT model_id, any_value(N) AS customers, any_value(P) AS positives, any_value(W) AS W,
         count(*) FILTER (WHERE target = 1 AND cum_weight <= cutoff) AS found,
         sum(gini_term) AS g
  FROM terms GROUP BY model_id),
metric AS (
  SELECT model_id, customers, positives,
    CASE WHEN positives > 0 AND positives < customers THEN found / positives END AS top_capture,
    CASE WHEN positives > 0 AND positives < customers THEN g END AS gini,
    CASE WHEN positives > 0 AND positives < customers
         THEN (W - positives) * (W - 19) / (2.0 * W) END AS gini_best
  FROM summary)
"""

ALIGN_SCORES_SQL = _BASE + """
SELECT coalesce(p.model_id, s.model_id) AS model_id, coalesce(p.customer_ID, s.customer_ID) AS customer_ID,
       CAST(p.target AS BIGINT) AS target, s.prediction
FROM (SELECT m.model_id, l.customer_ID, l.target FROM labels l CROSS JOIN models m) p
FULL OUTER JOIN scores s ON p.model_id = s.model_id AND p.customer_ID = s.customer_ID
"""

CLASS_WEIGHT_TOTALS_SQL = _BASE + """
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE target = 0) AS BIGINT) AS negatives,
       CAST(20 * count(*) FILTER (WHERE target = 0) + count(*) FILTER (WHERE target = 1) AS BIGINT) AS total_weight,
       CAST(floor(CAST(0.04 AS DOUBLE) * (20 * count(*) FILTER (WHERE target = 0)
                                           + count(*) FILTER (WHERE target = 1))) AS BIGINT) AS cutoff
FROM labels
"""

RUNNING_WEIGHT_SQL = _BASE + """
SELECT model_id, customer_ID, rank, CAST(target AS BIGINT) AS target, weight, cum_weight, cum_positives FROM cum
"""

BUDGET_ROWS_SQL = _BASE + """
SELECT model_id, customer_ID, rank, CAST(target AS BIGINT) AS target, cum_weight FROM terms
WHERE cum_weight <= cutoff
"""

LORENZ_CURVE_SQL = _BASE + """
SELECT model_id, customer_ID, rank, random_share, lorenz, gini_term FROM terms
"""

TOP_CAPTURE_SQL = _BASE + """
SELECT model_id, CASE WHEN positives > 0 THEN found / positives END AS top_capture FROM summary
"""

WEIGHTED_GINI_SQL = _BASE + """
SELECT model_id, CASE WHEN positives > 0 THEN g END AS gini FROM summary
"""

NORMALIZED_GINI_SQL = _BASE + """
SELECT model_id, gini, gini_best, gini / gini_best AS normalized_gini FROM metric
"""

MODEL_RANKING_METRIC_SQL = _BASE + """
SELECT model_id, CAST(customers AS BIGINT) AS customers, CAST(positives AS BIGINT) AS positives,
       top_capture, gini, gini_best, gini / gini_best AS normalized_gini,
       (gini / gini_best + top_capture) / 2 AS metric
FROM metric
"""
