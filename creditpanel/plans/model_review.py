"""Reviews of the models in production: score bands, drift over time, and a blend of all models.

Labels and current scores are those of :mod:`creditpanel.plans.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditpanel.functions.columns import parse_statement_date
from creditpanel.operators import labels as lab
from creditpanel.operators import metrics as met
from creditpanel.operators.ranking import ranked
from creditpanel.plans.metrics import ranked_population
from creditpanel.plans.sqlgen import PARSED_DATE
from creditpanel.schema import KEY
from creditpanel.sources.tables import read_table


def gains_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and decile of its ranking: default rate, defaulters captured so far, and lift."""
    n, r = F.col("customers"), F.col("rank")
    deciles = (ranked_population(spark, tables)
               .groupBy("model_id", F.floor((10 * r + n - 1) / n).cast("int").alias("decile"))
               .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("target") == 1).alias("positives"),
                    F.min("prediction").alias("min_score"), F.max("prediction").alias("max_score")))
    # At most ten rows per model from here on.
    model = Window.partitionBy("model_id")
    so_far = model.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    negatives = F.col("customers") - F.col("positives")
    shares = deciles.select(
        "*", F.sum("customers").over(model).alias("_n"), F.sum("positives").over(model).alias("_p"),
        F.try_divide(F.sum("positives").over(so_far), F.sum("positives").over(model)).alias("captured"),
        F.try_divide(F.sum(negatives).over(so_far), F.sum(negatives).over(model)).alias("_negatives"))
    rate = F.col("positives") / F.col("customers")
    return shares.select(
        "model_id", "decile", "customers", "positives", "min_score", "max_score", rate.alias("default_rate"), "captured",
        F.try_divide(rate, F.col("_p") / F.col("_n")).alias("lift"), (F.col("captured") - F.col("_negatives")).alias("separation"))


def _continued(spark: SparkSession, tables: str, name: str, closed: str, columns: list[str]) -> DataFrame:
    """A table together with its counterpart for closed accounts."""
    return read_table(spark, tables, name).select(columns).unionByName(read_table(spark, tables, closed).select(columns))


def metric_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's ranking metric for customers grouped by the month of their last statement."""
    statements = _continued(spark, tables, "statements", "closed_statements", [KEY, "S_2"])
    months = (statements.where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.trunc(F.max(parse_statement_date("S_2")), "month").alias("month")).dropna())
    labels = lab.clean_labels(_continued(spark, tables, "default_labels", "closed_labels", [KEY, "target"])).join(months, KEY)
    scores = lab.current_scores(_continued(spark, tables, "predictions", "closed_predictions",
                                           ["model_id", KEY, "prediction", "scored_at"]))
    population = (lab.per_model(labels, scores.select("model_id"))
                  .join(scores.select("model_id", KEY, "prediction"), ["model_id", KEY], "left")
                  .withColumn("cohort", F.struct("model_id", "month")))
    summary = met.summarize(met.rank_population(population, group="cohort"), group="cohort")
    return summary.select("cohort.model_id", "cohort.month", "customers", "positives", "top_capture", "normalized_gini", "metric")


def blended_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every scored customer's mean rank share across the models, from 0 (safest) to 1 (riskiest)."""
    scores = lab.current_scores(read_table(spark, tables, "predictions")).select("model_id", KEY, "prediction")
    # Equal scores share a rank, so distinct scores are ranked and not customers.
    values = scores.dropna(subset=["prediction"]).groupBy("model_id", "prediction").agg(F.count(F.lit(1)).alias("equal"))
    places = ranked(values, ["prediction"], range_key="prediction", partition_by=["model_id"],
                    sums={"upto": "equal"}, totals=True)
    share = (F.col("upto") - F.col("equal") / 2) / F.col("total_upto")
    return (scores.join(places.select("model_id", "prediction", share.alias("rank_share")), ["model_id", "prediction"], "left")
            .groupBy(KEY).agg(F.count("rank_share").alias("models"), F.avg("rank_share").alias("blend")))


def _current(labels: str, predictions: str) -> str:
    return f"""
WITH labels AS (
  SELECT customer_ID, min(target) AS target FROM {labels} GROUP BY customer_ID HAVING min(target) = max(target)),
scores AS (
  SELECT model_id, customer_ID, prediction FROM (
    SELECT model_id, customer_ID, p AS prediction,
           row_number() OVER (PARTITION BY model_id, customer_ID ORDER BY scored_at DESC, p DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS p FROM {predictions})) WHERE rn = 1),
models AS (SELECT DISTINCT model_id FROM scores)"""


GAINS_TABLE_SQL = _current("default_labels", "predictions") + """,
ranked AS (
  SELECT m.model_id, l.target, s.prediction, count(*) OVER (PARTITION BY m.model_id) AS n,
         row_number() OVER (PARTITION BY m.model_id ORDER BY s.prediction DESC NULLS LAST, l.customer_ID) AS r
  FROM labels l CROSS JOIN models m LEFT JOIN scores s ON s.model_id = m.model_id AND s.customer_ID = l.customer_ID),
bands AS (
  SELECT model_id, CAST((10 * r + n - 1) // n AS INTEGER) AS decile, count(*) AS customers,
         CAST(sum(target) AS BIGINT) AS positives, min(prediction) AS min_score, max(prediction) AS max_score
  FROM ranked GROUP BY ALL),
totals AS (SELECT model_id, sum(customers) AS n, sum(positives) AS p FROM bands GROUP BY model_id),
found AS (
  SELECT a.model_id, a.decile, sum(b.positives) AS p, sum(b.customers - b.positives) AS q
  FROM bands a JOIN bands b ON a.model_id = b.model_id AND b.decile <= a.decile GROUP BY ALL)
SELECT b.model_id, b.decile, b.customers, b.positives, min_score, max_score, b.positives / b.customers AS default_rate,
       f.p / nullif(t.p, 0) AS captured, b.positives / b.customers / nullif(t.p / t.n, 0) AS lift,
       f.p / nullif(t.p, 0) - f.q / nullif(t.n - t.p, 0) AS separation
FROM bands b JOIN totals t USING (model_id) JOIN found f ON f.model_id = b.model_id AND f.decile = b.decile
"""

METRIC_BY_MONTH_SQL = _current(
    "(FROM default_labels UNION ALL FROM closed_labels)", "(FROM predictions UNION ALL FROM closed_predictions)") + f""",
months AS (
  SELECT customer_ID, CAST(date_trunc('month', max({PARSED_DATE})) AS DATE) AS month
  FROM (SELECT customer_ID, S_2 FROM statements UNION ALL SELECT customer_ID, S_2 FROM closed_statements)
  GROUP BY customer_ID),
population AS (
  SELECT m.model_id, d.month, l.customer_ID, l.target, s.prediction, CASE WHEN l.target = 0 THEN 20 ELSE 1 END AS weight
  FROM labels l JOIN months d ON d.customer_ID = l.customer_ID AND d.month IS NOT NULL CROSS JOIN models m
  LEFT JOIN scores s ON s.model_id = m.model_id AND s.customer_ID = l.customer_ID),
running AS (
  SELECT *, sum(weight) OVER o AS cw, sum(target) OVER o AS cp, sum(weight) OVER g AS w, sum(target) OVER g AS p, count(*) OVER g AS n
  FROM population
  WINDOW g AS (PARTITION BY model_id, month),
         o AS (PARTITION BY model_id, month ORDER BY prediction DESC NULLS LAST, customer_ID ROWS UNBOUNDED PRECEDING)),
summary AS (
  SELECT model_id, month, any_value(n) AS customers, any_value(p) AS positives,
         CASE WHEN any_value(p) > 0 AND any_value(p) < any_value(n) THEN
           count(*) FILTER (WHERE target = 1 AND cw <= floor(CAST(0.04 AS DOUBLE) * w)) / any_value(p) END AS top_capture,
         CASE WHEN any_value(p) > 0 AND any_value(p) < any_value(n) THEN
           sum((cp / p - cw / w) * weight) / ((any_value(w) - any_value(p)) * (any_value(w) - 19) / (2.0 * any_value(w)))
         END AS normalized_gini
  FROM running GROUP BY model_id, month)
SELECT model_id, month, customers, CAST(positives AS BIGINT) AS positives, top_capture, normalized_gini,
       (normalized_gini + top_capture) / 2 AS metric
FROM summary
"""

BLENDED_SCORES_SQL = _current("default_labels", "predictions") + """,
shares AS (
  SELECT model_id, customer_ID, (rank() OVER (PARTITION BY model_id ORDER BY prediction) - 1
    + count(*) OVER (PARTITION BY model_id, prediction) / 2) / count(*) OVER (PARTITION BY model_id) AS share
  FROM scores WHERE prediction IS NOT NULL)
SELECT c.customer_ID, count(s.share) AS models, avg(s.share) AS blend
FROM (SELECT DISTINCT customer_ID FROM predictions) c LEFT JOIN shares s USING (customer_ID) GROUP BY c.customer_ID
"""
