"""Reviews of all customer features: how well each separates defaulters, and which have drifted.

The features are the six statistics of every balance column and the observed
counts of the counted ones, on raw statements.  Values are compared after rounding
to six decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditpanel.operators import labels as lab
from creditpanel.operators import profile as prof
from creditpanel.operators.correlation import pairwise_correlations
from creditpanel.operators.ranking import ranked
from creditpanel.plans import sqlgen
from creditpanel.schema import BALANCE_COLUMNS, COUNTED_COLUMNS, KEY, STATISTICS, count_names, feature_names
from creditpanel.session import checkpoint_root, stored
from creditpanel.sources.tables import counted_columns, read_table

SHORTLIST_SIZE = 29
#: A share of customers below this counts as this much, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001


def _features(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """``(customer_ID, feature, value)`` of every feature and customer of a statement table."""
    statements = read_table(spark, tables, name).withColumn("B_31", F.col("B_31").cast("double"))
    statistics = [*STATISTICS, "count"]
    uncounted = count_names([c for c in BALANCE_COLUMNS if c not in counted_columns(spark, tables)])
    features = prof.features_long(prof.profile_statements(statements, BALANCE_COLUMNS, statistics), statistics)
    return features.where(~F.col("feature").isin(uncounted)).withColumn("value", F.round("value", 6))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Computed once; ranking reads its input several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def feature_shortlist(spark: SparkSession, tables: str) -> DataFrame:
    """All features ranked by how well each alone separates defaulters; the best 29 are shortlisted."""
    labels = lab.clean_labels(read_table(spark, tables, "default_labels"))
    values = _checkpointed(_features(spark, tables, "statements").dropna(subset=["value"]).join(labels, KEY)
                           .groupBy("feature", "value").agg(F.count_if(F.col("target") == 1).alias("bad"),
                                                            F.count_if(F.col("target") == 0).alias("good")))
    placed = ranked(values, ["value"], range_key="value", partition_by=["feature"], sums={"good_upto": "good"})
    # Twice the pairs won: a defaulter beats every lower value and half of the equal ones.
    won = F.sum(F.col("bad").cast("double") * (2 * F.col("good_upto") - F.col("good")))
    pairs = F.sum("bad").cast("double") * F.sum("good") * 2
    auc = placed.groupBy("feature").agg(F.sum(F.col("bad") + F.col("good")).alias("customers"), F.try_divide(won, pairs).alias("auc"))
    names = feature_names(BALANCE_COLUMNS) + count_names(counted_columns(spark, tables))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    strength = F.round(F.abs(2 * F.col("auc") - 1), 12)
    # One row per feature: a single window orders them.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("strength"), "feature"))
    return (every.join(auc, "feature", "left").select("feature", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                                                      "auc", strength.alias("strength"))
            .withColumn("rank", rank).withColumn("shortlisted", F.col("rank") <= SHORTLIST_SIZE))


def feature_redundancy(spark: SparkSession, tables: str) -> DataFrame:
    """The correlation of every two features over the customers that have both."""
    names = sorted(feature_names(BALANCE_COLUMNS) + count_names(counted_columns(spark, tables)))
    cells = F.sort_array(F.collect_list(F.struct("feature", "value")))
    vectors = _features(spark, tables, "statements").groupBy(KEY).agg(
        F.transform(cells, lambda c: c["value"].cast("double")).alias("values"))
    pairs = pairwise_correlations(stored(vectors, "feature-vectors"), names)
    return pairs.withColumnRenamed("rows", "customers")


def feature_stability(spark: SparkSession, tables: str) -> DataFrame:
    """The population stability index of every feature between training and scoring customers.

    Bins are the deciles of the training values; missing values are a bin of their own.
    """
    sides = _features(spark, tables, "statements").withColumn("training", F.lit(True)).unionByName(
        _features(spark, tables, "scoring_statements").withColumn("training", F.lit(False)))
    values = _checkpointed(sides.groupBy("feature", "value").agg(F.count_if("training").alias("t"), F.count_if(~F.col("training")).alias("s")))
    placed = ranked(values.where("value IS NOT NULL AND t > 0"), ["value"], range_key="value", partition_by=["feature"],
                    sums={"upto": "t"}, totals=True)
    cuts = placed.groupBy("feature").agg(F.array(*[
        F.min(F.when(10 * F.col("upto") >= i * F.col("total_upto"), F.col("value"))) for i in range(1, 10)]).alias("cuts"))
    place = F.when(F.col("value").isNull(), -1).otherwise(
        F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("value"))), F.lit(0)))
    bins = (values.join(F.broadcast(cuts), "feature", "left").groupBy("feature", place.alias("bin"))
            .agg(F.sum("t").alias("t"), F.sum("s").alias("s")))

    def share(side: str):
        part = F.try_divide(F.col(side), F.sum(side).over(Window.partitionBy("feature")))
        return F.greatest(F.coalesce(part, F.lit(0.0)), F.lit(LEAST_SHARE)).alias(side)

    # Bins that are empty on both sides add nothing.
    return bins.select("feature", share("t"), share("s")).groupBy("feature").agg(
        F.sum((F.col("s") - F.col("t")) * F.log(F.col("s") / F.col("t"))).alias("psi"))


def _features_sql(table: str) -> str:
    return (f"(SELECT customer_ID, feature, round(value, 6) AS value FROM ("
            f"{sqlgen.per_customer_long(BALANCE_COLUMNS, STATISTICS, table)} UNION ALL "
            f"{sqlgen.per_customer_long(COUNTED_COLUMNS, ['count'], table)}))")


FEATURE_SHORTLIST_SQL = f"""
WITH features AS MATERIALIZED {_features_sql('statements')},
labels AS (SELECT customer_ID, min(target) AS target FROM default_labels GROUP BY customer_ID HAVING min(target) = max(target)),
known AS (SELECT feature, value, target FROM features JOIN labels USING (customer_ID) WHERE value IS NOT NULL),
ranks AS (
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS r FROM known),
aucs AS (
  SELECT feature, count(*) AS customers, sum(target) AS p,
         (sum(r) FILTER (WHERE target = 1) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * (count(*) - sum(target)), 0) AS auc
  FROM ranks GROUP BY feature),
strengths AS (
  SELECT f.feature, coalesce(customers, 0) AS customers, auc, round(abs(2 * auc - 1), 12) AS strength
  FROM (SELECT DISTINCT feature FROM features) f LEFT JOIN aucs USING (feature))
SELECT *, CAST(row_number() OVER o AS INTEGER) AS rank, row_number() OVER o <= {SHORTLIST_SIZE} AS shortlisted
FROM strengths WINDOW o AS (ORDER BY strength DESC NULLS LAST, feature)
"""

FEATURE_STABILITY_SQL = f"""
WITH t AS MATERIALIZED {_features_sql('statements')},
s AS MATERIALIZED {_features_sql('scoring_statements')},
cuts AS (
  SELECT feature, i, min(value) AS cut FROM (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS upto, count(*) OVER (PARTITION BY feature) AS n
    FROM t WHERE value IS NOT NULL), range(1, 10) AS r(i)
  WHERE 10 * upto >= i * n GROUP BY feature, i),
cut_lists AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
binned AS (
  SELECT feature, side, CASE WHEN value IS NULL THEN -1 ELSE coalesce(len(list_filter(cuts, lambda c: c < value)), 0) END AS bin
  FROM (SELECT feature, value, 't' AS side FROM t UNION ALL SELECT feature, value, 's' FROM s) LEFT JOIN cut_lists USING (feature)),
shares AS (
  SELECT feature, bin,
         greatest(count(*) FILTER (WHERE side = 't') / (SELECT count(DISTINCT customer_ID) FROM t), {LEAST_SHARE}) AS t,
         greatest(count(*) FILTER (WHERE side = 's') / (SELECT count(DISTINCT customer_ID) FROM s), {LEAST_SHARE}) AS s
  FROM binned GROUP BY feature, bin)
SELECT feature, sum((s - t) * ln(s / t)) AS psi FROM shares GROUP BY feature
"""
