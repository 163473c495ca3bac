"""Weighted ranking metric for default-risk scores.

With customers in descending score order (missing scores last, ties by key),
label y in {0, 1}, weight w = 20 for y = 0 and 1 for y = 1, totals W and P, and
inclusive running sums cw_i and cp_i:

    top_capture     = (positives with cw_i <= floor(0.04 W)) / P
    gini            = sum (cp_i / P - cw_i / W) * w_i
    gini_best       = (W - P) (W - 20 + 1) / (2 W)      (all positives first)
    normalized_gini = gini / gini_best
    metric          = (normalized_gini + top_capture) / 2

Running sums come from :func:`creditpanel.operators.ranking.ranked`, which
splits each model's order into range buckets, so no model's population is
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.functions.columns import class_weight, prefix_number
from creditpanel.operators.ranking import DEFAULT_ROWS_PER_BUCKET, ranked
from creditpanel.schema import KEY, NEGATIVE_WEIGHT, TARGET, TOP_SHARE

_MAX_DOUBLE = 1.7976931348623157e308


def rank_population(population: DataFrame, score: str = "prediction", key: str = KEY,
                    target: str = TARGET, group: str = "model_id",
                    negative_weight: int = NEGATIVE_WEIGHT,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rank, weight and running sums per group.

    Adds ``rank``, ``weight``, ``cum_weight``, ``cum_positives``, and the group
    totals ``customers``, ``W`` (total weight) and ``P`` (positives).
    """
    s = F.col(score)
    df = population.withColumn("weight", class_weight(target, negative_weight)) \
        .withColumn("_pos", F.when(F.col(target) == 1, 1).otherwise(0).cast("long"))
    order = [s.isNull(), F.desc(score), F.col(key)]
    # Even a score of minus infinity comes before missing ones.
    range_key = F.when(s.isNull(), F.lit(float("inf"))).otherwise(F.least(-s, F.lit(_MAX_DOUBLE)))
    r = ranked(df, order, range_key=range_key, tie_key=prefix_number(key), partition_by=[group],
               sums={"cum_weight": F.col("weight"), "cum_positives": F.col("_pos")}, totals=True,
               rows_per_bucket=rows_per_bucket)
    return (r.withColumnRenamed("group_rows", "customers")
            .withColumnRenamed("total_cum_weight", "W")
            .withColumnRenamed("total_cum_positives", "P")
            .drop("_pos"))


def budget(total_weight, share: float = TOP_SHARE):
    """Integer weight budget: floor(share * W) in double arithmetic."""
    return F.floor(F.lit(share) * total_weight.cast("double")).cast("long")


def lorenz_terms(ranked_df: DataFrame) -> DataFrame:
    """Add ``random_share``, ``lorenz`` and ``gini_term`` per row."""
    W, P = F.col("W").cast("double"), F.col("P").cast("double")
    random_share = F.col("cum_weight") / W
    lorenz = F.when(F.col("P") > 0, F.col("cum_positives") / P)
    return (ranked_df.withColumn("random_share", random_share)
            .withColumn("lorenz", lorenz)
            .withColumn("gini_term", (F.col("lorenz") - F.col("random_share")) * F.col("weight")))


def summarize(ranked_df: DataFrame, group: str = "model_id", target: str = TARGET,
              negative_weight: int = NEGATIVE_WEIGHT, share: float = TOP_SHARE) -> DataFrame:
    """One row per group with the metric and its parts.

    All five metric values are NULL when the group has one class only.
    """
    df = lorenz_terms(ranked_df)
    cutoff = budget(F.col("W"), share)
    agg = (df.groupBy(group).agg(
        F.first("customers").alias("customers"),
        F.first("P").alias("positives"),
        F.first("W").alias("_W"),
        F.count_if((F.col(target) == 1) & (F.col("cum_weight") <= cutoff)).alias("_found"),
        F.sum("gini_term").alias("_gini"),
    ))
    W = F.col("_W").cast("double")
    P = F.col("positives").cast("double")
    defined = (F.col("positives") > 0) & (F.col("positives") < F.col("customers"))
    gini_best = (W - P) * (W - negative_weight + 1) / (2 * W)
    return agg.select(
        group,
        F.col("customers").cast("long").alias("customers"),
        F.col("positives").cast("long").alias("positives"),
        F.when(defined, F.col("_found") / P).alias("top_capture"),
        F.when(defined, F.col("_gini")).alias("gini"),
        F.when(defined, gini_best).alias("gini_best"),
        F.when(defined, F.try_divide(F.col("_gini"), gini_best)).alias("normalized_gini"),
    ).withColumn("metric", (F.col("normalized_gini") + F.col("top_capture")) / 2)


def binned_summary(population: DataFrame, score: str = "prediction", target: str = TARGET,
                   group: str = "model_id", bins: int = 10_000,
                   negative_weight: int = NEGATIVE_WEIGHT, share: float = TOP_SHARE) -> DataFrame:
    """Estimate the metric from score bins instead of a full ordering.

    Scores in [0, 1] fall into ``bins`` equal-width bins (missing scores in a
    last bin).  Each bin is aggregated to its positives and negatives; the
    expected Gini and capture under a random order within each bin follow in
    closed form.  Only the (group, bin) table, at most ``bins + 1`` rows per
    group, is ordered.
    """
    s = F.col(score)
    b = F.when(s.isNull(), F.lit(-1)).otherwise(
        F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1))).cast("long")
    k = negative_weight
    per_bin = (population.withColumn("_bin", b)
               .groupBy(group, "_bin")
               .agg(F.count_if(F.col(target) == 1).alias("a"), F.count_if(F.col(target) == 0).alias("b")))
    # Higher bins rank first; the missing-score bin (-1) ranks last.
    order = Window.partitionBy(group).orderBy(F.when(F.col("_bin") < 0, 1).otherwise(0), F.desc("_bin"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    wb = F.col("a") + k * F.col("b")
    t = (per_bin.withColumn("wb", wb)
         .withColumn("cw0", F.coalesce(F.sum("wb").over(before), F.lit(0)))
         .withColumn("cp0", F.coalesce(F.sum("a").over(before), F.lit(0)))
         .withColumn("W", F.sum("wb").over(whole))
         .withColumn("P", F.sum("a").over(whole))
         .withColumn("N", F.sum(F.col("a") + F.col("b")).over(whole)))
    W, P = F.col("W").cast("double"), F.col("P").cast("double")
    Wb = F.col("wb").cast("double")
    sq = F.col("a") + k * k * F.col("b")
    e_wcp = F.col("cp0") * Wb + F.col("a") + (F.col("a") * Wb - F.col("a")) / 2
    e_wcw = F.col("cw0") * Wb + sq + (Wb * Wb - sq) / 2
    cutoff = F.floor(F.lit(share) * W)
    frac = F.least(F.greatest((cutoff - F.col("cw0")) / Wb, F.lit(0.0)), F.lit(1.0))
    t = t.withColumn("_g", F.try_divide(e_wcp, P) - F.try_divide(e_wcw, W)).withColumn("_found", F.col("a") * frac)
    agg = t.groupBy(group).agg(F.first("N").alias("customers"), F.first("P").alias("positives"),
                               F.first("W").alias("_W"), F.sum("_g").alias("_gini"),
                               F.sum("_found").alias("_found"), F.count(F.lit(1)).alias("bins"))
    Wd = F.col("_W").cast("double")
    Pd = F.col("positives").cast("double")
    defined = (F.col("positives") > 0) & (F.col("positives") < F.col("customers"))
    gini_best = (Wd - Pd) * (Wd - k + 1) / (2 * Wd)
    return agg.select(
        group, F.col("customers").cast("long"), F.col("positives").cast("long"),
        F.when(defined, F.col("_found") / Pd).alias("top_capture"),
        F.when(defined, F.col("_gini")).alias("gini"),
        F.when(defined, gini_best).alias("gini_best"),
        F.when(defined, F.col("_gini") / gini_best).alias("normalized_gini"),
        F.col("bins").cast("long"),
    ).withColumn("metric", (F.col("normalized_gini") + F.col("top_capture")) / 2)
