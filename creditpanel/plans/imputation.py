"""Imputation and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.operators import impute, profile
from creditpanel.operators.labels import clean_labels
from creditpanel.operators.sampling import approx_stratified_sample as approx_sample
from creditpanel.operators.sampling import stratified_split as exact_split
from creditpanel.schema import DEFAULT_SEED, IMPUTED_COLUMNS, KEY, ROW_ID, STATISTICS
from creditpanel.sources.tables import read_table


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    st = read_table(spark, tables, "statements").withColumn("B_31", F.col("B_31").cast("double"))
    st = st.where(F.col(KEY).isNotNull())
    return profile.stack_measures(st, IMPUTED_COLUMNS, [ROW_ID, KEY])


def impute_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Missing balance, payment and spend cells filled from random observed cells of their column."""
    out = impute.hot_deck(_cells(spark, tables), ROW_ID, "measure", "value", DEFAULT_SEED)
    return out.select(ROW_ID, KEY, "measure", "value")


def multiple_completions(spark: SparkSession, tables: str) -> DataFrame:
    """Five independent completions of the statement cells, numbered 0 to 4."""
    out = impute.hot_deck(_cells(spark, tables), ROW_ID, "measure", "value", DEFAULT_SEED,
                          datasets=range(5), dataset_col="dataset")
    return out.select(F.col("dataset").cast("int"), ROW_ID, KEY, "measure", "value")


def impute_features(spark: SparkSession, tables: str) -> DataFrame:
    """Undefined raw-profile features filled from other customers' values of the same feature."""
    st = read_table(spark, tables, "statements").withColumn("B_31", F.col("B_31").cast("double"))
    from creditpanel.schema import BALANCE_COLUMNS
    table = profile.profile_statements(st, BALANCE_COLUMNS, STATISTICS)
    long = profile.features_long(table, STATISTICS)
    out = impute.hot_deck(long, KEY, "feature", "value", DEFAULT_SEED)
    return out.select(KEY, "feature", "value")


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled customers split 70/30 with exact per-class test quotas."""
    return exact_split(clean_labels(read_table(spark, tables, "default_labels")), seed=DEFAULT_SEED)


def approx_stratified_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled customers sent to 'test' independently with probability 0.3."""
    return approx_sample(clean_labels(read_table(spark, tables, "default_labels")), seed=DEFAULT_SEED)
