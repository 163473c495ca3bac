"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The result has a short lineage: later steps, and retries after an executor
    is lost, read the files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Mark a narrow stored table for broadcast when it has few rows; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= most_rows else df
