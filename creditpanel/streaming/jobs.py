"""Streaming jobs over arriving statement and score files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpanel.functions.columns import nan_to_null, parse_statement_date
from creditpanel.operators import metrics as met
from creditpanel.operators import profile
from creditpanel.operators.labels import clean_labels, per_model
from creditpanel.schema import BALANCE_COLUMNS, KEY, ROW_ID, STATISTICS
from creditpanel.sources.landing import clean_statements, merge_scores, read_latest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_batches(spark: SparkSession, folder: str, below: int | None = None) -> list[int]:
    """Batch ids under ``folder`` (``batch=<id>`` with ``_SUCCESS``), ascending."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"batch=(\d+)", st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(m.group(1))
            if below is None or b < below:
                ids.append(b)
    return sorted(ids)


def read_batches(spark: SparkSession, folder: str, below: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """All finished batch folders (optionally only those below a batch id), with ``_batch``."""
    ids = finished_batches(spark, folder, below)
    if not ids:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [f"{folder}/batch={b}" for b in ids]
    return reader.option("basePath", folder).parquet(*paths).withColumnRenamed("batch", "_batch")


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge-on-read of an upsert log: for each key, the row of the latest batch.

    ``max`` of a (batch, row) struct is algebraic, so this folds per partition
    before the shuffle.
    """
    value_cols = [c for c in updates.columns if c not in keys and c != "_batch"]
    latest = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in value_cols])).alias("_l")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in value_cols])


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Arriving parquet files, oldest first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- landing -----------------------------------------------------------------

def _fingerprint(raw_columns: Sequence[str]):
    """Two independent 64-bit hashes of the raw values plus their NULL pattern."""
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in raw_columns])
    cols = [F.col(c) for c in raw_columns] + [mask]
    return F.xxhash64(F.lit(1), *cols), F.xxhash64(F.lit(2), *cols)


def land_statement_stream(spark: SparkSession, source: str, schema: T.StructType, raw_columns: Sequence[str],
                          out: str, checkpoint: str, files_per_batch: int = 1) -> str:
    """Validate, quarantine and de-duplicate arriving statements into ``<out>/clean``.

    Within a micro-batch copies are folded exactly (grouping on all raw
    columns).  Across batches a row is dropped when an earlier batch landed a
    row with the same customer, date and 128-bit fingerprint of all raw values.
    Of earlier batches only the range of dates that arrived now is read, so that
    a new month's statements pass by the files of all months before.
    Rows arrive in row_id order, so the first landed copy has the lowest row_id.
    """
    clean_dir, quarantine_dir = f"{out}/clean", f"{out}/quarantine"

    def land(batch: DataFrame, batch_id: int) -> None:
        fp1, fp2 = _fingerprint(raw_columns)
        tagged = batch.withColumn("_fp1", fp1).withColumn("_fp2", fp2)
        clean, quarantine = clean_statements(tagged, list(raw_columns) + ["_fp1", "_fp2"])
        quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        earlier = read_batches(spark, clean_dir, below=batch_id)
        if earlier is not None:
            dates = batch.select(parse_statement_date("S_2").alias("at")).agg(F.min("at"), F.max("at")).first()
            seen = earlier.where(F.col("statement_date").between(*dates)).select(KEY, "statement_date", "_fp1", "_fp2")
            clean = clean.join(seen, [KEY, "statement_date", "_fp1", "_fp2"], "left_anti")
        clean.write.mode("overwrite").parquet(f"{clean_dir}/batch={batch_id}")

    _run(stream_source(spark, source, schema, files_per_batch).writeStream.foreachBatch(land), checkpoint)
    return clean_dir


def landed_statements(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/clean").drop("_batch", "_fp1", "_fp2")


# -- running aggregates --------------------------------------------------------

def _upsert_sink(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def stream_observed_counts(spark: SparkSession, source: str, schema: T.StructType, counted: Sequence[str],
                           out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Per-customer observed counts kept in streaming state; the table is the
    latest update per customer."""
    stream = stream_source(spark, source, schema, files_per_batch).where(F.col(KEY).isNotNull())
    agg = stream.groupBy(KEY).agg(*[F.count(nan_to_null(c)).alias(f"{c}_count") for c in counted])
    _run(agg.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{out}/updates")), checkpoint)
    return latest_per_key(read_batches(spark, f"{out}/updates"), [KEY]).select(
        KEY, *[F.col(f"{c}_count").cast("long") for c in counted])


def stream_customer_profile(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                            columns: Sequence[str] = BALANCE_COLUMNS, files_per_batch: int = 1) -> DataFrame:
    """Running mean, sum and range per customer and balance column."""
    stream = stream_source(spark, source, schema, files_per_batch).where(F.col(KEY).isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.sum(v).alias(f"{c}__s"), F.count(v).alias(f"{c}__n"),
                 F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    agg = stream.groupBy(KEY).agg(*aggs)
    _run(agg.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{out}/updates")), checkpoint)
    table = latest_per_key(read_batches(spark, f"{out}/updates"), [KEY])
    cells = []
    for c in columns:
        s, n = F.col(f"{c}__s"), F.col(f"{c}__n")
        rng = F.col(f"{c}__hi") - F.col(f"{c}__lo")
        cells += [
            F.struct(F.lit(f"{c}_mean").alias("feature"), F.nanvl(s / n, F.lit(None).cast("double")).alias("value")),
            F.struct(F.lit(f"{c}_sum").alias("feature"), F.nanvl(F.coalesce(s, F.lit(0.0)), F.lit(None).cast("double")).alias("value")),
            F.struct(F.lit(f"{c}_data_range").alias("feature"),
                     F.nanvl(rng, F.lit(None).cast("double")).alias("value")),
        ]
    return (table.select(KEY, F.col("rows").cast("long"), F.explode(F.array(*cells)).alias("_f"))
            .select(KEY, "rows", "_f.feature", "_f.value"))


# -- scores ------------------------------------------------------------------------

def stream_prediction_upsert(spark: SparkSession, source: str, schema: T.StructType, table: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch into the versioned current-scores table
    (version = batch id + 1, rebuilt from the version before it)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_scores(spark, batch, table, version=batch_id + 1)
    _run(stream_source(spark, source, schema, files_per_batch).writeStream.foreachBatch(merge), checkpoint)
    return read_latest(spark, table).select("model_id", KEY, "prediction", "scored_at")


def stream_ranking_metric(spark: SparkSession, source: str, schema: T.StructType, labels: DataFrame,
                          out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """After every micro-batch of scores, recompute each model's metric against
    the static labels; the result is the metric of the last batch."""
    table = f"{out}/current_scores"
    clean = clean_labels(labels).persist()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        merge_scores(spark, batch, table, version=batch_id + 1)
        scores = spark.read.parquet(f"{table}/version={batch_id + 1}")
        pop = per_model(clean, scores.select("model_id")).join(
            scores.select("model_id", KEY, "prediction"), ["model_id", KEY], "left")
        summary = met.summarize(met.rank_population(pop))
        summary.write.mode("overwrite").parquet(f"{out}/metric/batch={batch_id}")

    try:
        _run(stream_source(spark, source, schema, files_per_batch).writeStream.foreachBatch(refresh), checkpoint)
    finally:
        clean.unpersist()
    last = finished_batches(spark, f"{out}/metric")[-1]
    return spark.read.parquet(f"{out}/metric/batch={last}").select(
        "model_id", "customers", "positives", "top_capture", "gini", "gini_best", "normalized_gini", "metric")


# -- incremental feature refresh ------------------------------------------------------

def incremental_feature_refresh(spark: SparkSession, source: str, schema: T.StructType, counted: Sequence[str],
                                out: str, checkpoint: str, files_per_batch: int = 1,
                                columns: Sequence[str] = BALANCE_COLUMNS) -> DataFrame:
    """Keep per-customer features current, recomputing only customers with new rows.

    Each micro-batch is appended to a raw history (rows arrive in row_id order,
    so a row's file position is the rows landed before it plus its rank in the
    batch).  Customers present in the batch are recomputed from their whole
    history and written as that batch's upserts, one row per customer and
    measure with all its statistics; the feature table is the latest upsert
    per customer, shown long.
    """
    raw_dir, upd_dir, statistics = f"{out}/raw", f"{out}/statistics", [*STATISTICS, "count"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, raw_dir, below=batch_id)
        offset = earlier.count() if earlier is not None else 0
        ranked = profile.with_axis(batch.select(KEY, ROW_ID, *columns), "file", out="_pos")
        ranked.withColumn("_pos", F.col("_pos") + F.lit(float(offset))) \
            .write.mode("overwrite").parquet(f"{raw_dir}/batch={batch_id}")
        history = read_batches(spark, raw_dir, below=batch_id + 1)
        # The landed part holds only the needed columns; the batch itself would be read whole each time.
        arrived = history.where((F.col("_batch") == batch_id) & F.col(KEY).isNotNull())
        rows = history.drop("_batch").join(arrived.select(KEY).distinct(), KEY, "left_semi")
        heavy = profile.heavy_keys(rows, KEY, profile.DEFAULT_HEAVY_THRESHOLD)
        long = profile.stack_measures(rows, columns, [KEY, ROW_ID, "_pos"])
        stats = profile.aggregate_long(long, axis="_pos", statistics=statistics, heavy=heavy)
        stats.write.mode("overwrite").parquet(f"{upd_dir}/batch={batch_id}")

    _run(stream_source(spark, source, schema, files_per_batch).writeStream.foreachBatch(refresh), checkpoint)
    latest = latest_per_key(read_batches(spark, upd_dir), [KEY, "measure"])
    not_counted = [f"{c}_count" for c in columns if c not in counted]
    return profile.features_long(latest, statistics).where(~F.col("feature").isin(not_counted))


__all__ = [
    "finished_batches", "incremental_feature_refresh", "land_statement_stream", "landed_statements",
    "latest_per_key", "read_batches", "stream_customer_profile", "stream_observed_counts",
    "stream_prediction_upsert", "stream_ranking_metric",
]
