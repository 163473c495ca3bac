"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.creditpanel.output.dir"


def build_session(master: str = "local[*]", app: str = "creditpanel", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the SparkContext is pointed at it when
    it has no checkpoint folder yet, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not root and current:
        # The context already has a folder (it adds its own uuid level below it).
        return os.path.dirname(current.rstrip("/"))
    if not root and sc.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="run-")  # driver and executor are one process here
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder every executor can reach, "
            "e.g. --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints")
    if not current:
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession, tables: str) -> str:
    """Where jobs publish what they made from the ``tables`` folder.

    Each source has a folder of its own, so results of one never replace those of
    another, below ``spark.creditpanel.output.dir`` or beside the checkpoints.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or checkpoint_root(spark).rstrip("/") + "/creditpanel-output"
    return f"{root}/{hashlib.sha1(tables.rstrip('/').encode()).hexdigest()[:16]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/creditpanel-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The result has a short lineage: later steps, and retries after an executor
    is lost, read the files instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
