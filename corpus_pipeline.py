"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before it kept, and its result
is written before the next one reads it.  Stages take ``(spark, docs, tables_folder)``;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.llm import benchmark_leaks, line_templates, ngram_join, quality_rules
from creditpanel.llm.queries import packed_texts
from creditpanel.llm.storage import broadcast_if_small, stored
from creditpanel.sources.tables import read_table

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def _own_id() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-2**63)))


def _identified(docs: DataFrame) -> DataFrame:
    """Documents without an id get a negative one from their text, so that they can be judged like others."""
    return docs.withColumn("doc_id", _own_id())


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    rejected = broadcast_if_small(stored(ids.select(F.col("doc_id").alias("_rejected")).distinct(), "rejected"))
    return docs.join(rejected, _own_id() == F.col("_rejected"), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Reject documents of poor quality; a null text is judged as an empty one."""
    scores = quality_rules.quality_scores(_identified(docs), read_table(spark, tables_folder, "labels"))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Keep recurring lines once; documents of which nothing is left go."""
    cleaned = line_templates.without_recurring_lines(docs)
    return (cleaned.where((F.col("dropped_lines") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones, and of repeated rows one.

    A document without an id goes only if another one has the same text.
    """
    groups = ngram_join.similar_text_components(docs, words=5, percent=80)
    # Blank texts are no copies of each other unless they have the same id.
    blank = F.trim(F.coalesce("text", F.lit(""))) == ""
    kept = _without(docs, groups.where("doc_id <> component_id")).withColumn(
        "_text_key", F.xxhash64("text", F.when(blank, F.col("doc_id"))))
    repeated = broadcast_if_small(stored(kept.groupBy("_text_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("doc_id").alias("_least")).where("_rows > 1"), "repeated"))
    copies = kept.join(repeated, "_text_key").where(F.col("doc_id").eqNullSafe(F.col("_least"))).dropDuplicates(["_text_key"])
    return kept.join(repeated, "_text_key", "left_anti").select(*docs.columns).unionByName(copies.select(*docs.columns))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item, those without an id included."""
    return _without(docs, benchmark_leaks.benchmark_leaks(_identified(docs), read_table(spark, tables_folder, "benchmark")))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return packed_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("similar documents", distinct_documents),
    ("benchmark leaks", unseen_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_folder), name.replace(" ", "-"))
    return docs
