"""The corpus operators applied to the standard tables, one query each.

Every query takes ``(spark, tables_folder)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.llm import (
    benchmark_leaks, chat_format, conversation_repair, embedding_whitening, language_kernel, line_templates, ngram_join,
    packing, page_text, quality_rules, vector_search, web_archive)
from creditpanel.llm.storage import stored
from creditpanel.sources.tables import read_table


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Documents grouped by links of at least 90% shared three-word shingles."""
    return ngram_join.similar_text_components(read_table(spark, tables_folder, "documents"), words=3, percent=90)


def packed_texts(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(documents, _tokenizer_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed_sequences(pieces)


def packed_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_texts(read_table(spark, tables_folder, "documents"))


def scored_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """How likely each document is of good quality, with the verdict at 0.3."""
    scores = quality_rules.quality_scores(read_table(spark, tables_folder, "documents"),
                                          read_table(spark, tables_folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, tables_folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def visible_page_texts(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The visible text of every web page, laid out in lines."""
    return page_text.page_texts(read_table(spark, tables_folder, "pages"))


def archived_pages(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Every page as its web archive holds it, read back through the capture index."""
    captures = web_archive.archived_captures(read_table(spark, tables_folder, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "length")


def leaked_benchmark_items(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, tables_folder, "documents"),
                                           read_table(spark, tables_folder, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, tables_folder: str) -> DataFrame:
    """All documents, with lines that recur across them kept once."""
    return line_templates.without_recurring_lines(read_table(spark, tables_folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation of text turns, read back from the formatted text."""
    turns = turns.withColumn("parts", chat_format.text_part(F.col("text")))
    text, trained = chat_format.joined_text(F.col("pieces")), chat_format.trained_text(F.col("pieces"))
    done = chat_format.formatted_conversations(turns).select("conv_id", text.alias("text"), trained.alias("trained"))
    read = done.withColumn("turns", chat_format.read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each of ``conversations``.

    One without turns has no faults, no edits and an empty text.
    """
    plans = stored(conversation_repair.repair_plans(turns), "repair-plans")
    digests = conversation_repair.text_digests(conversation_repair.repaired_turns(turns, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    key = conversations.select(F.col("conv_id").alias("_conversation")).distinct()
    found = plans.join(digests, plans["conv_id"].eqNullSafe(digests["conv_id"]), "left").drop(digests["conv_id"])
    return key.join(found, F.col("_conversation").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conversation").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_languages(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out."""
    documents = read_table(spark, tables_folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_kernel.fit_languages(documents.where(~held_out))
    return language_kernel.predicted_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row each."""
    grid = embedding_whitening.grid_vectors(read_table(spark, tables_folder, "embeddings"))
    fitted = embedding_whitening.fit_whitening(grid)
    variances = F.array(*[F.lit(float(v)) for v in fitted.variances]).cast("array<double>")
    rows = embedding_whitening.whitened_vectors(grid, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
                       "whitened", F.try_divide(F.get(variances, "at"), F.lit(fitted.total)).alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))
