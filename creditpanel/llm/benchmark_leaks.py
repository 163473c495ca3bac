"""Finding benchmark items inside documents, with DataFrame functions only.

1. Any passage similar enough to an item shares one of a few of the item's word
   shingles, its anchors.  Where a document holds an anchor, the window of the
   item's length around it is taken; no other window can match.
2. Windows and items get 64-bit SimHash fingerprints of their weighted shingles.
3. Fingerprints are cut into eight blocks of eight bits.  Two fingerprints that
   differ in at most 15 bits differ in at most one bit of some block, so a join on
   blocks, with every single-bit change on the side of the items, finds all pairs
   within that radius.
4. Candidates are verified by the weighted Jaccard similarity of their shingles.

A shingle weighs as much as it has letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.llm.storage import broadcast_if_small, stored

SHINGLE_WORDS = 5
RADIUS = 15
_BLOCKS, _BLOCK_BITS = 8, 8


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a leading separator leaves one empty word."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _positions(words: Column) -> Column:
    """The first word of every shingle; none for fewer words than a shingle has."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _weighted(words: Column) -> Column:
    """The distinct shingles as ``(hash, weight)``."""
    return F.array_distinct(F.transform(_positions(words), lambda at: F.struct(
        _shingle(words, at).alias("hash"),
        sum((F.length(F.get(words, at + k)) for k in range(1, SHINGLE_WORDS)), F.length(F.get(words, at))).alias("weight"))))


def _fingerprint(shingles: Column) -> Column:
    def bit(place: Column) -> Column:
        lean = F.aggregate(shingles, F.lit(0), lambda total, s: total + F.when(
            F.getbit(s["hash"], place) == 1, s["weight"]).otherwise(-s["weight"]))
        return F.when(lean > 0, F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda whole, b: whole.bitwiseOR(b))


def _blocks(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, _BLOCK_BITS * b).bitwiseAND(F.lit(2**_BLOCK_BITS - 1)) for b in range(_BLOCKS)]


def _items(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    words = F.filter(_words(F.col(text_column)), lambda w: w != "")
    items = benchmark.select(F.col(item_column).alias("item"), words.alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = stored(items.select("item", "words", F.size("words").alias("n_words"),
                                _weighted(F.col("words")).alias("shingles")), "benchmark-item-shingles")
    return items.withColumn("fingerprint", _fingerprint(F.col("shingles")))


def _anchors(items: DataFrame, similarity: float) -> DataFrame:
    """``(hash, offset, n_words)``: enough shingles of each item that every match holds one.

    A window that holds none of them shares less than ``similarity`` of the item's weight.
    """
    by_item = Window.partitionBy("item", "words")
    shingles = items.select("item", "words", "n_words", F.inline("shingles"))
    before = F.sum("weight").over(by_item.orderBy("hash").rowsBetween(Window.unboundedPreceding, -1))
    spare = (1 - similarity) * F.sum("weight").over(by_item)
    chosen = shingles.withColumn("_before", F.coalesce(before, F.lit(0))).withColumn("_spare", spare).where("_before <= _spare")
    placed = chosen.withColumn("offset", F.explode(_positions(F.col("words"))))
    return placed.where(_shingle(F.col("words"), F.col("offset")) == F.col("hash")).select("hash", "offset", "n_words").distinct()


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """``(id_column, item_column, first_word, n_words, similarity)`` for every item found in a document.

    The best window of each pair is returned.  Case and punctuation do not matter.
    Null, empty and short texts, and items of fewer than five words, match nothing;
    documents and items without an id are reported under a null id; repeated rows are reported once.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = stored(_items(benchmark, item_column, text_column), "benchmark-items")
    anchors = broadcast_if_small(stored(_anchors(items, similarity), "benchmark-anchors"))

    # Windows belong to texts, so copies of a text share them.
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    words = texts.select("text_key", _words(F.col("text")).alias("words"))
    placed = words.select("text_key", F.posexplode(
        F.transform(_positions(F.col("words")), lambda at: _shingle(F.col("words"), at))).alias("at", "hash"))
    windows = stored(placed.join(anchors, "hash").select(
        "text_key", (F.col("at") - F.col("offset")).alias("first_word"), "n_words").distinct(), "benchmark-windows")

    begin = F.greatest("first_word", F.lit(0))
    window = F.slice(_words(F.col("text")), begin + 1, F.col("first_word") + F.col("n_words") - begin)
    # Each step is stored before a lambda reads it over and over, or every read would compute it again.
    passages = stored(texts.join(broadcast_if_small(windows), "text_key")
                      .select("id", "first_word", "n_words", window.alias("passage")), "benchmark-passages")
    shingles = stored(passages.select("id", "first_word", "n_words", _weighted(F.col("passage")).alias("found")),
                      "benchmark-shingles")
    found = stored(shingles.withColumn("print", _fingerprint(F.col("found"))), "benchmark-fingerprints")

    flips = [0, *(1 << b for b in range(_BLOCK_BITS))]
    near_items = items.select("item", "n_words", "fingerprint", F.posexplode(F.array(*_blocks(F.col("fingerprint")))).alias(
        "block", "exact")).withColumn("value", F.explode(F.transform(
            F.array(*map(F.lit, flips)), lambda flip: F.col("exact").bitwiseXOR(flip)))).drop("exact")
    pairs = (found.select("id", "first_word", "n_words", "print", F.posexplode(F.array(*_blocks(F.col("print")))).alias("block", "value"))
             .join(near_items, ["n_words", "block", "value"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
             .select("id", "first_word", "n_words", "print", "item").distinct())

    here = F.transform("found", lambda s: s["hash"])
    total = F.aggregate("found", F.lit(0), lambda t, s: t + s["weight"]) + F.aggregate(
        "shingles", F.lit(0), lambda t, s: t + s["weight"])
    shared = F.aggregate("shingles", F.lit(0), lambda t, s: t + F.when(F.array_contains(here, s["hash"]), s["weight"]).otherwise(0))
    checked = (pairs.join(found.withColumnRenamed("id", "_id"),
                          [F.col("id").eqNullSafe(F.col("_id")), *(pairs[c] == found[c] for c in ("first_word", "n_words", "print"))])
               .select("id", pairs["first_word"], pairs["n_words"], "item", "found")
               .join(items.select(F.col("item").alias("_item"), "shingles"), F.col("item").eqNullSafe(F.col("_item")))
               .withColumn("similarity", shared / (total - shared)).where(F.col("similarity") >= similarity))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return checked.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(best).select(
        id_column, item_column, "best.*")
