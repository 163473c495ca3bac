"""Similarity join of texts on word n-grams, by rare-first prefix filtering.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Such a pair must share one of the few rarest n-grams of
either text, its prefix, so only texts that meet on a prefix n-gram are compared:

1. A frequency table of fixed size, counted over the whole corpus, orders
   n-grams from rare to common (equal counts by hash).
2. Every text is reduced to its prefix.  Texts with equal sets form one class,
   represented by the least id, so that copies are never compared.
3. Texts are joined on prefix n-grams.  Each n-gram sends its texts to the least
   id that has it; a pair that meets at several such places is compared only at
   the first.  A place with very many different texts is split into blocks, and
   pairs of blocks become separate groups.
4. Length, positional and suffix filters discard pairs by their counts alone, before
   any text is moved.  The others are compared exactly, except where the two are
   already connected.
5. Links are joined to components.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.llm.components import connected_components
from creditpanel.llm.hashing import shingle_sets
from creditpanel.llm.storage import broadcast_if_small, stored

#: Cells of the frequency table.  N-grams that share a cell share a count, which
#: costs some pruning and never a link.
FREQUENCY_CELLS = 1 << 20
#: Counts sent together between tasks.
FREQUENCY_BLOCK = 512
#: A group of texts compared by one task holds about twice this many at most.
BLOCK_TEXTS = 1500
BLOCK_NGRAMS = 2_000_000
#: Ranges of hash values whose counts bound the overlap of two sets; a power of two.
SUFFIX_RANGES = 128
_RANGE_SHIFT = np.uint64(64 - SUFFIX_RANGES.bit_length() + 1)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold n-grams of each cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            held, size = [], 0
            for _, grams in shingle_sets(batch.column("text"), words):
                held.append(_cells(grams))
                size += len(grams)
                if size > FREQUENCY_CELLS:
                    total += np.bincount(np.concatenate(held), minlength=FREQUENCY_CELLS)
                    held, size = [], 0
            if held:
                total += np.bincount(np.concatenate(held), minlength=FREQUENCY_CELLS)
        # Counts only order n-grams, so the most common ones of a task may share a place.
        blocks = np.minimum(total, 2**16 - 1).astype("<u2").reshape(-1, FREQUENCY_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([b.tobytes() for b in blocks[used]], pa.binary())],
                                         names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
                held = total.setdefault(block, np.zeros(FREQUENCY_BLOCK, "<u4"))
                held += np.minimum(np.frombuffer(counts, "<u2"), np.uint32(2**32 - 1) - held)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(
            [t.tobytes() for t in total.values()], pa.binary())], names=["block", "counts"])

    layout = "block long, counts binary"
    sums = texts.select("text").mapInArrow(count, layout).repartition("block").mapInArrow(add, layout).toArrow()
    table = np.zeros((FREQUENCY_CELLS // FREQUENCY_BLOCK, FREQUENCY_BLOCK), np.uint32)
    for block, counts in zip(sums["block"].to_pylist(), sums["counts"].to_pylist()):
        table[block] = np.frombuffer(counts, "<u4")
    return table.ravel()


def _profiles(texts: DataFrame, words: int, percent: int, frequencies) -> DataFrame:
    """Per text: size of its set, a digest of the set, its prefix from rare to common, and counts by range."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        for batch in batches:
            sizes, digests, prefixes, ranges = [], [], [], []
            for _, grams in shingle_sets(batch.column("text"), words):
                n = len(grams)
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                order = np.lexsort((grams, table[_cells(grams)]))[:keep]
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                prefixes.append(grams[order].view(np.int64))
                ranges.append(np.bincount((grams >> _RANGE_SHIFT).astype(np.int64), minlength=SUFFIX_RANGES)
                              .astype(np.int32).tobytes())
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(ranges, pa.binary())],
                names=["id", "n", "digest", "prefix", "ranges"])

    return texts.mapInArrow(profile, "id long, n long, digest binary, prefix array<long>, ranges binary")


def _meetings(profiles: DataFrame) -> DataFrame:
    """``(id, n, first, places)``: where each class representative meets others.

    ``first`` is the position of its rarest n-gram that another text has in its
    prefix too, which bounds the overlap with any partner.
    """
    classes = profiles.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"))
    grams = (profiles.join(classes, ["digest", "id"], "left_semi")
             .select("id", "n", F.posexplode("prefix").alias("position", "gram")))
    places = (grams.groupBy("gram").agg(F.min("id").alias("place"), F.max("id").alias("_last"))
              .where("place < _last").drop("_last"))
    return (grams.join(places, "gram").groupBy("id")
            .agg(F.first("n").alias("n"), F.min("position").alias("first"), F.collect_set("place").alias("places")))


def _groups(meetings: DataFrame, percent: int) -> DataFrame:
    """A row for every group that a text may be compared in.

    At a place, texts meet by size: a text joins the group of its own size level
    and the next, so that two sizes within the threshold always share a group.
    """
    level = F.floor(F.log("n") / math.log(100 / (percent - 0.5)))
    at = (meetings.select("id", "n", "first", level.alias("own_level"), F.explode("places").alias("place"))
          .withColumn("level", F.explode(F.array("own_level", F.col("own_level") + 1))))
    sizes = (at.groupBy("place", "level")
             .agg(F.count(F.lit(1)).alias("_texts"), F.max("own_level").alias("_highest"), F.sum("n").alias("_ngrams"))
             .where((F.col("_texts") > 1) & (F.col("_highest") == F.col("level")))
             .select("place", "level", F.greatest(F.ceil(F.col("_texts") / BLOCK_TEXTS), F.ceil(
                 F.col("_ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks")))
    at = at.join(sizes, ["place", "level"])
    at = at.withColumn("earlier", F.filter(F.collect_set("place").over(Window.partitionBy("id")), lambda p: p < F.col("place")))
    at = at.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return (at.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "n", "first", "place", "level", "own_level", F.least("side", "other").alias("left"),
                    F.greatest("side", "other").alias("right"), "side", "earlier"))


class _Texts:
    """Texts by group and size, and which pairs of a group could be similar."""

    def __init__(self, rows: pa.Table, percent: int):
        self.size, self.first, self.side, self.own, self.level, left, right = (
            rows.column(c).to_numpy() for c in ("n", "first", "side", "own_level", "level", "left", "right"))
        self.reach, self.percent, self.across = self.size - self.first, percent, left != right
        self.ranges = np.frombuffer(b"".join(rows.column("ranges").to_pylist()), np.int32).reshape(-1, SUFFIX_RANGES)
        self._earlier = functools.cache(lambda i: set(rows.column("earlier")[i].as_py()))

    def partners(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The places of those pairs of ``a`` and the no smaller ``b`` that their counts allow and that meet here first."""
        need = -(-self.percent * (self.size[a] + self.size[b]) // (100 + self.percent))
        at = np.flatnonzero((100 * self.size[a] >= self.percent * self.size[b])
                            & (np.minimum(self.reach[a], self.reach[b]) >= need)
                            & (np.maximum(self.own[a], self.own[b]) == self.level[b])
                            & (~self.across[b] | (self.side[a] != self.side[b])))
        at = at[np.minimum(self.ranges[a[at]], self.ranges[b[at]]).sum(axis=1) >= need[at]]
        pairs = zip(at, a[at].tolist(), b[at].tolist())
        return np.array([k for k, i, j in pairs if self._earlier(i).isdisjoint(self._earlier(j))], np.int64)


def _with_partners(key: list[str], percent: int):
    """Keep the rows that some other row of their group could be similar to.

    Rows come by group and size.  Most groups are very small, so those of a batch are judged
    together: every text with the next one of its group, then with the one after that, and so on.
    """
    def group_starts(rows: pa.Table) -> np.ndarray:
        columns = np.stack([rows.column(c).to_numpy() for c in key])
        return np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))

    def chosen(rows: pa.Table) -> list[pa.RecordBatch]:
        texts, wanted, starts = _Texts(rows, percent), np.zeros(len(rows), bool), group_starts(rows)
        lengths = np.diff(np.append(starts, len(rows)))
        ends, a = np.repeat(starts + lengths, lengths), np.arange(len(rows))
        for distance in range(1, lengths.max()):
            a = a[a + distance < ends[a]]
            # The texts after one that is too large are no smaller.
            a = a[100 * texts.size[a] >= percent * texts.size[a + distance]]
            undecided = a[~(wanted[a] & wanted[a + distance])]
            found = undecided[texts.partners(undecided, undecided + distance)]
            wanted[found] = wanted[found + distance] = True
        return rows.filter(pa.array(wanted)).to_batches()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            last = int(group_starts(rows)[-1])
            if last:
                yield from chosen(rows.slice(0, last))
            # The last group may go on in the next batch.
            held = rows.slice(last).to_batches()
        if held:
            yield from chosen(pa.Table.from_batches(held))

    return select


def _links_of_group(words: int, percent: int):
    """Compare the texts of a group and return a link for each two parts found connected."""
    def compare(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("n").to_numpy(), kind="stable")
        sets = [grams for _, grams in shingle_sets(rows.column("text"), words)]
        sets, rows = [sets[i] for i in order], rows.drop_columns("text").take(pa.array(order))
        texts, ids = _Texts(rows, percent), rows.column("id").to_numpy()
        size = np.array([len(s) for s in sets])
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.append(0, np.cumsum(size))
        label, links, has = np.arange(len(sets)), [], np.zeros(len(names), bool)
        for b in range(1, len(sets)):
            a = np.arange(np.searchsorted(texts.size, -(-percent * texts.size[b] // 100)), b)
            a = a[label[a] != label[b]]
            a = a[texts.partners(a, np.full(len(a), b))]
            if not len(a):
                continue
            has[flat[ends[b]:ends[b + 1]]] = True
            begins = np.append(0, np.cumsum(size[a])[:-1])
            held = has[flat[np.arange(size[a].sum()) + np.repeat(ends[a] - begins, size[a])]]
            has[flat[ends[b]:ends[b + 1]]] = False
            shared = np.add.reduceat(held, begins, dtype=np.int64)
            for i in a[100 * shared >= percent * (size[a] + size[b] - shared)]:
                if label[i] != label[b]:
                    label[label == label[b]] = label[i]
                    links.append((ids[i], ids[b]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def similar_text_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            words: int = 5, percent: int = 80) -> DataFrame:
    """``(id_column, n_shingles, component_id)`` for every row of ``documents``.

    Two texts link when ``100 * shared >= percent * union`` of their distinct
    n-grams of ``words`` words; ``component_id`` is the least id that a text
    reaches by links, itself included.  Ids are integers.  A null, empty or blank
    text has no n-grams and stays alone.  Rows that repeat an id are compared
    as texts of their own and linked under that id.  A row without an id is returned without a
    component.  Further columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequencies = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, words))
    profiles = stored(_profiles(texts, words, percent, frequencies), "ngram-profiles")
    meetings = stored(_meetings(profiles), "ngram-meetings")
    key = ["place", "level", "left", "right"]
    counted = _groups(meetings, percent).join(profiles.select("id", "ranges"), "id")
    counted = counted.repartition(*key).sortWithinPartitions(*key, "n")
    groups = stored(counted.mapInArrow(_with_partners(key, percent), counted.schema), "ngram-groups")
    links = (texts.join(broadcast_if_small(groups), "id").groupBy(*key)
             .applyInArrow(_links_of_group(words, percent), "a long, b long"))
    components = connected_components(links)

    classes = (profiles.where("n > 0").groupBy("digest").agg(F.min("id").alias("least")))
    classes = (classes.join(components, F.col("least") == F.col("id"), "left")
               .select("digest", F.coalesce("component", "least").alias("component")))
    return (profiles.select("id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
