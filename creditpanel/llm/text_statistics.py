"""Plain statistics of whole texts, counted on the UTF-8 bytes in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.llm.hashing import text_slices, word_hashes

STATISTICS = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share", "bar_share",
              "line_words", "echo_share", "distinct_share")


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_MARK = _table(".,;:!?")
_BAR = _table("|\t")
_SYMBOL = _table("#$%&*+/<=>@\\^_`{}~[]")


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags, dtype=np.int64))
        return np.diff(total[offsets])

    hashes, bounds = word_hashes(data, offsets)
    words = np.diff(bounds)
    text = np.repeat(np.arange(len(words)), words)
    echo = np.zeros(len(hashes), bool)
    for back in (1, 2):
        echo[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    some, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    return np.stack([
        np.log1p(words), np.diff(offsets) / some, *(per_text(t[data]) / size for t in (_UPPER, _DIGIT, _SYMBOL, _MARK, _BAR)),
        words / (1 + per_text(data == ord("\n"))), np.bincount(text, echo, len(words)) / some,
        np.bincount(text[order], new, len(words)) / some])


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``STATISTICS`` of every row; those of a null or empty text are all 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_statistics(data, offsets) for _, data, offsets in text_slices(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.concatenate(parts, axis=1))],
                                                 names=[id_column, *STATISTICS])

    return (documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(measure, ", ".join([f"`{id_column}` long", *(f"{s} double" for s in STATISTICS)])))
