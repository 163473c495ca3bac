"""Languages told apart by the short strings that texts have in common.

Two texts are alike by the blended spectrum kernel: the share of byte strings of one to
three bytes that occur in both, whatever their number.  Some texts of every language serve
as landmarks.  The Nystroem map places each text by its likeness to the landmarks, and a
ridge regression per language, that language against the rest, is fitted there.  As the
kernel is a scalar product of presence marks, landmarks and regressions fold into one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpanel.llm.hashing import text_slices

#: Texts learned from and landmarks among them, for each language.
SAMPLE, LANDMARKS = 500, 60
LONGEST = 3
#: Cells that strings are hashed to.
CELLS = 1 << 14
#: Texts marked at a time.
_BATCH = 256

_random = np.random.default_rng(7)
_VALUES = _random.integers(0, CELLS, (LONGEST, LONGEST, 256), dtype=np.uint16)
_VALUES[:, :, ord("A"):ord("Z") + 1] = _VALUES[:, :, ord("a"):ord("z") + 1]


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """For consecutive texts, a row of marks each: which cells the strings of the text fall in."""
    for _, data, offsets in text_slices(column):
        for first in range(0, len(offsets) - 1, _BATCH):
            ends = offsets[first:first + _BATCH + 1]
            held = data[ends[0]:ends[-1]]
            starts = (ends - ends[0])[:-1]
            lengths = np.diff(ends)
            marks = np.zeros((len(lengths), CELLS), bool)
            row = np.repeat(np.arange(len(lengths)) * CELLS, lengths)
            for size in range(1, LONGEST + 1):
                cells = _VALUES[size - 1, 0][held[:len(held) - size + 1]]
                for k in range(1, size):
                    cells = cells ^ _VALUES[size - 1, k][held[k:len(held) - size + 1 + k]]
                inside = np.ones(len(cells), bool)
                for k in range(1, size):  # strings that would reach into the next text
                    across = starts[1:] - k
                    inside[across[(across >= 0) & (across < len(cells))]] = False
                marks.reshape(-1)[(row[:len(cells)] + cells)[inside]] = True
            yield marks


@dataclass(frozen=True)
class LanguageModel:
    """``scores(marks)`` gives a column per language; the largest wins."""

    languages: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, marks: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(marks.sum(axis=1), 1))
        return marks.astype(np.float32) @ self.weights / size[:, None] + self.offsets


def _fit(languages: np.ndarray, packed: list[bytes], penalty: float) -> LanguageModel:
    names = sorted(set(languages))

    def units(rows: np.ndarray) -> np.ndarray:
        marks = np.unpackbits(np.frombuffer(b"".join(packed[r] for r in rows), np.uint8)).reshape(len(rows), CELLS)
        return marks / np.sqrt(np.maximum(marks.sum(axis=1), 1)).astype(np.float32)[:, None]

    landmarks = units(np.concatenate([np.flatnonzero(languages == n)[:LANDMARKS] for n in names]))
    batches = np.array_split(np.arange(len(packed)), -(-len(packed) // _BATCH))
    likeness = np.concatenate([units(rows) @ landmarks.T for rows in batches])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    mapped = vectors[:, kept] / np.sqrt(values[kept])
    places = likeness @ mapped
    target = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    middle, level = places.mean(axis=0), target.mean(axis=0)
    centred = places - middle
    fitted = np.linalg.solve(centred.T @ centred + penalty * len(places) * np.eye(len(middle)), centred.T @ (target - level))
    return LanguageModel(tuple(names), (landmarks.T @ (mapped @ fitted)).astype(np.float32), level - middle @ fitted)


def fit_languages(known: DataFrame, penalty: float = 1e-4, text_column: str = "text",
                  language_column: str = "lang") -> LanguageModel | None:
    """Learn from rows with a text and its language; ``None`` when there are none.

    ``SAMPLE`` different texts of each language are used, those with the least hashes, so
    the model does not depend on the order of the rows, and copies count once.  Rows whose
    text is null or without letters or whose language is null are ignored.
    """
    rows = known.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("mark", F.xxhash64("text"))
    marks = rows.select("language", "mark").distinct()
    # The least marks of ever larger shares, so that no task meets all texts of a language.
    for shares in (256, 8, 1):
        share = Window.partitionBy("language", F.pmod("mark", F.lit(shares))).orderBy("mark")
        marks = marks.withColumn("place", F.row_number().over(share)).where(F.col("place") <= SAMPLE)
    last = marks.groupBy("language").agg(F.max("mark").alias("last"))
    sample = rows.join(F.broadcast(last), "language").where("mark <= last").dropDuplicates(["language", "mark"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(row).tobytes() for marks in presence(batch.column(2)) for row in marks]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                             names=["language", "mark", "cells"])

    found = (sample.select("language", "mark", "text").mapInArrow(mark, "language string, mark long, cells binary")
             .toArrow().sort_by([("language", "ascending"), ("mark", "ascending")]))
    if not len(found):
        return None
    return _fit(np.array(found["language"].to_pylist()), found["cells"].to_pylist(), penalty)


def predicted_languages(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``(id_column, lang_pred, score)`` for every document, judged by its whole text.

    ``score`` runs from 0 to 1.  A text that is null or has no letter is ``und`` with score
    0, and so is every text if there is no model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages if model else ["und"], object)
        for batch in batches:
            lettered = np.array(batch.column(2).to_pylist(), bool)
            if model:
                scores = np.concatenate([model.scores(m) for m in presence(batch.column(1))] or [np.empty((0, len(names)))])
            else:
                scores = np.full((len(batch), 1), -1.0)
            best = scores.argmax(axis=1)
            certain = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(lettered, names[best], "und"), pa.string()),
                 pa.array(np.where(lettered, certain, 0.0), pa.float64())], names=[id_column, "lang_pred", "score"])

    text = F.col(text_column).cast("string")
    return documents.select(id_column, text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        predict, f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, lang_pred string, score double")
