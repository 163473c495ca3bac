"""Word hashes and shingle sets of whole text batches, in numpy.

Texts arrive as Arrow string columns, so no Python string is made: words are
cut and hashed on the UTF-8 buffer.  Words are runs of bytes other than space
and the control characters tab to carriage return; A-Z are folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time; bounds the memory of a task.
SLICE_BYTES = 1_000_000

_RANDOM = np.random.default_rng(20240501)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values() -> np.ndarray:
    values = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows, about ``SLICE_BYTES`` each; null is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(chunk):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1)
            yield row + start, raw[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start]
            start = stop
        row += len(chunk)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word, and for each text the range of its words."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = word[inner]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and for each text the range of its words."""
    starts, bounds = word_starts(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR), dtype=np.uint64)
    return mixed(np.add.reduceat(_VALUES[data[starts[0]:]] * powers[place], starts - starts[0])), bounds


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text.

    A text with fewer than ``words`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    weights = np.cumprod(np.full(words, np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)
    for row, data, offsets in text_slices(column):
        hashes, bounds = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled += hashes[k:k + len(rolled)] * weights[k]
        rolled = mixed(rolled)
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= words:
                yield row + i, np.unique(rolled[a:b - words + 1])
            elif b > a:
                short = (hashes[a:b] * weights[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield row + i, mixed(np.array([short], np.uint64))
            else:
                yield row + i, np.empty(0, np.uint64)
