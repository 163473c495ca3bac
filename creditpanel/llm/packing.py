"""Packing token pieces into sequences of fixed capacity, best fit first, with a certificate.

Pieces are dealt into partitions, and each is packed by best-fit decreasing: the
longest piece first, each into the fullest sequence that still has room.  A lower
bound from dual-feasible functions says how few sequences a partition could need.
Where the packing meets the bound it is optimal, and only its emptiest sequence is
reopened; where a gap remains, as many more of the emptiest sequences are.  The
pieces of reopened sequences of several partitions are exchanged and packed anew,
until one partition is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.llm.storage import stored
from creditpanel.llm.tokens import lasting_encoder

#: Pieces packed by one task, on average.
PARTITION_PIECES = 100_000
#: Partitions whose reopened sequences meet in one task.
EXCHANGE = 16


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, piece, start, length, ids)``: each text's token ids, then ``end_id``.

    Texts longer than ``capacity`` tokens are cut into full pieces and a rest.
    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text is
    the end token alone; repeated rows and rows without an id are kept.  The
    tokenizer file must be readable on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lasting_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at:at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(held) // 4, held))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = [id_column, "piece", "start", "length", "ids"]
    return (documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(encode, f"`{id_column}` long, piece int, start long, length long, ids binary"))


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, the best over a family of dual-feasible functions.

    For a cut ``a`` up to half the capacity, pieces longer than ``capacity - a``
    count as a whole sequence, pieces shorter than ``a`` as nothing, others as they are.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    mass = np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    number = np.append(0, np.cumsum(counts))
    cut = np.arange(capacity // 2 + 1)
    whole = (number[-1] - number[capacity - cut + 1]) * capacity
    filled = whole + mass[capacity - cut + 1] - mass[cut]
    return -(-int(filled.max()) // capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece, and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            s, room = len(left), capacity
            left.append(capacity)
        sequence[i], offset[i] = s, capacity - room
        left[s] = room - need
        if left[s]:
            with_room[left[s]].append(s)
            rooms |= 1 << left[s]
    return sequence, offset, np.array(left, np.int64)


def _packed_partition(capacity: int, last: bool):
    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        reopened = np.zeros(len(left), bool)
        if not last:
            gap = len(left) - least_sequences(lengths, capacity)
            emptiest = np.argsort(-left, kind="stable")[:2 * gap + 1]
            reopened[emptiest[left[emptiest] > 0]] = True
        for name, values in (("sequence", sequence), ("offset", offset), ("reopened", reopened[sequence])):
            group = group.set_column(group.schema.get_field_index(name), name, pa.array(values))
        return group

    return pack


def packed_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the packing finds.

    Needs a ``length`` column from 1 to ``capacity``; other columns pass through,
    so keep them narrow.  The pieces of a sequence follow each other without gaps
    from offset 0.  An empty table gives an empty result.
    """
    kept = pieces.columns
    pieces = stored(pieces, "pieces")
    parts = max(1, -(-pieces.count() // PARTITION_PIECES))
    # Random in effect, yet the same when a lost task runs again.
    deal = F.pmod(F.xxhash64(*[F.col(c) for c in kept]), F.lit(parts))
    waiting = pieces.select("*", deal.alias("part"), F.lit(0).cast("long").alias("sequence"),
                            F.lit(0).cast("long").alias("offset"), F.lit(False).alias("reopened"))
    done, level = [], 0
    while True:
        packed = stored(waiting.groupBy("part").applyInArrow(_packed_partition(capacity, parts == 1), waiting.schema),
                        "packed")
        number = F.lit(level << 56) + F.shiftleft("part", 28) + F.col("sequence")
        done.append(packed.where("not reopened").select(*kept, number.alias("sequence_id"), "offset"))
        if parts == 1:
            break
        waiting = packed.where("reopened").withColumn("part", F.floor(F.col("part") / EXCHANGE))
        parts, level = -(-parts // EXCHANGE), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
