"""The cheapest edits that turn a damaged conversation into alternating turns.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Turns may be kept, given the role that the place needs, deleted
or inserted.  Blank and repeated turns must go; keeping a truncated one costs extra.

What a turn allows depends only on its role and fault.  Equal turns in a row are one run,
and the costs of a run from each state to each other state are a min-plus matrix, raised
to the run's length through binary powers.  The choices are then read off row by row.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: Written so far: nothing, a system turn, up to a user turn, up to an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a turn of the role that the place needs.
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Cheapest completion from each state after the last turn, by insertions.
_FINISH = (0, 2 * INSERT, INSERT, 0)
#: Every pair of a role initial and a fault: none, truncated, or one that demands deletion.
SYMBOLS = [role + fault for role in "sua?" for fault in "-tx"]
_NEVER = 1 << 60
#: Runs, and rows of a run, whose intermediate costs are held at once.
_BLOCK = 4096

Costs = tuple[int, ...]


def _after_turn(symbol: str, state: int) -> dict[str, tuple[int, int]]:
    """``{edit: (next state, cost)}`` for a turn of this symbol."""
    edits = {"D": (state, DELETE)}
    if symbol[1] != "x":
        extra = TRUNCATED * (symbol[1] == "t")
        if (state, symbol[0]) in _KEPT:
            edits["K"] = (_KEPT[state, symbol[0]], extra)
        edits["R"] = (_NEXT[state], REROLE + extra)
    return edits


_EDITS = {(symbol, state): _after_turn(symbol, state) for symbol in SYMBOLS for state in STATES}


@lru_cache(None)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Costs between states over ``2 ** exponent`` turns of a symbol, insertions before each included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in STATES) for j in STATES) for row in half)
    rows = []
    for start in STATES:
        costs, state = [_NEVER] * len(STATES), start
        for inserted in range(len(STATES)):
            for target, cost in _EDITS[symbol, state].values():
                costs[target] = min(costs[target], INSERT * inserted + cost)
            state = _NEXT[state]
        rows.append(tuple(costs))
    return tuple(rows)


def _before_run(symbol: str, length: int, after: Costs) -> Costs:
    """Cheapest cost from each state before a run, given that after it."""
    exponent = 0
    while length:
        if length & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in _power(symbol, exponent))
        length, exponent = length >> 1, exponent + 1
    return after


def _run_edits(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run from ``state``, ASCII-least among the cheapest, and the state they lead to."""
    edits = []
    while length:
        held = min(length, _BLOCK)
        costs = [_before_run(symbol, length - held, after)]
        for _ in range(held):
            costs.append(_before_run(symbol, 1, costs[-1]))
        while len(costs) > 1:
            before, following = costs.pop(), costs[-1]
            while True:
                step = {edit: target for edit, (target, cost) in _EDITS[symbol, state].items()
                        if cost + following[target] == before[state]}
                if "D" not in step and INSERT + before[_NEXT[state]] == before[state]:
                    edits.append("I")
                    state = _NEXT[state]
                    continue
                edit = min(step)
                edits.append(edit)
                state = step[edit]
                break
        length -= held
    return "".join(edits), state


def cheapest_edits(symbols: bytes | array, lengths: array | list[int]) -> tuple[int, str]:
    """``(cost, audit)`` of a conversation given as runs of ``SYMBOLS`` by number.

    The audit has a letter per edit, in order: Keep, Rerole, Delete or Insert.  Of
    equally cheap ones it is the least in ASCII order.
    """
    starts = range(0, len(symbols), _BLOCK)
    ends, costs = {}, _FINISH
    for first in reversed(starts):
        ends[first] = costs
        for r in reversed(range(first, min(first + _BLOCK, len(symbols)))):
            costs = _before_run(SYMBOLS[symbols[r]], lengths[r], costs)
    total, state, audit = costs[EMPTY], EMPTY, []
    for first in starts:
        runs = range(first, min(first + _BLOCK, len(symbols)))
        after = [ends[first]]
        for r in reversed(runs[1:]):
            after.append(_before_run(SYMBOLS[symbols[r]], lengths[r], after[-1]))
        for r in runs:
            edits, state = _run_edits(SYMBOLS[symbols[r]], lengths[r], state, after.pop())
            audit.append(edits)
    audit.append("I" * (_FINISH[state] // INSERT))
    return total, "".join(audit)


class _Conversation:
    """Runs and counts of one conversation, fed in order."""

    def __init__(self, key):
        self.key = key
        self.symbols, self.lengths = array("B"), array("q")
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last_initial = ""

    def add(self, turn: int | None, initial: str, fault: str, copies: int, seen: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        pair = self.last_initial + initial
        self.illegal += copies - 1 + (bool(self.last_initial) and pair not in ("su", "ua", "au"))
        self.last_initial = initial
        if fault == "blank":
            self.blank += copies
            self._run(initial + "x", copies)
            return
        if not seen:
            self.truncated += fault == "truncated"
            self._run(initial + ("t" if fault == "truncated" else "-"), 1)
            copies -= 1
        self.duplicate += copies
        self._run(initial + "x", copies)

    def _run(self, symbol: str, length: int) -> None:
        number = SYMBOLS.index(symbol)
        if self.symbols and self.symbols[-1] == number:
            self.lengths[-1] += length
        elif length:
            self.symbols.append(number)
            self.lengths.append(length)

    def result(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *cheapest_edits(self.symbols, self.lengths))


def _turn_rows(turns: DataFrame, id_column: str) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select(F.col(id_column).alias("key"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _fault(text: Column) -> Column:
    ended = F.rtrim(text, F.lit(BLANKS))
    return (F.when(ended == "", "blank").when(F.right(ended, F.lit(1)).isin(".", "!", "?"), "none")
            .otherwise("truncated"))


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", *order)


def repair_plans(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation of ``turns(id_column, turn, role, text)``, and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns whose first fault that is, ``illegal`` the neighbours whose roles may not follow
    each other; ``cost`` and ``audit`` are those of ``cheapest_edits``.

    Turns come by number, nulls first, then by role and the digest of the text; repeated
    rows are repeated turns.  A null text is blank; a null or unknown role fits nowhere.
    Rows without an id are one conversation, and an empty table gives none.  A conversation
    is read as a stream: a task holds its runs and its audit, never its texts.
    """
    rows = _turn_rows(turns, id_column)
    initial = F.substring("role", 1, 1)
    rows = rows.select("key", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
                       .alias("initial"), _fault(F.col("text")).alias("fault"))
    # Copies fold into counts before any shuffle, and the first place of each text is marked without a join.
    counted = rows.groupBy("key", "role", "digest", "turn", "initial", "fault").agg(F.count(F.lit(1)).alias("copies"))
    first = (counted.groupBy("key", "role", "digest", "initial", "fault").agg(F.min(F.struct("turn")).alias("least"))
             .select("key", "role", "digest", "least.turn", "initial", "fault", F.lit(0).cast("long").alias("copies"),
                     F.lit(False).alias("seen")))
    marked = (counted.withColumn("seen", F.lit(True)).unionByName(first)
              .groupBy("key", "role", "digest", "turn", "initial", "fault")
              .agg(F.sum("copies").alias("copies"), F.min("seen").alias("seen")))
    ordered = _by_conversation(marked, "turn", "role", "digest").select(
        "key", "turn", "initial", "fault", "copies", "seen")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            finished = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.key != key:
                    finished += [current.result()] if current else []
                    current = _Conversation(key)
                current.add(*row)
            if finished:
                yield as_batch(finished, batch.schema.field(0).type)
        if current:
            yield as_batch([current.result()], batch.schema.field(0).type)

    names = [id_column, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def as_batch(found: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    key_type = turns.schema[id_column].dataType.simpleString()
    return ordered.mapInArrow(plan, f"`{id_column}` {key_type}, {' long, '.join(names[1:-1])} long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id_column, edit, role, text)``: the turns of every conversation after the edits of its plan.

    The turns of a conversation follow each other in one partition, in order.
    """
    rows = _turn_rows(turns, id_column).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col(id_column).alias("key"), F.lit(None).cast("long").alias("turn"),
                         *[F.lit(None).cast("string").alias(c) for c in ("role", "text")],
                         F.lit(None).cast("binary").alias("digest"), "audit")
    ordered = _by_conversation(rows.unionByName(edits).withColumn("is_turn", F.col("audit").isNull()),
                               "is_turn", "turn", "role", "digest").select("key", "audit", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, needed = None, "", 0, "user"
        written, key_type = [], None

        def write(letter: str, role: str, text: str) -> None:
            nonlocal at, needed
            at += 1
            if letter != "D":
                written.append((key, letter, role, text))
                needed = "assistant" if role[:1] == "u" else "user"

        def insert() -> None:
            while audit[at:at + 1] == "I":
                write("I", needed, "")

        for batch in batches:
            key_type = batch.schema.field(0).type
            for row_key, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                insert()
                if plan is None:
                    write(audit[at], needed if audit[at] == "R" else role, text)
                else:
                    key, audit, at, needed = row_key, plan, 0, "user"
            if written:
                yield as_batch(written, key_type)
                written.clear()
        insert()
        if written:
            yield as_batch(written, key_type)

    def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=[id_column, "edit", "role", "text"])

    return ordered.mapInArrow(edit, f"`{id_column}` {turns.schema[id_column].dataType.simpleString()}, "
                                    "edit string, role string, text string")


def text_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id_column, sha256)`` of the ``role:text`` lines of every conversation of ``repaired_turns``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            finished = []
            for row_key, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or row_key != key:
                    finished += [(key, running.hexdigest())] if running else []
                    key, running = row_key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if finished:
                yield as_batch(finished, batch.schema.field(0).type)
        if running:
            yield as_batch([(key, running.hexdigest())], batch.schema.field(0).type)

    def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [key_type, pa.string()])],
                                          names=[id_column, "sha256"])

    return repaired.select(id_column, "role", "text").mapInArrow(
        digest, f"`{id_column}` {repaired.schema[id_column].dataType.simpleString()}, sha256 string")
