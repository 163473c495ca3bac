"""Conversations written as one training text each, with a loss mask.

A turn holds typed content parts.  Each kind of part has a writer: text is
escaped, and images, audio and documents become placeholders that record what is
attached and how many tokens it expands to.  A turn is written as
``<|im_start|>role``, a line break, its parts and ``<|im_end|>``.

Control strings inside texts cannot be mistaken for control tokens: a backslash is
doubled, and one is put after every ``<`` that stands before ``|`` or ends a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a model spends on each unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(?=\||\z)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _written(part: Column) -> Column:
    """The text of one part: a branch for every kind; unknown kinds are written as their text."""
    text = escaped(F.coalesce(part["text"], F.lit("")))
    for kind in TOKENS_PER_UNIT:
        text = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(text)
    return text


def _expanded_tokens(part: Column) -> Column:
    each = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return (F.try_element_at(each, part["kind"]) * F.coalesce(part["units"], F.lit(1))).cast("long")


def text_part(text: Column) -> Column:
    """The parts of a turn that is text alone."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("units")))


def formatted_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id_column, pieces, attachments)`` for every conversation.

    ``turns`` has ``turn``, ``role`` and ``parts``, an array of ``(kind, text,
    reference, units)``.  ``pieces`` are ``(text, trained)`` in order; the text of the
    conversation is their concatenation, and the loss covers trained pieces, the
    contents of assistant turns.  ``attachments`` are ``(turn, kind, reference,
    tokens)`` in the order of their placeholders.  Turns are ordered by number, then
    role and contents; repeated rows are repeated turns.  A null role or text is
    empty, a line break in a role becomes a space, and rows without an id form one
    conversation.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    rows = turns.select(id_column, F.struct(
        F.col("turn"), role.alias("role"), F.array_join(F.transform(parts, _written), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(
            F.col("turn").alias("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"),
            _expanded_tokens(p).alias("tokens"))).alias("attached")).alias("_turn"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(turn: Column) -> Column:
        return F.array(piece(F.concat(F.lit(TURN_START), escaped(turn["role"]), F.lit("\n")), F.lit(False)),
                       piece(turn["body"], turn["role"] == "assistant"), piece(F.lit(TURN_END), F.lit(False)))

    ordered = rows.groupBy(id_column).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    return ordered.select(id_column, F.flatten(F.transform("_turns", pieces)).alias("pieces"),
                          F.flatten(F.transform("_turns", lambda t: t["attached"])).alias("attachments"))


def joined_text(pieces: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted text, found by its control tokens."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    bodies = F.transform(turns, lambda t: F.substring(t, F.lit(len(TURN_START) + 1), F.length(t)))
    return F.transform(bodies, lambda t: F.struct(
        unescaped(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text")))
