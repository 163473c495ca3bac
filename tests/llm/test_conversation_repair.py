"""Repairing conversations, against a search over all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

from creditpanel.llm import conversation_repair as cr


def searched(symbols: list[str]) -> tuple[int, str]:
    """Cheapest edits found by trying all of them, cheapest and ASCII-least first."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        if row == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [(2, "I", 0, r) for r in "ua"]
        if row < len(symbols):
            role, fault = symbols[row]
            steps.append((3, "D", 1, ""))
            if fault != "x":
                steps += [(fault == "t", "K", 1, role), *((2 + (fault == "t"), "R", 1, r) for r in "ua")]
        for more, letter, taken, written in steps:
            if re.fullmatch("s?(ua)*u?", roles + written):
                heapq.heappush(queue, (cost + more, audit + letter, row + taken, roles + written))


def runs(symbols: list[str]) -> tuple[list[int], list[int]]:
    grouped = [(s, len(list(g))) for s, g in itertools.groupby(symbols)]
    return [cr.SYMBOLS.index(s) for s, _ in grouped], [n for _, n in grouped]


def test_cheapest_edits_equal_a_full_search():
    for length in range(4):
        for symbols in itertools.product(cr.SYMBOLS, repeat=length):
            assert cr.cheapest_edits(*runs(list(symbols))) == searched(list(symbols)), symbols
    for symbols in (["u-"] * 7, ["a-"] * 5 + ["s-", "ut"], ["u-", "ux", "ux", "a-", "at", "a-"], ["s-"] * 4 + ["a-"] * 3):
        assert cr.cheapest_edits(*runs(symbols)) == searched(symbols)


def test_long_runs_need_no_step_per_row_for_their_cost(monkeypatch):
    symbols, lengths = runs(["u-"] * 300 + ["ax"] * 50 + ["a-", "u-"] * 40)
    whole = cr.cheapest_edits(symbols, lengths)
    monkeypatch.setattr(cr, "_BLOCK", 7)
    assert cr.cheapest_edits(symbols, lengths) == whole
    assert cr._before_run("u-", 10**12, (0, 4, 2, 0))[cr.EMPTY] == 10**12  # every second turn changes its role


def test_faults_plans_and_texts(spark):
    # Conversations made up for the test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes"),
            (2, 0, "assistant", "Hello."), (2, 1, "user", " \t"), (3, None, None, None), (None, 5, "user", "Lost."),
            (4, 0, "user", "A."), (4, 1, "assistant", "B."), (4, 2, "user", "A."), (4, 3, "tool", "C! ")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", cr.F.lit(0))
    plans = cr.repair_plans(turns)
    assert {tuple(r) for r in plans.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 0, 1, 0, 0, 0, 5, "IKD"),
        (3, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 0, 0, 0, 0, 2, "KI"), (4, 0, 0, 1, 0, 1, 6, "KKDD")}
    repaired = cr.repaired_turns(turns, plans)
    assert sorted((r.conv_id, r.edit, r.role, r.text) for r in repaired.where("conv_id in (1, 2)").collect()) == [
        (1, "K", "assistant", "Yes"), (1, "K", "system", "Be brief."), (1, "K", "user", "Hi?"),
        (2, "I", "user", ""), (2, "K", "assistant", "Hello.")]
    digests = {r.conv_id: r.sha256 for r in cr.text_digests(repaired).collect()}
    assert digests == {
        1: hashlib.sha256(b"system:Be brief.\nuser:Hi?\nassistant:Yes").hexdigest(),
        2: hashlib.sha256(b"user:\nassistant:Hello.").hexdigest(),
        None: hashlib.sha256(b"user:Lost.\nassistant:").hexdigest(),
        4: hashlib.sha256(b"user:A.\nassistant:B.").hexdigest()}
    assert cr.repair_plans(turns.limit(0)).count() == 0
