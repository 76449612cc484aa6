"""Repairs of conversations against an exhaustive search. All turns are made up."""

from __future__ import annotations

import functools
import hashlib
import itertools

import numpy as np

from lakeshape.llm import turn_repair

AFTER = {"s": {""}, "u": {"", "s", "a"}, "a": {"u"}}
FAULTS = (None, "blank", "duplicate", "truncated")


def cheapest(turns):
    """Cost, letters and repaired turns by trying every edit of ``(role, text, fault)`` rows."""

    @functools.cache
    def rest(at, end, inserted):
        found = [(0, "", ())] if at == len(turns) and end in ("", "a") else []

        def go(cost, letter, line, *state):
            found.extend((cost + c, letter + more, line + lines) for c, more, lines in [rest(*state)] if more is not None)

        for initial, role in (("u", "user"), ("a", "assistant")):
            if inserted < 2 and end in AFTER[initial]:
                go(3, "I", (f"{role}:",), at, initial, inserted + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            go(4, "D", (), at + 1, end, 0)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if end in AFTER.get(role[:1], ()):
                    go(more, "K", (f"{role}:{text}",), at + 1, role[:1], 0)
                for initial, new in (("u", "user"), ("a", "assistant")):
                    if end in AFTER[initial]:
                        go(more + 3, "R", (f"{new}:{text}",), at + 1, initial, 0)
        return min(found, default=(10**9, None, ()), key=lambda f: (f[0], f[1] or ""))

    return rest(0, "", 0)


def repaired(turns):
    search = turn_repair.Repair()
    edits = [edit for turn in turns for edit in search.add(*turn)]
    edits += search.finish()
    assert not search.open
    lines = tuple(f"{role}:{text}" for _, role, text, _ in edits if role is not None)
    return sum(edit[3] for edit in edits), "".join(edit[0] for edit in edits), lines


def test_every_short_conversation_gets_its_cheapest_repair():
    kinds = list(itertools.product(("system", "user", "assistant", "tool"), (None, "blank", "truncated")))
    for length in range(4):
        for some in itertools.product(kinds, repeat=length):
            turns = tuple((role, f"t{i}", fault) for i, (role, fault) in enumerate(some))
            assert repaired(turns) == cheapest(turns), turns


def test_longer_conversations_get_their_cheapest_repair():
    rng = np.random.default_rng(6)
    for _ in range(1500):
        roles = rng.choice(["system", "user", "assistant", "", "x"], rng.integers(4, 40), p=[0.15, 0.35, 0.35, 0.05, 0.1])
        turns = tuple((str(role), str(i), FAULTS[rng.choice(4, p=[0.4, 0.15, 0.15, 0.3])]) for i, role in enumerate(roles))
        assert repaired(turns) == cheapest(turns), turns


def test_few_turns_are_held_however_long_a_conversation_is():
    search, held, edits = turn_repair.Repair(), 0, 0
    for i in range(30_000):
        edits += len(list(search.add(("user", "assistant", "x")[i * i % 7 % 3], "t", (None, "truncated", None)[i % 3])))
        held = max(held, len(search.open))
    assert held < 50 and edits > 29_000


def test_faults_and_repairs_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"), (1, 4, "assistant", "Hello. \n"), (1, 5, "user", "And"),
        (2, None, "user", None), (2, None, "user", "\t"), (3, 7, None, "Who?"), (3, 8, "assistant", "Me."), (None, 1, "user", "x" * 200_000 + "."),
    ]
    table = spark.createDataFrame([(*row, 0, "z") for row in rows], "conv_id long, turn long, role string, text string, cost int, fault string")
    found = {row.conv_id: tuple(row)[1:] for row in turn_repair.describe_repairs(table).collect()}

    def hashed(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (2, 0, 1, 1, 1, 8, "KKKDD", hashed("system:Be brief.", "user:Hi!", "assistant:Hello. \n"))
    assert found[2] == (0, 2, 0, 0, 1, 8, "DD", hashed())
    assert found[3] == (0, 0, 0, 0, 1, 3, "RK", hashed("user:Who?", "assistant:Me."))
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", hashed("user:" + "x" * 200_000 + ".", "assistant:"))
    assert turn_repair.describe_repairs(table.limit(0)).count() == 0
