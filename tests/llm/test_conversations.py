"""The search for cheapest edits against all edits, and the repaired turns of small conversations."""

from __future__ import annotations

import random
from itertools import product

from flowtally.llm import conversations


def best_of_all(kinds: str, before: int, after: int):
    """Every sequence of edits with up to two inserted turns before each turn."""
    found = []
    for letters in product(*[("D", "K", "R", "ID", "IK", "IR", "IID", "IIK", "IIR") for _ in kinds]):
        state, cost, at = before, 0, 0
        for letter in "".join(letters):
            step = next((e for e in conversations.edits(kinds[at], state) if e[0] == letter), None)
            if step is None:
                break
            at, state, cost = at + step[1], step[2], cost + step[3]
        else:
            if state == after:
                found.append((cost, "".join(letters)))
    return min(found, default=None)


def test_search_finds_the_first_of_the_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        kinds = "".join(rng.choices("suaoSUAOxua", k=rng.randint(1, 4)))
        for before, after in product(range(4), range(4)):
            assert conversations.search(kinds, before, after) == best_of_all(kinds, before, after), (kinds, before, after)


def test_stretches_join_to_the_whole(monkeypatch):
    rng = random.Random(4)
    for _ in range(40):
        kinds = "".join(rng.choices("suaoSUAOxua", k=30))
        whole = conversations.ways(kinds, True)
        monkeypatch.setattr(conversations, "STRETCH", 7)
        assert conversations.ways(kinds, True) == whole
        monkeypatch.undo()


def test_repaired_turns(spark):
    # Made-up turns with faults of each kind, NULLs, and a column whose name the operator uses itself.
    rows = [(1, 0, "system", "Be brief.", 0), (1, 1, "user", "Why?", 0), (1, 1, "user", "Why?", 0), (1, 3, "user", "Because.", 0),
            (2, 0, "assistant", "Hello.", 0), (3, None, "user", None, 0), (None, 0, "user", "Anyone?", 0), (None, 1, "assistant", "No.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    repairs = conversations.plan_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:-2] for r in repairs.collect()}
    # Columns: gaps, blank, duplicate, truncated, illegal, cost, edits.
    assert found == {1: (1, 0, 1, 0, 2, 3, "KKDR"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = conversations.repaired_turns(turns, repairs)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
         (None, 0, "user", "Anyone?"), (None, 1, "assistant", "No.")], key=str)
    assert conversations.digests(left).count() == 2
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
