"""Repairing conversations: the cheapest edits that make users and assistants take turns.

A sound conversation is a system message, if any, and then user and assistant in turn, the
assistant last.  Blank and repeated turns are deleted (D); others may be deleted too, kept (K) or
given to the other speaker (R), and an empty turn may be inserted anywhere (I).  An iterative-deepening
A* search finds the cheapest edits: depth-first in the order of their letters, under a bound that
grows from the least possible cost, with a table of states that failed.  So the first path that is
accepted is the cheapest, and the first by letter of those.

The search runs over short stretches of a conversation, from each state that it can be entered in to
each that it can be left in.  What it finds for neighbouring stretches is joined, so long
conversations are searched in parts, on many tasks, and only their edits come together, a letter a
turn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtally.llm.storage import prepare, stored

STRETCH = 6  # turns that one search covers; its time grows with their square, at least
BLOCK_BITS = 12  # a task looks at up to 2 ** BLOCK_BITS turns of a conversation at once

# What was said last: nothing yet, or the system, a user or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5  # costs; the last is that of a turn that stays though it breaks off
SPEAKS_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it takes to end after each state.
ENDINGS = {NOTHING: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
FOLLOWS = {"su", "ua", "au"}

_SPACE = r"\x20\x09-\x0D"
_LEAST = {"x": DELETE, "o": REROLE} | dict.fromkeys("SUAO", DELETE)  # what a turn costs at least

Ways = dict[tuple[int, int], tuple[int, str]]  # (state before, state after): (cost, letters of the edits)


@lru_cache(maxsize=None)
def edits(kind: str, state: int) -> list[tuple[str, int, int, int]]:
    """(letter, turns used up, next state, cost) of what can be done before or with a turn, by letter.

    ``kind`` is x for a turn that must go, else the first letter of its role or o for another one,
    in upper case if the turn breaks off.
    """
    speaker = SPEAKS_NEXT[state]
    found = [("D", 1, state, DELETE), ("I", 0, speaker, INSERT)]
    if kind != "x":
        cost = CUT_SHORT if kind.isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
        if role == speaker or (role == SYSTEM and state == NOTHING):
            found.append(("K", 1, role, cost))
        found.append(("R", 1, speaker, cost + REROLE))
    return found


@lru_cache(maxsize=200_000)
def search(kinds: str, before: int, after: int) -> tuple[int, str] | None:
    """The cheapest edits that lead over these turns from one state to another; the first by letter if there are several.

    The last edit uses up the last turn.  None if there are no such edits.
    """
    if after == NOTHING and before != NOTHING or after == SYSTEM and before != SYSTEM and (
            before != NOTHING or "s" not in kinds.lower()):
        return None
    least = [0]
    for kind in reversed(kinds):
        least.append(least[-1] + _LEAST.get(kind, 0))
    least.reverse()
    bound = least[0]
    while True:
        beyond = math.inf
        failed: dict[tuple[int, int], int] = {}  # the most that was left of the bound and did not suffice

        def walk(at: int, state: int, left: int) -> str | None:
            nonlocal beyond
            if least[at] > left:
                beyond = min(beyond, bound - left + least[at])
                return None
            if at == len(kinds):
                return "" if state == after else None
            if failed.get((at, state), -1) >= left:
                return None
            for letter, used, following, cost in edits(kinds[at], state):
                rest = walk(at + used, following, left - cost)
                if rest is not None:
                    return letter + rest
            failed[at, state] = left
            return None

        found = walk(0, before, bound)
        if found is not None:
            return bound, found
        bound = beyond


def joined(first: Ways, second: Ways) -> Ways:
    """The cheapest ways over two neighbouring stretches.

    Ways over the same turns never begin with one another, so joining the first ones by letter
    gives the first one by letter.
    """
    best: Ways = {}
    for (before, middle), (cost, letters) in first.items():
        for (entered, after), (more, others) in second.items():
            if entered == middle:
                way = cost + more, letters + others
                best[before, after] = min(best.get((before, after), way), way)
    return best


def ways(kinds: str, begins: bool) -> Ways:
    """The cheapest ways over these turns, from any state or, where a conversation begins, from nothing said yet."""
    found: Ways | None = None
    for at in range(0, len(kinds), STRETCH):
        entered = [NOTHING] if begins and not at else range(4)
        part = {(b, a): way for b in entered for a in range(4) if (way := search(kinds[at:at + STRETCH], b, a))}
        found = part if found is None else joined(found, part)
    return found or {}


_BLOCK = ("first_turn long, last_turn long, turns long, initials string, blank long, duplicate long, truncated long, illegal long, "
          "ways array<struct<before: int, after: int, cost: long, edits: string>>, h1 array<long>, h2 array<long>")


def _summary(places: list[int], numbers: list[int | None], initials: list[str], faults: list[str | None], firsts: set[int]) -> dict:
    """What a block of turns adds to its conversation."""
    begins = places[0] % (1 << BLOCK_BITS) > 0  # the turn before it in the block is of another conversation
    faults = ["duplicate" if fault != "blank" and place not in firsts else fault for place, fault in zip(places, faults)]
    kinds = "".join(["x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
                     for initial, fault in zip(initials, faults)])
    numbers = [n for n in numbers if n is not None]
    return {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turns": len(set(numbers)),
        "initials": initials[0] + initials[-1], "illegal": sum([a + b not in FOLLOWS for a, b in zip(initials, initials[1:])]),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "ways": [{"before": b, "after": a, "cost": cost, "edits": letters} for (b, a), (cost, letters) in ways(kinds, begins).items()],
    }


def _repair(blocks: list[dict]) -> dict:
    """The figures and edits of a conversation from those of its blocks."""
    blocks.sort(key=lambda b: b["block"])
    found: Ways = {(NOTHING, NOTHING): (0, "")}
    distinct, last_turn = 0, None
    for block in blocks:
        found = joined(found, {(w["before"], w["after"]): (w["cost"], w["edits"]) for w in block["ways"]})
        distinct += block["turns"] - (last_turn is not None and block["first_turn"] == last_turn)
        last_turn = last_turn if block["last_turn"] is None else block["last_turn"]
    cost, audit = min((cost + ENDINGS[after][0], letters + ENDINGS[after][1]) for (_, after), (cost, letters) in found.items())
    first_turn = next((b["first_turn"] for b in blocks if b["first_turn"] is not None), None)
    seams = sum(a["initials"][1] + b["initials"][0] not in FOLLOWS for a, b in zip(blocks, blocks[1:]))
    return {
        "gaps": 0 if first_turn is None else last_turn - first_turn + 1 - distinct,
        **{c: sum(b[c] for b in blocks) for c in ("blank", "duplicate", "truncated")},
        "illegal": sum(b["illegal"] for b in blocks) + seams, "cost": cost, "audit": audit,
        **{c: [key for b in blocks for key in b[c]] for c in ("h1", "h2")},
    }


def _keyed(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with NULL roles and texts as empty ones, and two hashes that tell a conversation's different turns apart."""
    columns = [F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
               *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))]
    return turns.select(*columns).withColumns({"h1": F.xxhash64("id", "role", "text"), "h2": F.xxhash64("text", "role", "id")})


def plan_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Columns: id_col; gaps (numbers missing between the least and the greatest turn); blank, duplicate
    and truncated (turns by their first fault: nothing but white space, said before by the same role,
    or not ending with . ! or ?); illegal (neighbours that may not follow each other); cost; audit
    (the edits' letters); h1 and h2 (hashes of each turn, for :func:`repaired_turns`).

    Turns follow by number, NULL first; those of one number by role and hash.  NULL roles and texts
    count as empty, and turns with a NULL id form a conversation.
    """
    prepare(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    fault = F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
    facts = _keyed(turns, id_col, turn_col, role_col, text_col).select(
        "id", "turn", "role", "h1", "h2", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), fault.alias("fault"))
    # Equal rows are told apart too, so that any number of them can be dealt over many tasks.
    order = ["id", "turn", "role", "h1", "h2", F.monotonically_increasing_id()]
    ordered = stored(facts.orderBy(*order).drop("role").withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = ordered.groupBy("id", "h1", "h2").agg(F.min("place").alias("place"))
    turn = F.struct("place", "turn", "initial", "fault", "h1", "h2")
    blocks = (ordered.select("id", "place", turn.alias("turn")).unionByName(firsts.select("id", "place"), allowMissingColumns=True)
              .groupBy("id", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.collect_list(F.when(F.col("turn").isNull(), F.col("place"))).alias("firsts"))
              .select("id", "block", "firsts", *[F.col(f"turns.{c}").alias(c) for c in ("place", "turn", "initial", "fault", "h1", "h2")]))
    kind = facts.schema["id"].dataType.simpleString()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = zip(*(batch.column(c).to_pylist() for c in ("place", "turn", "initial", "fault")), map(set, batch.column("firsts").to_pylist()))
            found = pa.RecordBatch.from_pylist([_summary(*row) for row in facts], block_schema)
            yield pa.RecordBatch.from_arrays([batch.column(c) if c in ("id", "block", "h1", "h2") else found.column(c)
                                              for c in block_schema.names], block_schema.names)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{id_col: r["id"], **_repair(r["blocks"])} for r in batch.to_pylist()], repair_schema)

    block_types = f"id {kind}, block long, {_BLOCK}"
    repair_types = (f"`{id_col}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                    "h1 array<long>, h2 array<long>")
    block_schema, repair_schema = (to_arrow_schema(StructType.fromDDL(types)) for types in (block_types, repair_types))
    summaries = blocks.mapInArrow(summarize, block_types)
    whole = summaries.groupBy("id").agg(F.collect_list(F.struct(*[c for c in summaries.columns if c != "id"])).alias("blocks"))
    return stored(whole.mapInArrow(repair, repair_types), "repairs")


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(id_col, position, role, text): the turns that are left of each conversation, counted from 0.  Inserted ones are empty."""
    kind = repairs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, positions, speakers, keys = [], [], [], ([], [])
            for i, (audit, *hashes) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "h1", "h2")))):
                turns, position = zip(*hashes), 0
                # Users and assistants speak in turn, so an odd number of turns begins with the system's.
                shift = (len(audit) - audit.count("D")) % 2
                for letter in audit:
                    key = (None, None) if letter == "I" else next(turns)
                    if letter != "D":
                        owners.append(i)
                        positions.append(position)
                        speakers.append(None if letter == "K" else ROLES[ASSISTANT if (position - shift) % 2 else USER])
                        keys[0].append(key[0])
                        keys[1].append(key[1])
                        position += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(positions, pa.int64()), pa.array(speakers, pa.string()),
                 *(pa.array(k, pa.int64()) for k in keys)], ["id", "position", "speaker", "h1", "h2"])

    left = repairs.select(id_col, "audit", "h1", "h2").mapInArrow(
        write, f"id {kind}, position long, speaker string, h1 long, h2 long")
    texts = _keyed(turns, id_col, turn_col, role_col, text_col).select("h1", "h2", "role", "text").dropDuplicates(["h1", "h2"])
    return left.join(texts, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), "position", F.coalesce("speaker", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id_col, sha256) of each conversation's 'role:text', joined by line breaks.  Texts pass through one by one, so a
    long conversation takes no more memory than a short one."""
    kind = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield table(done, batch)
        if digest is not None:
            yield table([(current, digest.hexdigest())], batch)

    def table(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], like.schema.field(0).type), pa.array([d[1] for d in done], pa.string())],
                                          [id_col, "sha256"])

    lines = turns.select(id_col, F.concat_ws(":", "role", "text").alias("line"), "position")
    return lines.repartition(id_col).sortWithinPartitions(id_col, "position").mapInArrow(run, f"`{id_col}` {kind}, sha256 string")
