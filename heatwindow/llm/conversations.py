"""Repair of conversations whose turns are missing, repeated, empty or out of role.

A sound conversation has at most one opening system turn, then pairs of a user's
and an assistant's turn. The cheapest edits that make it so are found by Knuth's
lightest-derivation algorithm: an item says that the turns so far are repaired
and which turn has to come next; an item and an edit (or the repair of a whole
block of turns) deduce the next item. Deductions only ever add to an item's cost
and audit, so items popped in that order are final, until the goal is.

Turns are sorted over all tasks and repaired in blocks of at most BLOCK, from
every state that a block may open in. A very long conversation is thus many
tasks' work, and one task only joins its blocks' repairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
BLOCK = 256
#: Costs of edits by their initials, and of a truncated turn that stays.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1
#: States by the role that came last; in the first and the last one a conversation may end.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after each role's initial, by state.
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The state after an inserted turn or one that gets another role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ORDER = ["id", "turn", "same"]
BLOCKS = (
    "id long, partition int, block int, turns array<struct<turn:long,role:string>>, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "repairs array<struct<state:int,end:int,cost:long,audit:string>>"
)
VERDICT = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def lightest(axioms: dict, deduce: Callable[[object], Iterable[tuple]], goals: set) -> dict:
    """The least (cost, audit) of each goal item that can be deduced.

    ``deduce`` gives what follows from an item, as (item, cost, audit) to be added.
    """
    agenda, final, goals = [(*value, item) for item, value in axioms.items()], {}, set(goals)
    heapify(agenda)
    found = {}
    while agenda and goals:
        cost, audit, item = heappop(agenda)
        if item in final:
            continue
        final[item] = True
        if item in goals:
            goals.remove(item)
            found[item] = cost, audit
        for head, more, edit in deduce(item):
            if head not in final:
                heappush(agenda, (cost + more, audit + edit, head))
    return found


def repair(turns: list[tuple[str, str]], state: int) -> dict[int, tuple[int, str]]:
    """The cheapest repair of some turns, each (initial of its role, fault), that open in ``state``, by the state they end in."""

    def deduce(item: tuple[int, int]) -> Iterator[tuple]:
        at, last = item
        yield (at, NEXT[last]), COSTS["I"], "I"
        if at == len(turns):
            return
        role, fault = turns[at]
        yield (at + 1, last), COSTS["D"], "D"
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            yield (at + 1, NEXT[last]), COSTS["R"] + more, "R"
            if role in AFTER[last]:
                yield (at + 1, AFTER[last][role]), COSTS["K"] + more, "K"

    found = lightest({(0, state): (0, "")}, deduce, {(len(turns), end) for end in AFTER})
    return {end: value for (_, end), value in found.items()}


def between(before: dict, after: dict) -> tuple[int, bool]:
    """Turn numbers missing between two neighbouring turns, and whether their roles can't follow each other."""
    known = before["turn"] is not None and after["turn"] is not None
    gap = max(after["turn"] - before["turn"] - 1, 0) if known else 0
    return gap, before["role"] + after["role"] not in ("su", "ua", "au")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Neighbouring rows of the same id, at most BLOCK at a time."""
    held = []
    for row in (row for batch in batches for part in range(0, len(batch), 1024) for row in batch.slice(part, 1024).to_pylist()):
        if held and (row["id"] != held[0]["id"] or len(held) == BLOCK):
            yield held[0]["id"], held
            held = []
        held.append(row)
    if held:
        yield held[0]["id"], held


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition, block, before, first, last, made = TaskContext.get().partitionId(), 0, None, None, None, []
    kind = pa.schema([
        ("id", pa.int64()), ("partition", pa.int32()), ("block", pa.int32()), ("turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string())]))),
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")),
        ("repairs", pa.list_(pa.struct([("state", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
    ])
    for id, rows in runs(batches):
        for row in rows:
            # Copies of a turn are neighbours.
            if row["fault"] != "blank" and before and all(before[x] == row[x] for x in ORDER):
                row["fault"] = "duplicate"
            before = row
        first = id if first is None else first
        # Only a conversation's first block surely opens at the start; the task's first one may have a part elsewhere.
        states = AFTER if id in (first, last) else (START,)
        last = id
        steps = [between(a, b) for a, b in zip(rows, rows[1:])]
        made.append({
            "id": id, "partition": partition, "block": block, "turns": [{x: row[x] for x in ("turn", "role")} for row in (rows[0], rows[-1])],
            "gaps": sum(gap for gap, _ in steps), "illegal": sum(bad for _, bad in steps),
            **{fault: sum(row["fault"] == fault for row in rows) for fault in ("blank", "duplicate", "truncated")},
            "repairs": [
                {"state": state, "end": end, "cost": cost, "audit": audit}
                for state in states for end, (cost, audit) in repair([(row["role"], row["fault"]) for row in rows], state).items()
            ],
        })
        block += 1
        if len(made) == 1024:
            yield pa.RecordBatch.from_pylist(made, kind)
            made = []
    if made:
        yield pa.RecordBatch.from_pylist(made, kind)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal")
    kind = pa.schema([("id", pa.int64()), *((name, pa.int64()) for name in (*counts, "cost")), ("audit", pa.string())])
    total, made, repaired, audit, last = None, [], {}, [], None

    def verdict() -> dict:
        cost, rest = min(repaired[end] for end in ENDS if end in repaired)
        return total | {"cost": cost, "audit": "".join((*audit, rest))}

    for id, blocks in runs(batches):
        for block in blocks:
            if total is None or id != total["id"]:
                if total is not None:
                    made.append(verdict())
                total, repaired, audit, last = {"id": id, **dict.fromkeys(counts, 0)}, {START: (0, "")}, [], None
            gap, illegal = between(last, block["turns"][0]) if last else (0, 0)
            last = block["turns"][1]
            for name in counts:
                total[name] += block[name]
            total["gaps"] += gap
            total["illegal"] += illegal

            def deduce(item: tuple[int, int]) -> Iterator[tuple]:
                at, state = item
                return (((1, r["end"]), r["cost"], r["audit"]) for r in block["repairs"] if at == 0 and r["state"] == state)

            found = lightest({(0, state): value for state, value in repaired.items()}, deduce, {(1, end) for end in AFTER})
            # What all states have in common is settled, so only the rest is carried on.
            common = commonprefix([text for _, text in found.values()])
            audit.append(common)
            repaired = {end: (cost, text[len(common) :]) for (_, end), (cost, text) in found.items()}
        if len(made) >= 1024:
            yield pa.RecordBatch.from_pylist(made, kind)
            made = []
    if total is not None:
        yield pa.RecordBatch.from_pylist([*made, verdict()], kind)


def _turns(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role, text))
    same = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"), same.alias("same"), role.alias("role"), text.alias("text"))


def judge(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    Turns are taken by number, those without one first; among equal numbers, in
    an order fixed by a hash of role and text. A turn is ``blank`` without anything
    but white space, else a ``duplicate`` if role and text occurred earlier, else
    ``truncated`` unless it ends with a full stop, an exclamation or a question
    mark. ``gaps`` counts the missing numbers, ``illegal`` the neighbours whose roles
    can't follow each other.

    Edits are Keep, Rerole (to user or assistant), Delete and Insert (an empty user's
    or assistant's turn), with COSTS; blank and duplicate turns are always deleted,
    and truncated ones that stay cost TRUNCATED. ``audit`` has the initials of the
    edits in order, the least one among equally cheap ones.

    Null roles and texts are empty. Rows without a conversation id are left out.
    """
    white = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = F.when(white == "", "blank").when(~F.right(white, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = _turns(turns, id, turn, role, text).select(*ORDER, F.left("role", F.lit(1)).alias("role"), fault.alias("fault"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy("id", "same").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("id", "same", "first")
    later = (F.col("fault").isNull() | (F.col("fault") != "blank")) & (F.col("first") < place)
    rows = rows.join(again, ["id", "same"], "left").withColumn("fault", F.when(later, "duplicate").otherwise(F.col("fault"))).drop("first")
    blocks = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_blocks, BLOCKS)
    found = blocks.repartition("id").sortWithinPartitions("id", "partition", "block").mapInArrow(_joined, VERDICT)
    return found.withColumnRenamed("id", id)


def edit(turns: DataFrame, verdicts: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of ``judge``'s conversations after its edits.

    Returns the id, ``position`` (from 0), ``role``, ``text`` and ``edit`` of each turn;
    a conversation's turns lie in one partition, in order. Deleted turns have no row.
    """
    rows = _turns(turns, id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = verdicts.select(F.col(id).alias("id"), "audit")
    kind = pa.schema([("id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def inserted(audit: str, at: int) -> Iterator[tuple[str, int]]:
        while at < len(audit) and audit[at] == "I":
            at += 1
            yield "I", at

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, audit, state, position, current = 0, "", START, 0, None
        for batch in (batch.slice(i, 1024) for batch in batches for i in range(0, len(batch), 1024)):
            made = []

            def add(letter: str, row: dict) -> None:
                nonlocal state, position
                state = AFTER[state][row["role"][:1]] if letter == "K" else NEXT[state]
                name = row["role"] if letter == "K" else "user" if state == USER else "assistant"
                made.append({"id": current, "position": position, "role": name, "text": row["text"], "edit": letter})
                position += 1

            for row in batch.to_pylist():
                if row["audit"] is not None:
                    audit, at, state, position, current = row["audit"], 0, START, 0, row["id"]
                elif audit[at] != "D":
                    add(audit[at], row)
                    at += 1
                else:
                    at += 1
                for letter, at in inserted(audit, at):
                    add(letter, {"text": ""})
            yield pa.RecordBatch.from_pylist(made, kind)

    # A conversation's audit comes before its turns.
    together = rows.unionByName(audits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = together.repartition("id").sortWithinPartitions("id", "is_turn", "turn", "same").select("id", "role", "text", "audit")
    return ordered.mapInArrow(edited, "id long, position long, role string, text string, edit string").withColumnRenamed("id", id)
