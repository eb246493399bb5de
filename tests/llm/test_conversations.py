"""Cheapest repairs of conversations against a plain search, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from heatwindow.llm import conversations

ALLOWED = {"": "us", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and turns of a conversation, turn by turn over all states."""
    key = lambda r: (r[0] is not None, r[0] or 0, hashlib.md5(f"{len(r[1])}:{r[1]}{r[2]}".encode()).hexdigest())
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=key)
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    layer = {"": (0, "", ())}

    def put(layer, state, value):
        if state not in layer or value[:2] < layer[state][:2]:
            layer[state] = value
            for name in set(ALLOWED[state]) & set("ua"):
                put(layer, name, (value[0] + 2, value[1] + "I", value[2] + ((NAMES[name], ""),)))

    put(layer, "u", (2, "I", (("user", ""),)))
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, turns) in layer.items():
            put(after, state, (cost + 3, audit + "D", turns))
            if fault in ("", "truncated"):
                cost += fault == "truncated"
                if role and role[0] in ALLOWED[state]:
                    put(after, role[0], (cost, audit + "K", (*turns, (role, text))))
                for name in set(ALLOWED[state]) & set("ua"):
                    put(after, name, (cost + 2, audit + "R", (*turns, (NAMES[name], text))))
        layer = after
    cost, audit, turns = min(layer[state] for state in ("", "a") if state in layer)
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, turns


@pytest.fixture()
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repairs_equal_a_plain_search(spark, many_partitions):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", None, "a.", "b.", "c"]
    turn = lambda: (rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice(texts))
    talks = {i: [turn() for _ in range(rng.randint(1, 9))] for i in range(300)}
    # One conversation that takes up several blocks and partitions.
    talks[-7] = [(i // 2 * 3, rng.choice(["user", "assistant"]), f"{rng.randint(0, 4000)}{rng.choice(['.', '', '!'])}") for i in range(4000)]
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "Left out.")], SCHEMA).selectExpr("*", "'x' AS same", "1 AS id", "'K' AS audit").repartition(7)
    verdicts = conversations.judge(turns)
    found = {r.conv_id: tuple(r)[1:] for r in verdicts.collect()}
    made = {i: [] for i in talks}
    for row in sorted(conversations.edit(turns, verdicts).collect()):
        made[row.conv_id].append((row.role, row.text))
    for i, talk in talks.items():
        assert (*found[i], tuple(made[i])) == plain_repair(talk)
    assert len(found) == len(talks)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.judge(none).count() == 0 and conversations.edit(none, conversations.judge(none)).count() == 0
