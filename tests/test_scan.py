"""The split prefix scan against a brute-force scan, on made-up rows with copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from heatwindow.operators.scan import prefix_max
from tests.compare import plan_of


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["a", "b", "c"])
        part = rng.randrange(3)
        seq = rng.randrange(-50, 200)
        value = rng.randrange(-5, 5)
        rows.append((group, part, seq, value, f"t{i}"))
    # Landed twice: identical copies of some rows.
    rows += rng.sample(rows, 40)
    distinct = {}
    for row in rows:
        distinct.setdefault((row[0], row[1], row[2]), row)
    copies = [r for r in rows if distinct[(r[0], r[1], r[2])] == r]
    return copies


def _brute(rows, exclusive):
    out = {}
    unique = sorted(set(rows), key=lambda r: (r[0], r[2], r[1]))
    for row in unique:
        group, part, seq = row[0], row[1], row[2]
        earlier = [
            r
            for r in unique
            if r[0] == group and ((r[2], r[1]) < (seq, part) or (not exclusive and (r[2], r[1]) == (seq, part)))
        ]
        best = max(((r[3], r[2], r[1], r[4]) for r in earlier), default=None)
        out[(group, part, seq)] = best
    return out


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("spans", [(7,), (3, 4), (1000,)])
def test_prefix_max_equals_brute_force(spark, exclusive, spans):
    rows = _rows(len(spans) + int(exclusive))
    frame = spark.createDataFrame(rows, "grp string, part int, seq bigint, v int, label string")
    scanned = prefix_max(
        frame,
        F.struct("v", "seq", "part", "label"),
        by=["grp"],
        order=["seq", "part"],
        position="seq",
        spans=spans,
        exclusive=exclusive,
        copies=["seq", "part"],
        name="best",
    )
    got = {(r.grp, r.part, r.seq): (None if r.best is None else tuple(r.best)) for r in scanned.collect()}
    assert got == _brute(rows, exclusive)
    assert scanned.count() == len(set(rows))


def test_prefix_max_without_groups(spark):
    rows = [("x", 0, s, (s * 37) % 11 - 5, str(s)) for s in range(0, 300, 3)]
    frame = spark.createDataFrame(rows, "grp string, part int, seq bigint, v int, label string")
    scanned = prefix_max(frame, F.col("v"), by=[], order=["seq"], position="seq", spans=(4, 4), exclusive=True, name="m")
    got = {r.seq: r.m for r in scanned.collect()}
    want = {}
    best = None
    for _, _, seq, v, _ in rows:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_one_pass_shuffles_the_rows_once(spark, capsys):
    rows = spark.createDataFrame(_rows(1), "g string, part int, seq long, v int, text string")
    scanned = prefix_max(rows, F.struct("v", "seq", "part", "text"), by=["g"], order=["seq", "part"], position="seq", copies=["seq", "part"], one_pass=True)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "ReusedExchange" in plan_of(scanned, capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
