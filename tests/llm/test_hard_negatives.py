"""Hard negatives against plain integer products, on small vectors with ties and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from heatwindow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def test_scores_are_exact():
    rng = np.random.default_rng(0)
    for size, width in ((3, 5), (2_000_000, 1500), (40_000, 0)):
        left, right = (rng.integers(-size, size + 1, (n, width)) for n in (7, 9))
        limit = width * size * size
        scores = hard_negatives.Residues(left, limit).scores(hard_negatives.Residues(right, limit))
        assert (scores == left @ right.T).all()


def plain(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple]:
    usable = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in usable if i % 5 == 0):
        label, vector = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for positive, i in [x for x in scores if usable[x[1]][0] == label][:positives]:
            fits = [(s, j) for s, j in scores if usable[j][0] != label and 50 * -positive <= 100 * -s <= 95 * -positive][:negatives]
            found |= {(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits, 1)}
    return found


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    # Many small parts and blocks instead of one.
    monkeypatch.setattr(hard_negatives, "HELD", 200)
    monkeypatch.setattr(hard_negatives, "SCORES", 300)
    rng = random.Random(4)
    odd = [None, [None, 1.0], [float("nan")], [float("inf"), 1.0], [], [0.5]]
    rows = [(i, rng.choice([0, 0, 1, 2]), [rng.choice([-0.5, 0.0, 0.25, 0.7, 1.0]) for _ in range(4)]) for i in range(250)]
    rows += [(300 + i, 0, v) for i, v in enumerate(odd)] + [(320, None, [1.0]), (None, 1, [1.0] * 4)]
    frame = spark.createDataFrame(rows + rows[:30], SCHEMA).selectExpr("*", "1 AS id", "2 AS vector", "true AS anchor").repartition(5)
    found = hard_negatives.mine(frame, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0
