"""Licence statements against a plain search over words, and expressions worked out by hand."""

from __future__ import annotations

import random
import re

import pytest

from heatwindow.llm import licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("text, names, freedom", [
    ("MIT", ["mit"], 1.0),
    ("GPL-3.0-or-later OR Apache-2.0", ["apache-2", "gpl"], 1.0),
    ("MIT OR GPL-2.0-only AND AGPL-3.0", ["agpl", "gpl", "mit"], 1.0),
    ("(MIT OR GPL-2.0-only) AND AGPL-3.0", ["agpl", "gpl", "mit"], 0.3),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl", "mit"], 0.7),
    ("MIT. And so on", ["mit"], 1.0),
    ("((MPL-2.0 or", ["mpl"], 0.7),
    ("LicenseRef-own", ["licenseref-own"], 0.0),
])
def test_expressions(text, names, freedom):
    assert licences.evaluate(text.encode()) == (names, freedom)


def test_any_tokens_are_read():
    rng = random.Random(1)
    for _ in range(3000):
        text = " ".join(rng.choice(["(", ")", "or", "AND", "with", "MIT", "x.", "*"]) for _ in range(rng.randint(0, 9)))
        found = licences.evaluate(text.encode())
        assert found is None or 0 <= found[1] <= 1


def test_statements_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = [*licences.NOTICES, "cc", "by", "nc", "under the", "MIT", "License", "é", "\n", ", ", "-", "SPDX-License-Identifier: MIT", "\0", "2"]
    texts = [None, "", " ", "x" * 100_000, "under the mit license " * 3000] + [rng.choice([" ", ", ", "-"]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", licences.scan("text").alias("found")).collect()
    for row in found:
        words = WORD.findall((texts[row.doc_id] or "").lower().replace("É", "é"))
        places = []
        for phrase in licences.NOTICES:
            sought = phrase.split()
            places += [(phrase, i) for i in range(len(words)) if words[i] == sought[0] and words[i : i + len(sought)] == sought]
        assert row.found.n_words == len(words)
        assert sorted((n.phrase, n.word) for n in row.found.notices) == sorted(places)
    assert docs.limit(0).select(licences.scan("text")).count() == 0


def test_tags_in_a_text(spark):
    text = "été\n# SPDX-License-Identifier: (MIT OR GPL-2.0)\nspdx license identifier without a colon\n// SPDX-License-Identifier: MPL-2.0 */"
    row = spark.createDataFrame([(text,)], "text string").select(licences.scan("text").alias("found")).first().found
    assert [(e.word, e.licences, e.freedom) for e in row.expressions] == [(1, ["gpl", "mit"], 1.0), (15, ["mpl"], 0.7)]
    assert row.freedom == 0.7 and row.notices == []
