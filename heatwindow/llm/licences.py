"""Licence statements in documents, and how freely they let a text be reused.

One Aho-Corasick automaton finds the phrases of licence notices and the tags of
licence identifiers (``SPDX-License-Identifier:``) in a single pass over a text's
words, whatever stands between them. The expression behind a tag, such as
``(MIT OR GPL-2.0-only) AND BSD-3-Clause``, is evaluated by a shunting-yard parser.

Freedom runs from 0 (no right to reuse) to 1 (nearly no conditions). A licensee
picks the freer side of an ``OR``, has to keep both sides of an ``AND``, and a
``WITH`` lifts some of a licence's conditions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwindow.llm.decontaminate import WORDS

#: Freedom by licence family.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}
#: Notices that name a licence outright, by the words that they consist of.
NAMED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices and the licence families that they stand for.
NOTICES = NAMED | {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "dedicated to the public domain": "cc0",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Operators by how tightly they bind.
BINDS = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
COLON = re.compile(rb"[ \t]*:")
WORD = re.compile(rb"[^ ]+")

FOUND = (
    "struct<n_words:long,notices:array<struct<phrase:string,word:long,licence:string>>,"
    "expressions:array<struct<word:long,licences:array<string>,freedom:double>>,freedom:double>"
)


def family(identifier: str) -> str:
    """The licence family of an identifier; an unknown identifier is its own.

    ``GPL-3.0-or-later`` belongs to ``gpl``, ``CC-BY-NC-SA-4.0`` to ``cc-by-nc``.
    """
    name = identifier.lower()
    fits = [x for x in FREEDOM if name.startswith(x) and not name[len(x) : len(x) + 1].isalnum()]
    return max(fits, key=len, default=name)


def evaluate(text: bytes) -> tuple[list[str], float] | None:
    """The licence families and the freedom of the expression that ``text`` begins with.

    The expression ends with the line, a full stop, or before the first token that can't
    continue it. An operator without a right side is left out and an open
    parenthesis closes at the end. None without any identifier. Unknown licences
    grant nothing.
    """
    names, values, waiting = [], [], []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else (left + 1) / 2)

    at, complete = 0, False
    while token := TOKEN.match(text, at):
        word = token[1].decode().rstrip(".").lower()
        if complete and word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                apply()
            waiting.append(word)
            complete = False
        elif complete and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not complete and word == "(":
            waiting.append(word)
        elif not complete and word != ")" and word not in BINDS:
            if not waiting or waiting[-1] != "with":
                names.append(family(word))
            values.append(FREEDOM.get(family(word), 0.0))
            complete = True
        else:
            break
        at = token.end() if not token[1].endswith(b".") else len(text)
    while waiting and not complete:
        complete = waiting.pop() != "("
    for _ in range(len(waiting)):
        waiting.pop() if waiting[-1] == "(" else apply()
    return (sorted(set(names)), values[0]) if values else None


class Scanner:
    """Finds notices and tags in texts, given as UTF-8."""

    def __init__(self, notices: dict[str, str]):
        self.notices, self.automaton = notices, ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            self.automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        plain = text.translate(WORDS)
        words = plain.split()
        # One character per byte, so the automaton works on bytes of any script.
        line = f" {b' '.join(words).decode('latin-1')} "
        notices, tags, spaces, counted = [], [], 0, 0
        for end, (phrase, size) in self.automaton.iter(line):
            spaces += line.count(" ", counted, end)
            counted = end
            if phrase == TAG:
                tags.append(spaces - size)
            else:
                notices.append({"phrase": phrase, "word": spaces - size, "licence": self.notices[phrase]})
        expressions = list(self.expressions(text, plain, tags)) if tags else []
        terms = [FREEDOM.get(n["licence"], 0.0) for n in notices] + [e["freedom"] for e in expressions]
        return {"n_words": len(words), "notices": notices, "expressions": expressions, "freedom": min(terms, default=0.0)}

    def expressions(self, text: bytes, plain: bytes, tags: list[int]) -> Iterator[dict]:
        last_words = {tag + TAG.count(" "): tag for tag in tags}
        for i, word in enumerate(WORD.finditer(plain)):
            if i in last_words and (colon := COLON.match(text, word.end())):
                if found := evaluate(text[colon.end() : text.find(b"\n", colon.end()) % (len(text) + 1)]):
                    yield {"word": last_words[i], "licences": found[0], "freedom": found[1]}


def scan(text: str | Column, notices: dict[str, str] = NOTICES) -> Column:
    """The licence statements of each text, as a struct.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased. Fields: ``n_words``; ``notices``, every place where a phrase's
    words follow each other (also overlapping ones), with the number of its first
    word from 0; ``expressions``, the evaluated ones behind identifier tags;
    ``freedom``, that of the strictest statement, 0 without any, since silence
    grants no rights. Null and empty texts have no words and no statements.
    """

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(notices)
        notice = pa.struct([("phrase", pa.string()), ("word", pa.int64()), ("licence", pa.string())])
        expression = pa.struct([("word", pa.int64()), ("licences", pa.list_(pa.string())), ("freedom", pa.float64())])
        kind = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(notice)), ("expressions", pa.list_(expression)), ("freedom", pa.float64())])
        for texts in batches:
            yield pa.array([scanner.scan(x.as_py() or b"") for x in texts.cast(pa.binary())], kind)

    return found(text)


def licences(found: Column) -> Column:
    """All distinct licence families in the struct that ``scan`` gives, in order."""
    named = F.transform(found["notices"], lambda n: n["licence"])
    return F.array_sort(F.array_union(named, F.flatten(F.transform(found["expressions"], lambda e: e["licences"]))))
