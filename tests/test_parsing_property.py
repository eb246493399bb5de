"""The strict reading grammar against a plain statement of it, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatwindow.functions.text import strict_int, utf8_text

# Characters that make parsing hard: ASCII digits and signs, white space, a
# decimal point, an exponent, Arabic-Indic and full-width digits, a byte-order mark.
ALPHABET = "0123456789+- \t\n\r.eE٣٤０１\ufeff"


def _want(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=200))
def test_strict_int_matches_the_grammar(spark, texts):
    # Long digit runs around the 32-bit limits, made up for the test.
    texts = texts + ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0000000000002147483647"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in frame.select("i", strict_int(F.col("t")).alias("v")).collect()}
    assert got == {i: _want(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=8), min_size=50, max_size=200))
def test_utf8_text_is_strict_decoding(spark, blobs):
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.s for r in frame.select("i", utf8_text(F.col("b")).alias("s")).collect()}

    def decode(data: bytes):
        try:
            return data.decode("utf-8")
        except UnicodeDecodeError:
            return None

    assert got == {i: decode(b) for i, b in enumerate(blobs)}
