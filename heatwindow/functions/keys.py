"""Windowed keys of the output topic.

A windowed key is the UTF-8 group key followed by the window start as 8
big-endian bytes of signed epoch milliseconds. ``hex`` of a bigint gives its
two's complement, so padding it to 16 hex digits and ``unhex``-ing yields the
8-byte big-endian form, negative starts included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwindow.functions.text import utf8_text


def encode_windowed_key(key: Column, window_start: Column) -> Column:
    """UTF-8 bytes of ``key`` followed by the big-endian epoch milliseconds of ``window_start``."""
    start_ms = F.unix_millis(window_start)
    return F.concat(key.cast("binary"), F.unhex(F.lpad(F.hex(start_ms), 16, "0")))


def decode_windowed_key(data: Column) -> tuple[Column, Column]:
    """``(group_key, window_start_ms)`` of a windowed key.

    ``group_key`` is null when the key is null, shorter than 8 bytes or its
    leading bytes are not valid UTF-8; ``window_start_ms`` is null when the key
    is null or shorter than 8 bytes.
    """
    n = F.length(data)
    long_enough = data.isNotNull() & (n >= 8)
    lead = F.when(long_enough, utf8_text(data.substr(F.lit(1), n - 8)))
    tail = data.substr(n - 7, F.lit(8))
    start_ms = F.when(long_enough, F.conv(F.hex(tail), 16, -10).cast("bigint"))
    return lead, start_ms
