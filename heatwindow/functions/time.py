"""Time arithmetic that does not depend on the session time zone.

Durations are Spark interval strings such as ``"5 seconds"`` or ``"1 day"``.
Windows are aligned to the Unix epoch (plus an optional offset), as
``pyspark.sql.functions.window`` aligns them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration(text: str) -> Column:
    """A day-time interval literal for a duration string like ``"5000 seconds"``."""
    return F.expr(f"INTERVAL {text}")


def floor_time(ts: Column, micros: int) -> Column:
    """``ts`` floored to a multiple of ``micros`` microseconds since the epoch (UTC)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def window_bounds(ts: str, length: str, slide: str | None = None, offset: str | None = None) -> Column:
    """The ``window`` struct (start, end) of ``ts``: tumbling unless ``slide`` is given."""
    slide = slide or length
    if offset:
        return F.window(ts, length, slide, offset)
    return F.window(ts, length, slide)


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(text: str) -> int:
    """Microseconds in a duration string such as ``"1 day"`` or ``"5000 seconds"``."""
    words = text.lower().split()
    if not words or len(words) % 2:
        raise ValueError(f"not a duration: {text!r}")
    total = 0
    for amount, unit in zip(words[::2], words[1::2]):
        unit = unit.removesuffix("s")
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit in duration {text!r}")
        total += int(amount) * _UNIT_MICROS[unit]
    return total
