"""The changelog of a keyed windowed maximum, replayed from a stored log.

A topic job that emits an update after every record publishes, for each
record, its window's maximum so far, even when that maximum is unchanged.
:func:`running_max` computes the same rows from the stored input in one batch
job, with the split prefix scan of :mod:`heatwindow.operators.scan`, so a hot
key's window is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.time import duration, window_bounds
from heatwindow.operators.scan import DEFAULT_SPAN, prefix_max
from heatwindow.schemas import KEYED_MAX_COLUMNS, OK


def running_max(
    readings: DataFrame,
    length: str = "5000 seconds",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """For every ``ok`` reading with a key, its window's maximum up to and including it.

    Readings of one (key, window) are taken in ``(seq, part)`` order. The
    winner is the last reading so far holding the maximum, so a tie goes to
    the later reading (``'-5'``, ``'-3'``, ``'-7'`` give ``'-5'``, ``'-3'``,
    ``'-3'``). ``part`` and ``seq`` are the reading's own. A reading landed
    twice yields one row. ``span`` is the number of consecutive ``seq`` values
    scanned by one task per window.
    """
    eligible = readings.where((F.col("status") == OK) & F.col("key").isNotNull())
    framed = eligible.withColumn("window", window_bounds("ts", length)).select(
        "key",
        F.col("window.start").alias("window_start"),
        "temperature",
        "payload",
        "part",
        "seq",
    )
    scanned = prefix_max(
        framed,
        F.struct("temperature", "seq", "part", "payload"),
        by=["key", "window_start"],
        order=["seq", "part"],
        position="seq",
        spans=(span,),
        copies=["seq", "part"],
        one_pass=True,
        name="winner",
    )
    return scanned.select(
        "key",
        "window_start",
        (F.col("window_start") + duration(length)).alias("window_end"),
        F.col("winner.temperature").alias("max_temperature"),
        F.col("winner.payload").alias("max_payload"),
        "part",
        "seq",
    ).select(*KEYED_MAX_COLUMNS)
