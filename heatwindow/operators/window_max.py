"""Maximum temperature per time window, over all readings or per key.

Both jobs aggregate with a partial (map-side) maximum before the shuffle, so a
hot key or a busy window sends one row per task, not its readings. They take
all readings, whatever their status, and ignore those that are not ``ok``
inside the aggregate; on a stream this lets heartbeats and rejected messages
still advance the watermark that closes windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.time import window_bounds
from heatwindow.schemas import KEYED_MAX_COLUMNS, OK


def window_max(
    readings: DataFrame,
    length: str = "5 seconds",
    slide: str | None = None,
    offset: str | None = None,
) -> DataFrame:
    """The greatest ``ok`` temperature in each window of ``ts``.

    Windows are ``[start, start + length)``, aligned to the epoch plus
    ``offset``; they tumble unless ``slide`` is shorter than ``length``, in
    which case a reading falls into every window that contains it. Windows
    without a reading do not appear.
    """
    reading = F.when(F.col("status") == OK, F.col("temperature"))
    return (
        readings.groupBy(window_bounds("ts", length, slide, offset).alias("window"))
        .agg(F.max(reading).alias("max_temperature"))
        .where(F.col("max_temperature").isNotNull())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "max_temperature",
        )
    )


def keyed_window_max(readings: DataFrame, length: str = "5000 seconds") -> DataFrame:
    """Per key and tumbling window of ``ts``, the greatest ``ok`` temperature and
    the winning reading's own text.

    Among equal temperatures the reading with the greatest ``seq`` wins, then
    the greatest ``part``: the later record wins a tie and keeps its spelling
    (``'23'``, ``'+23'``, ``'023'`` give ``'023'``). Readings with a null key
    are dropped, as grouping by key drops them.
    """
    eligible = (F.col("status") == OK) & F.col("key").isNotNull()
    winner = F.max(F.when(eligible, F.struct("temperature", "seq", "part", "payload")))
    return (
        readings.groupBy("key", window_bounds("ts", length).alias("window"))
        .agg(winner.alias("winner"))
        .where(F.col("winner").isNotNull())
        .select(
            "key",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("winner.temperature").alias("max_temperature"),
            F.col("winner.payload").alias("max_payload"),
            F.col("winner.part").alias("part"),
            F.col("winner.seq").alias("seq"),
        )
        .select(*KEYED_MAX_COLUMNS)
    )
