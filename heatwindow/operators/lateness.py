"""Late and out-of-order data in stored logs.

A windowed stream decides lateness from the greatest event time it has seen.
On a stored log the same decision is exact: for each record, ``latest_before``
is the greatest time among records earlier in log order, computed with the
split prefix scan so that a long partition is not scanned by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.time import duration, window_bounds
from heatwindow.operators.scan import DEFAULT_SPAN, prefix_max
from heatwindow.schemas import OK

ON_TIME = "on_time"
LATE = "late"
EXPIRED = "expired"


def _with_latest_before(frame: DataFrame, by: list[str], span: int, levels: int = 1) -> DataFrame:
    return prefix_max(
        frame,
        F.col("ts"),
        by=by,
        order=["seq"],
        position="seq",
        spans=(span,) * levels,
        exclusive=True,
        copies=["seq"],
        name="latest_before",
    )


def _lateness(records: DataFrame, length: str, retention: str, span: int) -> DataFrame:
    framed = records.select(
        F.col("partition").alias("part"), F.col("offset").alias("seq"), F.col("timestamp").alias("ts")
    )
    scanned = _with_latest_before(framed, ["part"], span).withColumn("window", window_bounds("ts", length))
    latest = F.col("latest_before")
    expired = latest.isNotNull() & (F.col("window.end") <= latest - duration(retention))
    label = F.when(expired, F.lit(EXPIRED)).when(F.col("ts") < latest, F.lit(LATE)).otherwise(F.lit(ON_TIME))
    return scanned.select(
        "part", "seq", "ts", F.col("window.start").alias("window_start"), label.alias("lateness"), "latest_before"
    )


def classify_lateness(
    records: DataFrame,
    length: str = "5000 seconds",
    retention: str = "1 day",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Label every topic record ``on_time``, ``late`` or ``expired``.

    Within a partition, ``M`` is the greatest timestamp among records with a
    smaller offset. A record is ``expired`` when its window ended at least
    ``retention`` before ``M`` (a windowed stream would no longer update that
    window), ``late`` when it is older than ``M`` but not expired, and
    ``on_time`` otherwise. Partitions are independent.
    """
    return _lateness(records, length, retention, span).drop("latest_before")


def lateness_summary(
    records: DataFrame,
    length: str = "5000 seconds",
    retention: str = "1 day",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Per partition, the number of on-time, late and expired records, and the
    greatest lag (``M`` minus the record's time, in milliseconds) among the late
    and expired ones."""
    labelled = _lateness(records, length, retention, span)
    behind = F.col("lateness") != ON_TIME
    lag_ms = F.unix_millis(F.col("latest_before")) - F.unix_millis(F.col("ts"))
    return labelled.groupBy("part").agg(
        F.count(F.when(F.col("lateness") == ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(F.col("lateness") == LATE, 1)).alias("n_late"),
        F.count(F.when(F.col("lateness") == EXPIRED, 1)).alias("n_expired"),
        F.max(F.when(behind, lag_ms)).alias("max_lag_ms"),
    )


def late_messages(
    readings: DataFrame,
    length: str = "5 seconds",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Valid queue readings that a 0-second watermark would drop.

    Messages are taken in ``seq`` order; ``M`` is the greatest arrival time of
    all earlier messages, heartbeats and rejects included. A reading is late
    when its window had already ended at ``M``; ``lag_ms`` is how far it lies
    behind ``M``, in whole milliseconds rounded down. The queue is one ordered
    log, so the chunk maxima are themselves split once more.
    """
    framed = readings.select("seq", "ts", "temperature", "status")
    scanned = _with_latest_before(framed, [], span, levels=2).withColumn("window", window_bounds("ts", length))
    latest = F.col("latest_before")
    late = (F.col("status") == OK) & (F.col("window.end") <= latest)
    lag_ms = F.expr("(unix_micros(latest_before) - unix_micros(ts)) div 1000")
    return scanned.where(late).select(
        "seq", "ts", F.col("window.start").alias("window_start"), "temperature", lag_ms.alias("lag_ms")
    )
