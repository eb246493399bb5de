"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from heatwindow.schemas import PUBLISHED_MESSAGE, QUEUE_MESSAGE, TOPIC_RECORD

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def queue_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (seq, arrival seconds after BASE, body_type, body_value, body_data)."""
    return spark.createDataFrame(
        [(seq, "temperature", at(t), kind, value, data) for seq, t, kind, value, data in rows], QUEUE_MESSAGE
    )


def published_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (seq, arrival seconds, body_type, body_value, body_data, window start seconds or None)."""
    return spark.createDataFrame(
        [
            (seq, "max", at(t), kind, value, data, None if start is None else at(start))
            for seq, t, kind, value, data, start in rows
        ],
        PUBLISHED_MESSAGE,
    )


def topic_frame(spark: SparkSession, rows: list[tuple], topic: str = "kafka.temperature") -> DataFrame:
    """Rows of (key bytes, value bytes, partition, offset, seconds after BASE)."""
    return spark.createDataFrame(
        [(key, value, topic, part, offset, at(t)) for key, value, part, offset, t in rows], TOPIC_RECORD
    )


def seconds(ts: dt.datetime, base: dt.datetime = BASE) -> float:
    """Seconds of a collected timestamp after ``base``; naive values are UTC (the session zone)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - base).total_seconds()
