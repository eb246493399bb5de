"""Decoding landed messages and records into readings, and setting aside rejects.

Both the queue and the topic side decode into one shape, ``readings``
(see :data:`heatwindow.schemas.READINGS`), so every windowed job works on
either input. Every row gets a ``status``: ``ok`` when its payload is a valid
reading, ``malformed`` when it is not, and ``unsupported`` for queue bodies of
a type that carries no reading. Decoding is a projection of built-in column
expressions: no Python runs over the data, and it works unchanged on batch and
streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.text import strict_int, utf8_text
from heatwindow.schemas import MALFORMED, OK, UNSUPPORTED

READING_COLUMNS = ["key", "part", "seq", "ts", "payload", "temperature", "status"]

# Queue body types that carry a reading: a text body and a byte body.
VALUE_BODY = "value"
DATA_BODY = "data"
# A lander tick with no body; it moves time but is neither a reading nor a reject.
HEARTBEAT = "heartbeat"


def _status(temperature: Column, supported: Column | None = None) -> Column:
    status = F.when(temperature.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK))
    if supported is None:
        return status
    return F.when(~F.coalesce(supported, F.lit(False)), F.lit(UNSUPPORTED)).otherwise(status)


def _decoded_messages(messages: DataFrame) -> DataFrame:
    body_type = F.col("body_type")
    payload = F.when(body_type == VALUE_BODY, F.col("body_value")).when(
        body_type == DATA_BODY, utf8_text(F.col("body_data"))
    )
    temperature = strict_int(payload)
    supported = body_type.isin(VALUE_BODY, DATA_BODY)
    return messages.select(
        F.lit(None).cast("string").alias("key"),
        F.lit(0).alias("part"),
        F.col("seq"),
        F.col("arrival_ts").alias("ts"),
        payload.alias("payload"),
        temperature.alias("temperature"),
        _status(temperature, supported).alias("status"),
        body_type.alias("body_type"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Readings from queue messages with mixed bodies.

    A value body is its text; a data body is its bytes decoded as UTF-8 (null
    when invalid); the other body column is ignored. Any other body type,
    heartbeats and null included, is ``unsupported`` with a null payload.
    ``ts`` is the arrival time, ``part`` is 0 and ``key`` is null: apply
    :func:`rekey` before a keyed job.
    """
    return _decoded_messages(messages).select(*READING_COLUMNS)


def _decoded_records(records: DataFrame) -> DataFrame:
    payload = utf8_text(F.col("value"))
    temperature = strict_int(payload)
    return records.select(
        utf8_text(F.col("key")).alias("key"),
        F.col("partition").alias("part"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        payload.alias("payload"),
        temperature.alias("temperature"),
        _status(temperature).alias("status"),
        F.col("value"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Readings from topic records: key and value as exact UTF-8 text, the value
    parsed strictly. The original text is kept in ``payload`` because the topic
    job publishes the winning record's own text."""
    return _decoded_records(records).select(*READING_COLUMNS)


def split_rejects(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: the ``ok`` readings and all others, keeping the status."""
    ok = F.col("status") == OK
    return readings.where(ok), readings.where(~ok)


def queue_rejects(messages: DataFrame) -> DataFrame:
    """Queue messages that carry no usable reading, with the reason.

    Heartbeats are neither readings nor rejects and are left out.
    """
    decoded = _decoded_messages(messages)
    rejected = (F.col("status") != OK) & ~F.coalesce(F.col("body_type") == HEARTBEAT, F.lit(False))
    return decoded.where(rejected).select(
        "seq", "ts", "body_type", "payload", F.col("status").alias("reason")
    )


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records whose value is not a valid reading, keeping the raw bytes."""
    decoded = _decoded_records(records)
    return decoded.where(F.col("status") != OK).select(
        "part", "seq", "ts", "key", "value", F.col("status").alias("reason")
    )


def rekey(readings: DataFrame, key: Column | None = None) -> DataFrame:
    """Replace every reading's key; by default with the constant ``'temp'``,
    which merges all sensors into one group."""
    key = F.lit("temp") if key is None else key
    return readings.withColumn("key", key.cast("string"))
