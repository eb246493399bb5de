"""Result encodings for the output address and the output topic, and their read-back.

A queue result is a message for the ``max`` address whose data body is the
maximum as decimal text. A topic result is a record whose key is a windowed key
(group key bytes, then the window start as 8 big-endian bytes of epoch
milliseconds) and whose value is the winning record's own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.keys import decode_windowed_key, encode_windowed_key
from heatwindow.functions.text import plain_decimal, strict_int, utf8_bytes, utf8_text
from heatwindow.functions.time import duration, duration_micros
from heatwindow.operators.decode import DATA_BODY, VALUE_BODY
from heatwindow.schemas import MALFORMED, OK, RESULT_MESSAGE_COLUMNS, RESULT_RECORD_COLUMNS, UNSUPPORTED


def encode_messages(window_max: DataFrame, address: str = "max", keep: list[str] = []) -> DataFrame:
    """One message per window: data body = the maximum in plain decimal (23 → bytes 32 33).

    The columns named in ``keep`` stay beside the message.
    """
    return window_max.select(
        F.lit(address).alias("address"),
        F.lit(DATA_BODY).alias("body_type"),
        F.lit(None).cast("string").alias("body_value"),
        utf8_bytes(plain_decimal(F.col("max_temperature"))).alias("body_data"),
        F.col("window_start"),
        *keep,
    ).select(*RESULT_MESSAGE_COLUMNS, *keep)


def encode_records(keyed_max: DataFrame, topic: str = "kafka.max") -> DataFrame:
    """One output record per row of a keyed maximum or changelog.

    The value is the winning text unchanged (``'+023'`` stays ``'+023'``);
    ``part`` and ``seq`` are kept to order the updates of a window.
    """
    return keyed_max.select(
        encode_windowed_key(F.col("key"), F.col("window_start")).alias("key"),
        utf8_bytes(F.col("max_payload")).alias("value"),
        F.lit(topic).alias("topic"),
        F.col("part"),
        F.col("seq"),
    ).select(*RESULT_RECORD_COLUMNS)


WINDOWED_RECORD_COLUMNS = ["part", "seq", "key", "window_start", "window_end", "max_payload", "status"]


def decode_windowed_records(records: DataFrame, length: str = "5000 seconds") -> DataFrame:
    """Output-topic records read back as (group key, window, maximum text).

    A key is a windowed key when it is at least 8 bytes long, its leading
    bytes are valid UTF-8 and its window start is a multiple of ``length``;
    otherwise the row is ``malformed`` with a null key and window. The value is
    decoded but not parsed.
    """
    return decoded_windowed_records(records, length).select(*WINDOWED_RECORD_COLUMNS)


def decoded_windowed_records(records: DataFrame, length: str = "5000 seconds") -> DataFrame:
    """:func:`decode_windowed_records` plus the record ``timestamp``, which orders updates."""
    length_ms = duration_micros(length) // 1000
    group_key, start_ms = decode_windowed_key(F.col("key"))
    # Timestamps hold 64-bit microseconds.
    valid = start_ms.between(F.lit(-(1 << 63) // 1000 + 1), F.lit((1 << 63) // 1000 - length_ms))
    windowed = group_key.isNotNull() & valid & (F.pmod(start_ms, F.lit(length_ms)) == 0)
    start = F.when(windowed, F.timestamp_millis(start_ms))
    return records.select(
        F.col("partition").alias("part"),
        F.col("offset").alias("seq"),
        F.when(windowed, group_key).alias("key"),
        start.alias("window_start"),
        (start + duration(length)).alias("window_end"),
        utf8_text(F.col("value")).alias("max_payload"),
        F.when(windowed, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"),
        F.col("timestamp"),
    )


def read_results(messages: DataFrame) -> DataFrame:
    """Published result messages as a table of maxima.

    A value body is taken as text, unparsed (``'hot'`` stays ``'hot'``); a data
    body is parsed strictly and written back in plain decimal (``'023'`` gives
    ``'23'``); other bodies are ``unsupported``.
    """
    body_type = F.col("body_type")
    value = F.col("body_value")
    parsed = strict_int(utf8_text(F.col("body_data")))
    max_text = F.when(body_type == VALUE_BODY, value).when(body_type == DATA_BODY, plain_decimal(parsed))
    status = (
        F.when(body_type == VALUE_BODY, F.when(value.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
        .when(body_type == DATA_BODY, F.when(parsed.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
        .otherwise(F.lit(UNSUPPORTED))
    )
    return messages.select(
        "seq", "arrival_ts", "window_start", max_text.alias("max_text"), status.alias("status")
    )
