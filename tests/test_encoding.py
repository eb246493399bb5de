"""Result encodings: windowed key bytes, message bodies and their read-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatwindow import operators as ops
from heatwindow.functions.keys import encode_windowed_key
from heatwindow.schemas import TOPIC_RECORD
from tests.builders import EPOCH, topic_frame

# (group key, window start in ms) → hex of the windowed key.
WINDOWED_KEYS = [
    ("temp", 0, "74656D700000000000000000"),
    ("temp", 5000000, "74656D7000000000004C4B40"),
    ("temp", 1704065000000, "74656D700000018CC2306240"),
    ("temp", -5000, "74656D70FFFFFFFFFFFFEC78"),
]


def test_windowed_key_bytes(spark):
    rows = [(k, EPOCH + dt.timedelta(milliseconds=ms), h) for k, ms, h in WINDOWED_KEYS]
    frame = spark.createDataFrame(rows, "key string, start timestamp, want string")
    got = frame.select(F.hex(encode_windowed_key(F.col("key"), F.col("start"))).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_decoding_inverts_encoding(spark):
    keyed = spark.createDataFrame(
        [
            ("temp", EPOCH + dt.timedelta(seconds=5000 * k), EPOCH + dt.timedelta(seconds=5000 * (k + 1)), 20 + k, f"+{20 + k}", 0, k)
            for k in range(-2, 5)
        ]
        + [("", EPOCH, EPOCH + dt.timedelta(seconds=5000), 1, "1", 1, 0)],
        "key string, window_start timestamp, window_end timestamp, max_temperature int, max_payload string, part int, seq bigint",
    )
    encoded = ops.encode_records(keyed).withColumnRenamed("part", "partition").withColumnRenamed("seq", "offset")
    landed = encoded.withColumn("timestamp", F.current_timestamp())
    back = ops.decode_windowed_records(landed).select("key", "window_start", "window_end", "max_payload", "status")
    want = keyed.select("key", "window_start", "window_end", "max_payload", F.lit("ok").alias("status"))
    assert sorted(back.collect()) == sorted(want.collect())


def test_keys_that_are_not_windowed(spark):
    rows = [
        (None, b"1", 0, 0, 0),
        (b"short", b"1", 0, 1, 0),
        (b"temp" + b"\xff" * 8, b"1", 0, 2, 0),
        (b"\xfftemp" + bytes.fromhex("0000000000000000"), b"1", 0, 3, 0),
        (b"temp" + bytes.fromhex("0000000000000001"), b"1", 0, 4, 0),
        (bytes.fromhex("0000000000000000"), b"\xff", 0, 5, 0),
    ]
    got = {r.seq: (r.status, r.key, r.max_payload) for r in ops.decode_windowed_records(topic_frame(spark, rows, "kafka.max")).collect()}
    assert [got[i][0] for i in range(5)] == ["malformed"] * 5
    assert got[5] == ("ok", "", None)


def test_message_bodies_are_plain_decimal(spark):
    frame = spark.createDataFrame([(EPOCH, 23), (EPOCH, -7), (EPOCH, 0)], "window_start timestamp, max_temperature int")
    got = sorted(bytes(r.body_data) for r in ops.encode_messages(frame).collect())
    assert got == sorted([b"23", b"-7", b"0"])


def test_window_starts_beyond_all_timestamps_are_malformed(spark):
    tails = [5 * 10**18, -5 * 10**18, 253402300800000 // 5000000 * 5000000 + 5000000, 5000000]
    rows = [(b"temp" + t.to_bytes(8, "big", signed=True), b"21", "kafka.max", 0, i, None) for i, t in enumerate(tails)]
    got = ops.decode_windowed_records(spark.createDataFrame(rows, TOPIC_RECORD)).select("seq", "status").orderBy("seq").collect()
    assert [r.status for r in got] == ["malformed", "malformed", "ok", "ok"]
