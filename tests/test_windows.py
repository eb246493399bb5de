"""Windowed maxima: tumbling, sliding, shifted, keyed winners and the changelog."""

from __future__ import annotations

from heatwindow import operators as ops
from tests.builders import queue_frame, seconds, topic_frame


def test_window_max_tumbling_sliding_offset(spark):
    rows = [(0, 0.5, "value", "21", None), (1, 4.9, "data", None, b"24"), (2, 5.0, "value", "20", None),
            (3, 6.0, "value", "x", None), (4, 12.0, "heartbeat", None, None), (5, 13.0, "value", "+30", None)]
    readings = ops.decode_messages(queue_frame(spark, rows))
    tumbling = {(seconds(r.window_start), r.max_temperature) for r in ops.window_max(readings, "5 seconds").collect()}
    assert tumbling == {(0, 24), (5, 20), (10, 30)}
    sliding = {seconds(r.window_start): r.max_temperature for r in ops.window_max(readings, "5 seconds", "1 second").collect()}
    assert sliding == {-4: 21, -3: 21, -2: 21, -1: 21, 0: 24, 1: 24, 2: 24, 3: 24, 4: 24, 5: 20,
                       9: 30, 10: 30, 11: 30, 12: 30, 13: 30}
    shifted = {(seconds(r.window_start), r.max_temperature)
               for r in ops.window_max(readings, "5 seconds", offset="2 seconds").collect()}
    assert shifted == {(-3, 21), (2, 24), (12, 30)}


# Payloads of one window, in offset order → changelog texts and the final winner.
TIES = [
    (["9", "10"], ["9", "10"], "10"),
    (["-5", "-3", "-7"], ["-5", "-3", "-3"], "-3"),
    (["23", "+23", "023"], ["23", "+23", "023"], "023"),
]


def test_ties_go_to_the_later_record(spark):
    for payloads, changelog, final in TIES:
        rows = [(b"s", p.encode(), 0, i, float(i)) for i, p in enumerate(payloads)]
        readings = ops.rekey(ops.decode_records(topic_frame(spark, rows)))
        got = [r.max_payload for r in ops.running_max(readings, "5000 seconds", span=2).orderBy("seq").collect()]
        assert got == changelog
        (winner,) = ops.keyed_window_max(readings, "5000 seconds").collect()
        assert winner.max_payload == final and winner.seq == payloads.index(final)


def test_changelog_orders_by_offset_then_partition(spark):
    rows = [(b"a", b"5", 1, 0, 0.0), (b"b", b"5", 0, 0, 1.0), (b"c", b"7", 0, 1, 2.0), (b"d", b"6", 1, 1, 3.0)]
    readings = ops.rekey(ops.decode_records(topic_frame(spark, rows)))
    got = [(r.part, r.seq, r.max_temperature, r.max_payload) for r in ops.running_max(readings).orderBy("seq", "part").collect()]
    assert got == [(0, 0, 5, "5"), (1, 0, 5, "5"), (0, 1, 7, "7"), (1, 1, 7, "7")]
    sensor = ops.running_max(ops.decode_records(topic_frame(spark, rows + [(None, b"99", 0, 2, 4.0)])))
    assert sensor.count() == 4


def test_lateness_labels(spark):
    day = 86400.0
    rows = [(b"k", b"1", 0, 0, 10 * day), (b"k", b"1", 0, 1, 10 * day - 7200), (b"k", b"1", 0, 2, 10 * day),
            (b"k", b"1", 0, 3, 8 * day), (b"k", b"1", 1, 0, 8 * day)]
    got = {(r.part, r.seq): r.lateness for r in ops.classify_lateness(topic_frame(spark, rows), span=2).collect()}
    assert got == {(0, 0): "on_time", (0, 1): "late", (0, 2): "on_time", (0, 3): "expired", (1, 0): "on_time"}
    summary = {r.part: (r.n_on_time, r.n_late, r.n_expired, r.max_lag_ms) for r in ops.lateness_summary(topic_frame(spark, rows)).collect()}
    assert summary == {0: (2, 1, 1, int(2 * day * 1000)), 1: (1, 0, 0, None)}


def test_last_changelog_row_of_each_window_is_its_maximum(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from heatwindow import sources

    records = sources.read_topic(spark, root=f"{data_dir}/odd/topic_records.parquet")
    for constant in (True, False):
        readings = ops.decode_records(records)
        readings = ops.rekey(readings) if constant else readings
        changelog = ops.running_max(readings, "5000 seconds", span=64)
        last = Window.partitionBy("key", "window_start").orderBy(F.col("seq").desc(), F.col("part").desc())
        final = changelog.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n", "part", "seq")
        maxima = ops.keyed_window_max(readings, "5000 seconds").drop("part", "seq")
        assert sorted(final.collect()) == sorted(maxima.collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from pyspark.sql import functions as F

    from heatwindow.plans import tables

    def epochs(frame):
        columns = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in frame.dtypes]
        return sorted(tuple(r) for r in frame.select(*columns).collect())

    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    want = {name: epochs(getattr(tables, name)(spark, folder)) for name in ("reject_counts", "window_max_offset")}
    try:
        # A zone half an hour off whole hours: an hour floor in local time would differ.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = {name: epochs(getattr(tables, name)(spark, folder)) for name in want}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
