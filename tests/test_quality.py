"""Input availability and sensor health on small made-up logs."""

from __future__ import annotations

from heatwindow import operators as ops
from tests.builders import queue_frame, seconds, topic_frame


def test_spellings_of_one_sensor_are_grouped(spark):
    # Made-up sensor keys: one name composed, decomposed, upper-cased, padded and with a diagnostic tail.
    keys = ["café/t-1", "café/t-1", "CAFÉ/T-1 ", "café/t-1/diag/0a1b", "other/t-2"]
    rows = [(k.encode(), b"20", 0, i, float(i)) for i, k in enumerate(keys)] + [(b"caf\xc3\xa9/t-1", b"21", 0, 0, 0.0)]
    got = {(r.sensor, r.key, r.n_records, r.n_spellings) for r in ops.sensor_key_variants(ops.decode_records(topic_frame(spark, rows))).collect()}
    assert got == {("café/t-1", k, 1, 4) for k in keys[:4]}


def test_stuck_values_are_counted_per_hour(spark):
    rows = [(b"s", b"85", 0, 0, 10.0), (b"s", b"21", 0, 1, 20.0), (b"s", b"-128", 0, 2, 30.0), (b"s", b"22", 0, 3, 4000.0),
            (b"t", b"127", 1, 0, 10.0), (b"t", b"127", 1, 0, 10.0)]
    got = {(r.key, seconds(r.hour_start), r.n_readings, r.n_stuck) for r in ops.stuck_readings(ops.decode_records(topic_frame(spark, rows))).collect()}
    assert got == {("s", 0, 3, 2), ("t", 0, 1, 1)}


def test_outages_are_gaps_between_landed_messages(spark):
    rows = [(0, 0.0, "value", "20", None), (1, 4.0, "heartbeat", None, None), (2, 70.0, "value", "21", None),
            (3, 71.0, "value", "x", None), (4, 200.5, "value", "22", None), (4, 200.5, "value", "22", None)]
    got = [(seconds(r.gap_start), seconds(r.gap_end), r.gap_ms, r.empty_windows, r.resumed_seq)
           for r in ops.queue_outages(queue_frame(spark, rows)).orderBy("gap_start").collect()]
    assert got == [(4, 70, 66000, 13, 2), (71, 200.5, 129500, 25, 4)]
