"""Sensor and delay reports on small made-up logs, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from heatwindow import operators as ops
from tests.builders import BASE, at, published_frame, queue_frame, seconds, topic_frame

HOUR = 3600


def _readings(spark, rows):
    """Rows of (key, text, offset, seconds after midnight), all on one partition."""
    return ops.decode_records(topic_frame(spark, [(key, text.encode(), 0, offset, second) for key, text, offset, second in rows]))


def test_a_day_of_a_sensor(spark):
    rows = [(b"S/1", "20", 0, 10.0), (b"s/1 ", "24", 1, 100.0), (b"s/1/diag/0f", "24", 2, 90.0), (b"s/1", "x", 3, 400.5), (b"s/1", "21", 4, 86400.0), (b"s/1", "20", 0, 10.0),
            (b"t", "n/a", 5, 5.0), (None, "99", 6, 5.0)]
    got = {(r.sensor, r.day.day): tuple(r)[2:] for r in ops.sensor_daily_report(_readings(spark, [*rows[:5], rows[0], *rows[6:]])).collect()}
    at_90 = at(90).replace(tzinfo=None)
    assert got.pop(("s/1", 2)) == (3, 1, 20, 24, 68 / 3, at_90, 300500)
    assert got.pop(("s/1", 3)) == (1, 0, 21, 21, 21.0, at(86400).replace(tzinfo=None), None)
    assert got == {("t", 2): (0, 1, None, None, None, None, None)}


def test_one_sensor_with_most_rows(spark):
    # A reading every second for two hours but for a silence of 90 seconds; values 0 to 9 in turn.
    rows = [(b"hot", str(i % 10), i, float(i)) for i in range(2 * HOUR) if not 4000 <= i < 4089] + [(b"cold", "5", 9000, 7.0)]
    readings = _readings(spark, rows)
    day = {r.sensor: r for r in ops.sensor_daily_report(readings).collect()}
    assert (day["hot"].n_ok, day["hot"].longest_silence_ms, seconds(day["hot"].max_at)) == (7111, 90_000, 9)
    hours = {(r.sensor, seconds(r.hour_start)): r for r in ops.sensor_hourly_means(readings).collect()}
    assert (hours["hot", 0].covered_s, hours["hot", 0].mean_temperature, hours["hot", 0].median_temperature) == (3600, 4.5, 4)
    # The last reading before the silence, a 9, holds for 90 seconds.
    assert abs(hours["hot", HOUR].mean_temperature - (4.5 * 3600 + sum(9 - i % 10 for i in range(4000, 4089))) / 3600) < 1e-9
    assert (hours["cold", 0].covered_s, hours["cold", HOUR].covered_s) == (3593, 7)


def test_a_maximum_from_a_faulty_reading(spark):
    usual = [(b"a", "20", i, float(i)) for i in range(5)]
    # Exactly 20 off is plausible; 21 off isn't. The later window has a faulty reading only.
    rows = usual + [(b"A", "41", 5, 10.0), (b"a", "40", 6, 11.0), (b"a", "-128", 7, 6000.0), (b"b", "90", 8, 12000.0), (None, "30", 9, 12001.0)]
    got = sorted((seconds(r.window_start, BASE), r.max_temperature, r.seq, r.sensor, r.plausible_max) for r in ops.implausible_maxima(_readings(spark, rows)).collect())
    first = -(int(BASE.timestamp()) % 5000)
    assert got == [(first, 41, 5, "a", 40), (first + 10000, -128, 7, "a", None)]


def test_delays_that_save_readings(spark):
    # The window from 0 loses its maximum 30 until a delay of 4 seconds, and all of its readings in no case.
    rows = [(0, 1.0, "value", "20", None), (1, 8.5, "heartbeat", None, None), (2, 3.0, "value", "30", None), (2, 3.0, "value", "30", None),
            (3, 12.0, "value", "x", None), (4, 6.0, "value", "25", None), (5, 13.0, "value", "21", None),
            # Another run of the lander starts without a latest arrival.
            (1 << 40, 2.0, "value", "10", None)]
    got = [tuple(r) for r in ops.watermark_delay_report(ops.decode_messages(queue_frame(spark, rows)), span=2).orderBy("delay_s").collect()]
    assert got == [(0, 2, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (3, 1, 0, 1), (4, 0, 0, 0)]
    nothing = ops.watermark_delay_report(ops.decode_messages(queue_frame(spark, [])))
    assert [tuple(r) for r in nothing.collect()] == [(0, 0, 0, 0)]


def test_corrections_are_due_until_they_have_landed(spark):
    queue = ops.decode_messages(queue_frame(spark, [(i, 5.0 * i, "value", str(20 + i), None) for i in range(6)]))
    results = [(0, 6.0, "data", None, b"20", 0), (1, 11.0, "data", None, b"99", 5), (2, 12.0, "data", None, b"21", 5), (3, 16.0, "value", "hot", None, 10), (4, 21.0, "data", None, b"7", 15)]
    corrections = ops.queue_max_corrections(published_frame(spark, results), queue).collect()
    assert sorted((seconds(r.window_start), bytes(r.body_data), r.reason) for r in corrections) == [
        (10, b"22", "unreadable"), (15, b"23", "wrong"), (20, b"24", "missing")
    ]
    landed = [(10 + i, 60.0 + i, r.body_type, r.body_value, bytes(r.body_data), seconds(r.window_start)) for i, r in enumerate(corrections)]
    assert ops.queue_max_corrections(published_frame(spark, results + landed), queue).isEmpty()


def test_latency_of_results_per_hour(spark):
    queue = ops.decode_messages(queue_frame(spark, [(i, 5.0 * i, "value", "20", None) for i in range(6)]))
    results = [(i, 5.0 * start + 5 + late, "data", None, b"20", 5 * start) for i, (start, late) in enumerate([(0, 2), (0, 1), (1, -0.0005), (2, 9), (40, 1)])]
    row = ops.result_latency_report(published_frame(spark, results), queue).first()
    assert tuple(row) == (BASE.replace(tzinfo=None), 5, 3, 2, 1000, 9000, 9000) and row.hour_start == dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("span", [1, 7, 64, 1 << 14])
def test_the_queue_played_second_by_second(spark, span):
    rng = random.Random(span)
    bursts = [(rng.randrange(300), rng.randrange(1, 25)) for _ in range(25)] + [(900, 3)]
    arrivals = [second for second, n in bursts for _ in range(n)]
    rows = [(i, second + rng.random() * 0.99, "data", None, b"x") for i, second in enumerate(arrivals)]
    got = ops.queue_read_rate_report(queue_frame(spark, rows + [(10_000, 5000, "heartbeat", None, None)]), span=span).orderBy("rate").collect()
    want, rate, most = [], 0, 1
    while most:
        rate, waiting, lefts = rate + 1, 0, []
        for second in range(min(arrivals), max(arrivals) + 1):
            waiting = max(0, waiting + arrivals.count(second) - rate)
            lefts.append(waiting)
        most = max(lefts)
        want.append((rate, most, sum(n > 0 for n in lefts), waiting))
    assert [(r.rate, r.max_waiting, r.n_seconds, r.end_waiting) for r in got] == want


def test_an_empty_queue_has_no_read_rates(spark):
    assert ops.queue_read_rate_report(queue_frame(spark, [])).collect() == []
