"""Audit rules on small made-up logs: verdicts, republished copies, compaction, regressions."""

from __future__ import annotations

from heatwindow import operators as ops
from heatwindow.schemas import TOPIC_RECORD
from tests.builders import at, published_frame, queue_frame, seconds
from tests.compare import shuffled


def test_queue_verdicts(spark):
    queue = queue_frame(spark, [(0, 1, "value", "21", None), (1, 6, "value", "22", None), (2, 11, "value", "23", None)])
    published = published_frame(
        spark,
        [
            (10, 7, "data", None, b"21", 0),  # match
            (11, 8, "data", None, b"21", 5),  # mismatch: 22 was the maximum
            (12, 9, "data", None, b"22", 5),
            (13, 12, "value", "hot", None, 10),  # unreadable: text is not a reading
            (14, 20, "data", None, b"30", 15),  # no_readings: nothing landed in that window
            (15, 21, "data", None, b"30", None),  # no window: left out
        ],
    )
    got = {
        seconds(r.window_start): (r.n_published, r.published_max, r.recomputed_max, r.verdict)
        for r in ops.reconcile_queue_results(published, ops.decode_messages(queue)).collect()
    }
    assert got == {
        0: (1, 21, 21, "match"),
        5: (2, 22, 22, "mismatch"),
        10: (1, None, 23, "unreadable"),
        15: (1, 30, None, "no_readings"),
    }


def test_first_copy_of_each_window_is_kept(spark):
    published = published_frame(
        spark,
        [(3, 1, "data", None, b"21", 0), (1, 2, "data", None, b"21", 0), (2, 3, "value", "x", None, None), (4, 4, "data", None, b"9", None)],
    )
    got = {r.seq: r.n_copies for r in ops.dedupe_queue_results(published).collect()}
    assert got == {1: 2, 2: 1, 4: 1}


def _records(spark, rows):
    """Rows of (group key, window start ms, value bytes, partition, offset, seconds after BASE)."""
    frame = []
    for key, start_ms, value, part, offset, t in rows:
        windowed = key.encode() + start_ms.to_bytes(8, "big", signed=True)
        frame.append((windowed, value, "kafka.max", part, offset, at(t)))
    return spark.createDataFrame(frame, TOPIC_RECORD)


def test_compaction_keeps_the_latest_update(spark):
    window = 1772405000000
    updates = _records(
        spark,
        [("temp", window, b"21", 0, 0, 1), ("temp", window, b"24", 0, 1, 2), ("temp", window, b"22", 1, 0, 2),
         ("Temp", window, b"20", 0, 2, 3)],
    )
    got = {(r.key, r.max_payload, r.part, r.seq, r.n_updates) for r in ops.compact_topic_results(updates).collect()}
    # Equal timestamps: the greater offset wins, then the greater partition.
    assert got == {("temp", "24", 0, 1, 3), ("Temp", "20", 0, 2, 1)}


def test_regressions_are_updates_below_an_earlier_maximum(spark):
    window = 1772405000000
    updates = _records(
        spark,
        [("temp", window, b"21", 0, 0, 1), ("temp", window, b"24", 0, 1, 2), ("temp", window, b"24", 0, 2, 3),
         ("temp", window, b"23", 0, 3, 4), ("temp", window, b"oops", 0, 4, 5), ("temp", window, b"22", 0, 5, 6)],
    )
    got = [(r.seq, r.previous_max, r.value) for r in ops.changelog_regressions(updates, span_micros=2_000_000).orderBy("seq").collect()]
    assert got == [(3, 24, 23), (5, 24, 22)]


def test_reject_counts_hold_no_log_before_the_shuffle(spark, capsys):
    queue = queue_frame(spark, [(0, 1, "value", "21", None), (0, 1, "value", "21", None), (1, 6, "value", "x", None)])
    counts = ops.reject_counts(queue, spark.createDataFrame([], TOPIC_RECORD))
    assert "Aggregate" not in shuffled(counts, capsys)
    assert sorted((r.status, r.n) for r in counts.collect()) == [("malformed", 1), ("ok", 1)]
