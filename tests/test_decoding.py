"""Strict payload parsing, body dispatch, rejects and the result read-back."""

from __future__ import annotations

from heatwindow import operators as ops
from tests.builders import published_frame, queue_frame, topic_frame

# Made-up payloads for the test, deliberately corrupted ones included:
# payload text → expected temperature (None: malformed).
PAYLOADS = {
    "23": 23,
    "+23": 23,
    "023": 23,
    "+023": 23,
    "-5": -5,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    " 23": None,
    "23\n": None,
    "23\r\n": None,
    "23.5": None,
    "1e2": None,
    "": None,
    "abc": None,
    "2147483648": None,
    "NaN": None,
    "23 °C": None,
    "٢٣": None,
    "２３": None,
    "\ufeff23": None,
}


def test_value_and_data_bodies_parse_strictly(spark):
    rows = []
    for i, (text, _) in enumerate(PAYLOADS.items()):
        rows.append((2 * i, i, "value", text, None))
        rows.append((2 * i + 1, i, "data", None, text.encode("utf-8")))
    got = {r.seq: r for r in ops.decode_messages(queue_frame(spark, rows)).collect()}
    for i, (text, want) in enumerate(PAYLOADS.items()):
        for seq in (2 * i, 2 * i + 1):
            assert got[seq].payload == text
            assert got[seq].temperature == want, text
            assert got[seq].status == ("ok" if want is not None else "malformed"), text


def test_unsupported_null_and_invalid_bodies(spark):
    # Made-up bodies for the test; FF 32 is deliberately invalid UTF-8.
    rows = [
        (0, 0, "heartbeat", None, None),
        (1, 1, "sequence", "23", None),
        (2, 2, None, "23", None),
        (3, 3, "value", None, None),
        (4, 4, "data", None, None),
        (5, 5, "data", None, b"\xff\x32"),
        (6, 6, "data", "99", b"21"),
        (7, 7, "amqp-value", None, b"23"),
    ]
    got = {r.seq: (r.payload, r.temperature, r.status) for r in ops.decode_messages(queue_frame(spark, rows)).collect()}
    assert got[0] == (None, None, "unsupported")
    assert got[1] == (None, None, "unsupported")
    assert got[2] == (None, None, "unsupported")
    assert got[3] == (None, None, "malformed")
    assert got[4] == (None, None, "malformed")
    assert got[5] == (None, None, "malformed")
    assert got[6] == ("21", 21, "ok")
    assert got[7] == (None, None, "unsupported")


def test_queue_rejects_skip_heartbeats(spark):
    rows = [(0, 0, "heartbeat", None, None), (1, 1, "value", "x", None), (2, 2, "other", None, None), (3, 3, "value", "7", None)]
    got = {r.seq: r.reason for r in ops.queue_rejects(queue_frame(spark, rows)).collect()}
    assert got == {1: "malformed", 2: "unsupported"}


def test_topic_records_keep_key_text_and_raw_rejects(spark):
    rows = [
        (b"site/a", b"+023", 0, 0, 0),
        (b"SITE/A ", b"21.5", 0, 1, 1),
        (None, b"20", 1, 0, 2),
        (b"\xffbad", b"\xff", 1, 1, 3),
    ]
    records = topic_frame(spark, rows)
    got = {(r.part, r.seq): r for r in ops.decode_records(records).collect()}
    assert got[(0, 0)].key == "site/a" and got[(0, 0)].temperature == 23 and got[(0, 0)].payload == "+023"
    assert got[(0, 1)].key == "SITE/A " and got[(0, 1)].status == "malformed"
    assert got[(1, 0)].key is None and got[(1, 0)].status == "ok"
    assert got[(1, 1)].key is None and got[(1, 1)].payload is None
    rejects = {(r.part, r.seq): bytes(r.value) for r in ops.topic_rejects(records).collect()}
    assert rejects == {(0, 1): b"21.5", (1, 1): b"\xff"}
    rekeyed = {r.key for r in ops.rekey(ops.decode_records(records)).collect()}
    assert rekeyed == {"temp"}


def test_read_results(spark):
    rows = [
        (0, 0, "value", "hot", None, 0),
        (1, 1, "data", None, b"023", 5),
        (2, 2, "data", None, b"abc", 10),
        (3, 3, "sequence", "22", None, None),
        (4, 4, "value", None, None, 15),
        (5, 5, None, None, b"22", None),
    ]
    got = {r.seq: (r.max_text, r.status) for r in ops.read_results(published_frame(spark, rows)).collect()}
    assert got == {
        0: ("hot", "ok"),
        1: ("23", "ok"),
        2: (None, "malformed"),
        3: (None, "unsupported"),
        4: (None, "malformed"),
        5: (None, "unsupported"),
    }


def test_split_rejects_partitions_the_readings(spark):
    rows = [(0, 0, "value", "21", None), (1, 1, "value", "2 1", None), (2, 2, "other", None, None), (3, 3, "data", None, b"-4")]
    valid, rejects = ops.split_rejects(ops.decode_messages(queue_frame(spark, rows)))
    assert sorted(r.seq for r in valid.collect()) == [0, 3]
    assert sorted((r.seq, r.status) for r in rejects.collect()) == [(1, "malformed"), (2, "unsupported")]
