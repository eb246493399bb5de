"""Streaming jobs across micro-batches and restarts, on small made-up inputs.

Each file lands in its own folder and is read as one micro-batch; every run
drains what has landed and stops, and the next run restarts on the same
checkpoint.
"""

from __future__ import annotations

import os
import random

import pytest

from heatwindow import operators as ops
from heatwindow import sources, streaming
from heatwindow.streaming import state
from heatwindow.streaming.resumable import UNTIL_DRAINED, run_resumable
from heatwindow.schemas import QUEUE_MESSAGE, TOPIC_RECORD
from tests.builders import EPOCH, at, seconds, topic_frame

# One key, 5-second windows. Rows are (seq, epoch second, temperature), one file each.
FILES = [
    [(0, 100, 21), (1, 101, 24), (2, 102, 22)],
    [(3, 103, 20), (4, 106, 23)],
    [(5, 104, 99), (6, 107, 20), (7, 116, 20)],
]


def _land(frame, folder):
    frame.coalesce(1).write.parquet(folder)


def _epoch_queue(spark, rows):
    return spark.createDataFrame(
        [(seq, "temperature", at(second, EPOCH), "value", str(t), None) for seq, second, t in rows], QUEUE_MESSAGE
    )


def _epoch_topic(spark, rows, part=0):
    return spark.createDataFrame(
        [(b"k", str(t).encode(), "kafka.temperature", part, seq, at(second, EPOCH)) for seq, second, t in rows],
        TOPIC_RECORD,
    )


def test_final_windows_close_once_across_a_restart(spark, scratch):
    emitted = []
    for index, rows in enumerate(FILES):
        _land(_epoch_queue(spark, rows), f"{scratch}/landing/{index}")
        messages = sources.read_queue(spark, f"{scratch}/landing/*/*.parquet", streaming=True, files_per_trigger=1)
        windows = streaming.final_window_max(ops.decode_messages(messages), "5 seconds")
        run_resumable(windows, f"{scratch}/checkpoint", path=f"{scratch}/out", trigger=UNTIL_DRAINED).awaitTermination()
        out = spark.read.parquet(f"{scratch}/out").collect()
        emitted.append(sorted((seconds(r.window_start, EPOCH), r.max_temperature) for r in out))
    assert emitted == [[], [(100, 24)], [(100, 24), (105, 23)]]


def _random_log(seed: int):
    rng = random.Random(seed)
    rows, offsets = [], {0: 0, 1: 0, 2: 0}
    for i in range(300):
        part = rng.choice([0, 0, 0, 1, 2])
        second = i * 20 + rng.choice([0, 0, 0, -400, -3000])
        text = rng.choice(["20", "21", "+21", "021", "24", "x", "22"])
        key = rng.choice([b"a", b"b", None])
        rows.append((key, text.encode(), part, offsets[part], float(second)))
        offsets[part] += 1
    return rows


def _rows(frame):
    return sorted((r.key, r.part, r.seq, r.max_temperature, r.max_payload, seconds(r.window_start)) for r in frame.collect())


def _replay(spark, rows, constant):
    readings = ops.decode_records(topic_frame(spark, rows))
    return _rows(ops.running_max(ops.rekey(readings) if constant else readings, "1000 seconds", span=16))


def test_streamed_logs_equal_batch_reads(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    queue = sources.read_queue(
        spark, f"{folder}/{{queue_messages.parquet}}", streaming=True
    )
    topic = sources.read_topic(
        spark, root=f"{folder}/{{topic_records.parquet}}", streaming=True
    )
    for name, stream, batch in (
        ("queue", queue, sources.read_queue(spark, f"{folder}/queue_messages.parquet")),
        ("topic", topic, sources.read_topic(spark, root=f"{folder}/topic_records.parquet")),
    ):
        out = str(tmp_path / name)
        run_resumable(stream, f"{out}-ck", path=out, trigger=UNTIL_DRAINED).awaitTermination()
        streamed = spark.read.parquet(out)
        assert streamed.count() == batch.count()
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def _folders(root):
    return sorted(name for name in os.listdir(root) if not name.startswith("."))


def test_ranges_join_where_they_meet(spark):
    rows = [(0, 5, 9, 1), (0, 0, 4, 7), (0, 11, 12, 3), (0, 6, 7, 2), (1, 10, 10, 0)]
    got = state.merged(spark.createDataFrame(rows, "_part int, _first long, _last long, latest_ms long")).collect()
    assert sorted(tuple(r) for r in got) == [(0, 0, 9, 7), (0, 11, 12, 3), (1, 10, 10, 0)]


def test_alarms_are_raised_and_cleared_once_across_restarts(spark, scratch):
    # (seq, second, temperature) per file; second 3 in the last file is outdated, and seq 2 lands again.
    files = [[(0, 1, 22), (1, 2, 25), (2, 3, 26)], [(3, 4, 27), (4, 5, 20), (2, 3, 26)], [(5, 3, 30), (6, 5, 19), (7, 9, "x"), (8, 10, 18), (9, 11, 25)]]
    for index, rows in enumerate(files):
        _land(_epoch_topic(spark, rows), f"{scratch}/landing/{index}")
        records = sources.read_topic(spark, root=f"{scratch}/landing/*/*.parquet", streaming=True, distinct=False)
        streaming.write_alarms(ops.decode_records(records), f"{scratch}/ck", f"{scratch}/alarms", span=2, trigger=UNTIL_DRAINED).awaitTermination()
    got = spark.read.parquet(f"{scratch}/alarms").orderBy("seq").collect()
    assert [(r.seq, r.previous_state, r.state) for r in got] == [(1, "normal", "high"), (4, "high", "normal"), (6, "normal", "low"), (9, "low", "high")]


def test_a_streamed_log_is_remembered_as_ranges(spark, scratch):
    for index in range(3):
        seqs = [*range(index * 40, index * 40 + 40), 3, 3, index * 40]
        _land(_epoch_queue(spark, [(seq, seq, 20) for seq in seqs]), f"{scratch}/landing/{index}")
    messages = sources.read_queue(spark, f"{scratch}/landing/*/*.parquet", streaming=True, files_per_trigger=1)
    query = run_resumable(messages, f"{scratch}/ck", path=f"{scratch}/out", trigger=UNTIL_DRAINED)
    query.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(120))
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 1


def _jobs(spark, query) -> int:
    """How many Spark jobs a finished streaming query took."""
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))


def test_alarms_take_one_scan_of_the_readings(spark, scratch):
    _land(_epoch_topic(spark, FILES[0]), f"{scratch}/landing/0")
    records = sources.read_topic(spark, root=f"{scratch}/landing/*/*.parquet", streaming=True, distinct=False)
    query = streaming.write_alarms(ops.decode_records(records), f"{scratch}/ck", f"{scratch}/alarms", trigger=UNTIL_DRAINED)
    query.awaitTermination()
    assert _jobs(spark, query) <= 11
