"""The queue and topic jobs end to end on small made-up landed logs."""

from __future__ import annotations

import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql.utils import AnalysisException

from heatwindow import sources
from heatwindow.plans import jobs
from heatwindow.schemas import QUEUE_MESSAGE, TOPIC_RECORD
from heatwindow.streaming.resumable import UNTIL_DRAINED
from tests.builders import EPOCH, at, seconds

# The made-up sender below runs on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpSender:
    """A sender made up for the test: one JSON line per message under ``folder``;
    with ``fail_once`` the first send of the run raises once."""

    def __init__(self, folder: str, fail_once: bool):
        self.folder, self.fail_once, self.out = folder, fail_once, None

    def send(self, message: dict) -> None:
        if self.fail_once:
            try:
                os.close(os.open(f"{self.folder}/failed", os.O_CREAT | os.O_EXCL | os.O_WRONLY))
            except FileExistsError:
                pass
            else:
                raise ConnectionError("made-up broker refusal")
        if self.out is None:
            self.out = open(f"{self.folder}/{uuid.uuid4().hex}.jsonl", "w")
        self.out.write(json.dumps({"start": message["window_start"].isoformat(), "body": bytes(message["body_data"]).decode()}) + "\n")
        self.out.flush()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _queue_rows(spark, rows):
    return spark.createDataFrame(
        [(seq, "temperature", at(second, EPOCH), kind, value, None) for seq, second, kind, value in rows], QUEUE_MESSAGE
    )


FIRST = [(0, 100, "value", "21"), (1, 101, "value", "bad"), (2, 102, "heartbeat", None), (3, 106, "value", "23")]
SECOND = [(4, 104, "value", "99"), (5, 107, "sequence", None), (6, 111, "heartbeat", None), (7, 112, "value", "+020")]


def test_queue_job_publishes_closed_windows_and_sets_rejects_aside(spark, scratch):
    for index, rows in enumerate((FIRST, SECOND)):
        _queue_rows(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/{index}")
        jobs.queue_pipeline(
            spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/ck", rejects=f"{scratch}/rejects",
            destination=f"{scratch}/max", trigger=UNTIL_DRAINED,
        ).await_completion()
    # Our sink writes no landing seq, so read without de-duplicating by it.
    published = sources.read_published(spark, f"{scratch}/max", distinct=False).collect()
    assert sorted((seconds(r.window_start, EPOCH), bytes(r.body_data)) for r in published) == [(100, b"21"), (105, b"23")]
    assert all(r.body_type == "data" and r.body_value is None and r.seq is None for r in published)
    rejects = {r.seq: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {1: "malformed", 5: "unsupported"}


def test_queue_job_retries_a_failed_send_from_its_checkpoint(spark, scratch):
    outbox = f"{scratch}/outbox"
    os.makedirs(outbox)

    def run(fail_once: bool) -> None:
        jobs.queue_pipeline(
            spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/ck", rejects=f"{scratch}/rejects",
            sender_factory=lambda: MadeUpSender(outbox, fail_once), trigger=UNTIL_DRAINED,
        ).await_completion()

    _queue_rows(spark, FIRST).coalesce(1).write.parquet(f"{scratch}/landing/0")
    run(False)
    _queue_rows(spark, SECOND).coalesce(1).write.parquet(f"{scratch}/landing/1")
    with pytest.raises(Exception):
        run(True)
    run(True)
    sent = set()
    for name in os.listdir(outbox):
        if name.endswith(".jsonl"):
            with open(f"{outbox}/{name}") as lines:
                sent |= {tuple(json.loads(line).values()) for line in lines}
    assert sorted(sent) == [("1970-01-01T00:01:40", "21"), ("1970-01-01T00:01:45", "23")]


def _topic_rows(spark, rows):
    return spark.createDataFrame(
        [(b"s", value, "kafka.temperature", part, offset, at(second, EPOCH)) for value, part, offset, second in rows],
        TOPIC_RECORD,
    )


def test_topic_job_per_record_and_update_mode(spark, scratch):
    rows = [(b"21", 0, 0, 10), (b"x", 0, 1, 11), (b"+24", 1, 0, 12), (b"24", 0, 2, 13), (b"20", 1, 1, 5010)]
    _topic_rows(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/0")
    for per_record in (True, False):
        run = f"{scratch}/{per_record}"
        jobs.topic_pipeline(
            spark, f"{run}/ck", rejects=f"{run}/rejects", source=f"{scratch}/landing/*/*.parquet",
            destination=f"{run}/max", per_record=per_record, trigger=UNTIL_DRAINED,
        ).await_completion()
        rejects = [(r.part, r.seq, bytes(r.value)) for r in spark.read.parquet(f"{run}/rejects").collect()]
        assert rejects == [(0, 1, b"x")]
    changelog = spark.read.parquet(f"{scratch}/True/max").orderBy("seq", "part").collect()
    assert [(r.part, r.seq, bytes(r.value)) for r in changelog] == [
        (0, 0, b"21"), (1, 0, b"+24"), (1, 1, b"20"), (0, 2, b"24")
    ]
    assert bytes(changelog[0].key).hex().upper() == "74656D700000000000000000"
    updates = spark.read.parquet(f"{scratch}/False/max").collect()
    assert sorted(bytes(r.value) for r in updates) == [b"20", b"24"]


def test_kafka_needs_its_connector(spark):
    with pytest.raises(AnalysisException, match="kafka"):
        sources.read_topic(spark, servers="localhost:9092").schema


def test_rejects_hold_each_message_once(spark, scratch):
    rows = FIRST + [(1, 101, "value", "bad")]
    for index, part in enumerate((rows, [(1, 101, "value", "bad"), (8, 120, "value", "x")])):
        _queue_rows(spark, part).coalesce(1).write.parquet(f"{scratch}/landing/{index}")
    jobs.queue_pipeline(
        spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/ck", rejects=f"{scratch}/rejects",
        destination=f"{scratch}/max", trigger=UNTIL_DRAINED,
    ).await_completion()
    rejects = sorted(r.seq for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [1, 8]


def test_a_failing_query_ends_the_job_and_stops_the_other(spark, scratch):
    _queue_rows(spark, FIRST + [(9, 130, "value", "20")]).coalesce(1).write.parquet(f"{scratch}/landing/0")

    def refuse():
        raise ConnectionError("made-up broker refusal")

    job = jobs.queue_pipeline(
        spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/ck", rejects=f"{scratch}/rejects", sender_factory=refuse
    )
    with pytest.raises(Exception, match="made-up broker refusal"):
        job.await_completion()
    assert not any(query.isActive for query in job.queries)


def test_a_requested_stop_ends_the_job(spark, scratch):
    _queue_rows(spark, FIRST).coalesce(1).write.parquet(f"{scratch}/landing/0")
    job = jobs.queue_pipeline(
        spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/ck", rejects=f"{scratch}/rejects", destination=f"{scratch}/max"
    )
    job.request_stop()
    job.await_completion()
    assert not any(query.isActive for query in job.queries)
