"""The two end-to-end jobs: the queue job and the topic job.

Queue job: landed 'temperature' messages → decode and validate → one maximum
per closed window of arrival time → one message per window on the 'max'
address. Rejected messages (not heartbeats) go to their own table.

Topic job: 'kafka.temperature' records → decode and validate → key replaced by
a constant (or kept per sensor) → per-record running maximum per window of
record time, or per-batch updates → windowed-key records on 'kafka.max'.
Malformed records go to their own table.

Both run as Structured Streaming queries on a required checkpoint folder and
resume from it; the first run starts from the earliest landed input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from heatwindow import operators as ops
from heatwindow import sources
from heatwindow.sources.queue import Sender
from heatwindow.streaming.changelog import write_changelog, write_distinct
from heatwindow.streaming.final_window import final_window_max
from heatwindow.streaming.resumable import EVERY_SECOND, Job


def queue_pipeline(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    rejects: str,
    destination: str | None = None,
    sender_factory: Callable[[], Sender] | None = None,
    address: str = "temperature",
    length: str = "5 seconds",
    slide: str | None = None,
    delay: str = "0 seconds",
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> Job:
    """Start the queue job; returns its running queries.

    ``source`` is the landing folder (or glob) of ``address``. Results land
    under ``destination`` in the 'max' layout, or go through senders made by
    ``sender_factory``, which must wait for every send and raise on failure.
    ``trigger`` defaults to a micro-batch every second, of everything landed
    since the last one; ``files_per_trigger`` bounds it. The rejects table holds
    each message once.
    """
    trigger = trigger or EVERY_SECOND
    messages = sources.read_queue(
        spark, source, address=address, streaming=True, files_per_trigger=files_per_trigger, distinct=False
    )
    rejected = write_distinct(messages, ops.queue_rejects, f"{checkpoint}/rejects", rejects, trigger=trigger)
    results = ops.encode_messages(final_window_max(ops.decode_messages(messages), length, slide, delay))
    published = sources.write_queue(
        results,
        f"{checkpoint}/results",
        root=destination,
        sender_factory=sender_factory,
        trigger=trigger,
    )
    return Job([published, rejected])


def topic_pipeline(
    spark: SparkSession,
    checkpoint: str,
    rejects: str,
    source: str | None = None,
    servers: str | None = None,
    destination: str | None = None,
    destination_servers: str | None = None,
    per_record: bool = True,
    constant_key: str | None = "temp",
    length: str = "5000 seconds",
    retention: str = "1 day",
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
    offsets_per_trigger: int | None = None,
) -> Job:
    """Start the topic job; returns its running queries.

    Input comes from a landed folder ``source`` or a Kafka cluster
    ``servers``; output goes to the folder ``destination`` or to Kafka. With
    ``per_record`` every valid record yields an update of its window, even an
    unchanged one; otherwise each window that a micro-batch touches yields one.
    Both destinations and the rejects table get one folder per batch id.
    ``constant_key=None`` groups by each record's own sensor key and drops
    records without one. A micro-batch takes everything landed since the last
    one; ``files_per_trigger`` and ``offsets_per_trigger`` bound it. The rejects
    table holds each record once.
    """
    trigger = trigger or EVERY_SECOND
    records = sources.read_topic(
        spark,
        servers=servers,
        root=source,
        streaming=True,
        files_per_trigger=files_per_trigger,
        offsets_per_trigger=offsets_per_trigger,
        distinct=False,
    )
    rejected = write_distinct(
        records, ops.topic_rejects, f"{checkpoint}/rejects", rejects, position="offset", part="partition", ts="timestamp", trigger=trigger
    )
    readings = ops.decode_records(records)
    if constant_key is not None:
        readings = ops.rekey(readings, F.lit(constant_key))
    published = write_changelog(
        readings,
        f"{checkpoint}/results",
        root=destination,
        servers=destination_servers,
        per_record=per_record,
        length=length,
        retention=retention,
        trigger=trigger,
        encoded=True,
    )
    return Job([published, rejected])
