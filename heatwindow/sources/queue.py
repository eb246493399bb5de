"""Landed queue logs: the input address and the result address.

A lander writes every message it receives from a queue address into a folder
of Parquet files, one row per message. The readers enforce the fixed message
schema and select one address; as a batch they return each landed message once
(a message landed twice has the same ``seq`` and is identical in every column).

Result messages are published through :func:`write_queue`: into a landing
folder of the same layout, or through a sender the caller supplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwindow.operators.scan import without_copies
from heatwindow.schemas import PUBLISHED_MESSAGE, QUEUE_MESSAGE, RESULT_MESSAGE_COLUMNS
from heatwindow.sources.once import each_once


def read_queue(
    spark: SparkSession,
    path: str,
    address: str = "temperature",
    streaming: bool = False,
    files_per_trigger: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Messages landed for ``address`` under ``path`` (a folder or a glob).

    Each ``seq`` appears once, in a batch and in a stream, unless ``distinct``
    is false, which saves a shuffle where copies cannot change the result (a
    maximum). A stream keeps the ranges of ``seq`` that it has read for that, since
    a copy can land at any time; jobs read with ``distinct=False``.
    """
    frame = _read(spark, path, QUEUE_MESSAGE, address, streaming, files_per_trigger, distinct)
    if streaming and distinct:
        frame = each_once(frame, "seq")
    return frame


def read_published(
    spark: SparkSession,
    path: str,
    address: str = "max",
    streaming: bool = False,
    files_per_trigger: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Result messages landed for ``address``, with the window each one reports.

    Messages written by :func:`write_queue` carry no landing ``seq`` (the lander
    assigns it); read such a folder with ``distinct=False``.
    """
    return _read(spark, path, PUBLISHED_MESSAGE, address, streaming, files_per_trigger, distinct)


def _read(spark, path, schema, address, streaming, files_per_trigger, distinct) -> DataFrame:
    if streaming:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        frame = reader.parquet(path)
    else:
        frame = spark.read.schema(schema).parquet(path)
    frame = frame.where(F.col("address") == F.lit(address))
    if distinct and not streaming:
        # A message landed twice is identical in every column, so removing
        # identical rows leaves each seq once.
        frame = without_copies(frame, "seq")
    return frame


class Sender(Protocol):
    """Publishes messages to a queue address.

    ``send`` returns once the broker has accepted the message and raises when it
    has not, so a failed send fails the Spark task, the micro-batch and, after
    Spark's retries, the query; a restart from the checkpoint reprocesses it.
    """

    def send(self, message: dict) -> None: ...

    def close(self) -> None: ...


def _send_partition(sender_factory: Callable[[], Sender]) -> Callable[[Iterable[Row]], None]:
    def send_all(rows: Iterable[Row]) -> None:
        sender = None
        try:
            for row in rows:
                sender = sender or sender_factory()
                sender.send(row.asDict())
        finally:
            if sender is not None:
                sender.close()

    return send_all


def write_queue(
    results: DataFrame,
    checkpoint: str,
    root: str | None = None,
    sender_factory: Callable[[], Sender] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish a stream of result messages (one per row) to a queue address.

    With ``root`` the messages land as Parquet files in the landing layout, with
    exactly-once commits through the file sink's log. With ``sender_factory``
    each partition of each micro-batch that has messages opens one sender, waits for every send
    and fails the batch on an error; delivery is then at least once and the
    ``window_start`` of a message identifies its copies.
    """
    if (root is None) == (sender_factory is None):
        raise ValueError("give exactly one of root or sender_factory")
    messages = results.select(*RESULT_MESSAGE_COLUMNS)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if root is not None:
        return writer.format("parquet").option("path", root).start()
    send_all = _send_partition(sender_factory)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(send_all)

    return writer.foreachBatch(publish).start()
