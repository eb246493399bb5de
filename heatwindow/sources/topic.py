"""Landed topic logs in the layout of Spark's Kafka source.

A topic is read either from a Kafka cluster (``servers``) or from a folder of
Parquet files holding the same columns. Reading starts at the earliest offset
of every partition when no position is saved in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwindow.operators.scan import without_copies
from heatwindow.schemas import TOPIC_RECORD
from heatwindow.sources.once import each_once


def read_topic(
    spark: SparkSession,
    topic: str = "kafka.temperature",
    servers: str | None = None,
    root: str | None = None,
    streaming: bool = False,
    files_per_trigger: int | None = None,
    offsets_per_trigger: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Records of ``topic``, from a Kafka cluster or from a landed folder or glob.

    Each (partition, offset) appears once, in a batch and in a stream, unless
    ``distinct`` is false, which saves a shuffle where copies cannot change the
    result. A stream keeps the ranges of offsets that it has read for that, since a
    copy can land at any time; jobs read with ``distinct=False``.
    """
    if (servers is None) == (root is None):
        raise ValueError("give exactly one of servers or root")
    if servers is not None:
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if streaming and offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", offsets_per_trigger)
        frame = reader.load().select(*TOPIC_RECORD.fieldNames())
    elif streaming:
        reader = spark.readStream.schema(TOPIC_RECORD)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        frame = reader.parquet(root)
    else:
        frame = spark.read.schema(TOPIC_RECORD).parquet(root)
    frame = frame.where(F.col("topic") == F.lit(topic))
    if distinct and not streaming:
        # A record landed twice is identical in every column: removing identical
        # rows leaves each (partition, offset) once.
        # The topic is the same in all of them, so it isn't shuffled.
        frame = without_copies(frame.drop("topic"), "offset", "partition").withColumn("topic", F.lit(topic))
        frame = frame.select(*TOPIC_RECORD.fieldNames())
    if streaming and distinct:
        frame = each_once(frame, "offset", "partition")
    return frame


def write_topic(records: DataFrame, topic: str = "kafka.max", servers: str | None = None, root: str | None = None) -> None:
    """Write output records to a Kafka topic, or as the landed folder ``root``, replacing what a failed attempt left there.

    The folder keeps ``part`` and ``seq`` beside key and value so that the
    updates of one window can be put back in order.
    """
    if (servers is None) == (root is None):
        raise ValueError("give exactly one of servers or root")
    if root is not None:
        records.write.mode("overwrite").parquet(root)
        return
    writer = records.select("key", "value").write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).option("topic", topic).save()
