"""Readers enforce the landed schemas and select one address or topic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatwindow import operators as ops
from heatwindow import sources
from heatwindow.operators.scan import without_copies
from tests.builders import queue_frame, topic_frame
from tests.compare import plan_of, shuffled


def test_a_wrongly_typed_column_fails_the_read(spark, scratch):
    # Made-up landed rows whose seq is text instead of a number.
    spark.createDataFrame([("7", "temperature")], "seq string, address string").write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        sources.read_queue(spark, f"{scratch}/bad").collect()


def test_only_the_named_address_and_topic_are_read(spark, scratch):
    queue = queue_frame(spark, [(0, 0, "value", "21", None), (1, 1, "value", "22", None)])
    queue.unionByName(queue.where("seq = 0").withColumn("address", queue.address.substr(1, 4))).write.parquet(f"{scratch}/q")
    assert sorted(r.seq for r in sources.read_queue(spark, f"{scratch}/q").collect()) == [0, 1]
    records = topic_frame(spark, [(b"k", b"1", 0, 0, 0.0)]).unionByName(topic_frame(spark, [(b"k", b"2", 0, 1, 1.0)], "kafka.max"))
    records.write.parquet(f"{scratch}/t")
    assert [r.offset for r in sources.read_topic(spark, root=f"{scratch}/t").collect()] == [0]
    assert [r.offset for r in sources.read_topic(spark, topic="kafka.max", root=f"{scratch}/t").collect()] == [1]


def _landed_topic(spark, scratch):
    topic_frame(spark, [(b"k", b"1", 0, 0, 0.0), (b"k", b"1", 0, 0, 0.0), (b"k", b"2", 0, 1, 1.0)]).write.parquet(f"{scratch}/t")
    return sources.read_topic(spark, root=f"{scratch}/t")


def test_copies_are_looked_for_after_the_shuffle_only(spark, scratch, capsys):
    records = _landed_topic(spark, scratch)
    assert "Aggregate" not in shuffled(records, capsys)
    assert sorted(r.offset for r in records.collect()) == [0, 1]


def test_decoded_records_hold_no_log_before_the_shuffle(spark, scratch, capsys):
    records = _landed_topic(spark, scratch)
    assert "Aggregate" not in shuffled(ops.decode_records(records), capsys)


def test_rekeyed_readings_hold_no_log_before_the_shuffle(spark, scratch, capsys):
    records = _landed_topic(spark, scratch)
    assert "Aggregate" not in shuffled(ops.rekey(ops.decode_records(records)), capsys)


def test_the_topic_of_all_records_is_not_shuffled(spark, scratch, capsys):
    projected = shuffled(_landed_topic(spark, scratch), capsys).splitlines()[1]
    assert "offset#" in projected and "topic#" not in projected


def test_only_rows_that_are_equal_throughout_are_copies(spark):
    rows = [(1, 0, "a"), (1, 0, "a"), (1, 0, "b"), (1, 1, "a"), (1, 0, None), (1, 0, None), (None, 0, "a"), (None, 0, "a"), (None, 0, "b"), (9000, 0, "a")]
    log = spark.createDataFrame(rows, "seq long, part int, text string")
    got = [tuple(row) for row in without_copies(log, "seq", "part").collect()]
    assert len(got) == len(set(rows)) and set(got) == set(rows)


def test_no_task_looks_for_copies_in_a_large_part_of_the_log(spark):
    log = spark.range(0, 100_000, 1, 12).selectExpr("id AS seq", "id % 2 AS part")
    held = without_copies(log, "seq", "part").groupBy(F.spark_partition_id()).count()
    assert held.agg(F.sum("count"), F.max("count") < 2000).first() == (100_000, True)


def test_decoded_records_are_not_hashed_whole(spark, scratch, capsys):
    assert "HashAggregate" not in plan_of(ops.decode_records(_landed_topic(spark, scratch)), capsys)


def test_rekeyed_readings_are_not_hashed_whole(spark, scratch, capsys):
    assert "HashAggregate" not in plan_of(ops.rekey(ops.decode_records(_landed_topic(spark, scratch))), capsys)
