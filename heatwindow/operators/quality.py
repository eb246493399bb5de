"""Input availability and sensor health.

These jobs watch the inputs rather than the results: outages of the queue
lander, sensors stuck on a fault value, and sensors whose key is spelled in
several ways (which splits one sensor's readings across groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwindow.functions.time import duration_micros, floor_time
from heatwindow.operators.sensors import composed_key, sensor_name
from heatwindow.schemas import OK

# Values a faulty temperature sensor reports while stuck: the power-on value
# of common digital probes (85), the limits of an 8-bit reading (127, -128)
# and the bottom of the usual measuring range (-40).
STUCK_VALUES = (85, 127, -40, -128)

HOUR_MICROS = 3_600_000_000


def queue_outages(messages: DataFrame, threshold: str = "60 seconds", length: str = "5 seconds") -> DataFrame:
    """Gaps of at least ``threshold`` between consecutive landed messages.

    Messages, heartbeats included, are taken in arrival order (then ``seq``);
    a gap ends at the first message after it. ``empty_windows`` counts the
    windows of ``length`` that lie wholly inside the gap and so publish
    nothing.

    No such gap lies inside a span of ``threshold``, so each span's first and
    last message are enough. Only these are put in order: one row per span of
    time, however many messages it has.
    """
    length_us, threshold_us = duration_micros(length), duration_micros(threshold)
    spans = messages.groupBy(floor_time(F.col("arrival_ts"), threshold_us).alias("span")).agg(
        F.min(F.struct(F.col("arrival_ts").alias("ts"), "seq")).alias("first"), F.max("arrival_ts").alias("last")
    )
    gaps = spans.select(
        F.lag("last").over(Window.orderBy("span")).alias("gap_start"), F.col("first.ts").alias("gap_end"), F.col("first.seq").alias("resumed_seq")
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    start_window = F.unix_micros(floor_time(F.col("gap_start"), length_us))
    end_window = F.unix_micros(floor_time(F.col("gap_end"), length_us))
    empty = F.greatest((end_window - start_window) / F.lit(length_us) - F.lit(1), F.lit(0)).cast("bigint")
    return gaps.where(gap_us >= F.lit(threshold_us)).select(
        "gap_start",
        "gap_end",
        F.expr("(unix_micros(gap_end) - unix_micros(gap_start)) div 1000").alias("gap_ms"),
        empty.alias("empty_windows"),
        "resumed_seq",
    )


def stuck_readings(readings: DataFrame) -> DataFrame:
    """Per sensor key and UTC hour with any stuck value: how many valid readings
    it had and how many of them were stuck values.

    Readings landed twice count once: copies are removed on the few columns
    the counts need, so the shuffle carries no payloads.
    """
    valid = readings.where((F.col("status") == OK) & F.col("key").isNotNull())
    once = valid.select("key", floor_time(F.col("ts"), HOUR_MICROS).alias("hour_start"), "temperature", "part", "seq")
    stuck = F.col("temperature").isin(*STUCK_VALUES)
    return (
        once.distinct()
        .groupBy("key", "hour_start")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count(F.when(stuck, 1)).alias("n_stuck"))
        .where(F.col("n_stuck") > 0)
    )


def sensor_key_variants(readings: DataFrame) -> DataFrame:
    """Sensor keys that name the same sensor in different spellings.

    A key's sensor is the key in composed Unicode form, without surrounding
    spaces, lower-cased and without a trailing diagnostic segment. One row per
    spelling of every sensor that has more than one, with the number of
    distinct records under that spelling (copies are removed on the key and
    log position alone).
    """
    records = readings.where(F.col("key").isNotNull()).select("key", "part", "seq").distinct()
    spellings = records.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"))
    named = spellings.withColumn("sensor", sensor_name(composed_key()))
    sensors = named.groupBy("sensor").agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n_records").alias("n_all"))
    # A spelling without all of its sensor's records isn't the only one. Both sides
    # of the join use the same columns, so the counted spellings are shuffled once.
    return named.join(sensors, "sensor").where("n_records < n_all").select("sensor", "key", "n_records", "n_spellings")
