"""Reports on single sensors: their days, their hours, and maxima that came from a faulty one.

A sensor's key is spelled in several ways, so its readings are first brought
together under one name. One sensor may send most of the log: neighbouring readings
are then found in chunks of time on every task, and medians from counts per value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwindow.functions.time import duration_micros, floor_time
from heatwindow.operators.scan import prefix_max
from heatwindow.schemas import OK

# A diagnostic segment some producers append to a sensor key: "/diag/" and hex digits.
DIAGNOSTIC_SUFFIX = r"/diag/[0-9a-f]*$"
# Composing changes only keys with characters beyond ASCII.
BEYOND_ASCII = r"[^\x00-\x7F]"
# Most keys beyond ASCII whose composed forms are sent to every task.
BROADCAST_KEYS = 100_000

DAY_MICROS, HOUR_MICROS, MINUTE_MICROS = 86_400_000_000, 3_600_000_000, 60_000_000


@F.pandas_udf(T.StringType())
def composed(keys: pd.Series) -> pd.Series:
    """Keys in composed Unicode form."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k))


def composed_key(key: str = "key") -> Column:
    """A key in composed Unicode form; for tables with one row per key, since it runs Python on keys beyond ASCII."""
    # The last alternative keeps the optimizer from filtering by this column below an aggregate.
    return F.coalesce(composed(F.when(F.col(key).rlike(BEYOND_ASCII), F.col(key))), F.col(key), F.lit(""))


def sensor_name(key: Column) -> Column:
    """The sensor that a composed key names: trimmed, in lower case, without a diagnostic segment at its end."""
    return F.regexp_replace(F.lower(F.trim(key)), DIAGNOSTIC_SUFFIX, "")


def sensor_stem(key: Column) -> Column:
    """The sensor that a composed key names, cut before its first diagnostic segment, whatever follows."""
    return F.trim(F.substring_index(F.lower(key), "/diag/", 1))


def with_sensor(readings: DataFrame, name=sensor_name) -> DataFrame:
    """``readings`` with a key, and the ``sensor`` that it names."""
    # Characters beyond ASCII take more than one byte.
    keys = readings.where(F.octet_length("key") > F.char_length("key")).select("key").distinct()
    forms = keys.select(F.col("key").alias("_key"), composed("key").alias("_composed"))
    if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        forms = F.broadcast(forms)
    named = readings.where(F.col("key").isNotNull()).join(forms, F.col("key") == F.col("_key"), "left")
    return named.withColumn("sensor", name(F.coalesce("_composed", "key"))).drop("_key", "_composed")


def implausible_maxima(readings: DataFrame, length: str = "5000 seconds", tolerance: int = 20) -> DataFrame:
    """Windows whose maximum over all sensors comes from implausible readings alone.

    A reading is implausible when it is more than ``tolerance`` away from its
    sensor's median of that UTC day (the lower one of an even number). ``sensor``,
    ``part`` and ``seq`` are those of the winning reading (the latest among equals);
    ``plausible_max`` is the maximum without implausible readings. Readings without a
    key count as one sensor without a name.
    """
    once = readings.where(F.col("status") == OK).select(
        "key", floor_time(F.col("ts"), DAY_MICROS).alias("day"), floor_time(F.col("ts"), duration_micros(length)).alias("window_start"), "temperature", "seq", "part"
    ).distinct()
    # One row per value of a sensor in a window is all that medians and maxima need.
    values = once.groupBy("key", "day", "window_start", "temperature").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("seq", "part")).alias("latest"))
    values = values.withColumn("sensor", F.when(F.col("key").isNotNull(), sensor_name(composed_key())))
    of_day = Window.partitionBy("sensor", "day")
    up_to = F.sum("n").over(of_day.orderBy("temperature"))
    values = values.withColumn("middle", F.expr("(sum(n) OVER (PARTITION BY sensor, day) + 1) div 2")).withColumn("up_to", up_to)
    median = F.min(F.when(F.col("up_to") >= F.col("middle"), F.col("temperature"))).over(of_day)
    plausible = F.abs(F.col("temperature").cast("long") - F.col("median")) <= tolerance
    windows = values.withColumn("median", median).groupBy("window_start").agg(
        F.max(F.struct("temperature", "latest", "sensor")).alias("won"), F.max(F.when(plausible, F.col("temperature"))).alias("plausible_max")
    )
    return windows.where(F.coalesce(F.col("plausible_max") < F.col("won.temperature"), F.lit(True))).select(
        "window_start", F.col("won.temperature").alias("max_temperature"), "won.latest.part", "won.latest.seq", "won.sensor", "plausible_max"
    )


def sensor_daily_report(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, rejects, range and mean of temperature, and the longest silence.

    ``max_at`` is when the day's maximum was first reached. A silence lies between
    two neighbouring records of the day, usable or not. Each log position counts once.
    """
    records = with_sensor(readings).select("sensor", F.unix_micros("ts").alias("us"), "seq", "part", "status", "temperature")
    records = records.withColumn("day", F.date_from_unix_date(F.floor(F.col("us") / DAY_MICROS).cast("int")))
    scanned = prefix_max(
        records, F.col("us"), by=["sensor", "day"], order=["us", "seq", "part"], position="us",
        spans=(MINUTE_MICROS,), exclusive=True, copies=["seq", "part"], name="before",
    )
    ok = F.col("status") == OK
    first_highest = F.max(F.when(ok, F.struct("temperature", (-F.col("us")).alias("minus_us"))))
    return scanned.groupBy("sensor", "day").agg(
        F.count(F.when(ok, 1)).alias("n_ok"), F.count(F.when(~ok, 1)).alias("n_malformed"),
        F.min(F.when(ok, F.col("temperature"))).alias("min_temperature"), F.max(F.when(ok, F.col("temperature"))).alias("max_temperature"),
        F.avg(F.when(ok, F.col("temperature"))).alias("mean_temperature"), F.timestamp_micros(-first_highest["minus_us"]).alias("max_at"),
        F.expr("max(us - before) div 1000").alias("longest_silence_ms"),
    )


def sensor_hourly_means(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour, the mean and median temperature, weighted by the time that readings hold.

    A reading holds until the sensor's next one, for an hour at most. ``covered_s``
    is the time of the hour in which any reading holds.
    """
    usable = with_sensor(readings.where(F.col("status") == OK), sensor_stem)
    # Backwards in time, the next reading is the greatest one before.
    back = usable.select("sensor", "temperature", *[(-x).alias(name) for x, name in ((F.unix_micros("ts"), "at"), (F.col("seq"), "seq"), (F.col("part"), "part"))])
    scanned = prefix_max(
        back, F.col("at"), by=["sensor"], order=["at", "seq", "part"], position="at",
        spans=(MINUTE_MICROS,), exclusive=True, copies=["seq", "part"], name="next",
    )
    start, hour = -F.col("at"), F.lit(HOUR_MICROS)
    held = scanned.select("sensor", "temperature", start.alias("start"), F.least(-F.col("next"), start + hour).alias("stop"), (start - F.pmod(start, hour)).alias("hour"))
    parts = F.array(
        F.struct(F.col("hour"), (F.least("stop", F.col("hour") + hour) - F.col("start")).alias("us")),
        F.struct((F.col("hour") + hour).alias("hour"), (F.col("stop") - F.col("hour") - hour).alias("us")),
    )
    values = held.select("sensor", "temperature", F.explode(parts).alias("part")).where("part.us > 0")
    values = values.groupBy("sensor", F.col("part.hour").alias("hour"), "temperature").agg(F.sum("part.us").alias("us"))
    of_hour = Window.partitionBy("sensor", "hour")
    values = values.withColumn("up_to", F.sum("us").over(of_hour.orderBy("temperature"))).withColumn("all", F.sum("us").over(of_hour))
    return values.groupBy("sensor", F.timestamp_micros("hour").alias("hour_start")).agg(
        (F.sum("us") / 1_000_000).alias("covered_s"),
        (F.sum(F.col("temperature").cast("long") * F.col("us")) / F.sum("us")).alias("mean_temperature"),
        F.min(F.when(2 * F.col("up_to") >= F.col("all"), F.col("temperature"))).alias("median_temperature"),
    )
