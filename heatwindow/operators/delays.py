"""How late queue messages and their results are, to choose the queue job's watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwindow.functions.time import duration_micros, floor_time
from heatwindow.operators.audit import due_windows
from heatwindow.operators.scan import DEFAULT_SPAN, prefix_max
from heatwindow.schemas import OK

# Bits of a message number that count within one run of the lander.
RUN_BITS = 40


def watermark_delay_report(readings: DataFrame, length: str = "5 seconds", span: int = DEFAULT_SPAN) -> DataFrame:
    """What the streaming queue job loses at each watermark delay, in whole seconds.

    A reading is lost when its window had ended by the greatest arrival time before
    it, less the delay. ``n_lost`` counts the lost readings, ``n_missing`` the windows
    that lose all of theirs, ``n_too_low`` the others that lose every reading of their
    maximum. The last row is the smallest delay that loses nothing. Message numbers
    order the messages of one run of the lander.

    Each reading has one smallest delay that saves it, and so has each window, so
    running sums over these delays give all rows in one pass.
    """
    framed = readings.select("seq", F.shiftright("seq", RUN_BITS).alias("run"), F.unix_micros("ts").alias("us"), F.when(F.col("status") == OK, F.col("temperature")).alias("temperature"))
    scanned = prefix_max(framed, F.col("us"), by=["run"], order=["seq"], position="seq", spans=(span, span), exclusive=True, copies=["seq"], name="latest")
    scanned = scanned.where("temperature IS NOT NULL").withColumn("start", F.col("us") - F.pmod("us", F.lit(duration_micros(length))))
    behind = F.col("latest") - F.col("start") - duration_micros(length)
    saved_at = F.when(behind >= 0, F.floor(behind / 1_000_000) + 1).otherwise(0)
    per_delay = scanned.groupBy("start", saved_at.alias("delay")).agg(F.count(F.lit(1)).alias("n"), F.max("temperature").alias("highest"))
    # Of a window's delays, the smallest saves some reading, and the smallest with its maximum saves its result.
    window = Window.partitionBy("start")
    per_delay = per_delay.withColumn("some", F.min("delay").over(window)).withColumn("right", F.min(F.struct(-F.col("highest").cast("long"), "delay")).over(window)["delay"])
    first = (F.col("delay") == F.col("some")).cast("long")
    change = lambda at, lost, some, right: F.struct(at.alias("delay"), lost.alias("lost"), some.alias("some"), right.alias("right"))
    none = F.lit(0).cast("long")
    changes = per_delay.select(F.inline(F.array(
        change(F.col("delay"), F.col("n"), none, none), change(F.col("some"), none, first, none), change(F.col("right"), none, none, first)
    )))
    nothing = readings.sparkSession.range(1).select(F.inline(F.array(change(none, none, none, none))))
    changes = changes.unionByName(nothing).groupBy("delay").agg(F.sum("lost").alias("lost"), F.sum("some").alias("some"), F.sum("right").alias("right"))
    # One row per delay that saves anything, as many as the log is late in seconds at most.
    order = Window.orderBy("delay")
    above = order.rowsBetween(0, Window.unboundedFollowing)
    steps = changes.select(
        "delay", F.coalesce(F.lag("delay").over(order), none).alias("from"), F.lead("delay").over(order).isNull().alias("last"),
        *[F.sum(name).over(above).alias(name) for name in ("lost", "some", "right")],
    ).where("last OR delay > from")
    rows = steps.select("*", F.explode(F.sequence("from", F.col("delay") - F.when(F.col("last"), 0).otherwise(1))).alias("delay_s"))
    loses = (F.col("delay_s") < F.col("delay")).cast("long")
    return rows.select(
        "delay_s", (F.col("lost") * loses).alias("n_lost"), (F.col("some") * loses).alias("n_missing"), ((F.col("right") - F.col("some")) * loses).alias("n_too_low")
    )


def result_latency_report(published: DataFrame, readings: DataFrame, length: str = "5 seconds", limit_ms: int = 5000) -> DataFrame:
    """Per UTC hour, how many due windows were published, and how long after their end.

    A window's delay is that of its first publication. The median and the 95th
    percentile are delays that occurred, the lower ones in between.
    """
    first = published.where("window_start IS NOT NULL").groupBy("window_start").agg(F.min("arrival_ts").alias("arrival"))
    delay = F.expr("(unix_micros(arrival) - unix_micros(window_end) - pmod(unix_micros(arrival) - unix_micros(window_end), 1000)) div 1000")
    windows = due_windows(readings, length).join(first, "window_start", "left").withColumn("delay", delay)
    # An hour has at most as many delays as windows.
    hours = windows.groupBy(floor_time(F.col("window_start"), 3_600_000_000).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_due"), F.count("delay").alias("n_published"), F.count(F.when(F.col("delay") <= limit_ms, 1)).alias("n_in_time"),
        F.sort_array(F.collect_list("delay")).alias("delays"),
    )
    at = lambda place: F.expr(f"get(delays, CAST({place} AS INT) - 1)")
    return hours.select(
        "hour_start", "n_due", "n_published", "n_in_time", at("(n_published + 1) div 2").alias("median_ms"),
        at("(19 * n_published + 19) div 20").alias("p95_ms"), at("n_published").alias("max_ms"),
    )
