"""Audits of published results and of input quality.

These jobs check the output of the windowed jobs after the fact: they compare
published maxima with a recomputation from the landed input, remove or compact
repeated publications, count rejects per hour, and find changelog updates that
lower a maximum. Each one is a few aggregates and at most one join of
aggregated tables, so none moves raw input through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.functions.text import strict_int
from heatwindow.functions.time import floor_time, window_bounds
from heatwindow.operators.decode import HEARTBEAT, _decoded_messages, decode_records
from heatwindow.operators.encode import decoded_windowed_records, encode_messages, read_results
from heatwindow.operators.scan import prefix_max, without_copies
from heatwindow.operators.window_max import window_max
from heatwindow.schemas import OK

MATCH = "match"
MISMATCH = "mismatch"
UNREADABLE = "unreadable"
NO_READINGS = "no_readings"

HOUR_MICROS = 3_600_000_000


def _verdict(recomputed, published_low, published_high):
    agrees = (published_low == recomputed) & (published_high == recomputed)
    return (
        F.when(recomputed.isNull(), F.lit(NO_READINGS))
        .when(published_high.isNull(), F.lit(UNREADABLE))
        .when(agrees, F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )


def reconcile_queue_results(
    published: DataFrame, queue_readings: DataFrame, length: str = "5 seconds"
) -> DataFrame:
    """Per published window, the published maxima against a recomputation.

    ``published`` holds distinct result messages of the ``max`` address;
    ``queue_readings`` the decoded input messages (copies may repeat). Each
    publication's text is parsed strictly; the window matches when every
    parsed publication equals the recomputed maximum. Publications with no
    window start cannot be matched and are left out.
    """
    results = read_results(published).where(F.col("window_start").isNotNull())
    value = strict_int(F.col("max_text"))
    per_window = results.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_published"),
        F.max(value).alias("published_max"),
        F.min(value).alias("published_min"),
    )
    recomputed = window_max(queue_readings, length).select(
        "window_start", F.col("max_temperature").alias("recomputed_max")
    )
    joined = per_window.join(recomputed, "window_start", "left")
    verdict = _verdict(F.col("recomputed_max"), F.col("published_min"), F.col("published_max"))
    return joined.select(
        "window_start", "n_published", "published_max", "recomputed_max", verdict.alias("verdict")
    )


def due_windows(queue_readings: DataFrame, length: str = "5 seconds") -> DataFrame:
    """The windows of :func:`~heatwindow.operators.window_max.window_max` that had ended when the last message landed."""
    last = queue_readings.agg(F.max("ts")).first()[0]
    return window_max(queue_readings, length).where(F.col("window_end") <= F.lit(last))


def queue_max_corrections(published: DataFrame, queue_readings: DataFrame, length: str = "5 seconds") -> DataFrame:
    """Messages that put right what consumers of the ``max`` address know about each due window.

    A window's latest publication counts. ``reason`` tells why a message is due:
    ``missing``, ``unreadable`` or ``wrong``. Once these messages have landed, nothing is
    left to correct, so the job can be repeated at any time.
    """
    latest = F.max(F.struct("arrival_ts", "seq", "max_text"))
    known = read_results(published).where("window_start IS NOT NULL").groupBy("window_start").agg(latest.alias("latest"))
    value = strict_int(F.col("latest.max_text"))
    reason = F.when(F.col("latest").isNull(), "missing").when(value.isNull(), UNREADABLE).when(value != F.col("max_temperature"), "wrong")
    checked = due_windows(queue_readings, length).join(known, "window_start", "left").withColumn("reason", reason).where("reason IS NOT NULL")
    return encode_messages(checked, keep=["reason"])


def compact_topic_results(published: DataFrame, length: str = "5000 seconds") -> DataFrame:
    """The latest value of every windowed key of a distinct output-topic log.

    The latest record has the greatest timestamp, then offset, then
    partition; ``n_updates`` counts the key's records.
    """
    decoded = decoded_windowed_records(published, length).where(F.col("status") == OK)
    latest = F.max(F.struct("timestamp", "seq", "part", "max_payload"))
    return decoded.groupBy("key", "window_start", "window_end").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_updates")
    ).select(
        "key",
        "window_start",
        "window_end",
        F.col("latest.max_payload").alias("max_payload"),
        F.col("latest.part").alias("part"),
        F.col("latest.seq").alias("seq"),
        "n_updates",
    )


def reconcile_topic_results(
    published: DataFrame, topic_records: DataFrame, length: str = "5000 seconds", constant_key: str = "temp"
) -> DataFrame:
    """Per compacted windowed key, the published maximum against a recomputation.

    The constant key is recomputed over all readings, any other key over that
    sensor's readings alone. Both groupings come from one pass: each reading
    counts towards the constant key and towards its own key.
    """
    compacted = compact_topic_results(published, length)
    readings = decode_records(topic_records).where(F.col("status") == OK)
    groups = F.array_compact(F.array_distinct(F.array(F.lit(constant_key), F.col("key"))))
    recomputed = (
        readings.select(F.explode(groups).alias("key"), "ts", "temperature")
        .groupBy("key", window_bounds("ts", length).alias("window"))
        .agg(F.max("temperature").alias("recomputed_max"))
        .select("key", F.col("window.start").alias("window_start"), "recomputed_max")
    )
    joined = compacted.join(recomputed, ["key", "window_start"], "left")
    value = strict_int(F.col("max_payload"))
    verdict = _verdict(F.col("recomputed_max"), value, value)
    return joined.select(
        "key",
        "window_start",
        value.alias("published_max"),
        "recomputed_max",
        verdict.alias("verdict"),
    )


def dedupe_queue_results(published: DataFrame) -> DataFrame:
    """Distinct result messages with republished copies removed.

    Messages with the same window start are copies of one result; the one
    with the smallest ``seq`` is kept and ``n_copies`` counts them. Messages
    without a window start cannot be matched and are all kept.
    """
    columns = ["seq", "arrival_ts", "window_start", "body_type", "body_value", "body_data"]
    matched = published.where(F.col("window_start").isNotNull())
    first = F.min(F.struct("seq", "arrival_ts", "body_type", "body_value", "body_data"))
    kept = matched.groupBy("window_start").agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies")).select(
        F.col("first.seq").alias("seq"),
        F.col("first.arrival_ts").alias("arrival_ts"),
        "window_start",
        F.col("first.body_type").alias("body_type"),
        F.col("first.body_value").alias("body_value"),
        F.col("first.body_data").alias("body_data"),
        "n_copies",
    )
    unmatched = published.where(F.col("window_start").isNull()).select(
        *columns, F.lit(1).cast("bigint").alias("n_copies")
    )
    return kept.unionByName(unmatched)


def reject_counts(queue_messages: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Hourly counts of inputs by source and status, heartbeats left out.

    An input landed twice counts once. Copies are identical, so they are
    removed on the hour, status and log position alone: the shuffle carries
    no payloads.
    """
    hour = floor_time(F.col("ts"), HOUR_MICROS).alias("hour_start")
    queue = (
        _decoded_messages(queue_messages)
        .where(~F.coalesce(F.col("body_type") == HEARTBEAT, F.lit(False)))
        .select(F.lit("queue").alias("source"), hour, "status", "part", "seq")
    )
    topic = decode_records(topic_records).select(F.lit("topic").alias("source"), hour, "status", "part", "seq")
    return (
        without_copies(queue.unionByName(topic), "seq", "source", "part")
        .groupBy("source", "hour_start", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def changelog_regressions(
    published: DataFrame, length: str = "5000 seconds", span_micros: int = 1_000_000
) -> DataFrame:
    """Output-topic updates that lower their window's published maximum.

    Updates of a windowed key are ordered by timestamp, offset and partition;
    an update is a regression when its parsed value is below the greatest
    earlier parsed value. The scan is split into chunks of ``span_micros`` of
    record time, so a busy window is spread over many tasks.
    """
    decoded = decoded_windowed_records(published, length).where(F.col("status") == OK)
    parsed = decoded.select(
        "key",
        "window_start",
        "part",
        "seq",
        F.col("timestamp"),
        F.unix_micros("timestamp").alias("time_us"),
        strict_int(F.col("max_payload")).alias("value"),
    ).where(F.col("value").isNotNull())
    scanned = prefix_max(
        parsed,
        F.col("value"),
        by=["key", "window_start"],
        order=["time_us", "seq", "part"],
        position="time_us",
        spans=(span_micros,),
        exclusive=True,
        copies=["seq", "part"],
        name="previous_max",
    )
    return scanned.where(F.col("value") < F.col("previous_max")).select(
        "key", "window_start", "part", "seq", "previous_max", "value"
    )
