"""Named queries over a folder of landed tables.

Each function takes a Spark session and a folder that holds the landed logs
as Parquet (``queue_messages``, ``topic_records``, ``max_messages``,
``max_records``) and returns the query's result as a DataFrame. Batch queries
read the whole log; streaming queries read it as a stream to completion and
return what their sinks wrote (see :mod:`heatwindow.plans.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwindow import operators as ops
from heatwindow import sources, streaming
from heatwindow.plans import jobs
from heatwindow.schemas import KEYED_MAX_COLUMNS, RESULT_MESSAGE_COLUMNS, RESULT_RECORD_COLUMNS
from heatwindow.session import new_run_folder
from heatwindow.streaming.resumable import UNTIL_DRAINED, run_resumable

QUEUE = "queue_messages"
TOPIC = "topic_records"
PUBLISHED_MESSAGES = "max_messages"
PUBLISHED_RECORDS = "max_records"


def table_path(folder: str, name: str) -> str:
    """The Parquet file of a landed table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly the Parquet file of a landed table.

    Spark's file stream source reads a folder or a glob, not a single file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _queue(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return sources.read_queue(spark, table_path(folder, QUEUE), distinct=distinct)


def _topic(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return sources.read_topic(spark, root=table_path(folder, TOPIC), distinct=distinct)


def _published_messages(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return sources.read_published(spark, table_path(folder, PUBLISHED_MESSAGES), distinct=distinct)


def _published_records(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return sources.read_topic(
        spark, topic="kafka.max", root=table_path(folder, PUBLISHED_RECORDS), distinct=distinct
    )


# Sources.


def read_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The landed 'temperature' messages, each once, with the fixed schema."""
    return _queue(spark, folder)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landed 'kafka.temperature' records from the earliest offsets, each once."""
    return _topic(spark, folder)


# Decoding and rejects.


def _written(rows: DataFrame, run: str, name: str) -> DataFrame:
    """``rows`` as a table in the run's folder, read back."""
    rows.write.parquet(f"{run}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{run}/{name}")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the distinct queue messages, with a parse status."""
    return ops.decode_messages(_queue(spark, folder))


def queue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct queue messages that carry no usable reading, heartbeats left out."""
    return _written(ops.queue_rejects(_queue(spark, folder)), new_run_folder(spark, "queue_rejects"), "rejects")


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the distinct topic records, with a parse status."""
    return ops.decode_records(_topic(spark, folder))


def topic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topic records whose value is not a valid reading."""
    return _written(ops.topic_rejects(_topic(spark, folder)), new_run_folder(spark, "topic_rejects"), "rejects")


def rekey_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the distinct topic records under the constant key 'temp'."""
    return ops.rekey(ops.decode_records(_topic(spark, folder)))


# Windowed maxima of the queue. A maximum is unchanged by copies, so these
# read the log without the de-duplicating shuffle.


def _queue_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ops.decode_messages(_queue(spark, folder, distinct=False))


def window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum queue temperature per 5-second tumbling window of arrival time."""
    return ops.window_max(_queue_readings(spark, folder), "5 seconds")


def window_max_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum queue temperature per 5-second window sliding by 1 second."""
    return ops.window_max(_queue_readings(spark, folder), "5 seconds", slide="1 second")


def window_max_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum queue temperature per 5-second window shifted 2 seconds from the epoch grid."""
    return ops.window_max(_queue_readings(spark, folder), "5 seconds", offset="2 seconds")


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One 'max' message per 5-second queue window."""
    return ops.encode_messages(ops.window_max(_queue_readings(spark, folder), "5 seconds"))


def queue_max_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The queue job rerun as a batch over the whole log: every window, the last included.

    Rejects and result messages are written to tables of one run, like the job's own.
    """
    run = new_run_folder(spark, "queue_max_backfill")
    _written(ops.queue_rejects(_queue(spark, folder)), run, "rejects")
    return _written(encode_messages(spark, folder), run, "max")


def queue_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid queue readings whose window had closed when they landed."""
    return ops.late_messages(_queue_readings(spark, folder), "5 seconds")


# Windowed maxima and changelogs of the topic.


def _topic_readings(spark: SparkSession, folder: str, constant: bool) -> DataFrame:
    readings = ops.decode_records(_topic(spark, folder, distinct=False))
    return ops.rekey(readings) if constant else readings


def keyed_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5000-second window, the maximum under the constant key with the winning text."""
    return ops.keyed_window_max(_topic_readings(spark, folder, True), "5000 seconds")


def keyed_window_max_5s(spark: SparkSession, folder: str) -> DataFrame:
    """As keyed_window_max with 5-second windows."""
    return ops.keyed_window_max(_topic_readings(spark, folder, True), "5 seconds")


def sensor_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor key and 5000-second window, the maximum with the winning text."""
    return ops.keyed_window_max(_topic_readings(spark, folder, False), "5000 seconds")


def sensor_window_max_5s(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor key and 5-second window, the maximum with the winning text."""
    return ops.keyed_window_max(_topic_readings(spark, folder, False), "5 seconds")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Output-topic records of keyed_window_max."""
    return ops.encode_records(keyed_window_max(spark, folder))


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog under the constant key: every valid record's 5000-second window maximum so far."""
    return ops.running_max(_topic_readings(spark, folder, True), "5000 seconds")


def running_max_5s(spark: SparkSession, folder: str) -> DataFrame:
    """As running_max with 5-second windows."""
    return ops.running_max(_topic_readings(spark, folder, True), "5 seconds")


def sensor_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog per sensor key with 5000-second windows."""
    return ops.running_max(_topic_readings(spark, folder, False), "5000 seconds")


def topic_max_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stored input topic replayed into output-topic records, one per valid record.

    Rejects and records are written to tables of one run, like the job's own.
    """
    run = new_run_folder(spark, "topic_max_backfill")
    _written(ops.topic_rejects(_topic(spark, folder)), run, "rejects")
    sources.write_topic(ops.encode_records(running_max(spark, folder)), root=f"{run}/max")
    return spark.read.parquet(f"{run}/max")


def classify_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct topic record labelled on_time, late or expired within its partition."""
    return ops.classify_lateness(_topic(spark, folder, distinct=False))


def lateness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, the counts of on-time, late and expired records."""
    return ops.lateness_summary(_topic(spark, folder, distinct=False))


# Published results.


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages of the 'max' address as a table of maxima."""
    return ops.read_results(_published_messages(spark, folder))


def decode_windowed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records of the output topic as group key, window and maximum text."""
    return ops.decode_windowed_records(_published_records(spark, folder))


def dedupe_queue_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 'max' address log without republished copies."""
    return _written(ops.dedupe_queue_results(_published_messages(spark, folder)), new_run_folder(spark, "dedupe_queue_results"), "max")


def compact_topic_results(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic compacted to the latest value of every windowed key."""
    return ops.compact_topic_results(_published_records(spark, folder))


def reconcile_queue_results(spark: SparkSession, folder: str) -> DataFrame:
    """Published queue maxima against a recomputation, per window."""
    return ops.reconcile_queue_results(_published_messages(spark, folder), _queue_readings(spark, folder))


def reconcile_topic_results(spark: SparkSession, folder: str) -> DataFrame:
    """Final published topic maxima against a recomputation, per windowed key."""
    return ops.reconcile_topic_results(
        _published_records(spark, folder), _topic(spark, folder, distinct=False)
    )


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Output-topic updates that lower their window's published maximum."""
    return ops.changelog_regressions(_published_records(spark, folder, distinct=False))


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of valid and rejected inputs of the queue and the topic."""
    return ops.reject_counts(_queue(spark, folder, distinct=False), _topic(spark, folder, distinct=False))


# Input availability and sensor health.


def queue_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of a minute or more in the landed queue log."""
    return ops.queue_outages(_queue(spark, folder, distinct=False))


def stuck_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and hour, how many valid readings were stuck fault values."""
    return ops.stuck_readings(ops.decode_records(_topic(spark, folder, distinct=False)))


def sensor_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose key is spelled in more than one way, one row per spelling."""
    return ops.sensor_key_variants(ops.decode_records(_topic(spark, folder, distinct=False)))


def implausible_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Topic windows whose maximum comes from a faulty reading, and the maximum without such readings."""
    return ops.implausible_maxima(ops.decode_records(_topic(spark, folder, distinct=False)))


def sensor_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's day: readings, rejects, temperature range and mean, and longest silence."""
    return ops.sensor_daily_report(ops.decode_records(_topic(spark, folder, distinct=False)))


def sensor_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's mean and median temperature per hour, weighted by time."""
    return ops.sensor_hourly_means(ops.decode_records(_topic(spark, folder, distinct=False)))


# Late and lost results.


def watermark_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and window maxima that the streaming queue job loses at each watermark delay."""
    return ops.watermark_delay_report(_queue_readings(spark, folder))


def queue_read_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the 'temperature' queue fills when the job reads at most so many messages a second."""
    messages = _queue(spark, folder, distinct=False).select("seq", "arrival_ts", "body_type").distinct()
    return ops.queue_read_rate_report(messages)


def queue_max_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The maxima that consumers of 'max' never got or got wrong, written as messages for that address."""
    corrections = ops.queue_max_corrections(_published_messages(spark, folder, distinct=False), _queue_readings(spark, folder))
    return _written(corrections, new_run_folder(spark, "queue_max_corrections"), "max")


def result_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how many maxima reached the 'max' address and how long after their window."""
    return ops.result_latency_report(_published_messages(spark, folder, distinct=False), _queue_readings(spark, folder))


# Streaming queries. Each reads its table as a stream to completion, with a
# checkpoint and sink folders in a fresh run folder under spark.checkpoint.dir,
# and returns what its sink wrote.


def _drain(query) -> None:
    query.awaitTermination()


def _final_windows(spark: SparkSession, folder: str, name: str, slide: str | None) -> DataFrame:
    run = new_run_folder(spark, name)
    messages = sources.read_queue(spark, table_glob(folder, QUEUE), streaming=True, distinct=False)
    windows = streaming.final_window_max(ops.decode_messages(messages), "5 seconds", slide)
    _drain(run_resumable(windows, f"{run}/checkpoint", path=f"{run}/windows", trigger=UNTIL_DRAINED))
    return spark.read.parquet(f"{run}/windows")


def final_window_max_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 5-second queue maxima, each window emitted once when it closes."""
    return _final_windows(spark, folder, "final_window_max_stream", None)


def final_window_max_sliding_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 5-second queue maxima sliding by 1 second, each emitted once when it closes."""
    return _final_windows(spark, folder, "final_window_max_sliding_stream", "1 second")


def _topic_changelog(spark: SparkSession, folder: str, name: str, constant: bool, per_record: bool) -> str:
    run = new_run_folder(spark, name)
    records = sources.read_topic(spark, root=table_glob(folder, TOPIC), streaming=True, distinct=False)
    readings = ops.decode_records(records)
    readings = ops.rekey(readings) if constant else readings
    _drain(streaming.write_changelog(readings, f"{run}/checkpoint", f"{run}/changelog", per_record=per_record, trigger=UNTIL_DRAINED))
    return f"{run}/changelog"


def _changelog_stream(spark: SparkSession, folder: str, name: str, constant: bool) -> DataFrame:
    return streaming.read_changelog(spark, _topic_changelog(spark, folder, name, constant, True)).select(*KEYED_MAX_COLUMNS)


def stream_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-record running maxima under the constant key."""
    return _changelog_stream(spark, folder, "stream_running_max", True)


def sensor_stream_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-record running maxima per sensor key."""
    return _changelog_stream(spark, folder, "sensor_stream_running_max", False)


def _update_stream(spark: SparkSession, folder: str, name: str, constant: bool) -> DataFrame:
    written = _topic_changelog(spark, folder, name, constant, False)
    return streaming.latest_updates(spark, written, ["key", "window_start"]).select(*KEYED_MAX_COLUMNS)


def keyed_window_max_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every window of the constant-key update stream (one-day retention)."""
    return _update_stream(spark, folder, "keyed_window_max_stream", True)


def sensor_window_max_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every window of the per-sensor update stream (one-day retention)."""
    return _update_stream(spark, folder, "sensor_window_max_stream", False)


def sensor_range_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Each time a sensor left the publisher's range of 20 to 24 °C or came back, from the topic as a stream."""
    run = new_run_folder(spark, "sensor_range_alarms")
    records = sources.read_topic(spark, root=table_glob(folder, TOPIC), streaming=True, distinct=False)
    _drain(streaming.write_alarms(ops.decode_records(records), f"{run}/checkpoint", f"{run}/alarms", trigger=UNTIL_DRAINED))
    return spark.read.parquet(f"{run}/alarms").drop("batch_id")


def queue_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """The queue job run to completion: the messages it published on 'max'."""
    run = new_run_folder(spark, "queue_max_job")
    job = jobs.queue_pipeline(
        spark,
        table_glob(folder, QUEUE),
        f"{run}/checkpoint",
        rejects=f"{run}/rejects",
        destination=f"{run}/max",
        trigger=UNTIL_DRAINED,
    )
    job.await_completion()
    return spark.read.parquet(f"{run}/max").select(*RESULT_MESSAGE_COLUMNS)


def _topic_job(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    run = new_run_folder(spark, name)
    job = jobs.topic_pipeline(
        spark,
        f"{run}/checkpoint",
        rejects=f"{run}/rejects",
        source=table_glob(folder, TOPIC),
        destination=f"{run}/max",
        trigger=UNTIL_DRAINED,
        **options,
    )
    job.await_completion()
    if options.get("per_record", True):
        return spark.read.parquet(f"{run}/max").select(*RESULT_RECORD_COLUMNS)
    return streaming.latest_updates(spark, f"{run}/max", ["key"]).select(*RESULT_RECORD_COLUMNS)


def topic_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-record topic job under key 'temp' run to completion: its output records."""
    return _topic_job(spark, folder, "topic_max_job")


def topic_max_job_5s(spark: SparkSession, folder: str) -> DataFrame:
    """The per-record topic job with 5-second windows."""
    return _topic_job(spark, folder, "topic_max_job_5s", length="5 seconds")


def topic_max_job_update(spark: SparkSession, folder: str) -> DataFrame:
    """The topic job in update mode: the last update of every windowed key."""
    return _topic_job(spark, folder, "topic_max_job_update", per_record=False)


def topic_max_job_split(spark: SparkSession, folder: str) -> DataFrame:
    """The per-record topic job under key 'temp' with one landed file per micro-batch."""
    return _topic_job(spark, folder, "topic_max_job_split", files_per_trigger=1)


def sensor_topic_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-record topic job grouped by each record's own sensor key."""
    return _topic_job(spark, folder, "sensor_topic_max_job", constant_key=None)
