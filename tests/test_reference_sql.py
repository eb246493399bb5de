"""Every batch query equals its reference SQL, on a regular and on an odd copy of the tables."""

from __future__ import annotations

import pytest

from heatwindow.plans import reference_sql, tables
from tests.compare import assert_same_rows

BATCH_QUERIES = [
    "read_queue",
    "read_topic",
    "decode_messages",
    "queue_rejects",
    "decode_records",
    "topic_rejects",
    "rekey_constant",
    "window_max",
    "window_max_sliding",
    "window_max_offset",
    "encode_messages",
    "queue_max_backfill",
    "queue_late_messages",
    "keyed_window_max",
    "keyed_window_max_5s",
    "sensor_window_max",
    "sensor_window_max_5s",
    "encode_records",
    "running_max",
    "running_max_5s",
    "sensor_running_max",
    "topic_max_backfill",
    "classify_lateness",
    "lateness_summary",
    "read_results",
    "decode_windowed_records",
    "dedupe_queue_results",
    "compact_topic_results",
    "reconcile_queue_results",
    "reconcile_topic_results",
    "changelog_regressions",
    "reject_counts",
    "queue_outages",
    "stuck_readings",
    "sensor_key_variants",
    "implausible_maxima",
    "sensor_daily_report",
    "sensor_hourly_means",
    "watermark_delay_report",
    "queue_read_rate_report",
    "queue_max_corrections",
    "result_latency_report",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    frame = getattr(tables, name)(spark, folder)
    assert_same_rows(frame, folder, getattr(reference_sql, f"{name.upper()}_SQL"))

STREAMING_QUERIES = [
    "final_window_max_stream",
    "final_window_max_sliding_stream",
    "queue_max_job",
    "keyed_window_max_stream",
    "sensor_window_max_stream",
    "stream_running_max",
    "sensor_stream_running_max",
    "topic_max_job",
    "topic_max_job_5s",
    "topic_max_job_update",
    "sensor_topic_max_job",
    "topic_max_job_split",
    "sensor_range_alarms",
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    frame = getattr(tables, name)(spark, folder)
    assert_same_rows(frame, folder, getattr(reference_sql, f"{name.upper()}_SQL"))
