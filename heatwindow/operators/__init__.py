"""Batch and streaming DataFrame jobs over decoded readings."""

from heatwindow.operators.audit import (
    changelog_regressions,
    compact_topic_results,
    dedupe_queue_results,
    queue_max_corrections,
    reconcile_queue_results,
    reconcile_topic_results,
    reject_counts,
)
from heatwindow.operators.backlog import queue_read_rate_report
from heatwindow.operators.decode import (
    decode_messages,
    decode_records,
    queue_rejects,
    rekey,
    split_rejects,
    topic_rejects,
)
from heatwindow.operators.delays import result_latency_report, watermark_delay_report
from heatwindow.operators.encode import (
    decode_windowed_records,
    encode_messages,
    encode_records,
    read_results,
)
from heatwindow.operators.lateness import classify_lateness, late_messages, lateness_summary
from heatwindow.operators.quality import queue_outages, sensor_key_variants, stuck_readings
from heatwindow.operators.running_max import running_max
from heatwindow.operators.scan import prefix_max
from heatwindow.operators.sensors import implausible_maxima, sensor_daily_report, sensor_hourly_means
from heatwindow.operators.window_max import keyed_window_max, window_max

__all__ = [
    "changelog_regressions",
    "classify_lateness",
    "compact_topic_results",
    "decode_messages",
    "decode_records",
    "decode_windowed_records",
    "dedupe_queue_results",
    "encode_messages",
    "encode_records",
    "implausible_maxima",
    "keyed_window_max",
    "late_messages",
    "lateness_summary",
    "prefix_max",
    "queue_max_corrections",
    "queue_outages",
    "queue_read_rate_report",
    "queue_rejects",
    "read_results",
    "reconcile_queue_results",
    "reconcile_topic_results",
    "rekey",
    "result_latency_report",
    "sensor_daily_report",
    "sensor_hourly_means",
    "sensor_key_variants",
    "reject_counts",
    "running_max",
    "split_rejects",
    "stuck_readings",
    "topic_rejects",
    "watermark_delay_report",
    "window_max",
]
