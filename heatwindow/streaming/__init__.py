"""Structured Streaming jobs: final windows, per-record changelogs, update streams, restarts."""

from heatwindow.streaming.alarms import write_alarms
from heatwindow.streaming.final_window import final_window_max
from heatwindow.streaming.resumable import Job, run_resumable

__all__ = [
    "Job",
    "final_window_max",
    "run_resumable",
    "write_alarms",
]
