"""Window maxima emitted once, when their window closes.

The watermark is the greatest arrival time seen minus ``delay``; a window is
final once its end is at or before the watermark. Append mode then emits it
once and drops its state, and a message whose window has already closed is
dropped as late. Every message advances the watermark, heartbeats and
rejects included, so the readings passed in must not be filtered first:
:func:`heatwindow.operators.window_max` ignores non-``ok`` rows inside the
aggregate instead. Empty windows emit nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatwindow.operators.window_max import window_max


def final_window_max(
    readings: DataFrame,
    length: str = "5 seconds",
    slide: str | None = None,
    delay: str = "0 seconds",
    offset: str | None = None,
) -> DataFrame:
    """Streaming :func:`~heatwindow.operators.window_max` for append mode, closed by a watermark on ``ts``."""
    return window_max(readings.withWatermark("ts", delay), length, slide, offset)
