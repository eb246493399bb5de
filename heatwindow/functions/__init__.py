"""Column expressions shared by the jobs: text decoding, time and windowed keys."""

from heatwindow.functions.keys import decode_windowed_key, encode_windowed_key
from heatwindow.functions.text import plain_decimal, strict_int, utf8_bytes, utf8_text
from heatwindow.functions.time import duration, duration_micros, floor_time, window_bounds

__all__ = [
    "decode_windowed_key",
    "duration",
    "duration_micros",
    "encode_windowed_key",
    "floor_time",
    "plain_decimal",
    "strict_int",
    "utf8_bytes",
    "utf8_text",
    "window_bounds",
]
