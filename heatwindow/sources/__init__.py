"""Readers and writers of landed queue and topic logs."""

from heatwindow.sources.queue import read_published, read_queue, write_queue
from heatwindow.sources.topic import read_topic, write_topic

__all__ = ["read_published", "read_queue", "read_topic", "write_queue", "write_topic"]
