"""Running streaming jobs that resume from their checkpoints.

A job is a set of streaming queries started together, each with its own
checkpoint folder under the job's checkpoint. Started again on the same
checkpoint, every query continues from its last committed position with its
open windows and state restored; the sources must be replayable (a landed
folder or a Kafka topic), so a crash loses nothing that was not committed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# The queue job's micro-batch interval.
EVERY_SECOND = {"processingTime": "1 second"}
# Process everything available now, then stop (backfills and tests).
UNTIL_DRAINED = {"availableNow": True}


@dataclass
class Job:
    """Streaming queries that run, and stop, together."""

    queries: list[StreamingQuery] = field(default_factory=list)
    stopping: bool = False

    def await_completion(self, poll: float = 1.0) -> None:
        """Wait until every query ends or a stop is requested, then stop the others.

        The error of a query that fails is raised again.
        """
        running = list(self.queries)
        try:
            while running and not self.stopping:
                running = [query for query in running if not query.awaitTermination(poll)]
        finally:
            self.stop()

    def request_stop(self, *_) -> None:
        """Make ``await_completion`` stop the job soon; safe to call from a signal handler."""
        self.stopping = True

    def stop(self) -> None:
        """Stop every query; committed batches stay committed."""
        for query in self.queries:
            query.stop()


def run_resumable(
    stream: DataFrame,
    checkpoint: str,
    sink: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` on a checkpoint: a new query starts at the source's
    earliest position, a restarted one where the last run committed."""
    writer = stream.writeStream.format(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if path is not None:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or EVERY_SECOND))
    return writer.start()
