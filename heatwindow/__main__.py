"""Command line: run the queue job, the topic job, or a named query.

    spark-submit --py-files heatwindow.zip -m heatwindow queue-job \\
        --source /landing/temperature --checkpoint /shared/ck/queue \\
        --rejects /tables/queue_rejects --destination /landing/max
    python -m heatwindow topic-job --source /landing/kafka.temperature ...
    python -m heatwindow query running_max /landing /tables/running_max

Jobs run until stopped (a micro-batch every second) or, with
``--until-drained``, until everything landed so far is processed.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import SparkSession

from heatwindow.plans import jobs, tables
from heatwindow.streaming.resumable import EVERY_SECOND, UNTIL_DRAINED


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatwindow", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    queue = commands.add_parser("queue-job", help="maximum per closed window of the queue, published on 'max'")
    queue.add_argument("--source", required=True, help="landing folder or glob of the 'temperature' address")
    queue.add_argument("--checkpoint", required=True)
    queue.add_argument("--rejects", required=True)
    queue.add_argument("--destination", required=True, help="landing folder of the 'max' address")
    queue.add_argument("--length", default="5 seconds")
    queue.add_argument("--delay", default="0 seconds", help="watermark delay before a window closes")
    queue.add_argument("--until-drained", action="store_true")

    topic = commands.add_parser("topic-job", help="windowed maxima of the topic, written to 'kafka.max'")
    topic.add_argument("--source", help="landed folder or glob of 'kafka.temperature'")
    topic.add_argument("--servers", help="Kafka bootstrap servers to read from")
    topic.add_argument("--checkpoint", required=True)
    topic.add_argument("--rejects", required=True)
    topic.add_argument("--destination", help="folder for the output records")
    topic.add_argument("--destination-servers", help="Kafka bootstrap servers to write to")
    topic.add_argument("--updates", action="store_true", help="one update per changed window per micro-batch")
    topic.add_argument("--per-sensor", action="store_true", help="group by each record's own key")
    topic.add_argument("--length", default="5000 seconds")
    topic.add_argument("--retention", default="1 day")
    topic.add_argument("--until-drained", action="store_true")

    for job in (queue, topic):
        job.add_argument("--files-per-trigger", type=int, help="most landed files in one micro-batch")
    topic.add_argument("--offsets-per-trigger", type=int, help="most Kafka records in one micro-batch")

    query = commands.add_parser("query", help="run a named batch query and write its result as Parquet")
    query.add_argument("name")
    query.add_argument("folder", help="folder of landed tables")
    query.add_argument("output")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run one command; the session comes from ``spark-submit`` or is created here."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"heatwindow {args.command}").getOrCreate()
    if args.command == "query":
        getattr(tables, args.name)(spark, args.folder).write.mode("errorifexists").parquet(args.output)
        return
    trigger = UNTIL_DRAINED if args.until_drained else EVERY_SECOND
    if args.command == "queue-job":
        job = jobs.queue_pipeline(
            spark, args.source, args.checkpoint, args.rejects, destination=args.destination,
            length=args.length, delay=args.delay, trigger=trigger, files_per_trigger=args.files_per_trigger,
        )
    else:
        job = jobs.topic_pipeline(
            spark, args.checkpoint, args.rejects, source=args.source, servers=args.servers,
            destination=args.destination, destination_servers=args.destination_servers,
            per_record=not args.updates, files_per_trigger=args.files_per_trigger, offsets_per_trigger=args.offsets_per_trigger,
            constant_key=None if args.per_sensor else "temp",
            length=args.length, retention=args.retention, trigger=trigger,
        )
    # Committed batches stay; the next start on this checkpoint goes on after them.
    signal.signal(signal.SIGTERM, job.request_stop)
    job.await_completion()


if __name__ == "__main__":
    main()
