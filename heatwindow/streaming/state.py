"""State of a job between micro-batches, in tables that stay small.

Each micro-batch writes only what it adds, in a folder of its own under the
job's state folder. A retried batch overwrites its folder and reads the same
earlier ones, so a retry gives the same result. Every ``EVERY`` batches the rows
so far are folded into one folder, without those that can't matter any more, and
the next batch deletes the folders that were folded. A job deletes only folders
of its own run: a restart leaves at most ``EVERY`` small ones behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwindow.operators.scan import chunk_of

EVERY = 10
# Consecutive positions that one task puts in order when it looks for ranges.
SPAN = 1 << 12


class StateTable:
    """One table of a job's state."""

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        #: Folders written in this run, with the batch that they reach up to.
        self.made: dict[str, int] = {}
        #: Whether the table started with rows of another job.
        self.begun: bool | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Everything that the batches before ``batch_id`` left."""
        folded = batch_id // EVERY * EVERY
        if self.begun is None:
            self.begun = exists(spark, f"{self.folder}/until=0")
        paths = [f"{self.folder}/until={folded}"] if folded or self.begun else []
        return self._read(spark, paths + [f"{self.folder}/batch={i}" for i in range(folded, batch_id)])

    def through(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` written for this batch alone and read back, to be used more than once; :meth:`drop` deletes them."""
        folder = f"{self.folder}/now={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)

    def drop(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what :meth:`through` wrote for ``batch_id``."""
        _delete(spark, f"{self.folder}/now={batch_id}")

    def begin(self, rows: DataFrame) -> None:
        """Start with ``rows``, as if earlier batches had left them."""
        self._write(rows, f"{self.folder}/until=0", 0)
        self.begun = True

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What ``batch_id`` itself added."""
        return self._read(spark, [f"{self.folder}/batch={batch_id}"])

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if paths:
            return spark.read.schema(self.schema).parquet(*paths)
        # Known to be empty when a query is planned, unlike an empty list of Python rows.
        return spark.range(1).where("false").select(F.from_json(F.lit("{}"), self.schema).alias("_row")).select("_row.*")

    def add(self, rows: DataFrame, batch_id: int, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write what ``batch_id`` adds; ``fold`` reduces the rows when it is time for that."""
        spark = rows.sparkSession
        self._write(rows, f"{self.folder}/batch={batch_id}", batch_id)
        if (batch_id + 1) % EVERY == 0:
            every = self.before(spark, batch_id).unionByName(self.added(spark, batch_id))
            self._write(fold(every), f"{self.folder}/until={batch_id + 1}", batch_id + 1)
        # A retry of this batch still reads what the last fold left, and nothing older.
        for folder in [folder for folder, reaches in self.made.items() if reaches < batch_id // EVERY * EVERY]:
            _delete(spark, folder)
            del self.made[folder]

    def _write(self, rows: DataFrame, folder: str, reaches: int) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self.made[folder] = reaches


class Positions:
    """The log positions that a job has read, as ranges, to recognise records landed again.

    A log without gaps takes one range per partition once a fold has joined those of its batches. ``latest_ms`` is the greatest
    time among a range's records.
    """

    def __init__(self, folder: str, position: str, part: str | None, ts: str):
        self.position, self.ts = position, ts
        self.part = F.col(part).cast("int") if part else F.lit(0)
        self.table = StateTable(folder, "_part int, _first long, _last long, latest_ms long")

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows at positions that no earlier batch has read."""
        seen = merged(self.table.before(rows.sparkSession, batch_id))
        # Ranges are few, so this is a filter by a small broadcast table.
        return rows.join(seen, (self.part == F.col("_part")) & F.col(self.position).between(F.col("_first"), F.col("_last")), "left_anti")

    def add(self, rows: DataFrame, batch_id: int, since_ms: int | None = None) -> None:
        """Remember the positions of ``rows``; on a fold, ranges without a time after ``since_ms`` go."""
        chunks = rows.groupBy(self.part.alias("_part"), chunk_of(self.position, SPAN).alias("_chunk")).agg(
            F.sort_array(F.collect_set(self.position)).alias("_all"), F.max(F.unix_millis(self.ts)).alias("latest_ms")
        )
        edges = lambda step: F.filter("_all", lambda x, i: F.coalesce(F.get("_all", i + step) != x + step, F.lit(True)))
        ranges = chunks.select("_part", F.explode(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))).alias("_range"), "latest_ms")
        ranges = ranges.select("_part", F.col("_range.first").alias("_first"), F.col("_range.last").alias("_last"), "latest_ms")
        recent = F.lit(True) if since_ms is None else F.col("latest_ms") > since_ms
        self.table.add(ranges, batch_id, lambda every: merged(every).where(recent))


def merged(ranges: DataFrame) -> DataFrame:
    """Ranges of positions with overlapping and adjoining ones joined."""
    order = Window.partitionBy("_part").orderBy("_first")
    reach = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("_first") > reach + 1, F.lit(True)).cast("long")
    numbered = ranges.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_part", "_number").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("latest_ms").alias("latest_ms")
    ).drop("_number")


def _path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    files, target = _path(spark, path)
    return files.exists(target)


def committed(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches a stopped query has committed."""
    files, target = _path(spark, f"{checkpoint}/commits")
    names = [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []
    return max((int(name) + 1 for name in names if name.isdigit()), default=0)


def _delete(spark: SparkSession, folder: str) -> None:
    files, target = _path(spark, folder)
    files.delete(target, True)


def refuse_used_destination(spark: SparkSession, checkpoint: str, root: str) -> None:
    """An error when a new checkpoint would overwrite the batches of another run under ``root``."""
    if not exists(spark, f"{checkpoint}/offsets") and exists(spark, f"{root}/batch_id=0"):
        raise ValueError(f"{root} holds the batches of another checkpoint; give a new folder or that checkpoint")
