"""An archive of the topic by day, loaded delivery by delivery.

Each delivery adds files of its own to the days that it has new records for, so
other days stay as they are, and a load that failed can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwindow import operators as ops
from heatwindow.operators.sensors import DAY_MICROS
from heatwindow.schemas import OK
from heatwindow.streaming.state import Positions


class TopicArchive:
    """The archive in a folder: ``readings`` and ``quarantine``, both by delivery and day, and the offsets loaded."""

    def __init__(self, folder: str):
        self.folder = folder
        self.positions = Positions(f"{folder}/offsets", "offset", "partition", "timestamp")

    def load(self, records: DataFrame, delivery: int) -> None:
        """Add the records that no earlier delivery had; deliveries are numbered from 0.

        Readings go under the UTC day of their own time, however late they are, and
        malformed records to the quarantine.
        """
        fresh = self.positions.unseen(records, delivery).distinct().persist()
        day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / DAY_MICROS).cast("int"))
        readings = ops.decode_records(fresh).where(F.col("status") == OK)
        for name, rows in (("readings", readings), ("quarantine", ops.topic_rejects(fresh))):
            rows = rows.withColumn("day", day)
            # A few tasks per day, so that a day gets few files and a busy one isn't one task's work.
            rows.repartition("day", F.pmod("seq", F.lit(8))).write.partitionBy("day").mode("overwrite").parquet(f"{self.folder}/{name}/delivery={delivery}")
        self.positions.add(fresh, delivery)
        fresh.unpersist()

    def read(self, spark: SparkSession, name: str = "readings") -> DataFrame:
        """The archived readings, or the ``quarantine``, with ``delivery`` and ``day``; a filter on ``day`` reads only its files."""
        columns = "key string, part int, seq long, ts timestamp, payload string, temperature int, status string"
        if name == "quarantine":
            columns = "part int, seq long, ts timestamp, key string, value binary, reason string"
        return spark.read.schema(f"{columns}, delivery int, day date").option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}/delivery=*")

    def report(self, spark: SparkSession) -> DataFrame:
        """Per delivery and day with new records, how many were added and quarantined, and the day's total after it."""
        added = self.read(spark).groupBy("delivery", "day").agg(F.count(F.lit(1)).alias("n_added"), F.lit(0).cast("long").alias("n_quarantined"))
        refused = self.read(spark, "quarantine").groupBy("delivery", "day").agg(F.lit(0).cast("long").alias("n_added"), F.count(F.lit(1)).alias("n_quarantined"))
        days = added.unionByName(refused).groupBy("delivery", "day").agg(F.sum("n_added").alias("n_added"), F.sum("n_quarantined").alias("n_quarantined"))
        return days.withColumn("n_total", F.expr("sum(n_added) OVER (PARTITION BY day ORDER BY delivery)"))
