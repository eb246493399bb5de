"""Alarms of sensors that leave their usual range, and their return, from a stream.

Each micro-batch compares a sensor's readings with each other and with the last
one of earlier batches, which the job keeps per sensor and log partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwindow.operators.scan import DEFAULT_SPAN, prefix_max
from heatwindow.operators.sensors import sensor_stem, with_sensor
from heatwindow.schemas import OK
from heatwindow.streaming.state import StateTable, refuse_used_destination

GROUP = ["part", "sensor"]
# In this order the greatest reading so far is the last one taken: a reading is taken if none before it is newer.
LATEST = ["us", "seq", "state"]


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.max(F.struct(*LATEST)).alias("_latest")).select(*GROUP, "_latest.*")


def write_alarms(
    readings: DataFrame, checkpoint: str, root: str, low: int = 20, high: int = 24, span: int = DEFAULT_SPAN, trigger: dict | None = None
) -> StreamingQuery:
    """Append one row to ``root/batch_id=N`` for each reading that changes its sensor's state.

    A reading is ``low`` below ``low``, ``high`` above ``high``, else ``normal``; a sensor
    starts as ``normal``. Readings are taken in log order within a partition; one that
    is older than the latest taken is skipped, and so is one landed again. Offsets of
    a partition have to arrive in order.
    """
    refuse_used_destination(readings.sparkSession, checkpoint, root)
    known = StateTable(f"{checkpoint}/job-state/sensors", "part int, sensor string, seq long, us long, state string")

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = F.when(F.col("temperature") < low, "low").when(F.col("temperature") > high, "high").otherwise("normal")
        rows = with_sensor(batch, sensor_stem).where(F.col("status") == OK)
        rows = rows.select(*GROUP, F.unix_micros("ts").alias("us"), "seq", state.alias("state"), "temperature")
        scanned = prefix_max(
            rows, F.struct(*LATEST, "temperature"), by=GROUP, order=["seq"], position="seq", spans=(span,), exclusive=True, copies=["seq"], one_pass=True, name="before"
        )
        last = _latest(known.before(batch.sparkSession, batch_id)).select(*GROUP, F.struct(*LATEST, F.lit(None).cast("int").alias("temperature")).alias("last"))
        compared = scanned.join(last, GROUP, "left").where("last IS NULL OR seq > last.seq").withColumn("previous", F.greatest("before", "last"))
        taken = compared.where("previous IS NULL OR us >= previous.us").select(
            *GROUP, *LATEST, "temperature", F.coalesce("previous.state", F.lit("normal")).alias("previous_state")
        ).persist()
        alarms = taken.where("state <> previous_state").select("part", "seq", "sensor", F.timestamp_micros("us").alias("ts"), "temperature", "previous_state", "state")
        alarms.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        known.add(_latest(taken), batch_id, _latest)
        taken.unpersist()

    writer = readings.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(apply).start()
