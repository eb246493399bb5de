"""How far the queue fills at each read rate, to choose the queue job's rate limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from heatwindow.operators.scan import chunk_of

# Seconds per chunk: about four and a half hours.
DEFAULT_SPAN = 1 << 14


def waiting(seconds: np.ndarray, counts: np.ndarray, size: int, before: np.ndarray) -> Iterator[np.ndarray]:
    """Messages left waiting by the seconds of a chunk, for each rate from 1 on.

    ``counts`` arrive in ``seconds`` of the ``size`` that the chunk has; ``before`` is
    what the chunk before left at each rate, without zeros. Ends with the first rate that
    leaves none. Seconds that leave none at one rate leave none at higher ones, so each
    rate looks only at those that still matter; the last value is that of the last second.
    """
    arrivals = np.zeros(size, np.int64)
    arrivals[seconds] = counts
    rate, left = 0, np.ones(1)
    while left.any():
        rate += 1
        total = np.cumsum(arrivals - rate) + (before[rate - 1] if rate <= len(before) else 0)
        left = total - np.minimum(np.minimum.accumulate(total), 0)
        yield left
        # The second after a busy stretch empties the queue before the next one begins.
        needed = left > 0
        needed[1:] |= needed[:-1].copy()
        needed[[0, -1]] = True
        arrivals = arrivals[needed]


@F.pandas_udf(ArrayType(LongType()))
def _left_over(seconds: pd.Series, counts: pd.Series, size: pd.Series) -> pd.Series:
    """What each chunk leaves at rates from 1 on, if it starts with an empty queue."""
    ends = ([int(left[-1]) for left in waiting(s, n, k, ())] for s, n, k in zip(seconds, counts, size))
    return pd.Series([[n for n in end if n] for end in ends])


def _by_rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            found = [(int(left.max()), int((left > 0).sum()), int(left[-1])) for left in waiting(row.seconds, row.counts, row.size_s, row.before)]
            rows = pd.DataFrame(found, columns=["max_waiting", "n_seconds", "end_waiting"])
            yield rows.assign(rate=range(1, len(rows) + 1), end_waiting=rows["end_waiting"] * row.is_last)


def queue_read_rate_report(messages: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """How many messages wait when a job takes at most ``rate`` of them a second.

    One row per whole rate from 1 to the smallest that never leaves a message waiting:
    ``max_waiting``, the most that any second leaves; ``n_seconds``, the seconds that leave
    any; ``end_waiting``, what the last second leaves. Heartbeats don't count, unusable
    messages do, and those without an arrival time don't. No messages give no rows.

    A second's queue depends on the one before, so time is cut into chunks of ``span``
    seconds. Each is played from an empty queue first; what it leaves then and the
    messages it receives tell what the chunks hand on, and with that each is played again.
    """
    second = F.expr("(unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 1000000)) div 1000000")
    arrivals = messages.where(~F.col("body_type").eqNullSafe("heartbeat")).groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    filled = arrivals.groupBy(chunk_of("second", span).alias("chunk")).agg(
        F.collect_list(F.struct(F.pmod("second", F.lit(span)).alias("at"), "n")).alias("arrivals"), F.sum("n").alias("total")
    ).where("chunk IS NOT NULL")
    # Chunks without messages count too, while the queue is still emptying.
    # With all columns in use, the range comes from the same shuffled rows as the chunks, not from a second scan.
    taken = F.when((F.col("total") > 0) & (F.size("arrivals") > 0), F.col("chunk"))
    ends = filled.agg(F.min(taken).alias("first"), F.max(taken).alias("last")).where("first IS NOT NULL")
    every = ends.select(F.explode(F.sequence("first", "last")).alias("chunk"), (F.col("chunk") == F.col("last")).alias("is_last"))
    none = F.array().cast("array<bigint>")
    chunks = every.join(filled, "chunk", "left").select(
        "chunk", "is_last", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("arrivals.at", none).alias("seconds"), F.coalesce("arrivals.n", none).alias("counts"),
        F.when(F.col("is_last"), F.array_max("arrivals.at") + 1).otherwise(span).alias("size_s"),
    )
    # One row per chunk and rate at which any chunk so far has left messages.
    alone = chunks.select("chunk", "total", _left_over("seconds", "counts", "size_s").alias("left"))
    alone = alone.withColumn("rates", F.max(F.size("left")).over(Window.orderBy("chunk"))).where("rates > 0")
    alone = alone.select("chunk", "total", "left", F.explode(F.sequence(F.lit(1), "rates")).alias("rate"))
    order = Window.partitionBy("rate").orderBy("chunk")
    alone = alone.withColumn("net", F.sum(F.col("total") - F.col("rate") * span).over(order))
    left = F.col("net") + F.max(F.coalesce(F.get("left", F.col("rate") - 1), F.lit(0)) - F.col("net")).over(order)
    handed = alone.select((F.col("chunk") + 1).alias("chunk"), "rate", left.alias("n")).where("n > 0")
    handed = handed.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("rate", "n")))["n"].alias("before"))
    played = chunks.join(handed, "chunk", "left").withColumn("before", F.coalesce("before", none))
    rows = played.mapInPandas(_by_rate, "rate bigint, max_waiting bigint, n_seconds bigint, end_waiting bigint")
    return rows.groupBy("rate").agg(*[how(name).alias(name) for how, name in ((F.max, "max_waiting"), (F.sum, "n_seconds"), (F.max, "end_waiting"))])
