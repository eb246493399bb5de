"""Running maxima over ordered groups, split so that no group runs in one task.

A running maximum (a prefix scan) is sequential by nature: each row needs the
maximum of every row before it in its group. A plain window function sends a
whole group to one task, and with a constant key one time window can hold a
third of all rows. :func:`prefix_max` splits each group into chunks of
consecutive positions instead:

1. the maximum of every chunk;
2. for every chunk, the maximum of the chunks before it in its group (a small
   table with one row per chunk; itself split the same way when ``spans`` has
   more levels);
3. the running maximum within each chunk (a window per chunk), combined with the
   carry from step 2 by a join that adaptive execution turns into a broadcast
   once the carry table is measured small.

Step 1 either aggregates before its shuffle and so reads the source on its own, for
fewer columns, or (``one_pass``) takes the last row of each scanned chunk.

The chunk of a row is its ``position`` divided by the span, so chunks follow the
order of ``position``; the order within a chunk is ``order``, whose first
column must be ``position``. A chunk holds at most ``span`` consecutive
positions per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive positions per chunk: with P topic partitions a chunk holds at most
# DEFAULT_SPAN * P rows of one group, and the carry table one row per chunk.
DEFAULT_SPAN = 1 << 12
# Consecutive positions that stay together while copies are looked for: few, so that all tasks get about as many rows.
COPY_SPAN = 1 << 6
# Tasks that look for copies, for each task that reads the log: as many as Spark's shuffle
# writes without sorting, and for larger logs fewer.
SHARES, LEAST_SHARES = 16, 3
UNSORTED = 200


def chunk_of(position: str, span: int) -> Column:
    """The chunk index of the integral column ``position``: floor division by ``span``,
    exact for every bigint (a division through double would round large positions)."""
    return F.expr(f"(`{position}` - pmod(`{position}`, {span})) div {span}")


def without_copies(log: DataFrame, position: str, *by: str, span: int = COPY_SPAN) -> DataFrame:
    """``log``, as it is read, without repeated rows, which have the same ``position`` (and ``by``).

    Rows are brought together by chunks of positions and sorted there, so that copies are
    neighbours. A ``distinct`` would hash whole rows, for several times the memory.

    ``SHARES`` tasks look through what one task reads, up to ``UNSORTED`` tasks in all. More of
    them would cost memory on the reading side: Spark's shuffle then sorts all that a task
    reads instead of writing a file for each of them. Logs so large that a task would hold
    as much without that get ``LEAST_SHARES`` for each task that reads, so that none holds
    more rows when the log grows further.
    """
    chunked = log.withColumn("_chunk", chunk_of(position, span))
    readers = max(1, log.rdd.getNumPartitions())
    dealt = chunked.repartition(max(min(SHARES * readers, UNSORTED), LEAST_SHARES * readers), *by, "_chunk")
    same = Window.partitionBy(position, *(name for name in dealt.columns if name != position)).orderBy(position)
    return dealt.withColumn("_copy", F.lag(F.lit(1)).over(same)).where(F.col("_copy").isNull()).drop("_chunk", "_copy")


def prefix_max(
    frame: DataFrame,
    value: Column,
    *,
    by: list[str],
    order: list[str],
    position: str,
    spans: tuple[int, ...] = (DEFAULT_SPAN,),
    exclusive: bool = False,
    copies: list[str] | None = None,
    one_pass: bool = False,
    name: str = "prefix_max",
) -> DataFrame:
    """Add column ``name``: the greatest ``value`` among the rows of the same ``by``
    group up to each row in ``order`` (before it when ``exclusive``).

    ``value`` may be a struct, compared field by field, so ties can be broken by
    later fields. ``by`` columns must not be null. When ``copies`` is given, a
    row equal to the previous row in these columns is a copy landed twice; it
    is dropped after the scan. Copies must be identical in every column, so
    they are neighbours in ``order`` and do not change the maximum.

    With ``one_pass`` the rows are read and shuffled once. That pays if ``value``
    has all columns that aren't in ``by``, since both steps then need the same.
    """
    level = len(spans)
    chunk, chunk_max, carry, local, copy = (
        f"_chunk{level}",
        f"_chunk_max{level}",
        f"_carry{level}",
        f"_local{level}",
        f"_copy{level}",
    )
    keys = [*by, chunk]
    span, deeper = spans[0], spans[1:]
    framed = frame.withColumn(chunk, chunk_of(position, span))

    within = Window.partitionBy(*keys).orderBy(*order)
    upper = -1 if exclusive else Window.currentRow
    if one_pass:
        # The join below would filter one of its sides by these, and two different sides share no exchange.
        framed = framed.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    # Shuffled before the window's own columns are added: they repeat what the rows hold.
    framed = framed.repartition(*keys)
    scanned = framed.withColumn(local, F.max(value).over(within.rowsBetween(Window.unboundedPreceding, upper)))
    if one_pass:
        last = scanned.withColumn(copy, F.lead(F.lit(1)).over(within)).where(F.col(copy).isNull())
        maxima = last.select(*keys, (F.greatest(F.col(local), value) if exclusive else F.col(local)).alias(chunk_max))
    else:
        maxima = frame.withColumn(chunk, chunk_of(position, span)).groupBy(*keys).agg(F.max(value).alias(chunk_max))
    if copies:
        same = F.lag(F.struct(*copies)).over(within) == F.struct(*copies)
        scanned = scanned.withColumn(copy, F.coalesce(same, F.lit(False)))
        scanned = scanned.where(~F.col(copy)).drop(copy)

    if deeper:
        carried = prefix_max(
            maxima,
            F.col(chunk_max),
            by=by,
            order=[chunk],
            position=chunk,
            spans=deeper,
            exclusive=True,
            name=carry,
        )
    else:
        before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        carried = maxima.withColumn(carry, F.max(chunk_max).over(before))
    carried = carried.select(*keys, carry)

    joined = scanned.join(carried, keys, "left")
    return joined.withColumn(name, F.greatest(F.col(carry), F.col(local))).drop(chunk, carry, local)
