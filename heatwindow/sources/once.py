"""Streams of a landed log with each position once.

A copy can land at any time, so a stream has to remember every position that it
has read. It keeps them as ranges, one row of state per block of positions: a log
without gaps takes a single range per block, however many records that holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 16
RANGES = "first array<long>, last array<long>"


def join_ranges(first: np.ndarray, last: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in order and further positions as joined ranges in order."""
    first, last = np.concatenate((first, new)), np.concatenate((last, new))
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    opens = np.append(True, first[1:] > last[:-1] + 1)
    return first[opens], last[np.append(opens[1:], True)]


def each_once(log: DataFrame, position: str, part: str | None = None) -> DataFrame:
    """A streamed log without the copies of records that it has had before; copies are identical."""
    times = [field.name for field in log.schema if isinstance(field.dataType, T.TimestampType)]
    # Times travel as numbers, which no time zone and no range of dates can change.
    plain = log.withColumns({name: F.unix_micros(name) for name in times} | {"_block": F.shiftright(position, BLOCK.bit_length() - 1)})

    def unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for rows in parts:
            at = rows[position].to_numpy(np.int64)
            before = np.searchsorted(first, at, "right") - 1
            seen = (before >= 0) & (at <= last[before]) if len(first) else np.zeros(len(at), bool)
            rows = rows[~seen & ~rows[position].duplicated().to_numpy()]
            first, last = join_ranges(first, last, rows[position].to_numpy(np.int64))
            yield rows
        state.update((first.tolist(), last.tolist()))

    once = plain.groupBy("_block", *([part] if part else [])).applyInPandasWithState(unseen, plain.schema, RANGES, "append", GroupStateTimeout.NoTimeout)
    return once.withColumns({name: F.timestamp_micros(name) for name in times}).select(*log.columns)
