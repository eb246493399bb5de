"""Tables of the distinct chunks of a text and their token ids.

A subword tokenizer that never merges across certain places gives a chunk
between two of them the same ids wherever it stands. Text repeats its words, so
each distinct chunk is segmented once and the ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class ChunkTable(dict):
    """Chunk to its ids, as little-endian bytes.

    ``segment`` gives the ids of a list of chunks, as bytes each. The table
    starts anew once it takes about ``limit`` bytes, which bounds its memory.
    """

    #: What a chunk takes beside its characters and ids: two objects and their places in the table.
    ENTRY = 190

    def __init__(self, segment: Callable[[list[str]], Iterable[bytes]], limit: int = 128 << 20):
        super().__init__()
        self.segment, self.limit, self.size = segment, limit, 0

    def ids(self, rows: list[list[str]]) -> list[bytes]:
        """The joined ids of each row of chunks."""
        if self.size > self.limit:
            self.clear()
            self.size = 0
        # Not difference(self), which goes through the whole table for every call.
        new = [chunk for chunk in set().union(*rows) if chunk not in self]
        found = list(self.segment(new))
        self.update(zip(new, found))
        self.size += len(new) * self.ENTRY + sum(map(len, new)) + sum(map(len, found))
        return [b"".join(map(self.__getitem__, row)) for row in rows]


def slices(texts: list[str], size: int = 1 << 21) -> Iterable[list[str]]:
    """The texts in order, in lists of about ``size`` characters."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def cut(ids: np.ndarray, counts: np.ndarray) -> Iterable[bytes]:
    """The bytes of consecutive runs of ``ids``, of the given lengths."""
    data, ends = ids.tobytes(), (np.cumsum(counts) * ids.itemsize).tolist()
    return (data[a:b] for a, b in zip([0, *ends], ends))
