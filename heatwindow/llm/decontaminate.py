"""Verbatim passages of benchmark items in training documents.

The documents are indexed and the benchmark is searched for in them: each shard
of documents gets a suffix array over its words, and every suffix of every
benchmark item is looked up by binary search, which gives all places where its
first ``window`` words stand. From there, a match is followed to its last common word.

Only places where enough words in a row occur in the benchmark at all enter a
suffix array, since no other place can match. The benchmark is written to shared
storage in blocks of about ``BLOCK_BYTES``, which the executors read; each is
compared with all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwindow.llm.storage import file_system, new_folder

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20
#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FOUND = "struct<n_words:long,spans:array<struct<start:long,stop:long>>,matches:array<struct<item:string,item_start:long,doc_start:long,words:long>>>"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORDS).split() if text else []


class Benchmark:
    """The suffixes of benchmark items, as numbers of their words, ready to be looked up."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.names = window, [name for name, _ in items]
        texts = [words(text) for _, text in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        tokens = np.zeros(sum(map(len, texts)) + len(texts) * window + window, np.int64)
        item, start, length, at, begin = [], [], [], [], 0
        for i, text in enumerate(texts):
            tokens[begin : begin + len(text)] = [self.vocabulary[w] for w in text]
            for j in range(max(len(text) - window, 0) + 1 if text else 0):
                item.append(i), start.append(j), at.append(begin + j), length.append(min(window, len(text)))
            begin += len(text) + window
        self.item, self.start, self.length = (np.array(x, np.int64) for x in (item, start, length))
        self.bits = max(1, len(self.vocabulary).bit_length())
        #: Words that one 64-bit key holds.
        self.held = max(1, 63 // self.bits)
        at, run = np.array(at, np.int64), self.length
        #: All items' words, an item's first one, and its number of words, to follow a passage to its end.
        self.tokens, self.sizes = tokens, np.fromiter(map(len, texts), np.int64, len(texts))
        self.begins = np.cumsum(self.sizes + window) - self.sizes - window
        self.low, self.high = self.keys(tokens, at, run, 0), self.keys(tokens, at, run, (1 << self.bits) - 1)
        self.least = int(self.length.min()) if len(at) else 0

    def keys(self, tokens: np.ndarray, at: np.ndarray, run: np.ndarray, fill: int) -> list[np.ndarray]:
        """The ``window`` words from each place, packed into sortable keys; ``fill`` stands behind the first ``run``."""
        keys = []
        for first in range(0, self.window, self.held):
            key = np.zeros(len(at), np.int64)
            for k in range(first, min(first + self.held, self.window)):
                key = key << self.bits | np.where(k < run, tokens[np.minimum(at + k, len(tokens) - 1)], fill)
            keys.append(key)
        return keys


def _below(keys: list[np.ndarray], at: np.ndarray, sought: list[np.ndarray], or_equal: bool) -> np.ndarray:
    """Whether the suffix at each place of the array comes before the sought one."""
    below = np.full(len(at), or_equal)
    for key, wanted in zip(reversed(keys), reversed(sought)):
        below = np.where(key[at] == wanted, below, key[at] < wanted)
    return below


def _search(keys: list[np.ndarray], sought: list[np.ndarray], or_equal: bool) -> np.ndarray:
    """Binary search of all sought suffixes at once."""
    low, high = np.zeros(len(sought[0]), np.int64), np.full(len(sought[0]), len(keys[0]))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        below = _below(keys, middle, [s[open_] for s in sought], or_equal)
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def _within(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range's number and the numbers in it, one after another."""
    times = high - low
    return np.repeat(np.arange(len(low)), times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


class Shard:
    """The texts of a shard as one row of words, and where benchmark suffixes occur in it.

    Equal suffixes have the same range of the suffix array, and different ones of the
    same length share no place. So each place is looked at once for each length, however
    often a text or an item repeats itself.
    """

    def __init__(self, texts: list[bytes | None], benchmark: Benchmark):
        get, self.benchmark = benchmark.vocabulary.get, benchmark
        known = [np.fromiter(map(get, w, repeat(0)), np.int64, len(w)) for w in map(words, texts)]
        self.sizes = np.fromiter(map(len, known), np.int64, len(known))
        end = np.zeros(1, np.int64)
        self.tokens = np.concatenate([x for doc in known for x in (doc, end)] or [end])
        self.begins = np.cumsum(self.sizes + 1) - self.sizes - 1
        gaps = np.where(self.tokens == 0, np.arange(len(self.tokens)), len(self.tokens))
        run = np.minimum.accumulate(gaps[::-1])[::-1] - np.arange(len(self.tokens))
        places = np.flatnonzero(run >= max(benchmark.least, 1)) if len(benchmark.item) else end[:0]
        keys = benchmark.keys(self.tokens, places, run[places], 0)
        order = np.lexsort(keys[::-1])
        self.suffixes, keys = places[order], [key[order] for key in keys]
        self.low, self.high = _search(keys, benchmark.low, False), _search(keys, benchmark.high, True)
        self.found = np.flatnonzero(self.low < self.high)

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """The places where any benchmark suffix occurs, in order, and the length of the longest one there."""
        length = np.zeros(len(self.suffixes), np.int64)
        for size in np.unique(self.benchmark.length[self.found]):
            at = self.found[self.benchmark.length[self.found] == size]
            edges = np.bincount(self.low[at], minlength=len(length) + 1) - np.bincount(self.high[at], minlength=len(length) + 1)
            length[np.cumsum(edges)[:-1] > 0] = size
        order = np.argsort(self.suffixes)
        order = order[length[order] > 0]
        return self.suffixes[order], length[order]

    def shared(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages that a text shares with an item: text, item, both starts, and the number of words."""
        benchmark, found = self.benchmark, self.found
        # A suffix that an item repeats counts once, and so does a place that a text repeats.
        _, once = np.unique(np.stack((benchmark.item[found], self.low[found], self.high[found])), axis=1, return_index=True)
        found = found[once]
        ranges, of_suffix = np.unique(np.stack((self.low[found], self.high[found])), axis=1, return_inverse=True)
        number, at = _within(*ranges)
        at = self.suffixes[at]
        doc = np.searchsorted(self.begins, at, "right") - 1
        order = np.lexsort((at, doc, number))
        number, doc, at = number[order], doc[order], at[order]
        first = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        number, doc, at = number[first], doc[first], at[first]
        of_suffix = of_suffix.reshape(-1)
        suffix, place = _within(np.searchsorted(number, of_suffix), np.searchsorted(number, of_suffix, "right"))
        suffix, doc, at = found[suffix], doc[place], at[place]
        item, start = benchmark.item[suffix], benchmark.start[suffix]
        order = np.lexsort((at, at - start, item, doc))
        before = None
        for d, i, a, b, n in zip(*(x[order].tolist() for x in (doc, item, at, start, benchmark.length[suffix]))):
            line = d, i, a - b
            if before == line and a < stop:
                continue
            left, right = self.tokens[a + n :], benchmark.tokens[benchmark.begins[i] + b + n : benchmark.begins[i] + benchmark.sizes[i]]
            if len(right) and left[0] == right[0]:
                n += int(np.append(left[: len(right)] != right[: len(left)], True).argmax())
            before, stop = line, a + n
            yield d, i, a - int(self.begins[d]), b, n


def _joined(group: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and adjoining spans of each group as one; ``group`` and ``start`` are in order."""
    stop = start + length
    # Spans of later groups lie beyond those of earlier ones, so one running maximum serves all.
    shift = (group - group[:1]) * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + shift)
    new = np.concatenate(([True], (start + shift)[1:] > reach[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return first, start[first], reach[last] - shift[last]


def _search_texts(texts: list[bytes | None], before: list, benchmark: Benchmark) -> Iterator[dict]:
    shard, spans, matches = Shard(texts, benchmark), {}, {}
    sizes = shard.sizes
    if len(shard.found):
        at, length = shard.covered()
        doc = np.searchsorted(shard.begins, at, "right") - 1
        first, start, stop = _joined(doc, at - shard.begins[doc], length)
        for d, a, b in zip(doc[first].tolist(), start.tolist(), stop.tolist()):
            spans.setdefault(d, []).append({"start": a, "stop": b})
        for d, i, a, b, n in shard.shared():
            matches.setdefault(d, []).append({"item": benchmark.names[i], "item_start": b, "doc_start": a, "words": n})
    for i, (size, old) in enumerate(zip(sizes.tolist(), before)):
        all_spans = spans.get(i, [])
        if old and old["spans"]:
            all_spans = sorted(all_spans + old["spans"], key=lambda s: s["start"])
            start = np.array([s["start"] for s in all_spans])
            stop = np.array([s["stop"] for s in all_spans])
            _, start, stop = _joined(np.zeros(len(start), np.int64), start, stop - start)
            all_spans = [{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist())]
        yield {"n_words": size, "spans": all_spans, "matches": (old["matches"] if old else []) + matches.get(i, [])}


def overlap(text: str | Column, benchmark: DataFrame, id: str = "item_id", item_text: str = "text", window: int = 10) -> Column:
    """What each text has in common with the benchmark, as a struct.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased. A passage counts from ``window`` words on, or from the
    whole item where that is shorter. Fields: ``n_words``; ``spans``, the word
    ranges of the text inside any such passage; ``matches``, the common passages of
    text and item with the item's id as text, both starts and their length (a passage
    that either of them repeats, where it first stands). Null
    texts have no words; items without words match nothing; an item without an
    id has the empty id; repeated items are reported under their common id.
    """
    items = benchmark.select(F.coalesce(F.col(id).cast("string"), F.lit("")).alias("id"), F.encode(item_text, "UTF-8").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found, folder = F.lit(None).cast(FOUND), new_folder(benchmark.sparkSession, "benchmark")
    for block in range(blocks):
        path = f"{folder}/{block}"
        items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).write.parquet(path)
        found = _against(path, window)(text, found)
    return found


@lru_cache(maxsize=1)
def _index(path: str, window: int) -> Benchmark:
    """The index of a block, kept for the next tasks of a worker."""
    files, path = file_system(path)
    items = pq.read_table(path, filesystem=files)
    return Benchmark(list(zip(items["id"].to_pylist(), items["text"].to_pylist())), window)


def _against(path: str, window: int):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _index(path, window)
        kind = pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ("matches", pa.list_(pa.struct([("item", pa.string()), ("item_start", pa.int64()), ("doc_start", pa.int64()), ("words", pa.int64())]))),
        ])
        for texts, before in batches:
            texts, found, i = texts.cast(pa.binary()), [], 0
            ends = np.cumsum(np.fromiter((len(x.as_buffer() or b"") if x.is_valid else 0 for x in texts), np.int64, len(texts)))
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + SHARD_BYTES, "right")))
                found += _search_texts(texts.slice(i, j - i).to_pylist(), before.slice(i, j - i).to_pylist(), index)
                i = j
            yield pa.array(found, kind)

    return search


def n_hit(found: str | Column) -> Column:
    """Number of words inside any common passage, from the struct that ``overlap`` gives."""
    spans = found["spans"] if isinstance(found, Column) else F.col(f"{found}.spans")
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that share a passage with the benchmark; options as for ``overlap``."""
    found = docs.select(F.struct("*").alias("doc"), overlap(F.col(text), benchmark, **options).alias("found"))
    return found.where(F.size("found.spans") == 0).select("doc.*")
