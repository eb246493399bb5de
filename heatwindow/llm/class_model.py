"""Perplexity of documents under a class-based bigram model.

Words belong to classes; a word's probability is that of its class after the
class before, times that of the word within its class. Exchange clustering
finds first classes: each unit in turn moves to the class where the training text
becomes most probable, until none moves. From there, every word seen OFTEN enough
moves on its own: in each round, Spark counts the classes before and after each
word, and all words move at once to their most probable class, as long as that
makes the training text more probable.

A unit is a common word (a share of ``COMMON`` or more of the training tokens,
so there are at most 1 / COMMON of them) or all rarer words with the same
ending. So every word has a class, also words never seen or too rarely to choose
their own, while the first clustering stays small however large the corpus is. Word counts
are exact for every word and live in tables, never in one task.

Steps: the text is cut into chunks, each with its own vocabulary and its texts
as numbers; one shuffle by word gives every vocabulary the corpus-wide counts;
then the chunks are read to count pairs of units, twice in each round, and to score.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwindow.llm.simhash import LOWER
from heatwindow.llm.storage import materialize, passing

CHUNK_BYTES = 8 << 20
COMMON = 1 / 2000
ENDINGS = 512
CLASSES = 48
SWEEPS = 30
#: Occurrences in training from which a word has a class of its own choice.
OFTEN = 20
ROUNDS = 8
#: Words whose contexts are added up in one task.
BLOCK_WORDS = 4096
#: Contexts that a task gathers from its chunks before it counts them.
GATHERED = 1 << 23
END = b""

CHUNKS = "chunk long, ids array<long>, held array<boolean>, sizes binary, tokens binary, n binary, endings binary, trained long, words array<struct<word:binary,n:int>>"
COUNTED = "ids array<long>, held array<boolean>, sizes binary, tokens binary, counts binary, units binary, numbers binary, types binary, chosen binary"
KINDS = {"sizes": "i4", "tokens": "u4", "counts": "i8", "units": "u2", "numbers": "u4", "types": "i8"}
#: What the classes of a chunk's tokens are found by.
CODED = ["held", "sizes", "tokens", "units", "numbers"]
SCORES = "long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers).tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (id, held, text) as chunks: token numbers, the words they stand for and their training counts."""
    for batch in batches:
        ids, held, texts = batch.columns
        lengths = np.fromiter((len(x.as_buffer() or b"") if x.is_valid else 0 for x in texts), np.int64, len(texts))
        ends, i = np.cumsum(lengths), 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + CHUNK_BYTES, "right")))
            docs = [(*(x or b"").translate(LOWER).split(), END) for x in texts.slice(i, j - i).to_pylist()]
            sizes = np.fromiter(map(len, docs), np.int32, len(docs))
            coded = pa.array(list(chain.from_iterable(docs)), pa.binary()).dictionary_encode()
            words, tokens = coded.dictionary, coded.indices.to_numpy().astype(np.uint32)
            tails = pc.binary_slice(words, -3).dictionary_encode()
            endings = np.array([zlib.crc32(x) % ENDINGS for x in tails.dictionary.to_pylist()], np.uint16)[tails.indices.to_numpy()]
            trained = ~np.repeat(held.slice(i, j - i).to_numpy(zero_copy_only=False).astype(bool), sizes)
            n = np.bincount(tokens[trained], minlength=len(words)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int.from_bytes(os.urandom(8), "little", signed=True)]), pa.array([ids.slice(i, j - i).to_pylist()], pa.list_(pa.int64())),
                    pa.array([held.slice(i, j - i).to_pylist()], pa.list_(pa.bool_())), pa.array([packed(sizes)]), pa.array([packed(tokens)]), pa.array([packed(n)]),
                    pa.array([packed(endings)]), pa.array([n.sum()], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.StructArray.from_arrays([words, pa.array(n)], ["word", "n"])),
                ],
                ["chunk", "ids", "held", "sizes", "tokens", "n", "endings", "trained", "words"],
            )
            i = j


def common_words(words: DataFrame, total: int) -> DataFrame:
    """(word, number) of the common words, numbered from 1; the end of a text has number 0.

    A word with a share of COMMON overall has it in some chunk too, so only such
    words are added up, over all chunks.
    """
    some = words.where((F.col("n") > 0) & (F.col("n") >= COMMON * F.col("trained"))).select("word").distinct()
    often = words.join(F.broadcast(some), "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n"))
    rows = often.where(F.col("n") >= COMMON * total).select("word").collect()
    found = [END, *sorted(bytes(row.word) for row in rows if row.word)]
    return words.sparkSession.createDataFrame([(bytearray(w), i) for i, w in enumerate(found)], "word binary, number int")


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of the units by exchange clustering of their pair counts (before, after).

    The end of a text, unit 0, stays alone in class 0.
    """
    units = len(pairs)
    often = np.argsort(-pairs.sum(0), kind="stable")
    often = often[often > 0]
    own = np.zeros(units, np.int64)
    own[often] = 1 + np.arange(len(often)) % (classes - 1)
    member = np.zeros((units, classes))
    member[np.arange(units), own] = 1
    n = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in often:
            a = own[u]
            after = np.bincount(own, pairs[u], classes)
            before = np.bincount(own, pairs[:, u], classes)
            same = pairs[u, u]
            after[a] -= same
            before[a] -= same
            n[a] -= after
            n[:, a] -= before
            n[a, a] -= same
            row, column, diagonal = n.sum(1) + before, n.sum(0) + after, n.diagonal()
            gain = (_xlogx(n + after) - _xlogx(n)).sum(1) + (_xlogx(n + before[:, None]) - _xlogx(n)).sum(0)
            gain -= _xlogx(diagonal + after) + _xlogx(diagonal + before) - _xlogx(diagonal) - _xlogx(diagonal + after + before + same)
            gain -= _xlogx(row + after.sum() + same) - _xlogx(row) + _xlogx(column + before.sum() + same) - _xlogx(column)
            gain[0] = -np.inf
            b = int(np.argmax(gain))
            b = a if gain[b] <= gain[a] + 1e-9 else b
            n[b] += after
            n[:, b] += before
            n[b, b] += same
            own[u], moved = b, moved + (a != b)
        if not moved:
            break
    return own


class Model:
    """Smoothed log10 probabilities of the class model and of the word counts alone."""

    def __init__(self, n: np.ndarray, kinds: np.ndarray, once: int, twice: int):
        self.total, self.types = int(n.sum()), int(kinds.sum())
        prior = (n.sum(0) + 1) / (n.sum() + CLASSES)
        self.next = np.log10((n + prior) / (n.sum(1, keepdims=True) + 1))
        #: Taken off each word's count, for words not seen in training.
        self.discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        self.size, self.kinds = n.sum(0), kinds

    def word(self, counts: np.ndarray, units: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 of the words' probabilities within their classes; unseen words share one probability."""
        size, kinds = self.size[classes], self.kinds[classes]
        seen = (counts - self.discount) / np.maximum(size, 1)
        unseen = np.where(size > 0, self.discount * kinds / np.maximum(size, 1), 1.0)
        return np.where(units == 0, 0.0, np.log10(np.where(counts > 0, seen, unseen)))

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.types + 1)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Of each chunk its columns: ids as they are, the others as NumPy arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            plain = lambda name, x: x.values if name == "ids" else x.values.to_numpy(zero_copy_only=False).astype(bool)
            yield [unpacked(x.as_py(), KINDS[name]) if name in KINDS else plain(name, x) for name, x in row.items()]


def _before(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token's predecessor; that of a text's first token is the end (0)."""
    before = np.roll(values, 1)
    before[np.cumsum(sizes) - sizes] = 0
    return before


def numbered(parts: int):
    """Numbers the words seen OFTEN from 1, given rows sorted by word of at most ``parts`` tasks; others get 0."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, found = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            word = batch.column("word")
            often = (batch.column("total").to_numpy() >= OFTEN) & pc.not_equal(word, pa.scalar(END, word.type)).to_numpy(zero_copy_only=False)
            new = np.ones(len(word), bool)
            new[1:] = pc.not_equal(word.slice(1), word.slice(0, len(word) - 1)).to_numpy(zero_copy_only=False)
            new[0] = word[0].as_py() != last
            place = found + np.cumsum(new & often)
            last, found = word[-1].as_py(), int(place[-1])
            yield batch.drop_columns("word").append_column("own", pa.array(np.where(often, (place - 1) * parts + task + 1, 0)))

    return number


def likelihood(n: np.ndarray) -> float:
    """What the classes add to the log probability of the training text, by their pair counts."""
    return float(_xlogx(n).sum() - _xlogx(n.sum(0)).sum() - _xlogx(n.sum(1)).sum())


def class_pairs(counted: DataFrame, units: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often each class follows each class in training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CLASSES * CLASSES, np.int64)
        for held, sizes, tokens, own, numbers in _rows(batches):
            value = np.where(numbers > 0, words[numbers], units[own])[tokens]
            n += np.bincount((_before(value, sizes).astype(np.int64) * CLASSES + value)[~np.repeat(held, sizes)], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["at", "n"])

    found = counted.select(CODED).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(CLASSES * CLASSES)
    n[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return n.reshape(CLASSES, CLASSES)


def best_classes(before: np.ndarray, after: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The most probable class of each word by the classes before and after it, given the classes' pair counts."""
    follows = np.log((n + 0.1) / (n.sum(1, keepdims=True) + 0.1 * CLASSES))
    size = n.sum(0)
    gain = before @ follows + after @ follows.T - before.sum(1, keepdims=True) * np.log(np.maximum(size, 1))
    gain[:, size == 0] = -np.inf
    gain[:, 0] = -np.inf
    return gain.argmax(1)


def moved(counted: DataFrame, units: np.ndarray, words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The classes of the numbered words after each has moved to its best one."""
    blocks = -(-len(words) // BLOCK_WORDS)
    width = 2 * CLASSES
    block = (len(words) // blocks + 1) * width
    kind = np.uint32 if blocks * block < 1 << 32 else np.uint64

    def summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        """How often each place occurs, by block; places as distances from the one before."""
        places = np.sort(np.concatenate(gathered))
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        counts, places = np.diff(starts, append=len(places)).astype(np.uint32), places[starts]
        bounds = np.searchsorted(places, np.arange(blocks + 1, dtype=np.uint64) * block)
        present = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[k], bounds[k + 1]) for k in present]
        steps = (np.diff(places[part], prepend=kind(k * block)).astype(np.uint32) for k, part in zip(present, parts))
        return pa.RecordBatch.from_arrays([pa.array(present), pa.array(map(packed, steps), pa.binary()), pa.array([packed(counts[part]) for part in parts], pa.binary())], ["block", "steps", "n"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for held, sizes, tokens, own, numbers in _rows(batches):
            value = np.where(numbers > 0, words[numbers], units[own])[tokens]
            # A numbered word is never a text's last token: that is the end.
            use = np.flatnonzero((numbers > 0)[tokens] & ~np.repeat(held, sizes))
            row = (numbers % blocks).astype(kind) * kind(block) + (numbers // blocks).astype(kind) * kind(width)
            at = row[tokens[use]]
            gathered += [at + _before(value, sizes)[use], at + kind(CLASSES) + value[1:][use]]
            size += 2 * len(use)
            if size >= GATHERED:
                yield summed(gathered)
                gathered, size = [], 0
        if size:
            yield summed(gathered)

    def choose(key: tuple, found: pa.Table) -> pa.Table:
        table = np.zeros(block)
        for steps, count in zip(found.column("steps"), found.column("n")):
            table[np.cumsum(unpacked(steps.as_py(), "u4"), dtype=np.int64)] += unpacked(count.as_py(), "u4")
        table = table.reshape(-1, width)
        seen = np.flatnonzero(table.any(1))
        best = best_classes(table[seen, :CLASSES], table[seen, CLASSES:], n)
        return pa.table({"numbers": [packed((seen * blocks + key[0].as_py()).astype(np.uint32))], "classes": [packed(best.astype(np.uint8))]})

    found = counted.select(CODED).mapInArrow(contexts, "block long, steps binary, n binary").groupBy("block").applyInArrow(choose, "numbers binary, classes binary")
    words = words.copy()
    for numbers, classes in zip(*found.toArrow().columns):
        words[unpacked(numbers.as_py(), "u4")] = unpacked(classes.as_py(), "u1")
    return words


def with_counts(chunks: DataFrame) -> tuple[DataFrame, int]:
    """The chunks with corpus-wide counts, units and numbers of their words; and how many units there are."""
    words = chunks.select("chunk", "trained", F.posexplode("words").alias("place", "of")).select("chunk", "trained", "place", "of.*")
    common = common_words(words, chunks.agg(F.sum("trained")).first()[0] or 0)
    first_ending = common.count()
    units = first_ending + ENDINGS
    of_word = Window.partitionBy("word")
    # At most 1 / COMMON rows are broadcast. A word of one chunk has its count there already.
    totals = (
        words.select("chunk", "place", "word", F.sum("n").over(of_word).alias("total"), (F.min("chunk").over(of_word) == F.col("chunk")).alias("first"), F.count("*").over(of_word).alias("chunks"))
        .join(F.broadcast(common), "word", "left").where(f"chunks > 1 or number is not null or total >= {OFTEN}")
        .select(F.col("chunk").alias("in_chunk"), "place", "total", "first", "number", "word")
    )
    conf = chunks.sparkSession.conf
    parts = max(int(conf.get(f"spark.sql.{x}", None) or 0) for x in ("shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"))
    totals = totals.mapInArrow(numbered(parts), "in_chunk long, place int, total long, first boolean, number int, own long")

    def count(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        """Puts the corpus-wide counts into a chunk; each word's type is counted, or its number and unit listed, in one chunk only."""
        place, total, first, number, chosen = (totals.column(c).to_numpy() for c in ("place", "total", "first", "number", "own"))
        counts = unpacked(chunk.column("n")[0].as_py(), "i4").astype(np.int64)
        counts[place] = total
        new = np.ones(len(counts), bool)
        new[place] = first.astype(bool)
        own = unpacked(chunk.column("endings")[0].as_py(), "u2") + np.uint16(first_ending)
        named = ~np.isnan(number.astype(np.float64))
        own[place[named]] = number[named]
        new &= counts > 0
        numbers = np.zeros(len(counts), np.uint32)
        numbers[place] = chosen
        named = np.flatnonzero(new & (numbers > 0))
        pairs = np.concatenate((numbers[named], own[named].astype(np.uint32)))
        new &= numbers == 0
        types = np.concatenate((np.bincount(own[new], minlength=units), [(counts[new] == 1).sum(), (counts[new] == 2).sum()]))
        out = chunk.select(["ids", "held", "sizes", "tokens"])
        for name, x in (("counts", counts), ("units", own), ("numbers", numbers), ("types", types.astype(np.int64)), ("chosen", pairs)):
            out = out.append_column(name, pa.array([packed(x)]))
        return out

    return materialize(chunks.drop("words", "trained").groupBy("chunk").cogroup(totals.groupBy("in_chunk")).applyInArrow(count, COUNTED), "counted"), units


def score(docs: DataFrame, id: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """log10 probabilities of all texts under a model learned from most of them.

    Texts whose id, as text, has a CRC-32 divisible by ``folds`` are held out of
    training. Tokens are runs of anything but ASCII white space, with A-Z
    lower-cased, and one end per text. Returns (id, held_out, n_tokens, n_known
    (seen in training), train_tokens, base_score (word counts alone, with 0.1
    added to each), score (the class model)). Null and empty texts have the end
    only; a null id counts as the empty text, and so is held out. Every row is
    scored, repeated ones too.
    """
    held = F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % folds == 0
    texts = docs.select(F.col(id).cast("long"), held, F.col(text).cast("binary"))
    with passing(texts.mapInArrow(to_chunks, CHUNKS), "chunks") as chunks:
        counted, units = with_counts(chunks)

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, kinds = np.zeros(units * units, np.int64), np.zeros(units + 2, np.int64)
        for held, sizes, tokens, own, types in _rows(batches):
            value = own[tokens].astype(np.int64)
            pairs += np.bincount((_before(value, sizes) * units + value)[~np.repeat(held, sizes)], minlength=len(pairs))
            kinds += types
        both = np.concatenate((pairs, kinds))
        at = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(both[at])], ["at", "n"])

    found = counted.select("held", "sizes", "tokens", "units", "types").mapInArrow(pair_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(units * units + units + 2, np.int64)
    table[found.column("at").to_numpy()] = found.column("n").to_numpy()
    pairs, types, (once, twice) = table[: units * units].reshape(units, units), table[units * units : -2], table[-2:]
    of_unit = exchange(pairs.astype(np.float64)).astype(np.uint8)

    chosen = [unpacked(x.as_py(), "u4").reshape(2, -1) for x in counted.select("chosen").toArrow().column("chosen")]
    numbers, first_units = np.concatenate(chosen, 1) if chosen else np.zeros((2, 0), np.uint32)
    of_word = np.zeros(int(numbers.max(initial=0)) + 1, np.uint8)
    of_word[numbers] = of_unit[first_units]
    n = class_pairs(counted, of_unit, of_word)
    for _ in range(ROUNDS if len(numbers) else 0):
        next_words = moved(counted, of_unit, of_word, n)
        next_n = class_pairs(counted, of_unit, next_words)
        if likelihood(next_n) <= likelihood(n):
            break
        of_word, n = next_words, next_n
    kinds = np.bincount(of_unit, types, CLASSES) + np.bincount(of_word[numbers], minlength=CLASSES)
    model = Model(n, kinds, int(once), int(twice))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held, sizes, tokens, counts, own, numbers in _rows(batches):
            first = np.cumsum(sizes) - sizes
            of_type = np.where(numbers > 0, of_word[numbers], of_unit[own])
            classes = of_type[tokens]
            total = lambda x: pa.array(np.add.reduceat(x, first))
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(held), pa.array(sizes.astype(np.int64)), total((counts > 0)[tokens].astype(np.int64)),
                    pa.array(np.full(len(ids), model.total)), total(model.base(counts)[tokens]),
                    total(model.word(counts, own, of_type)[tokens] + model.next[_before(classes, sizes), classes]),
                ],
                [id, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return counted.drop("types", "chosen").mapInArrow(scores, f"`{id}` {SCORES}")
