"""Token ids in compact binary files, for training loaders.

Documents are tokenised in the order of their ids and written to shards. A
shard stores its ids in blocks of ``BLOCK`` as patched frames of reference: the
block's smallest id is subtracted, the rest is packed at a width that suits the
``PERCENTILE`` smallest, and larger ones are patched in from an exception list.
An index of block starts lets a reader fetch any range of ids.

Layout of a shard, little-endian throughout, every part aligned to 4 bytes:

    blocks      base u32, width u16, exceptions u16, packed ids u32[BLOCK * width / 32],
                exception places u16[] (padded to an even number), their values u32[]
    index       start of each block u64[], in bytes
    documents   id i64[], number of ids u32[], whether the id is null u8[]
    footer      ids u64, blocks u64, documents u64, start of the index u64, magic 8 bytes
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatwindow.llm.chunks import ChunkTable, cut, slices
from heatwindow.llm.storage import file_system, materialize, spread

BLOCK = 512
PERCENTILE = 90
MAGIC = b"PFORIDS1"
FOOTER = np.dtype([("ids", "<u8"), ("blocks", "<u8"), ("docs", "<u8"), ("index", "<u8"), ("magic", "S8")])
SHARD_BYTES = 64 << 20
RUN = 1 << 20
CHUNK = re.compile(r" ?[^\W_]+|\s*(?:[^\w\s]+|_+)*[^\W_]*")
#: The same matches in texts without an underscore, found faster.
PLAIN_CHUNK = re.compile(r" ?\w+|\s*[^\w\s]*\w*")
#: Separators that Python takes for white space and byte-level tokenizers for symbols.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of 32-bit words."""
    lanes = values.reshape(-1, 32).T.astype(np.uint64, order="C")
    words = np.zeros((width + 2, lanes.shape[1]), np.uint64)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        bits = lanes[i] << np.uint64(shift)
        words[word] |= bits & np.uint64(0xFFFFFFFF)
        words[word + 1] |= bits >> np.uint64(32)
    return words[:width].T.astype("<u4", order="C").reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    if not width:
        return np.zeros((len(words), BLOCK), np.uint32)
    lanes = words.reshape(-1, width).T.astype(np.uint64, order="C")
    values = np.empty((32, lanes.shape[1]), np.uint32)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        bits = lanes[word] >> np.uint64(shift)
        if shift + width > 32:
            bits = bits | lanes[word + 1] << np.uint64(32 - shift)
        values[i] = bits & np.uint64((1 << width) - 1)
    return values.T.reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids``, the last one filled up with its last id."""
    rows = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK).astype(np.uint32)
    base = rows.min(1)
    rest = rows - base[:, None]
    usual = np.partition(rest, BLOCK * PERCENTILE // 100, 1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(usual.astype(np.float64))[1]
    blocks = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        limit = (1 << width) - 1
        part = rest[at]
        row, places = np.nonzero(part > limit)
        patches = np.bincount(row, minlength=len(at))
        heads = np.stack((base[at], width | patches << 16), 1).astype("<u4")
        packed = cut(pack(part & np.uint32(limit), width).reshape(-1), np.full(len(at), BLOCK * width // 32))
        parts = (cut(heads.reshape(-1), np.full(len(at), 2)), packed, cut(places.astype("<u2"), patches), cut(part[row, places].astype("<u4"), patches))
        for i, head, words, where, values in zip(at.tolist(), *parts):
            blocks[i] = b"".join((head, words, where, b"\0" * (len(where) % 4), values))
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    words = np.frombuffer(data, "<u4", len(data) // 4)
    starts = starts // 4
    base, widths, patches = words[starts], words[starts + 1] & 0xFFFF, words[starts + 1] >> 16
    ids = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        size = BLOCK * width // 32
        ids[at] = unpack(words[starts[at][:, None] + 2 + np.arange(size)], width)
        for i in at[patches[at] > 0].tolist():
            n, first = int(patches[i]), int(starts[i]) + 2 + size
            places = words[first : first + (n + 1) // 2].view("<u2")[:n]
            ids[i, places] = words[first + (n + 1) // 2 : first + (n + 1) // 2 + n]
    return (ids + base[:, None]).reshape(-1)


class Writer:
    """Writes one shard; keeps at most about RUN ids in memory."""

    def __init__(self, stream):
        self.stream, self.held, self.size = stream, [], 0
        self.starts, self.docs, self.at, self.total = [], [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= RUN:
            ids = np.concatenate(self.held)
            whole = len(ids) - len(ids) % BLOCK
            self._write(ids[:whole])
            self.held, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        for block in encode_blocks(ids) if len(ids) else ():
            self.starts.append(self.at)
            self.at += self.stream.write(block)

    def close(self) -> None:
        self._write(np.concatenate(self.held) if self.held else np.empty(0, np.uint32))
        self.stream.write(np.array(self.starts, "<u8").tobytes())
        self.stream.write(np.array([d or 0 for d, _ in self.docs], "<i8").tobytes())
        self.stream.write(np.array([n for _, n in self.docs], "<u4").tobytes())
        self.stream.write(np.array([d is None for d, _ in self.docs], "u1").tobytes())
        self.stream.write(np.array([(self.total, len(self.starts), len(self.docs), self.at, MAGIC)], FOOTER).tobytes())
        self.stream.close()


class Shard:
    """Reads a shard: its documents, and any range of its ids."""

    def __init__(self, file):
        self.file = file
        file.seek(file.size() - FOOTER.itemsize)
        footer = np.frombuffer(file.read(), FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError("not a shard of token ids, or cut short")
        self.total, self.end, docs = int(footer["ids"]), int(footer["index"]), int(footer["docs"])
        file.seek(self.end)
        self.starts = np.frombuffer(file.read(8 * int(footer["blocks"])), "<u8").astype(np.int64)
        self.doc_ids = np.frombuffer(file.read(8 * docs), "<i8")
        self.counts = np.frombuffer(file.read(4 * docs), "<u4").astype(np.int64)
        self.null = np.frombuffer(file.read(docs), "u1").astype(bool)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, reading only their blocks."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        begin = int(self.starts[first])
        end = int(self.starts[last]) if last < len(self.starts) else self.end
        self.file.seek(begin)
        ids = decode_blocks(self.file.read(end - begin), self.starts[first:last] - begin)
        return ids[start - first * BLOCK : stop - first * BLOCK]


def encoder(tokenizer: Tokenizer):
    """A function from a list of texts to their ids, as little-endian 32-bit bytes each.

    Byte-level BPE never merges from a letter or digit into a symbol, nor from
    either into white space. Texts are cut there, and each distinct chunk is
    segmented once; new ones that start with a space are encoded as one text and
    told apart by the bytes that their tokens cover. Other kinds of tokenizer,
    and texts with special tokens or separators, are encoded whole.
    """
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)
    special = [*SEPARATORS, *(t.content for t in tokenizer.get_added_tokens_decoder().values())]
    by_chunks = type(tokenizer.pre_tokenizer).__name__ == "ByteLevel" and tokenizer.normalizer is None

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def segment(chunks: list[str]) -> Iterator[bytes]:
        inner = [i for i, x in enumerate(chunks) if x[:1] == " " and x[1:2].strip()]
        first = sorted(set(range(len(chunks))).difference(inner))
        found = dict(zip(first, whole([chunks[i] for i in first])))
        for k in range(0, len(inner), 256):
            part = inner[k : k + 256]
            ids = np.array(tokenizer.encode_batch_fast(["".join(chunks[i] for i in part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum([len(chunks[i].encode()) for i in part])) + 1
            found.update(zip(part, cut(ids, np.diff(ends, prepend=0))))
        return (found[i] for i in range(len(chunks)))

    table = ChunkTable(segment)

    def encode(texts: list[str]) -> list[bytes]:
        if not by_chunks or any(s in text for s in special for text in texts):
            return whole(texts)
        return table.ids([(CHUNK if "_" in text else PLAIN_CHUNK).findall(text) for text in texts])

    return encode


@lru_cache(maxsize=1)
def kept_encoder(definition: str):
    """``encoder`` of a tokenizer's definition, kept with its filled table for the next tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return encoder(Tokenizer.from_str(definition))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | Path, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenises ``docs`` into shards in ``folder``, in ascending order of id.

    Each document is followed by ``end_id``; null texts are empty. Null ids
    come first; rows of equal id are all kept, in the order of a hash of their
    text. A shard takes about SHARD_BYTES of text. Returns one row per shard:
    ``path``, ``docs``, ``ids`` and ``start``, the number of ids in the shards
    before it. Files of failed attempts are in no row.
    """
    spark, definition = docs.sparkSession, Path(tokenizer).read_text()
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(size // SHARD_BYTES + 1, "id", "tie").sortWithinPartitions("id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = file_system(folder)
        files.create_dir(at, recursive=True)
        encode, writer, end, first = kept_encoder(definition), None, np.array([end_id], np.uint32), None
        for batch in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
            if ids and writer is None:
                first, name = (ids[0], batch.column(2)[0].as_py()), f"{uuid.uuid4().hex}.ids"
                writer = Writer(files.open_output_stream(f"{at}/{name}"))
            found = (x for part in slices(texts) for x in encode(part))
            for doc_id, x in zip(ids, found):
                writer.add(doc_id, np.concatenate((np.frombuffer(x, "<u4"), end)))
        if writer is not None:
            writer.close()
            row = {"path": f"{folder}/{name}", "first": first[0], "tie": first[1], "docs": len(writer.docs), "ids": writer.total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), ("first", pa.int64()), ("tie", pa.int64()), ("docs", pa.int64()), ("ids", pa.int64())]))

    shards = materialize(ordered.mapInArrow(write, "path string, first long, tie long, docs long, ids long"), "shards")
    before = Window.orderBy("first", "tie").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("path", "docs", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(shards: DataFrame, id: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the shards.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` counts the
    ids of all documents before.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, at = file_system(row["path"])
            with files.open_input_file(at) as file:
                shard = Shard(file)
                ends = np.cumsum(shard.counts)
                begin = ends - shard.counts
                i = 0
                while i < len(ends):
                    j = max(i + 1, int(np.searchsorted(ends, begin[i] + RUN, "right")))
                    ids = shard.ids(int(begin[i]), int(ends[j - 1])).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard.doc_ids[i:j], mask=shard.null[i:j]), pa.array(begin[i:j] + row["start"]), pa.array(shard.counts[i:j]),
                            pa.array(list(cut(ids, shard.counts[i:j])), pa.binary()),
                        ],
                        [id, "start", "n_tokens", "ids"],
                    )
                    i = j

    files = spread(shards.select("path", "start"), "path")
    return files.mapInArrow(read, f"`{id}` long, start long, n_tokens long, ids binary")


def crc32_of_ids(ids: str | Column) -> Column:
    """Unsigned CRC-32 of the bytes of a document's ids."""
    return F.crc32(ids)
