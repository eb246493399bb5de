"""SentencePiece ids of whole texts, and the texts of ids.

Where no piece of the model continues behind a white-space marker, each marked
word is segmented on its own: the task keeps a table of distinct marked words
and joins their ids by position. The ids equal those of the whole text. A model
for which this does not hold encodes whole texts.

The model travels to the executors with the job, so only the driver reads its
file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwindow.llm.chunks import ChunkTable, cut, slices

MARK = "▁"
MARKED = re.compile(" +[^ ]+| +")
PROBE = "  Ａﬁ  é\t\n x "


def by_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the ids of a text are those of its marked words, one after another.

    That takes a model without a piece that has a marker behind another
    character, and one that keeps texts as they are, with a marker before them.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    inside = any(MARK in piece.lstrip(MARK) for piece in pieces)
    marked = model.encode("a", out_type=str)[0].startswith(MARK)
    return marked and not inside and model.decode(model.encode(PROBE)) == PROBE


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker.

    A marker stands before the text and for each space; more than one belong to
    the word that follows, or are a word of their own at the end.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in MARKED.findall(" " + text)]
    return text.split(" ")


def encoder(model: sentencepiece.SentencePieceProcessor):
    """A function from a list of texts to their ids, as little-endian 32-bit bytes each."""

    def segment(words: list[str]) -> Iterator[bytes]:
        found = [ids if word else [model.piece_to_id(MARK)] for word, ids in zip(words, model.encode(words, num_threads=1))]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return cut(np.fromiter(chain.from_iterable(found), "<i4", int(counts.sum())), counts)

    if not by_words(model):
        return lambda texts: [np.array(ids, "<i4").tobytes() for ids in model.encode(texts, num_threads=1)]
    table = ChunkTable(segment)
    return lambda texts: table.ids([marked_words(text) for text in texts])


@lru_cache(maxsize=1)
def kept(proto: bytes):
    """A model and its ``encoder``, kept with its filled table for the next tasks of a Python worker."""
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    return model, encoder(model)


def _lists(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))


def encode(text: str | Column, model: str | Path) -> Column:
    """Ids of a text column as ``array<int>``, without begin or end ids.

    Null and empty texts have no ids (an empty array).
    """
    proto = Path(model).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, encoded = kept(proto)
        for batch in batches:
            yield _lists([x for part in slices(batch.fill_null("").to_pylist()) for x in encoded(part)])

    return ids(text)


def decode(ids: str | Column, model: str | Path) -> Column:
    """Texts of a column of ids; null and empty arrays give an empty text."""
    proto = Path(model).read_bytes()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, _ = kept(proto)
        for batch in batches:
            parts = (batch.slice(i, 256).to_pylist() for i in range(0, len(batch), 256))
            yield pa.array([x for part in parts for x in pieces.decode([ids or [] for ids in part], num_threads=1)], pa.string())

    return text(ids)


def encode_and_decode(text: str | Column, model: str | Path) -> Column:
    """``encode`` and the ``decode`` of its ids as one struct of ``ids`` and ``decoded``, in a single pass with one model."""
    proto = Path(model).read_bytes()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, encoded = kept(proto)
        for batch in batches:
            found, decoded = [], []
            for part in slices(batch.fill_null("").to_pylist()):
                new = encoded(part)
                decoded.append(pa.array(pieces.decode([np.frombuffer(x, "<i4").tolist() for x in new], num_threads=1), pa.string()))
                found += new
            texts = pa.chunked_array(decoded, pa.string()).combine_chunks()
            yield pa.StructArray.from_arrays([_lists(found), texts], ["ids", "decoded"])

    return both(text)
