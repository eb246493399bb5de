"""Token ids by chunk tables equal the libraries' own; token files give back what was written."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatwindow.llm import chunks, pieces, token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Texts made up for the test from white space, markers and letters of several scripts."""
    rng = random.Random(5)
    letters = " \t\n  　\xa0aébc'sT.,1½▁\0\x1c 🙂ß"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return ["", " ", "a ", "  a", "word " * 5000, "<|endoftext|> a", *made]


def test_ids_equal_the_libraries():
    texts = odd_texts()
    model, tokenizer = sentencepiece.SentencePieceProcessor(model_file=MODEL), Tokenizer.from_file(BPE)
    assert pieces.by_words(model)
    assert [np.frombuffer(x, "<i4").tolist() for x in pieces.encoder(model)(texts)] == model.encode(texts)
    own = [np.frombuffer(x, "<u4").tolist() for part in (texts[:5], texts[5:6], texts[6:]) for x in token_files.encoder(tokenizer)(part)]
    assert own == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_shards_return_their_ids(n):
    ids = np.random.default_rng(n).integers(0, 50257, n).astype(np.uint32)
    ids[::7] = 4_000_000_000
    out = pa.BufferOutputStream()
    writer = token_files.Writer(out)
    writer.add(3, ids[: n // 2])
    writer.add(None, ids[n // 2 :])
    data = []
    close = out.close
    writer.stream = type("Stream", (), {"write": lambda _, b: (data.append(bytes(b)), len(b))[1], "close": lambda _: close()})()
    writer.close()
    shard = token_files.Shard(pa.BufferReader(b"".join(data)))
    assert (shard.ids(0, n) == ids).all() and (shard.ids(n // 3, n // 2) == ids[n // 3 : n // 2]).all()
    assert shard.null.tolist() == [False, True]


def test_token_files_and_pieces_of_a_table(spark, scratch):
    rows = [(5, "b c"), (None, "x"), (2, None), (2, "a"), (2, "a"), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    got = token_files.read_token_files(token_files.write_token_files(docs, f"{scratch}/ids", BPE, 0)).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(BPE), 0
    assert [r.doc_id for r in got] == [None, 2, 2, 2, 5, 9]
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    last = np.array([*tokenizer.encode("b c").ids, 0], "<u4").tobytes()
    assert zlib.crc32(bytes(got[4].ids)) == zlib.crc32(last)
    empty = token_files.write_token_files(docs.limit(0), f"{scratch}/none", BPE, 0)
    assert token_files.read_token_files(empty).count() == 0
    decoded = docs.select("text", pieces.encode("text", MODEL).alias("ids")).withColumn("again", pieces.decode("ids", MODEL)).collect()
    assert all(r.again == (r.text or "") for r in decoded)


def test_encoding_and_decoding_at_once(spark):
    texts = [*odd_texts()[:600], None]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("doc_id", pieces.encode_and_decode("text", MODEL).alias("x"))
    for row in found.collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert row.x.ids == ids and row.x.decoded == model.decode(ids)


def test_a_table_of_chunks_stays_small():
    made = chunks.ChunkTable(lambda new: [x.encode() for x in new], limit=20_000)
    for i in range(100):
        assert made.ids([[str(i), "a"], []]) == [f"{i}a".encode(), b""]
        assert made.ids([[str(i * 1000 + j) for j in range(40)]])[0].startswith(str(i * 1000).encode())
    assert len(made) < 200


def test_new_chunks_are_found_without_going_through_the_table():
    class Unlisted(chunks.ChunkTable):
        def __iter__(self):
            raise AssertionError("the whole table was gone through")

    made = Unlisted(lambda new: [x.encode() for x in new])
    assert made.ids([["a", "b"]]) == [b"ab"] and made.ids([["b", "c"]]) == [b"bc"]
