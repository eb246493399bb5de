"""Document jobs against brute-force versions, on small made-up and odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from heatwindow.llm import class_model, decontaminate, quality, simhash

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").cache()


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], radius: int) -> dict[int, int]:
    """Smallest member of each value's group, comparing all pairs."""
    parent = {x: x for x in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if (a ^ b).bit_count() <= radius and top(a) != top(b):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {x: top(x) for x in nodes}


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_links_connect_what_all_pairs_connect(radius):
    rng, values = random.Random(radius), set()
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(7))}))
    a, b = simhash.forest(np.array(sorted(values), np.uint64), np.array([len(values)]), radius)
    want, parent = groups(sorted(values), radius), {x: x for x in values}
    assert all(want[x] == want[y] for x, y in zip(a.tolist(), b.tolist()))
    assert len(values) - len(a) == len(set(want.values())) and parent


def test_near_duplicate_groups(spark, odd, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 16)
    got = simhash.near_duplicates(odd).collect()
    docs = [(r.doc_id, plain_fingerprint(r.text)) for r in odd.collect()]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter(docs)
    top, smallest = groups(sorted({f for _, f in docs}), 4), {}
    for doc_id, f in docs:
        if doc_id is not None:
            smallest[top[f]] = min(smallest.get(top[f], doc_id), doc_id)
    assert all(r.component_id == smallest.get(top[r.fingerprint % 2**64]) for r in got)
    clash = odd.withColumn("fingerprint", F.lit("x")).withColumn("row", F.lit(1))
    kept = simhash.deduplicate(clash)
    assert kept.columns == clash.columns and kept.count() == len(set(top.values()))


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert simhash.components(edges).select("root").distinct().count() == 1
    assert simhash.components(edges.limit(0)).count() == 0


def test_quality_measures(spark, odd):
    for r in quality.judge(odd).select("doc.text", "*").collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_short_texts_have_wider_limits(spark):
    # Texts made up for the test: running text and lists of symbols, in several lengths.
    prose = "the cat of the house sat on a mat and it looked to the door that was open in the evening with his friend as he slept".split()
    noise = [f"${i}|{i * 7919}#" for i in range(400)]
    rows = [(n, kind, " ".join((words * 20)[:n])) for kind, words in (("prose", prose), ("noise", noise)) for n in (12, 19, 20, 24, 60, 400) if kind == "noise" or n <= len(prose)]
    kept = {(r.doc.kind, r.n_words): r.kept for r in quality.judge(spark.createDataFrame(rows, "n int, kind string, text string")).collect()}
    assert all(verdict == (kind == "prose" or n < 20) for (kind, n), verdict in kept.items()) and len(kept) == len(rows)


def test_quality_rules_keep_labelled_good_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed").select("doc.doc_id", "kept")
    shares = {r.quality: r.kept for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] == 1.0 and shares[0] < 0.35


def test_class_model_counts_exactly_and_predicts_held_out_text_better(spark, odd):
    got = class_model.score(odd).collect()
    docs = [(r.doc_id, [*WORD.findall((r.text or "").translate(LOWER)), ""]) for r in odd.collect()]
    held = lambda d: zlib.crc32(("" if d is None else str(d)).encode()) % 10 == 0
    counts = Counter(w for d, words in docs if not held(d) for w in words)
    total, types = sum(counts.values()), len(counts)
    base = lambda words: round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words), 5)
    want = Counter((d, held(d), len(w), sum(counts[x] > 0 for x in w), total, base(w)) for d, w in docs)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == want
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_common_words_count_in_all_chunks(spark):
    # "a" has a share of 1/1000 in one chunk and just less than 1/2000 in the other.
    words = spark.createDataFrame([(bytearray(b"a"), 10, 10000), (bytearray(b"a"), 4, 10000), (bytearray(b"b"), 4, 10000)], "word binary, n int, trained long")
    assert class_model.common_words(words, 28000).count() == 2


def test_words_with_the_same_endings_choose_their_own_classes(spark):
    # Made-up texts of a first and a last word. Both kinds share their endings, and no word has a share of COMMON.
    ending = lambda i: "abcdefghij"[i % 10] * 3
    first, last = ([f"{kind}{i}{ending(i * i % 97 if kind == 'x' else i)}" for i in range(1500)] for kind in "xy")
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    texts = [(i, (first[i % 1500], last[i * 7 % 1500])) for i in range(45000)]
    texts = [(i, " ".join(reversed(t) if held(i) and i % 2 else t)) for i, t in texts]
    got = [r for r in class_model.score(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r.held_out]
    mean = lambda odd: np.mean([r.score for r in got if r.doc_id % 2 == odd])
    assert mean(0) > mean(1) + 3


class OneTask:
    """A frame that one task reads, with the rows that it hands on."""

    def __init__(self, table: pa.Table):
        self.table = table

    def select(self, names: list[str]) -> "OneTask":
        return OneTask(self.table.select(names))

    def mapInArrow(self, function, schema: str) -> "OneTask":
        self.passed.append(found := pa.Table.from_batches(function(iter(self.table.to_batches()))))
        return OneTask(found)

    def groupBy(self, name: str) -> "OneTask":
        return self

    def applyInArrow(self, function, schema: str) -> "OneTask":
        groups = [function((pa.scalar(k),), self.table.filter(pc.field("block") == k)) for k in set(self.table["block"].to_pylist())]
        return OneTask(pa.concat_tables(groups))

    def toArrow(self) -> pa.Table:
        return self.table


@pytest.mark.parametrize(("gathered", "block_words"), [(1 << 23, 4096), (1 << 23, 7), (1, 7)])
def test_contexts_of_all_chunks_of_a_task_are_added_up(monkeypatch, gathered, block_words):
    monkeypatch.setattr(class_model, "GATHERED", gathered, raising=False)
    monkeypatch.setattr(class_model, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(OneTask, "passed", [], raising=False)
    rng = np.random.default_rng(5)
    # Made-up chunks: type 0 is the end of a text, types from 30 have no number.
    numbers, own = np.where(np.arange(40) < 30, np.arange(40), 0).astype(np.uint32), np.arange(40, dtype=np.uint16)
    units, words = np.append(0, rng.integers(1, class_model.CLASSES, 39)), np.append(0, rng.integers(1, class_model.CLASSES, 29))
    n = rng.integers(1, 99, (class_model.CLASSES, class_model.CLASSES)).astype(float)
    before, after = np.zeros((2, 30, class_model.CLASSES))
    rows = []
    for _ in range(5):
        texts, held = [[*rng.integers(1, 40, rng.integers(0, 60)), 0] for _ in range(8)], rng.random(8) < 0.3
        for text in (t for t, out in zip(texts, held) if not out):
            of = [words[x] if 0 < x < 30 else units[x] for x in text]
            for i, x in enumerate(text):
                if 0 < x < 30:
                    before[x, of[i - 1] if i else 0] += 1
                    after[x, of[i + 1]] += 1
        packed = {"sizes": np.array([len(t) for t in texts], np.int32), "tokens": np.concatenate(texts).astype(np.uint32), "counts": np.ones(40, np.int64), "units": own, "numbers": numbers, "types": np.ones(1, np.int64), "chosen": numbers}
        rows.append({"ids": list(range(8)), "held": held.tolist()} | {k: class_model.packed(x) for k, x in packed.items()})
    got = class_model.moved(OneTask(pa.Table.from_pylist(rows)), units, words, n)
    assert got[1:].tolist() == class_model.best_classes(before, after, n)[1:].tolist()
    blocks = -(-30 // block_words)
    assert OneTask.passed[0].num_rows == (blocks if gathered > 1 else 5 * blocks)


def test_exchange_separates_two_languages():
    pairs = np.zeros((9, 9))
    pairs[1:5, 1:5] = pairs[5:, 5:] = 10
    classes = class_model.exchange(pairs, classes=3)
    assert len(set(classes[1:5])) == len(set(classes[5:])) == 1 and classes[1] != classes[5]


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(3)
    letters = ["ab", "c", "d", "é", "Zz", "9"]
    items = [(i, " ".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 7, 9])))) for i in range(12)] + [(3, None), (3, "c d")]
    docs = [(i, " ".join(rng.choice([*letters, "qq"]) for _ in range(rng.randint(0, 60)))) for i in range(60)] + [(60, None), (61, "")]
    table = spark.createDataFrame(docs, "doc_id int, text string").withColumn("found", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: decontaminate.words((t or "").encode())
    for block in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = table.select("doc_id", decontaminate.overlap("text", benchmark, window=4).alias("f"))
        got = {r.doc_id: (r.n_words, r.hit, set(r["items"])) for r in found.select("doc_id", "f.n_words", decontaminate.n_hit("f").alias("hit"), F.col("f.matches.item").alias("items")).collect()}
        for doc_id, text in docs:
            own, hit, names = words(text), set(), set()
            for name, item in items:
                size = min(4, len(words(item)))
                for j in range(len(words(item)) - size + 1 if size else 0):
                    for p in range(len(own) - size + 1):
                        if own[p : p + size] == words(item)[j : j + size]:
                            hit |= set(range(p, p + size))
                            names.add(str(name))
            assert got[doc_id] == (len(own), len(hit), names)
    clean = decontaminate.decontaminate(table, benchmark, window=4)
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} == {d for d, x in got.items() if not x[1]}


def test_texts_and_items_that_repeat_a_word_take_little_memory():
    benchmark = decontaminate.Benchmark([("a", b"x " * 100), ("b", b"q w e r t y u i o p a s"), ("c", b"x y")], 10)
    tracemalloc.start()
    found = list(decontaminate._search_texts([b"x " * 300_000, b"1 q w e r t y u i o p a 2", b"x y x y"], [None] * 3, benchmark))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
    assert found[0] == {"n_words": 300_000, "spans": [{"start": 0, "stop": 300_000}], "matches": [{"item": "a", "item_start": 0, "doc_start": 0, "words": 100}]}
    assert found[1]["matches"] == [{"item": "b", "item_start": 0, "doc_start": 1, "words": 11}] and found[1]["spans"] == [{"start": 1, "stop": 12}]
    assert found[2]["spans"] == [{"start": 0, "stop": 4}] and found[2]["matches"] == [{"item": "c", "item_start": 0, "doc_start": 0, "words": 2}]
