"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Finding the links takes three steps:

1. *Buckets.* The bits are cut into ``radius + spare`` blocks. Fingerprints
   within ``radius`` bits agree on at least ``spare`` blocks, so comparing
   within every bucket of equal ``spare`` blocks finds every link. Buckets of
   more than ``BUCKET`` fingerprints are split into cells, each pair of parts
   once, so no bucket is one task's work.
2. *Bit-sliced comparison.* A bucket's fingerprints are stored as bit planes,
   64 fingerprints to a machine word. One fingerprint is compared with 64 at
   once: differing bits are added up in carry-save counters, and a word is
   abandoned as soon as all of its 64 distances exceed the radius.
3. *Groups.* A task returns a spanning forest of the links that it found, not
   all pairs, and rounds of contraction join the forests.

Work is done on distinct fingerprints, so exact copies cost one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.llm.storage import materialize

BUCKET = 4096
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text; zero for null and for texts without a word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than ``shingle`` is one shingle.
    """
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    firsts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    lasts = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(firsts), 1 << 17):
        spans = zip(firsts[i : i + (1 << 17)].tolist(), lasts[i : i + (1 << 17)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<i8")[0])


def fingerprints(text, shingle: int = 4):
    """Column of the fingerprints of a text column, as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in texts.cast(pa.binary())], pa.int64())

    return of(text)


def _planes(lanes: np.ndarray) -> np.ndarray:
    """Bit planes of rows of 64 fingerprints: plane p of a row has bit p of each."""
    planes = np.empty((64, len(lanes)), np.uint64)
    for p in range(64):
        bits = ((lanes >> np.uint64(p)) & np.uint64(1)).astype(np.uint8)
        planes[p] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def _within(planes: np.ndarray, block: np.ndarray, query: np.ndarray, live: np.ndarray, radius: int):
    """Compares each query with the 64 lanes of its block.

    Returns the positions of the comparisons that have lanes within the radius,
    and those lanes as bits. ``live`` has the lanes that count.
    """
    at = np.arange(len(block))
    counts = [np.zeros(len(block), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = ~live
    for p in range(0, 64, 3):
        a, b, c = (
            planes[q][block] ^ (np.uint64(0) - ((query >> np.uint64(q)) & np.uint64(1))) if q < 64 else np.uint64(0)
            for q in range(p, p + 3)
        )
        odd = a ^ b
        # One bit of weight 1 and one of weight 2 go into the counters.
        for first, carry in ((0, odd ^ c), (1, (a & b) | (c & odd))):
            for i in range(first, len(counts)):
                counts[i], carry = counts[i] ^ carry, counts[i] & carry
            over |= carry
        if p % 6 == 3 and p > 12:
            beyond, equal = over.copy(), np.full(len(block), ALL)
            for i in reversed(range(len(counts))):
                if radius >> i & 1:
                    equal &= counts[i]
                else:
                    beyond |= equal & counts[i]
                    equal &= ~counts[i]
            keep = np.flatnonzero(beyond != ALL)
            at, block, query, over = at[keep], block[keep], query[keep], beyond[keep]
            counts = [x[keep] for x in counts]
    return at, ~over


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unites the sets of a[i] and b[i]; every entry of ``parent`` names its set's first member."""
    while True:
        a, b = parent[a], parent[b]
        differ = a != b
        if not differ.any():
            return parent
        a, b = a[differ], b[differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def forest(values: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each bucket, reduced to a spanning forest.

    ``values`` has the buckets' fingerprints one bucket after another, ``sizes``
    the number in each.
    """
    if not len(values):
        return values, values
    blocks = (sizes + 63) // 64
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = np.repeat(first_block, sizes) + place // 64
    lanes = np.zeros((int(blocks.sum()), 64), np.uint64)
    member = np.full(lanes.shape, -1, np.int64)
    lanes[own, place % 64] = values
    member[own, place % 64] = np.arange(len(values))
    used = np.packbits(member >= 0, axis=1, bitorder="little").view("<u8")[:, 0]
    planes = _planes(lanes)
    # Each fingerprint meets its own block and the later ones of its bucket.
    meets = np.repeat(first_block + blocks, sizes) - own
    total = np.cumsum(meets)
    parent, start = np.arange(len(values)), 0
    while start < len(values):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + (1 << 15), "right")))
        rows = np.repeat(np.arange(start, stop), meets[start:stop])
        block = own[rows] + np.arange(len(rows)) - (total[rows] - meets[rows] - done)
        later = np.where(block == own[rows], ALL << (place[rows] % 64).astype(np.uint64) << np.uint64(1), ALL)
        at, near = _within(planes, block, values[rows], used[block] & later, radius)
        if len(at):
            pair, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            parent = _join(parent, rows[at[pair]], member[block[at[pair]], lane])
        start = stop
    joined = np.flatnonzero(parent != np.arange(len(values)))
    return values[joined], values[parent[joined]]


def links(distinct: DataFrame, radius: int = 4, spare: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one column of distinct fingerprints. A larger ``spare``
    makes more but smaller buckets, for larger inputs; the links are the same.
    """
    cuts = [round(i * 64 / (radius + spare)) for i in range(radius + spare + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(cuts, cuts[1:])), spare)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    keyed = distinct.toDF("fingerprint").select(
        fp, F.explode(F.array(*(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("key")
    )
    large = keyed.groupBy("key").count().where(F.col("count") > BUCKET)
    parts = F.coalesce(F.ceil(F.col("count") / BUCKET), F.lit(1))
    cells = (
        keyed.join(large, "key", "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fingerprint", F.lit(1)), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(fp, F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    )
    buckets = cells.groupBy("cell").agg(F.collect_list(fp).alias("members")).where(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = forest(values, members.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return buckets.select("members").mapInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); connected nodes share a root.

    Each round moves every node to the neighbour, or itself, that comes first in
    an order by hash, and carries the edges along; a constant share of nodes
    disappears per round, however long the chains.
    """
    edges = materialize(edges.where("a <> b"), "edges")
    roots = None
    while edges.take(1):
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("node"))
        moves = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("next"))
            .select("node", F.least(rank("node"), "next")["node"].alias("root")),
            "moves",
        )
        if roots is None:
            roots = moves
        else:
            after = moves.select(F.col("node").alias("root"), F.col("root").alias("later"))
            roots = materialize(roots.join(after, "root", "left").select("node", F.coalesce("later", "root").alias("root")), "roots")
        edges = materialize(
            edges.join(moves.toDF("a", "ra"), "a").join(moves.toDF("b", "rb"), "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            "edges",
        )
    return edges.toDF("node", "root") if roots is None else roots


def _roots(marked: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, root) for the distinct fingerprints of ``marked``."""
    distinct = marked.select("fingerprint").distinct()
    roots = components(links(distinct, radius))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be reached
    over links of at most ``radius`` differing bits. Null ids take part but are
    never the smallest (a group of null ids only has a null component). Null
    and wordless texts have fingerprint zero and are linked like others;
    repeated rows stay, each with its result; other columns are ignored.
    """
    marked = materialize(docs.select(F.col(id).alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    members = materialize(_roots(marked, radius).join(smallest, "fingerprint"), "members")
    named = members.join(members.groupBy("root").agg(F.min("id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id), "fingerprint", "component_id"
    )


def deduplicate(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id.

    All columns stay as they are. Among rows of equal id, and null ids, which
    come last, one is kept. Texts without words are one group.
    """
    marked = materialize(
        docs.select(
            F.struct("*").alias("doc"), F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"),
            fingerprints(F.col(text), shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    members = marked.select("id", "row", "fingerprint").groupBy("fingerprint").agg(first)
    kept = members.join(_roots(marked, radius), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(kept.select(F.col("first.row").alias("row")), "row", "left_semi").select("doc.*")
