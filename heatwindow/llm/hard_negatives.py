"""Hard negatives for training embedding models, by exact inner products.

For each anchor and each of its best rows of the same label, the best rows of
other labels that score almost as high are wanted. Scores are exact integers:
vectors are scaled and rounded down, their matrices are multiplied modulo a few
small primes, where float32 products are exact and fast, and the Chinese
remainder theorem gives the signed scores back.

Anchors are a share of the rows and are compared with all of them. They lie in
a shared folder, from which every task reads them block by block, so neither the
driver nor a task ever holds them all, and no row is shuffled for its label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwindow.llm.storage import file_system, materialize, new_folder, spread

#: Residues below 126 in size: the products of DEPTH of them add up to less than 2**24, which float32 holds exactly.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
DEPTH = 1024
#: Greatest squared length of a vector after scaling; the primes' product is above twice that.
LONGEST = 1 << 53
#: Components that a task holds of its rows at once, and scores that it computes at once.
HELD, SCORES = 8 << 20, 1 << 22
NONE = np.iinfo(np.int64).min


class Residues:
    """The rows of an integer matrix modulo enough primes for scores up to ``limit`` in size."""

    def __init__(self, matrix: np.ndarray, limit: int):
        product, self.primes = 1, []
        for prime in PRIMES:
            if product <= 2 * limit:
                product *= prime
                self.primes.append(prime)
        half = [prime // 2 for prime in self.primes]
        self.parts = [((matrix + h) % p - h).astype(np.float32) for p, h in zip(self.primes, half)]

    def scores(self, other: Residues) -> np.ndarray:
        """The inner products of all rows with all rows of ``other``."""
        total, product = 0, 1
        for prime, left, right in zip(self.primes, self.parts, other.parts):
            residue = np.zeros((len(left), len(right)), np.int64)
            for k in range(0, left.shape[1], DEPTH):
                residue += (left[:, k : k + DEPTH] @ right[:, k : k + DEPTH].T).astype(np.int64)
            # The next digit in the mixed base of the primes before.
            total = total + (residue - total) * pow(product, -1, prime) % prime * product
            product *= prime
        return np.where(total > product // 2, total - product, total)


def best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's greatest scores, one rank after another; earlier columns first among equals.

    Changes ``scores``, where NONE marks what can't be chosen.
    """
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        columns = scores.argmax(1)
        found = scores[rows, columns] != NONE
        yield rows[found], columns[found]
        scores[rows, columns] = NONE


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow lists as the rows of a matrix, filled up with zeros."""
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(vectors.value_lengths().to_numpy())
    result = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(ends, prepend=0)
    row = np.repeat(np.arange(len(vectors)), lengths)
    result[row, np.arange(len(flat)) - np.repeat(ends - lengths, lengths)] = flat
    return result


def agree(block: pa.RecordBatch, part: pa.Table) -> np.ndarray:
    """Whether each anchor of a block has the same label as each row of a part."""
    known = {x: i for i, x in enumerate(block["label"].unique().to_pylist())}
    left, right = (np.array([known.get(x, -1) for x in labels.to_pylist()]) for labels in (block["label"], part["label"]))
    return left[:, None] == right


def compare(rows: DataFrame, anchors: DataFrame, columns: list[str], width: int, limit: int, choose: Callable, schema: str) -> DataFrame:
    """What ``choose`` finds for each block of anchors among each part of the rows.

    It gets the scores, the anchors and the rows, the latter two as Arrow tables,
    and returns arrays of the schema's columns.
    """
    folder = new_folder(rows.sparkSession, "anchors")
    anchors.select(*columns).write.parquet(folder)

    def found(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(held).sort_by("id")
        files, path = file_system(folder)
        right = Residues(matrix(part["vector"].combine_chunks(), width), limit)
        for block in dataset.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=max(1, SCORES // len(part)), batch_readahead=1, fragment_readahead=1):
            if len(block):
                scores = Residues(matrix(block["vector"], width), limit).scores(right)
                yield from (pa.RecordBatch.from_arrays([pa.array(x) for x in y], [c.split()[0] for c in schema.split(", ")]) for y in choose(scores, block, part))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) * max(width, 1)
            if size >= HELD:
                yield from found(held)
                held, size = [], 0
        if size:
            yield from found(held)

    return rows.select("id", "label", "vector").mapInArrow(search, schema)


def first(rows: DataFrame, n: int, by: list[str], score: str, id: str) -> DataFrame:
    """The ``n`` rows of each group with the greatest scores, smaller ids first among equals, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    rows: DataFrame, anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    A row's score is the inner product with the anchor of the vectors times
    ``scale``, rounded down. An anchor's positives are its ``positives`` best other
    rows of the same label. Its negatives for each are the ``negatives`` best rows
    of other labels that score from ``least`` to ``most`` per cent of the positive.
    Smaller ids come first among equal scores. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives, or a positive without
    negatives, has no row.

    Rows with a null id or label, without a vector, or with a null or non-finite
    component take no part, nor do vectors whose squared length after scaling is
    above LONGEST. Shorter vectors are filled up with zeros. Of rows with the same
    id, one takes part: that with the smallest label, then vector.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x)
    kept = rows.where(usable & F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(label).alias("label"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    ).where(length <= LONGEST)
    one = F.min(F.struct("label", "vector", "anchor")).alias("row")
    kept = kept.groupBy("id").agg(one).select("id", "row.label", F.col("row.vector").cast("array<long>").alias("vector"), "row.anchor")
    kept = materialize(spread(kept, "id"), "vectors")
    limits = kept.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda n, x: n + x * x))).first()
    width, limit = limits[0] or 0, limits[1] or 0
    anchors = kept.where("anchor")

    def same_label(scores: np.ndarray, block: pa.RecordBatch, part: pa.Table):
        ids, others = block["id"].to_numpy(), part["id"].to_numpy()
        left = np.where(agree(block, part), scores, NONE)
        # The anchors themselves, where they are among these rows.
        own = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        itself = np.flatnonzero(others[own] == ids)
        left[itself, own[itself]] = NONE
        for i, j in best(left, positives):
            yield ids[i], others[j], scores[i, j]

    near = first(compare(kept, anchors, ["id", "label", "vector"], width, limit, same_label, "anchor long, id long, score long"), positives, ["anchor"], "score", "id")
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    def other_label(scores: np.ndarray, block: pa.RecordBatch, part: pa.Table):
        ids, others = block["id"].to_numpy(), part["id"].to_numpy()
        differs = ~agree(block, part)
        chosen = block["positives"].to_pylist()
        for k in range(positives):
            at = np.array([i for i, found in enumerate(chosen) if len(found) > k], np.int64)
            positive, score = (np.array([chosen[i][k][x] for i in at], np.int64) for x in ("id", "score"))
            # Whole scores within the limits: the lower one rounded up, the upper one down.
            low, high = -(-score * least // 100), score * most // 100
            window = differs[at] & (scores[at] >= low[:, None]) & (scores[at] <= high[:, None])
            for i, j in best(np.where(window, scores[at], NONE), negatives):
                yield ids[at[i]], positive[i], score[i], others[j], scores[at[i], j]

    anchors = anchors.join(near, "id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = compare(kept, anchors, ["id", "label", "vector", "positives"], width, limit, other_label, schema)
    return first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
