"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Anchors are compared with all rows tile by tile.  Vectors are integers, so the
inner products of a tile can be formed by Strassen's recursion without any loss.
Each task keeps only the best rows of every anchor in heaps, which are merged
afterwards: first those of the same label, then, for each of these positives,
those of another label whose score falls into its window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import saved, slices

# Bytes of anchor vectors sent to the tasks at once; more anchors take more passes over the rows.
ANCHOR_BYTES = 8 << 20
TILE_ROWS = 512
LEAF = 16  # below this size in any direction a tile is multiplied directly
LOWEST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products; odd sides are padded with zeros.

    Sums wrap around at 64 bits, so the result is exact wherever it fits itself.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest allowed scores of each row; of equal ones the first columns."""
    if scores.shape[1] > count:
        kept = np.where(allowed, scores, LOWEST)
        allowed = allowed & (scores >= np.partition(kept, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[first], column[first]


class Heaps:
    """The best (score, id) of each key seen so far; more can be added at any time."""

    def __init__(self, count: int):
        self.count, self.parts, self.waiting, self.kept = count, [], 0, 0

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.parts.append(np.stack([keys, scores, ids]))
        self.waiting += len(keys)
        if self.waiting > self.kept + (1 << 18):
            self.parts = [self.merged()]
            self.kept, self.waiting = self.parts[0].shape[1], 0

    def merged(self) -> np.ndarray:
        """Keys, scores and ids in order of key, falling score and id."""
        found = np.concatenate([np.zeros((3, 0), np.int64), *self.parts], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < self.count]


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """Packed vectors as rows of ``size`` bytes; the rest of a longer one would only meet zeros."""
    return np.frombuffer(b"".join(v[:size].ljust(size, b"\0") for v in vectors), np.int64).reshape(len(vectors), size // 8)


def _search(rows: DataFrame, matrix: np.ndarray, choose, count: int) -> DataFrame:
    """(key, score, id): the ``count`` best rows of each key that ``choose`` allows, over all of ``rows``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(count)
        for part in slices(batches, 4 * TILE_ROWS):
            order = np.argsort(part.column(0).to_numpy())
            ids, labels = part.column(0).to_numpy()[order], part.column(1).to_numpy()[order]
            other = np.ascontiguousarray(_matrix(part.column(2).take(pa.array(order)).to_pylist(), matrix.shape[1] * 8).T)
            for start in range(0, len(matrix), TILE_ROWS):
                scores = product(matrix[start:start + TILE_ROWS], other)
                for key, allowed in choose(slice(start, start + TILE_ROWS), scores, ids, labels):
                    row, column = _best(scores, allowed, count)
                    heaps.add(key[row], scores[row, column], ids[column])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in heaps.merged()], names=["key", "score", "id"])
    found = rows.select("id", "label", "x").mapInArrow(compute, "key bigint, score bigint, id bigint")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count)


def _mine_some(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """mine() for anchors that are few enough to be sent to every task."""
    names, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = anchors["x"].to_pylist()
    matrix = _matrix(vectors, max(map(len, vectors)))
    everyone = np.arange(len(names))

    def same_label(part, scores, ids, labels):
        yield everyone[part], (own[part, None] == labels) & (names[part, None] != ids)
    found = _search(rows, matrix, same_label, positives).toArrow()  # a few rows for each anchor
    key, score, rank = (found[c].to_numpy() for c in ("key", "score", "rank"))
    chosen, target = np.full((positives, len(names)), -1), np.zeros((positives, len(names)), np.int64)
    chosen[rank - 1, key], target[rank - 1, key] = found["id"].to_numpy(), score
    there = np.zeros(chosen.shape, bool)
    there[rank - 1, key] = True
    least, most = -((-low * target) // 100), high * target // 100

    def in_window(part, scores, ids, labels):
        differs = own[part, None] != labels
        for k in range(positives):
            yield everyone[part] * positives + k, (
                differs & there[k, part, None] & (scores >= least[k, part, None]) & (scores <= most[k, part, None]))
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "key": key * positives + rank - 1, "anchor_id": names[key], "positive_id": found["id"], "positive_score": score}))
    hard = _search(rows, matrix, in_window, negatives)
    return hard.join(F.broadcast(pairs), "key").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine(embeddings: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest negatives of every anchor and each of its closest positives.

    Components are multiplied by ``scale`` and rounded down.  The positives of
    an anchor are the ``positives`` other rows of its label with the highest
    inner products.  The negatives of each are the ``negatives`` highest rows of
    another label that score between the percentages ``window`` of it.  Equal
    scores are ordered by id.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part.  Of rows that share an id, the one with the smallest label and
    vector counts.  A shorter vector counts as filled up with zeros.  Anchors
    without positives or negatives, like an empty table, give no rows.  Other
    columns are ignored.
    """
    numbers = F.transform(F.col(vector_column), lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    unusable = F.exists(F.col(vector_column), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = embeddings.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
                               & F.col(vector_column).isNotNull() & ~unusable).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        numbers.alias("x"), is_anchor.alias("anchor"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            packed = [np.array(x, "<i8").tobytes() for x in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(packed, pa.binary()), part.column(3)],
                                             names=["id", "label", "x", "anchor"])
    one = usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    rows = saved(one.mapInArrow(pack, "id bigint, label bigint, x binary, anchor boolean"))
    anchors = rows.filter("anchor").select("id", "label", "x")
    size, longest = anchors.agg(F.count("*"), F.max(F.octet_length("x"))).first()
    passes = size * (longest or 0) // ANCHOR_BYTES + 1
    found = []
    for number in range(passes if size else 0):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).orderBy("id").toArrow()
        if some.num_rows:
            found.append(_mine_some(rows, some, positives, negatives, *window))
    return reduce(DataFrame.unionAll, found) if found else embeddings.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
