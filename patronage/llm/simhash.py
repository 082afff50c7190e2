"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Fingerprints are cut into segments of four bits and embedded as the number of
set bits of each segment.  Two fingerprints within two bits have embeddings
within Manhattan distance two, so they share a grid cell when each is entered
in its own cell and in those one step away.  Cells that hold a single
fingerprint are dropped.  Inside the others the exact check follows: two
fingerprints are within two bits exactly when some 64-bit value is within one
bit of both, and at most 65 fingerprints lie that close to one value, so
groups stay small however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import saved, signed, slices, utf8
from .components import connected_components

SEGMENT_BITS = 4
SEGMENTS = 64 // SEGMENT_BITS
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit is set if over half of the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint as a signed long) of every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(part.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(signed(prints))],
                                             names=["id", "fingerprint"])
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(compute, f"id {kind}, fingerprint bigint")


def _bit_counts(value: str) -> str:
    """SQL for the embedding: the set bits of each segment, packed four bits apiece."""
    ones = "".join("1" for _ in range(SEGMENTS))
    lowest = int(ones, 16)
    return " + ".join(f"(shiftrightunsigned({value}, {k}) & {lowest}L)" for k in range(SEGMENT_BITS))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that join all fingerprints within two bits of one another.

    ``prints`` holds distinct values in column ``fingerprint``.  Each group of
    mutually close fingerprints is joined as a star, which connects the same
    fingerprints as all its pairs would.
    """
    steps = ", ".join(f"struct({s} as segment, {d}L as step)" for s in range(SEGMENTS)
                      for d in (1 << SEGMENT_BITS * s, -(1 << SEGMENT_BITS * s)))
    entered = (prints.selectExpr("fingerprint", f"{_bit_counts('fingerprint')} as own")
               .selectExpr("fingerprint", "own", f"inline(array(struct(-1 as segment, 0L as step), {steps}))")
               .selectExpr("fingerprint", "segment", "own + step as cell"))
    shared = entered.groupBy("cell").count().filter("count > 1").select("cell")
    # Spark takes ``entered`` for as small as the fingerprints, though each is in 33 cells, and would broadcast it.
    near = entered.join(shared.hint("merge"), "cell")
    flips = f"transform(sequence(0, {SEGMENT_BITS - 1}), k -> fingerprint ^ shiftleft(1L, {SEGMENT_BITS} * segment + k))"
    points = (near.selectExpr("fingerprint", "cell",
                              f"explode(if(segment < 0, array(fingerprint), {flips})) as point")
              .filter(f"{_bit_counts('point')} = cell"))
    stars = points.groupBy("point").agg(F.collect_list("fingerprint").alias("around")).filter("size(around) > 1")
    return (stars.selectExpr("array_min(around) as b", "explode(around) as a")
            .filter("a <> b").select("a", "b").distinct())


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most two bits.

    Returns one row per row of ``docs``: id_column, fingerprint (16 hex
    digits) and component_id, the smallest id that is reachable.  Null and
    empty texts have fingerprint zero and are linked like any other; repeated
    rows stay; a null id is never a component's name unless it is alone there.
    Other columns are ignored, and an empty table gives an empty result.
    """
    # All tables here grow with the documents, so they are joined by shuffle: a broadcast passes through the driver.
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    joined = connected_components(linked_fingerprints(distinct.select("fingerprint")))
    known = distinct.join(joined.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = known.join(names.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(labels.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
