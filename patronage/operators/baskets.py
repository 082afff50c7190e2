"""Products bought together: association rules, and what sells with a given basket.

Products that sell together are counted as a product of matrices.  Tasks count
the pairs of their invoices in place, and one packed row of counts for each
product leaves a task, so what is shuffled doesn't grow with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..llm.batches import slices
from ..session import checkpoint_dir
from .cleaning import sale_lines

# Pairs of products that a task has counters for at once; a larger catalogue is cut into more blocks.
COUNTERS = 1 << 25
SCORED = 1 << 22
PAIRS = 1 << 20  # pairs of an invoice batch listed at once
LINES_PER_TASK = 3_000_000
CUSTOMERS_PER_TASK = 10_000


def _reaches(part: Column, whole: Column, share: float) -> Column:
    """part / whole >= share in whole numbers, so that a value exactly at the limit passes."""
    limit = Fraction(str(share))
    return part * F.lit(limit.denominator) >= whole * F.lit(limit.numerator)


def product_rules(clean: DataFrame, min_support: float = 0.03, min_confidence: float = 0.5) -> DataFrame:
    """Every rule from a set of products to one more that meets both limits.

    A basket is the distinct non-null stock codes of an invoice.  Frequent sets
    come from FP-growth, which splits the work by product; how many there are
    depends on ``min_support`` and not on the number of baskets.
    """
    checkpoint_dir(clean.sparkSession)
    baskets = sale_lines(clean).filter("stock_code is not null").groupBy("invoice").agg(
        F.collect_set("stock_code").alias("items")).checkpoint()
    total = baskets.count()
    # The learner rounds its limit up from a product of doubles; a slightly lower one loses nothing before the exact test.
    found = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = found.filter(_reaches(F.col("freq"), F.lit(total), min_support)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()
    rules = sets.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").filter(
        _reaches(F.col("baskets"), F.col("given"), min_confidence)).select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(total))).alias("lift"))


def _packed(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _unpacked(counts: bytes, items: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, items * 8, codec="zstd", asbytes=True), "<i8")


def _pairs(lists: pa.ListArray, first: int, height: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each item from ``first`` on, ``height`` of them, with every item of its list, itself included."""
    items, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    starts, sizes = np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(lengths, lengths)
    chosen = np.flatnonzero((items >= first) & (items < first + height))
    ends = np.cumsum(sizes[chosen], dtype=np.int64)
    for part in np.split(chosen, np.searchsorted(ends, np.arange(PAIRS, ends[-1] if len(ends) else 0, PAIRS))):
        size = sizes[part]
        others = np.arange(size.sum()) + np.repeat(starts[part] - np.cumsum(size) + size, size)
        yield np.repeat(items[part], size), items[others]


def pair_counts(baskets: DataFrame, items: int) -> DataFrame:
    """(item, counts): in how many baskets each item lies together with each of all ``items``, packed.

    ``baskets`` has a key ``invoice`` and ``items``, an array of different
    numbers from 0 to ``items`` - 1.
    """
    height = max(1, COUNTERS // max(1, items))
    tasks = (baskets.agg(F.sum(F.size("items"))).first()[0] or 0) // LINES_PER_TASK + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = np.zeros((min(height, items), items), np.int32), None

        def rows():
            for start in range(0, len(counts), 256):
                found = start + np.flatnonzero(counts[start:start + 256].any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(found + current * height, pa.int32()),
                                                  pa.array([_packed(counts[x]) for x in found], pa.binary())],
                                                 names=["item", "counts"])
        for batch in slices(batches):
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                if current is not None and block != current:
                    yield from rows()
                    counts[:] = 0
                current = int(block)
                for item, other in _pairs(batch.column(1).filter(pa.array(blocks == block)), current * height, height):
                    np.add.at(counts.reshape(-1), (item.astype(np.int64) - current * height) * items + other, 1)
        if current is not None:
            yield from rows()

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(items, np.int64)
        for part in parts["counts"]:
            total += _unpacked(part.as_py(), items)
        return pa.table({"item": parts["item"][:1], "counts": pa.array([_packed(total)], pa.binary())})
    blocks = F.array_distinct(F.transform("items", lambda item: F.floor(item / height).cast("int")))
    return (baskets.select("invoice", F.explode(blocks).alias("block"), "items")
            .repartition(tasks, "invoice").sortWithinPartitions("block").select("block", "items")
            .mapInArrow(count, "item int, counts binary")
            .groupBy("item").applyInArrow(add, "item int, counts binary"))


def best_partners(customers: DataFrame, counts: DataFrame, items: int, best: int) -> DataFrame:
    """(customer_id, item, score): items that sell most with each customer's ``basket``, without those ``owned``.

    An item's score is the sum of its counts with the items of the basket.
    Customers are scored block by block of the catalogue, and the ``best`` of
    each block are returned, equal scores in order of item.
    """
    height = max(1, SCORED // max(1, items))
    shares = customers.count() // CUSTOMERS_PER_TASK + 1

    def score(partners: pa.Table, buyers: pa.Table) -> pa.Table:
        customer, item, score = [], [], []
        if partners.num_rows and buyers.num_rows:
            first = partners["block"][0].as_py() * height
            together = np.zeros((min(height, items - first), items), np.int64)
            for row, packed in zip(partners["item"].to_pylist(), partners["counts"]):
                together[row - first] = _unpacked(packed.as_py(), items)
            together = np.ascontiguousarray(together.T)
            for at, (basket, owned) in enumerate(zip(buyers["basket"], buyers["owned"])):
                scores, owned = together[basket.values.to_numpy()].sum(axis=0), owned.values.to_numpy() - first
                scores[owned[(owned >= 0) & (owned < len(scores))]] = 0
                least = np.partition(scores, -best)[-best] if len(scores) > best else 1
                found = np.flatnonzero(scores >= max(least, 1))
                found = found[np.argsort(-scores[found], kind="stable")][:best]
                customer.append(np.full(len(found), at))
                item.append(found + first)
                score.append(scores[found])
        at, item, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (customer, item, score))
        return pa.table({"customer_id": buyers["customer_id"].take(pa.array(at)), "item": pa.array(item, pa.int32()),
                         "score": score})
    left = counts.select(F.floor(F.col("item") / height).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "item", "counts")
    right = customers.select(F.explode(F.sequence(F.lit(0), F.lit(max(0, items - 1) // height))).alias("block"),
                             F.pmod(F.xxhash64("customer_id"), F.lit(shares)).cast("int").alias("share"),
                             "customer_id", "basket", "owned")
    kind = customers.schema["customer_id"].dataType.simpleString()
    return left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInArrow(
        score, f"customer_id {kind}, item int, score bigint")
