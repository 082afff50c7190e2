"""Language-model scores with stupid backoff, from n-gram counts of the whole corpus.

Documents travel in blocks that count each of their n-grams once. Spark adds the
counts up in tables partitioned by the n-gram's hash, joins the totals back to the
blocks that hold the n-gram, and each block sums up the scores of its documents. An
n-gram that every document has costs one row a block, so no task gets more than its share.

The corpus is scored against itself: an occurrence is left out of the counts
that judge it, so an n-gram met nowhere else backs off to a shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import signed, slices, stored, utf8

BACKOFF = 0.4
BLOCK_WORDS = 1_500_000  # a task closes a block of documents once it has so many words
PASSES = 4  # n-grams are counted in so many passes, a share of the hashes in each, so that less is on disk at once


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (id, text) in blocks: ids, words by number, hash of each number, and words per text.

    The numbers are compressed, all lowest bytes first, as they are shuffled once.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, numbers, size = [], [], {}, 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            raw = np.concatenate(words).view(np.uint8).reshape(-1, 4).T.tobytes()
            return pa.RecordBatch.from_arrays([
                _one_list(pa.concat_arrays(ids)), pa.array([pa.compress(raw, "zstd", asbytes=True)], pa.binary()),
                _one_list(pa.array(signed(hashes))), _one_list(pa.array(np.array([len(w) for w in words], np.int32))),
            ], names=["ids", "words", "hashes", "lengths"])

        for part in slices(batches):
            ids.append(part.column(0))
            for text in utf8(part.column(1)):
                found = text.split()
                words.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found)))
                size += len(found)
            if size >= BLOCK_WORDS:
                yield block()
                ids, words, numbers, size = [], [], {}, 0
        if words:
            yield block()

    blocks = docs.mapInArrow(compute, f"ids array<{kind}>, words binary, hashes array<bigint>, lengths array<int>")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


class _Ngrams:
    """N-grams of one length that end at the places ``ends`` of a block; each different one has a number."""

    def __init__(self, ends: np.ndarray, hashes: np.ndarray):
        self.ends = ends
        self.hashes, self.number, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)


def _ngrams(block: pa.RecordBatch | pa.Table, order: int) -> Iterator[_Ngrams]:
    """Of the one block given, first its words, then its pairs of words, up to ``order`` words."""
    lengths, names = (block[name][0].values.to_numpy() for name in ("lengths", "hashes"))
    size = int(lengths.sum())
    raw = pa.decompress(block["words"][0].as_py(), 4 * size, "zstd", asbytes=True)
    words = names.view(np.uint64)[np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()]
    before = np.arange(size) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # words before this one in its text
    ends, hashes = np.arange(size), words
    yield _Ngrams(ends, hashes)
    for n in range(1, order):
        whole = np.full(size, 0, np.uint64)
        whole[ends] = hashes
        ends = np.flatnonzero(before >= n)
        hashes = whole[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + words[ends]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        yield _Ngrams(ends, hashes)


def _shared_counts(blocks: DataFrame, order: int) -> DataFrame:
    """Corpus counts of each block's n-grams that other blocks have as well, by their numbers in the block.

    (block, words, numbers, totals), a row for each length of n-gram and pass; the lists go together.
    """
    def share(part: int) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in slices(batches, 1):
                for words, found in enumerate(_ngrams(row, order), 1):
                    mine = np.flatnonzero(found.hashes % np.uint64(PASSES) == part)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(mine), row["block"][0].as_py())), pa.array(np.full(len(mine), words, np.int32)),
                        pa.array(mine.astype(np.int32)), pa.array(signed(found.hashes[mine])), pa.array(found.counts[mine]),
                    ], names=["block", "words", "number", "ngram", "n"])

        counted = blocks.select("block", "words", "hashes", "lengths").mapInArrow(
            count, "block bigint, words int, number int, ngram bigint, n bigint")
        totals = counted.withColumn("total", F.sum("n").over(Window.partitionBy("ngram")))
        return stored(totals.filter("total > n").groupBy("block", "words").agg(
            F.collect_list("number").alias("numbers"), F.collect_list("total").alias("totals")))

    return reduce(DataFrame.unionAll, map(share, range(PASSES)))


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = 2) -> DataFrame:
    """Mean log score per word of every whole text, by counts over all of ``docs``.

    Words are runs of anything but ASCII white space, lower-cased.  Each word but a
    text's first is scored by the ``order`` - 1 words before it, or as many as there are.
    For the words v before w the score is (c(vw) - 1) / (c(v) - 1); if no other place
    has vw, it is 0.4 times the score with v's first word left out.  A word alone has
    (c(w) - 1) / N, with at least one count.  Returns the id, n_pairs (words scored)
    and score; a text of fewer than two words, or null, has no pair and a null
    score.  Repeated rows are scored each on its own, other columns are ignored,
    and an empty table gives an empty result.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    blocks = _blocks(docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text")))
    n_words = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x))).first()[0] or 1
    kind = docs.schema[id_column].dataType.simpleString()

    def score(block: pa.Table, shared: pa.Table) -> pa.Table:
        scores = context = None
        for words, found in enumerate(_ngrams(block, order), 1):
            for row in slices(shared.filter(pc.field("words") == words).to_batches(), 1):
                found.counts[row["numbers"].flatten().to_numpy()] = row["totals"].flatten().to_numpy()
            others = (found.counts - 1)[found.number]
            if words == 1:
                scores = np.maximum(others, 1) / n_words
            else:
                scores[found.ends] = np.where(others > 0, others / np.maximum(context[found.ends - 1], 1),
                                              BACKOFF * scores[found.ends])
            context = np.zeros(len(scores))
            context[found.ends] = others
        lengths = block["lengths"][0].values.to_numpy()
        n_pairs = np.maximum(lengths - 1, 0).astype(np.int64)
        logs = np.log(scores)
        logs[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0  # a text's first word isn't scored
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=logs, minlength=len(lengths))
        return pa.table({"id": block["ids"][0].values, "n_pairs": n_pairs,
                         "score": pa.array(sums / np.maximum(n_pairs, 1), mask=n_pairs == 0)})

    return blocks.groupBy("block").cogroup(_shared_counts(blocks, order).groupBy("block")).applyInArrow(
        score, f"id {kind}, n_pairs bigint, score double").withColumnRenamed("id", id_column)
