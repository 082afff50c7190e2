"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The index is a table of blocks.  A block covers the documents of about a
million words and lists, for each term in it, the positions where it stands.
A search starts from the rarest term of each benchmark window, shifts its
positions to where the window would begin, and intersects them with the lists
of the other terms in order of rarity.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import signed, utf8

BLOCK_WORDS = 1 << 20
# Free positions before each document, so that no match runs from one into the next or before the first.
GAP = 64
# Benchmark words searched at once.  Every task gets their windows, about 90 bytes a word.
QUERY_WORDS = 500_000
# Words are ASCII letters and digits and all non-ASCII characters, A-Z in lower case.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order."""
    words = text.translate(_WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _block(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document starts, terms, postings per term, positions grouped by term)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths
    positions = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, lengths)])
    words = np.concatenate(texts)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    return starts, terms, counts, positions[order]


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the positional index of every word of ``docs`` to ``path`` and return it."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words = [], [], 0

        def block() -> pa.RecordBatch:
            starts, terms, counts, positions = _block(texts)
            return pa.RecordBatch.from_arrays([
                pa.array([ids], pa.list_(kind)), pa.array([starts.astype("<u4").tobytes()]),
                pa.array([np.array([len(t) for t in texts], "<u4").tobytes()]),
                pa.array([terms.astype("<u8").tobytes()]), pa.array([counts.astype("<u4").tobytes()]),
                pa.array([positions.astype("<u4").tobytes()])],
                names=["ids", "starts", "lengths", "terms", "counts", "positions"])
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids.append(doc_id)
                texts.append(terms_of(text))
                words += len(texts[-1]) + GAP
                if words >= BLOCK_WORDS:
                    yield block()
                    ids, texts, words = [], [], 0
        if ids:
            yield block()
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind_name = chosen.schema["id"].dataType.simpleString()
    blocks = chosen.mapInArrow(compute, f"ids array<{kind_name}>, starts binary, lengths binary, terms binary, "
                                        "counts binary, positions binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _windows(items: list[np.ndarray], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """By window length, (item of each window, its terms); a short item is one window."""
    found: dict[int, list] = {}
    for place, terms in enumerate(items):
        if len(terms):
            length = min(size, len(terms))
            cut = np.lib.stride_tricks.sliding_window_view(terms, length)
            found.setdefault(length, []).append((np.full(len(cut), place), cut))
    return [(np.concatenate([a for a, _ in x]), np.concatenate([b for _, b in x])) for x in found.values()]


def match_block(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, windows: np.ndarray,
                slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, place of its rarest word, exact) wherever each word lies within ``slack`` of its place."""
    nothing = np.zeros(0, np.int64)
    rank = np.searchsorted(terms, windows)
    rank[rank == len(terms)] = 0
    alive = np.flatnonzero((terms[rank] == windows).all(axis=1)) if len(terms) else nothing
    if not len(alive):
        return nothing, nothing, nothing, nothing.astype(bool)
    rank = rank[alive].astype(np.int64)
    rarest = np.argsort(counts[rank], axis=1, kind="stable")
    firsts = np.cumsum(counts) - counts
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32 | positions

    lead = np.take_along_axis(rank, rarest[:, :1], axis=1)[:, 0]
    each = np.repeat(np.arange(len(alive)), counts[lead])
    nth = np.arange(len(each)) - np.repeat(np.cumsum(counts[lead]) - counts[lead], counts[lead])
    found = positions[firsts[lead][each] + nth].astype(np.int64)
    start = found - rarest[each, 0]
    exact = np.ones(len(each), bool)
    for k in range(1, windows.shape[1]):
        column = rarest[each, k]
        term = rank[each, column]
        wanted = term << 32 | start + column
        after = np.searchsorted(keys, wanted)
        away = np.full(len(each), GAP, np.int64)
        for place in (np.minimum(after, len(keys) - 1), np.maximum(after - 1, 0)):
            same = keys[place] >> 32 == term
            away = np.where(same, np.minimum(away, np.abs(keys[place] - wanted)), away)
        near = away <= slack
        each, start, found, exact = each[near], start[near], found[near], (exact & (away == 0))[near]
    return alive[each], start, found, exact


def _search(index: DataFrame, items: list[tuple[str, np.ndarray]], window: int, slack: int) -> DataFrame:
    """Per matched document and item: the spans of exact occurrences, or none if only near."""
    names = [name for name, _ in items]
    sent = index.sparkSession.sparkContext.broadcast(_windows([terms for _, terms in items], window))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, *packed = (batch.column(k)[row].as_py() for k in range(5))
                starts, terms, counts, positions = (
                    np.frombuffer(x, kind) for x, kind in zip(packed, ("<u4", "<u8", "<u4", "<u4")))
                found: dict[tuple[int, int], list] = {}
                for owner, windows in sent.value:
                    which, begins, places, exact = match_block(
                        terms, counts.astype(np.int64), positions, windows, slack)
                    docs = np.searchsorted(starts, places, side="right") - 1
                    for doc, item, begin, whole in zip(docs.tolist(), owner[which].tolist(), begins.tolist(), exact):
                        spans = found.setdefault((doc, item), [])
                        if whole:
                            spans.append({"first": begin, "last": begin + windows.shape[1] - 1})
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * len(found), pa.int64()), pa.array([d for d, _ in found], pa.int32()),
                    pa.array([names[i] for _, i in found], pa.string()),
                    pa.array(list(found.values()), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    names=["block", "doc", "item_id", "spans"])
    return index.select("block", "starts", "terms", "counts", "positions").mapInArrow(
        compute, "block bigint, doc int, item_id string, spans array<struct<first:bigint,last:bigint>>")


def search_index(index: DataFrame, benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text",
                 window: int = 10, slack: int = 2) -> DataFrame:
    """Look up every window of ``window`` consecutive benchmark words in the index.

    Returns one row per indexed document: id, n_words, n_hit (words inside an
    exact occurrence), items (ids with exact occurrences, sorted as strings)
    and near_items (ids that only occur with words up to ``slack`` places off).
    An item shorter than a window is one window; items without words or with
    a null text match nothing.  A null item id is reported as an empty string.
    Repeated rows each have a row of their own; without items nothing is hit.
    Large benchmarks are searched in several passes of bounded size.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [signed(terms_of(t)).tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["item_id", "terms"])
    if not 0 <= slack < window or window + 2 * slack > GAP:
        raise ValueError(f"window and slack must fit into the {GAP} free places between documents")
    queries = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item_id"),
                               F.col(text_column).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // (2 * QUERY_WORDS) + 1  # a word and the gap after it take two bytes at least
    found = None
    for number in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        items = [(r.item_id, np.frombuffer(r.terms, np.uint64))
                 for r in part.mapInArrow(compute, "item_id string, terms binary").toLocalIterator()]
        matches = _search(index, items, window, slack)
        found = matches if found is None else found.unionAll(matches)
    covered = """aggregate(array_sort(flatten(collect_list(spans))), named_struct('n', 0L, 'past', -1L),
        (seen, s) -> named_struct('n', seen.n + greatest(0L, s.last + 1 - greatest(s.first, seen.past)),
                                  'past', greatest(seen.past, s.last + 1)), seen -> seen.n)"""
    hits = found.groupBy("block", "doc").agg(
        F.expr(covered).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("spans") > 0, F.col("item_id")))).alias("items"),
        F.collect_set("item_id").alias("all_items"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n = batch.column(1).slice(row, 1).flatten(), np.frombuffer(batch.column(2)[row].as_py(), "<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[row].as_py()] * len(n), pa.int64()),
                    pa.array(np.arange(len(n)), pa.int32()), ids, pa.array(n, pa.int64())],
                    names=["block", "doc", "id", "n_words"])
    kind = index.schema["ids"].dataType.elementType.simpleString()
    docs = index.select("block", "ids", "lengths").mapInArrow(lengths, f"block bigint, doc int, id {kind}, n_words bigint")
    none = F.array().cast("array<string>")
    return docs.join(hits.hint("merge"), ["block", "doc"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_sort(F.array_except("all_items", "items")), none).alias("near_items"))


def new_index_path(spark: SparkSession) -> str:
    """A folder of its own for an index, on the storage that all executors share."""
    return os.path.join(checkpoint_dir(spark), f"phrase-index-{uuid.uuid4().hex}")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, index_path: str | None = None) -> DataFrame:
    """Index ``docs`` and search it for ``benchmark``; see search_index for the columns."""
    index = build_index(docs, index_path or new_index_path(docs.sparkSession))
    return search_index(index, benchmark, window=window)
