"""Repeated paragraphs across documents, found by MinHash banding and verified exactly.

Exact copies of a paragraph collapse to one content first.  Contents that share
a band are joined to two pivots of that band instead of to one another, so a
band with very many near copies costs in proportion to its size.  Where a band
still holds several clusters, their members are compared with one another if
their rarest shingles allow the similarity, so no link that the band holds is lost.

Every table here grows with the corpus.  Spark judges Parquet by its compressed
size and would send some through the driver, so all joins are by shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import signed, slices, stored, utf8
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_HASHES = 64
SKETCH_WORDS = 8  # 64-bit words of the parity sketch that rules out pairs before they are joined


def tune_bands(similarity: float = SIMILARITY, recall: float = 0.999,
               max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest rows that still find a pair at ``similarity`` with ``recall``."""
    for rows in range(max_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= max_hashes:
            return bands, rows
    return max_hashes, 1


def band_keys(words: list[bytes], multipliers: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band for the set of word shingles of a paragraph."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(grams, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + grams]
    shingles ^= shingles >> np.uint64(31)
    lowest = (shingles[None, :] * multipliers[:, None]).min(axis=1).reshape(bands, -1)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), band) for band, row in enumerate(lowest)], np.uint64)


def _long_paragraphs(text: bytes, min_words: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """(line, place of its first word in the text, words) of every long paragraph."""
    first = 0
    for place, line in enumerate(text.lower().split(b"\n")):
        words = line.split()
        if len(words) >= min_words:
            yield place, first, words
        first += len(words)


def _paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, version, paragraph, first_word, n_words, content, bands) of every paragraph of ``min_words`` words or more."""
    bands, rows = tune_bands()
    multipliers = np.random.default_rng(11).integers(1, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows_, places, firsts, counts, contents, keys = [], [], [], [], [], []
            for row, text in enumerate(utf8(part.column(1))):
                for place, first, words in _long_paragraphs(text, min_words):
                    rows_.append(row)
                    places.append(place)
                    firsts.append(first)
                    counts.append(len(words))
                    contents.append(xxhash.xxh64_intdigest(b" ".join(words)))
                    keys.append(signed(band_keys(words, multipliers, bands)))
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            owner = pa.array(rows_, pa.int64())
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(owner), part.column(2).take(owner), pa.array(places, pa.int32()),
                pa.array(firsts, pa.int32()), pa.array(counts, pa.int32()),
                pa.array(signed(np.array(contents, np.uint64))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), pa.array(flat)),
            ], names=["id", "version", "paragraph", "first_word", "n_words", "content", "bands"])
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(compute, f"id {kind}, version bigint, paragraph int, first_word int, n_words int, "
                                    "content bigint, bands array<bigint>")


def _texts(docs: DataFrame, min_words: int) -> DataFrame:
    """(content, words): normalised text of the same paragraphs, to verify against."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = {}
            for text in utf8(part.column(0)):
                for _, _, words in _long_paragraphs(text, min_words):
                    joined = b" ".join(words)
                    found[xxhash.xxh64_intdigest(joined)] = joined
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(np.array(list(found), np.uint64))), pa.array(list(found.values()), pa.binary()),
            ], names=["content", "words"])
    return docs.select("text").mapInArrow(compute, "content bigint, words binary")


def _shingles(text: bytes) -> set[tuple[bytes, ...]]:
    words = text.split()
    return set(zip(*(words[k:] for k in range(SHINGLE_WORDS)))) or {tuple(words)}


def jaccard(a: bytes, b: bytes) -> float:
    """Exact Jaccard similarity of the word shingles of two normalised paragraphs."""
    one, two = _shingles(a), _shingles(b)
    return len(one & two) / len(one | two)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of contents whose texts reach the similarity."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            alike = [jaccard(a, b) >= SIMILARITY for a, b in
                     zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    both = (pairs.join(texts.select(F.col("content").alias("a"), F.col("words").alias("words_a")).hint("merge"), "a")
            .join(texts.select(F.col("content").alias("b"), F.col("words").alias("words_b")).hint("merge"), "b"))
    return both.select("a", "b", "words_a", "words_b").mapInArrow(compute, "a bigint, b bigint")


def _links(paragraphs: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """Edges (a, b) that connect all similar contents which share a band."""
    keyed = paragraphs.groupBy("content").agg(F.first("bands").alias("bands")).select(
        "content", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter(
        "low < high")
    members = stored(keyed.join(shared.hint("merge"), "band"))
    texts = stored(_texts(docs, min_words).join(members.select("content").distinct().hint("merge"), "content")
                  .groupBy("content").agg(F.first("words").alias("words")))
    to_pivots = members.selectExpr("content as a", "explode(array(low, high)) as b").filter("a <> b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b").distinct()
    links = stored(_verified(to_pivots, texts))

    clusters = connected_components(links, stored).withColumnRenamed("node", "content")
    placed = members.select("band", "content").join(clusters.hint("merge"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    divided = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low < high").select("band")
    open_contents = placed.join(divided.hint("merge"), "band").select("content", "component").distinct()
    return links.unionAll(_verified(_possible_pairs(texts.join(open_contents.hint("merge"), "content")), texts))


def _possible_pairs(contents: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that can still reach the similarity.

    Shingles are ordered from the rarest.  The first one that two similar
    paragraphs share comes so early in both that enough shingles follow it.
    Each paragraph also has a sketch that flips one bit per shingle.  Two
    sketches differ in at most as many bits as there are shingles in only one
    of the paragraphs, so a larger difference proves that they aren't similar.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [[xxhash.xxh64_intdigest(b" ".join(x)) for x in _shingles(w)] for w in part.column(2).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(owner), part.column(1).take(owner),
                pa.array(signed(np.array([h for x in found for h in x], np.uint64)))],
                names=["content", "component", "shingle"])
    rows = contents.select("content", "component", "words").mapInArrow(
        compute, "content bigint, component bigint, shingle bigint")
    spread = rows.groupBy("shingle").agg(F.count("*").alias("spread"))
    ordered = rows.join(spread.hint("merge"), "shingle").groupBy("content", "component").agg(
        F.array_sort(F.collect_list(F.struct("spread", "shingle"))).alias("shingles"))
    sketch = [f"""aggregate(shingles, 0L, (bits, x) -> if((shiftright(x.shingle, 6) & {SKETCH_WORDS - 1}) = {k},
        bits ^ shiftleft(1L, int(x.shingle & 63)), bits)) as sketch{k}""" for k in range(SKETCH_WORDS)]
    early = stored(ordered.selectExpr(
        "content", "component", "size(shingles) as n", *sketch,
        f"posexplode(slice(shingles, 1, size(shingles) - int(ceil({SIMILARITY} * size(shingles) - 1e-9)) + 1)) as (place, x)")
        .filter("x.spread > 1").withColumn("shingle", F.col("x.shingle")).drop("x"))
    one, two = early.alias("one"), early.hint("merge").alias("two")
    needed = SIMILARITY / (1 + SIMILARITY)
    differing = " + ".join(f"bit_count(one.sketch{k} ^ two.sketch{k})" for k in range(SKETCH_WORDS))
    return one.join(two, F.expr(f"""one.shingle = two.shingle and one.content < two.content
        and one.component <> two.component
        and least(one.n - one.place, two.n - two.place) >= {needed} * (one.n + two.n) - 1e-6
        and {differing} <= {1 - 2 * needed} * (one.n + two.n) + 1e-6""")).selectExpr(
        "one.content as a", "two.content as b").distinct()


def repeated_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_words: int = 40) -> DataFrame:
    """Every paragraph that occurs more than once, exactly or nearly, in the corpus.

    Paragraphs are lines of at least ``min_words`` words.  Two are linked if
    their sets of 5-word shingles have a Jaccard similarity of 0.8 or more,
    after lower-casing A-Z and collapsing white space.  Returns id_column,
    version (hash of the text, which tells apart texts under one id), paragraph
    (line number from 0), first_word and n_words (its place among the words of
    the text), component (name of the linked group) and kept, true for the
    group's first occurrence by id, version and line.  Null, empty and short
    texts have no such paragraph; rows that repeat both id and text share one
    decision, so a text is never lost from all of them.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.xxhash64(text_column).alias("version"))
    found = stored(_paragraphs(chosen, min_words))
    clusters = connected_components(_links(found, chosen, min_words), stored).withColumnRenamed("node", "content")
    placed = found.drop("bands").join(clusters.hint("merge"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    place = F.struct("id", "version", "paragraph")
    groups = placed.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return placed.join(groups.hint("merge"), "component").select(
        F.col("id").alias(id_column), "version", "paragraph", "first_word", "n_words", "component",
        place.eqNullSafe(F.col("first")).alias("kept"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, number of words) and the lines that they fill."""
    gone = {place for first, count in spans for place in range(first, first + count)}
    lines, place = [], 0
    for line in text.split("\n"):
        words = [word.span() for word in re.finditer(r"[^ \t\r\f\v]+", line)]
        kept = [k for k in range(len(words)) if place + k not in gone]
        place += len(words)
        if len(kept) == len(words):
            lines.append(line)
        elif kept:
            ends = [begin for begin, _ in words[1:]] + [len(line)]
            left = line[:words[0][0]] + "".join(line[words[k][0]:ends[k]] for k in kept)
            lines.append(left if kept[-1] == len(words) - 1 else left.rstrip(" \t\r\f\v"))
    return "\n".join(lines)


def without_repeats(docs: DataFrame, repeats: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` without the words that ``repeats`` doesn't keep.

    A document that loses all its words goes; one that loses none is unchanged.
    """
    cuts = repeats.filter("not kept").groupBy(
        F.col(id_column).alias("cut_id"), F.col("version").alias("cut_version")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("cut_spans"))
    names, column = docs.columns, docs.columns.index(text_column)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            *columns, cuts = part.columns
            texts = [text if spans is None else cut_words(text, [(x["first_word"], x["n_words"]) for x in spans])
                     for text, spans in zip(columns[column].to_pylist(), cuts.to_pylist())]
            columns[column] = pa.array(texts, columns[column].type)
            left = [whole or bool(text.strip()) for text, whole in zip(texts, cuts.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(left, pa.bool_()))
    same = F.col(id_column).eqNullSafe(F.col("cut_id")) & (F.xxhash64(text_column) == F.col("cut_version"))
    # The documents may have columns named like these.
    return docs.join(cuts.hint("merge"), same, "left").select(*(docs[c] for c in names), cuts["cut_spans"]).mapInArrow(compute, docs.schema)
