"""Passages repeated word for word anywhere in the texts of a corpus.

A passage is found wherever it stands: in the middle of otherwise different
lines as well as across line breaks.  Each run of ``min_words`` words has a
rarest half, the shorter run in it with the smallest hash.  Equal runs agree on
it, so only runs whose smallest half occurs again are compared at all, and none
that occurs twice is missed.  Each run is then compared with its first
occurrence only, so the work grows with the number of copies and not its square.
Joins are by shuffle, as all tables here grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import signed, slices, stored, utf8
from .paragraph_dedup import repeated_paragraphs

MIN_WORDS = 40
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(pow(_BASE, -1, 2 ** 64), len(words)), dtype=np.uint64, out=sums[1:])
    return (sums[size:] - sums[:-size]) * _powers(_BASE, len(words))[size - 1:]


def _runs(texts: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, hash, smallest half) of every run of ``min_words`` words within one text."""
    split = [text.lower().split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, lengths.sum())
    whole, smallest = run_hashes(words, min_words), run_hashes(words, (min_words + 1) // 2)
    reach = 1
    while len(whole) and reach < min_words // 2 + 1:
        step = min(reach, min_words // 2 + 1 - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    row = np.repeat(np.arange(len(texts)), lengths)
    inside = np.flatnonzero(row[:len(whole)] == row[min_words - 1:]) if len(whole) else np.zeros(0, np.int64)
    row = row[inside]
    return row, inside - (np.cumsum(lengths) - lengths)[row], whole[inside], smallest[:len(whole)][inside]


def _halves(texts: DataFrame, min_words: int) -> DataFrame:
    """(id, version, halves): the smallest halves of each text with the first run for each place where they stand."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, first, _, half = _runs(utf8(part.column(2)), min_words)
            place = np.arange(len(row))
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (half[1:] != half[:-1])
            # One place is the smallest of so many runs at most; a longer stretch has equal halves in several places.
            chosen = (place - np.maximum.accumulate(np.where(new, place, 0))) % (min_words // 2 + 1) == 0
            ends = np.searchsorted(row[chosen], np.arange(part.num_rows + 1))
            found = pa.StructArray.from_arrays([pa.array(signed(half[chosen])), pa.array(first[chosen], pa.int32())], ["half", "first"])
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                                             names=["id", "version", "halves"])
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "version", "text").mapInArrow(
        compute, f"id {kind}, version bigint, halves array<struct<half:bigint,first:int>>")


def _within(cuts: list[dict] | None, first: np.ndarray, size: int) -> np.ndarray:
    """Whether each run of ``size`` words from ``first`` touches one of the spans ``cuts``."""
    touched = np.zeros(len(first), bool)
    for cut in cuts or ():
        touched |= (first < cut["first_word"] + cut["n_words"]) & (first + size > cut["first_word"])
    return touched


def _candidates(texts: DataFrame, min_words: int) -> DataFrame:
    """(number, first, run) of every run that may occur again; numbers follow the order of ids."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, first, whole, half = _runs(utf8(part.column(1)), min_words)
            again = np.isin(signed(half), part.column(2).flatten().to_numpy(zero_copy_only=False))
            edges = np.searchsorted(row, np.arange(part.num_rows + 1))
            for k, cuts in enumerate(part.column(3).to_pylist()):
                if cuts:
                    again[edges[k]:edges[k + 1]] &= ~_within(cuts, first[edges[k]:edges[k + 1]], min_words)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row[again])), pa.array(first[again], pa.int32()),
                pa.array(signed(whole[again]))], names=["number", "first", "run"])
    return texts.select("number", "text", "halves", "cuts").mapInArrow(compute, "number bigint, first int, run bigint")


def _numbered(texts: DataFrame, gone: DataFrame, min_words: int) -> DataFrame:
    """(id, version, halves, cuts, number) of the texts that hold a half which occurs again in what isn't ``gone``."""
    cuts = gone.groupBy("id", "version").agg(F.collect_list(F.struct("first_word", "n_words")).alias("cuts"))
    key = F.expr("found.id <=> gone.id and found.version = gone.version")
    found = _halves(texts, min_words).filter("size(halves) > 0").alias("found").join(cuts.hint("merge").alias("gone"), key, "left").select(
        # A half may stand for several runs, so it goes only where even the last of them lies in the same cut.
        "found.id", "found.version", "cuts", F.expr(f"""filter(halves, h -> not exists(coalesce(cuts, array()), c ->
            h.first >= c.first_word and h.first + {min_words + min_words // 2} <= c.first_word + c.n_words))""").alias("halves"))
    found = stored(found)
    halves = found.select("id", "version", F.explode("halves.half").alias("half"))
    again = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    wanted = halves.join(again.hint("merge"), "half").groupBy("id", "version").agg(F.collect_set("half").alias("halves"))
    distinct = found.select("id", "version", "cuts").dropDuplicates(["id", "version"]).alias("one")
    return stored(wanted.alias("all").join(distinct.hint("merge"), F.expr("all.id <=> one.id and all.version = one.version")).select(
        "all.*", "cuts").orderBy("id", "version").withColumn("number", F.monotonically_increasing_id()))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_words: int = MIN_WORDS, gone: DataFrame | None = None) -> DataFrame:
    """Every passage of at least ``min_words`` words that also stands earlier in the corpus.

    Words are separated by white space and compared after lower-casing A-Z; the
    order is that of ids, then of words.  Returns id_column, version (hash of
    the text, which tells apart texts under one id), first_word (from 0),
    n_words, component (name of the passage) and kept.  Each component has one
    kept row, the first occurrence, which covers all that its copies repeat.
    Copies that overlap their own first occurrence, as in one word said over and
    over, don't count, and neither do rows that repeat both id and text.

    Words in the spans of ``gone`` (id_column, version, first_word, n_words)
    are taken as removed already: they are no passage and no first occurrence.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("version"))
    if gone is None:
        gone = docs.sparkSession.createDataFrame([], f"id {texts.schema['id'].dataType.simpleString()}, version bigint, "
                                                     "first_word int, n_words int")
    numbered = _numbered(texts, gone.withColumnRenamed(id_column, "id"), min_words)
    owner = numbered.withColumnRenamed("id", "owner").withColumnRenamed("version", "owner_version")
    runs = stored(_candidates(texts.join(owner.hint("merge"), F.col("id").eqNullSafe(F.col("owner")) & (
        F.col("version") == F.col("owner_version"))), min_words))
    earliest = runs.groupBy("run").agg(F.min(F.struct("number", "first")).alias("source"), F.count("*").alias("n"))
    copies = runs.join(earliest.filter("n > 1").hint("merge"), "run").selectExpr(
        "number", "first", "source.number as source", "source.first as place").filter(
        f"number <> source or first >= place + {min_words}")

    # Runs that follow one another and come from one text make up a passage.
    order = F.dense_rank().over(Window.partitionBy("number", "source").orderBy("first"))
    spans = stored(copies.withColumn("stretch", F.col("first") - order).groupBy("number", "source", "stretch").agg(
        F.min("first").alias("first"), F.max("first").alias("last"),
        F.min("place").alias("low"), F.max("place").alias("high")))
    # Copies whose originals share a run are copies of one passage.
    originals = spans.select("source", "low", "high").distinct()
    by_place = Window.partitionBy("source").orderBy("low", "high")
    before = F.max("high").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    named = stored(originals.withColumn("begin", F.when(before.isNull() | (F.col("low") > before), F.col("low")))
                  .withColumn("begin", F.max("begin").over(by_place))
                  .withColumn("component", F.xxhash64("source", "begin")))
    kept = named.groupBy("source", "component").agg(F.min("low").alias("first"), F.max("high").alias("last")).select(
        F.col("source").alias("number"), "first", "last", "component", F.lit(True).alias("kept"))
    found = spans.join(named.hint("merge"), ["source", "low", "high"]).select(
        "number", "first", "last", "component", F.lit(False).alias("kept")).unionAll(kept)
    return found.join(numbered.select("number", "id", "version").hint("merge"), "number").select(
        F.col("id").alias(id_column), "version", F.col("first").alias("first_word"),
        (F.col("last") - F.col("first") + min_words).alias("n_words"), "component", "kept")


def all_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                min_words: int = MIN_WORDS) -> DataFrame:
    """Repeated paragraphs, exact or nearly so, and passages repeated word for word anywhere.

    The columns are those of repeated_paragraphs; paragraph is null for a
    passage.  Passages are searched in what the removed paragraphs leave, so
    the first occurrence of a passage always stays.
    """
    paragraphs = stored(repeated_paragraphs(docs, id_column, text_column, min_words))
    gone = paragraphs.filter("not kept").select(id_column, "version", "first_word", "n_words")
    return paragraphs.unionByName(
        repeated_passages(docs, id_column, text_column, min_words, gone), allowMissingColumns=True)
