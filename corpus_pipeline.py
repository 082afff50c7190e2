"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns what it keeps; the next one
reads it from Parquet.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import chunked_bpe, decontamination, language_id, paragraph_dedup, passage_dedup, queries, simhash
from patronage.llm.batches import stored
from patronage.session import checkpoint_dir


# A column of its own for joins inside a stage.
KEY = "_document_key_"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; those without a letter or with an unclear one go."""
    # Numbered names, as the documents may have columns named like the prediction's.
    plain = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    found = language_id.identify(plain, language_id.train(docs), plain.columns[docs.columns.index("text")],
                                 keep=tuple(plain.columns))
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select(
        plain.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text one stays.  Documents without an id come
    after all others: one stays if its group has no document with an id.
    """
    stand_in = F.pmod(F.xxhash64("text"), F.lit(2 ** 61)) + F.lit(2 ** 62)
    keyed = docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("bigint"), stand_in))
    first = simhash.simhash_groups(keyed, KEY, shingle_words=3).filter(f"{KEY} = component_id").groupBy(KEY).agg(
        F.count("*").alias("_rows_"))
    single = keyed.join(first.filter("_rows_ = 1").hint("merge"), KEY, "left_semi")
    repeated = keyed.join(first.filter("_rows_ > 1").hint("merge"), KEY, "left_semi").dropDuplicates([KEY, "text"])
    return single.select(docs.columns).unionAll(repeated.select(docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the paragraphs and passages that stand earlier in the corpus as well."""
    left = paragraph_dedup.without_repeats(docs, passage_dedup.all_repeats(docs))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))  # also tells apart texts that share an id or have none
    found = decontamination.contamination(keyed.select(F.col(KEY).alias("doc_id"), "text"),
                                          queries.table(spark, data_dir, "benchmark"))
    leaks = found.filter("n_hit > 0").select(F.col("id").alias(KEY)).distinct()
    return keyed.join(leaks.hint("merge"), KEY, "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, with digests of a round trip."""
    return queries.token_digests(docs)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("BPE encoding and decoding", token_ids),
]


def _kept(spark: SparkSession, data_dir: str, stages: list) -> Iterator[tuple[str, DataFrame]]:
    """The documents in ``data_dir``, then the result of each stage, kept as Parquet."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, data_dir, "documents")
    yield "documents", docs
    for number, (name, stage) in enumerate(stages):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    *_, (_, result) = _kept(spark, data_dir, STAGES)
    return result


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens at the start and after each filtering stage, by language and source.

    Languages are those that the documents state; missing languages and sources are
    groups of their own.  A group of which nothing is left has no row for that stage.
    """
    reports, lengths = [], None
    for step, (name, docs) in enumerate(_kept(spark, data_dir, STAGES[:-1])):
        hashed = docs.select(F.xxhash64("text").alias("hash"), "text", "lang", "source")
        if lengths is None or name == "substring dedup":  # the other stages leave texts as they are
            lengths = stored(chunked_bpe.encode(hashed, queries.tokenizer_json(), "hash").groupBy("hash").agg(
                F.max(F.octet_length("ids") / 4).cast("long").alias("tokens")))
        # Copies are counted before the join, so that a text with very many of them is few rows.
        copies = hashed.groupBy("hash", "lang", "source").agg(F.count("*").alias("documents"))
        reports.append(copies.join(lengths.hint("merge"), "hash").groupBy("lang", "source").agg(
            F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("tokens")).alias("tokens"),
        ).select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "lang", "source", "documents", "tokens"))
    return reduce(DataFrame.unionAll, reports)
