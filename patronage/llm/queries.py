"""Each corpus operator over the tables of a data folder, with its production parameters.

Every function takes (spark, data_dir), where data_dir holds ``<name>.parquet``,
applies one operator to the whole table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (backoff_lm, chunked_bpe, decontamination, language_id, line_crf, passage_dedup,
               quality_neighbours, sequence_files, simhash, suffix_dedup, toxicity_cnn)
from .tokens import default_tokenizer

END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: a stable fold by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenizer_json(path: str | None = None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of the labelled four fifths."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.filter(~_held_out(5, 0)))
    return language_id.identify(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether content lines hold half of its words."""
    docs = table(spark, data_dir, "documents")
    return line_crf.judge(docs, line_crf.train(docs, table(spark, data_dir, "labels")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How expected the words of every document are, by the counts of the whole corpus."""
    return backoff_lm.score_documents(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model of three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = quality_neighbours.train(docs, table(spark, data_dir, "labels").filter(~_held_out(4, 2)))
    return quality_neighbours.score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model of four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    languages = language_id.train(docs.filter(~_held_out(5, 0)))
    model = toxicity_cnn.train(docs, table(spark, data_dir, "labels").filter(~_held_out(5, 0)), languages)
    return toxicity_cnn.score_toxicity(docs, model, languages).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a 10-word window of a benchmark item."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_items")


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode ``docs``, decode the ids again, and return the ids and both digests."""
    return chunked_bpe.encode(docs, tokenizer_json(), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), "ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return token_digests(table(spark, data_dir, "documents")).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as training sequences, read the files back and sum up each document."""
    folder = sequence_files.new_folder(spark)
    manifest = sequence_files.write_sequences(
        table(spark, data_dir, "documents"), folder, tokenizer_json(), END_OF_DOCUMENT)
    return sequence_files.read_documents(spark, folder, manifest).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs and passages of 40 words or more that recur in the corpus, and which copy stays."""
    return passage_dedup.all_repeats(table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of 3-word shingles at most two bits apart."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), shingle_words=3)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds too."""
    return suffix_dedup.without_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s.past - s.first).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
