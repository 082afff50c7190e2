"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, size: int, id_column: str = "doc_id") -> DataFrame:
    """About ``size`` rows of each value of ``label``, spread by a hash of the id; null labels go."""
    known = rows.filter(F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()  # one row per class
    if not counts:
        return known
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[0], size / r[1])))[F.col(label)]
    return known.filter(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)


def labelled_texts(docs: DataFrame, labels: DataFrame, text_column: str, label_column: str, id_column: str,
                   rows_per_class: int) -> DataFrame:
    """(text, label) of about ``rows_per_class`` labelled documents of each class.

    The rows are chosen from ``labels`` alone.  Only they are sent to the tasks
    that read the texts, so no text is ever shuffled and what is sent stays the
    same however much data there is.
    """
    chosen = per_class(labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")),
                       "label", rows_per_class, "_id").distinct()
    return docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "_id").select("text", "label")
