"""Tables exchanged as CSV without loss.

Every value is written as text that reads back to the same value.  Texts keep
their spaces, quotes, backslashes and line breaks, and a null stays apart from
an empty text.  Readers name the columns and types they expect: a missing
column, a row of another length or a value that doesn't parse fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are doubled inside quoted values, so a backslash has no meaning.  A line break ends a row only outside quotes.
FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A file whose values may hold line breaks is read by one task, so large tables are written as many files.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to the new folder ``path`` as CSV files with a header."""
    nested = [f.name for f in df.schema if f.dataType.simpleString().startswith(("array", "map", "struct", "binary"))]
    if nested:
        raise ValueError(f"columns {nested} have no lossless text form")
    texts = df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns))
    texts.write.mode("errorifexists").options(
        **FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def _parsed(name: str, kind: str) -> Column:
    text = F.col(f"`{name}`")
    if kind == "string":
        return text
    value = text.try_cast(kind)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(
        F.concat(F.lit(f"column {name} holds no {kind}: "), text)).cast(kind)).otherwise(value).alias(name)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header, as texts or as the columns and types of ``schema``.

    Columns are found by name, so their order doesn't matter and further ones
    are ignored; all files of one folder must agree on their header.
    """
    # Nothing between two commas is a null, two quotes are an empty text; a null needs a name of its own here.
    options = {**FORMAT, "nullValue": "\0", "emptyValue": "", "multiLine": True}
    names = spark.read.options(**options).csv(path).columns
    missing = [f.name for f in schema or () if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    texts = spark.read.options(**options, mode="FAILFAST", enforceSchema=False, columnPruning=False).schema(
        StructType([StructField(n, StringType()) for n in names])).csv(path)
    if schema is None:
        return texts
    return texts.select(*(_parsed(f.name, f.dataType.simpleString()).alias(f.name) for f in schema))
