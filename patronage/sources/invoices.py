"""Invoice-line sources: reading exports, naming columns and parsing types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_files import read_csv

# Header aliases applied after headers are trimmed, lower-cased and spaces or
# hyphens turned into underscores.
HEADER_ALIASES = {
    "invoice": "invoice_no",
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "customerid": "customer_id",
    "price": "unit_price",
    "unitprice": "unit_price",
    "invoicedate": "invoice_date",
}

# Canonical typed line columns, in output order.
TYPED_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country", "loaded_at")



def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load invoice lines from Parquet, or from CSV with a header as text."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unsupported line format: {fmt}")


def canonical_header(name: str, aliases: dict | None = None) -> str:
    aliases = HEADER_ALIASES if aliases is None else aliases
    key = re.sub(r"[ \-]", "_", name.strip().lower())
    return aliases.get(key, key)


def normalize_columns(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename headers to canonical names; two headers meeting on one name fail."""
    names = [canonical_header(c, aliases) for c in df.columns]
    seen = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both map to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def _strict(parsed, raw, what: str):
    """Keep ``parsed`` but fail the job when a non-null raw value did not parse."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw.cast("string")))
                  ).otherwise(parsed)


def _as_long(c):
    """Whole numbers as long; text such as '12194.0' is accepted, '1.5' is not."""
    text = F.trim(c.cast("string"))
    dec = text.try_cast("decimal(38,6)")
    whole = F.when(dec == F.floor(dec), dec.cast("long"))
    return _strict(whole, c, "whole number")


def cast_types(df: DataFrame) -> DataFrame:
    """Parse canonical line columns to their types; a bad value fails the job."""
    types = dict(df.dtypes)
    cols = []
    for name in TYPED_COLUMNS:
        if name not in types:
            if name == "loaded_at":
                cols.append(F.lit(None).cast("timestamp_ntz").alias(name))
                continue
            raise ValueError(f"missing line column {name!r}")
        c = F.col(name)
        kind = types[name]
        if name in ("quantity", "customer_id"):
            value = c.cast("long") if kind in ("bigint", "int", "smallint") else _as_long(c)
        elif name == "unit_price":
            value = c.cast("double") if kind in ("double", "float") else _strict(
                F.trim(c).try_cast("double"), c, "price")
        elif name in ("invoice_date", "loaded_at"):
            if kind == "string":
                value = _strict(c.try_cast("timestamp_ntz"), c, name)
            else:
                value = c.cast("timestamp_ntz")
        else:
            value = c.cast("string")
        cols.append(value.alias(name))
    return df.select(*cols)


def typed_lines(df: DataFrame, source: str) -> DataFrame:
    """Normalise headers, parse types and tag the export the rows came from."""
    return cast_types(normalize_columns(df)).withColumn("source", F.lit(source))


def ingest_exports(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """One typed table of the lines of both exports, repeated rows kept."""
    return typed_lines(current, "current").unionByName(typed_lines(legacy, "legacy"))


def as_export_names(typed: DataFrame) -> DataFrame:
    """Typed lines under the current export's names (invoice, price)."""
    return (typed.withColumnRenamed("invoice_no", "invoice")
            .withColumnRenamed("unit_price", "price"))
