"""Cleaning rules for invoice lines, as null-safe column predicates.

Rules apply in this order: anonymous lines (no customer), admin stock codes,
unpriced non-returns, then the split into sale lines (non-returns with a
positive quantity) and return lines (every credit note).  Other non-returns
are neither.  Missing stock codes, invoice numbers and prices never drop a
line on their own: a comparison with a null is treated as false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig

LINE_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                "customer_id", "country", "loaded_at")


def is_anonymous() -> Column:
    return F.col("customer_id").isNull()


def is_admin_code(cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.upper(F.col("stock_code")).isin(list(cfg.admin_codes)), F.lit(False))


def is_return(cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("invoice").startswith(cfg.return_prefix), F.lit(False))


def is_unpriced(cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    return ~is_return(cfg) & F.coalesce(F.col("price") <= 0, F.lit(False))


def is_positive_quantity() -> Column:
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def line_status(cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """The first rule that drops a line, or its kind when it is kept."""
    return (F.when(is_anonymous(), "anonymous")
            .when(is_admin_code(cfg), "admin_code")
            .when(is_unpriced(cfg), "unpriced")
            .when(is_return(cfg), "return")
            .when(is_positive_quantity(), "sale")
            .otherwise("not_a_sale"))


def line_revenue() -> Column:
    return F.col("quantity") * F.col("price")


def classify_lines(lines: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every line with its ``status`` and ``revenue`` (revenue only when kept)."""
    status = line_status(cfg)
    return lines.withColumn("status", status).withColumn(
        "revenue", F.when(F.col("status").isin("sale", "return"), line_revenue()))


def clean_lines(lines: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept lines with ``is_return``, ``revenue`` and ``kind`` ('sale' or 'return')."""
    status = line_status(cfg)
    # Anonymous lines are never kept; the plain null test reaches the Parquet scan.
    kept = (lines.filter(F.col("customer_id").isNotNull())
            .withColumn("kind", status).filter(F.col("kind").isin("sale", "return")))
    return kept.select(
        *[F.col(c) for c in lines.columns],
        is_return(cfg).alias("is_return"),
        line_revenue().alias("revenue"),
        F.col("kind"))


def sale_lines(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("kind") == "sale")


def return_lines(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("kind") == "return")


def cleaning_audit(lines: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row counting lines at the first rule that drops them, and kept lines."""
    status = line_status(cfg)
    s = F.col("_status")
    return lines.select(status.alias("_status")).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(s == "anonymous").alias("anonymous_lines"),
        F.count_if(s == "admin_code").alias("admin_lines"),
        F.count_if(s == "unpriced").alias("unpriced_lines"),
        F.count_if(s == "not_a_sale").alias("neither_lines"),
        F.count_if(s == "sale").alias("sale_lines"),
        F.count_if(s == "return").alias("return_lines"),
    )
