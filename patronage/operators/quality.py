"""Load-quality reports over raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ADMIN_CODES

SHARED_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                  "customer_id", "country")


def line_quality_report(typed: DataFrame, admin_codes=ADMIN_CODES,
                        return_prefix: str = "C") -> DataFrame:
    """Validation counts per export over typed lines (canonical column names).

    ``repeated_rows`` is rows minus distinct rows, comparing every column but
    ``loaded_at`` with nulls equal; it comes from a grouped count, so copies
    of a row are counted where they meet rather than collected anywhere.  Rows
    are told apart by 128 bits of hash, which take a task far less memory than
    their texts.
    """
    ret = F.coalesce(F.col("invoice_no").startswith(return_prefix), F.lit(False))
    counts = typed.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("stock_code").isNull()).alias("null_stock_code"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
        F.count_if(F.coalesce(F.upper("stock_code").isin(list(admin_codes)), F.lit(False)))
        .alias("admin_code"),
        F.count_if(ret).alias("return_rows"),
        F.count_if(~ret & F.coalesce(F.col("unit_price") <= 0, F.lit(False))).alias("nonpositive_price"),
        F.count_if(~ret & F.coalesce(F.col("quantity") <= 0, F.lit(False))).alias("nonpositive_quantity"),
    )
    key = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
    missing = [F.col(c).isNull() for c in key]  # a hash passes over nulls
    halves = [F.xxhash64(F.lit(seed), *key, *missing) for seed in (1, 2)]
    repeats = (typed.groupBy("source", *halves).agg(F.count(F.lit(1)).alias("c"))
               .groupBy("source").agg(F.sum(F.col("c") - 1).alias("repeated_rows")))
    return (counts.join(repeats, "source", "left")
            .withColumn("repeated_rows", F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long"))
            .orderBy("source"))


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but ``loaded_at``, seen at least twice.

    Most lines are delivered once.  A count by hash finds those that may have
    copies, and only they are grouped in full.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*SHARED_COLUMNS))
    repeated = hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    per_load = (hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
                .groupBy(*SHARED_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("c")))
    return (per_load.groupBy(*SHARED_COLUMNS).agg(
        F.sum("c").alias("copies"), F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
        .filter(F.col("copies") >= 2)
        .select(*SHARED_COLUMNS, F.col("copies").cast("long"), F.col("loads").cast("long"),
                "first_loaded_at", "last_loaded_at"))


def late_arrival_report(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per arrival day: lines loaded, lines arriving over a day late, and the worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    d = lines.select(F.to_date("loaded_at").alias("load_date"), "invoice",
                     (delay_us / 3.6e9).alias("delay_h"))
    late = F.col("delay_h") > late_hours
    return (d.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.max("delay_h").alias("max_delay_hours"),
        F.count_distinct(F.when(late, F.col("invoice"))).alias("late_invoices"))
        .orderBy("load_date"))


def multi_country_customers(lines: DataFrame) -> DataFrame:
    """Customers whose invoices name two or more countries (as stored)."""
    pairs = (lines.filter(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
             .select("customer_id", "country").distinct())
    # A customer has at most as many rows as there are distinct country values.
    return (pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_countries"), F.array_sort(F.collect_list("country")).alias("countries"))
        .filter(F.col("n_countries") >= 2))
