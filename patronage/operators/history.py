"""Every customer's segment over time, as dated periods, and revenue by the segment in force."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import EXACT, exact_sum
from .cleaning import sale_lines


def segment_periods(segments: DataFrame) -> DataFrame:
    """Unbroken periods from (report_date, customer_id, segment), one row per customer and date.

    A period lasts until the date at which the customer is in another segment;
    the last one of each customer is open.
    """
    order = Window.partitionBy("customer_id").orderBy("report_date")
    begins = segments.withColumn("before", F.lag("segment").over(order)).filter("not (segment <=> before)")
    return begins.select("customer_id", "segment", F.col("report_date").alias("valid_from"),
                         F.lead("report_date").over(order).alias("valid_to"))


def extended(periods: DataFrame, segments: DataFrame, date: dt.date) -> DataFrame:
    """``periods`` with the segments of a later ``date``: who changed gets a new period, the rest stay as they are."""
    latest = segments.select("customer_id", F.col("segment").alias("now"))
    joined = periods.filter("valid_to is null").join(latest, "customer_id", "full")
    moved = F.col("segment").isNotNull() & (F.col("now") != F.col("segment"))
    still = joined.filter("segment is not null").select(
        "customer_id", "segment", "valid_from", F.when(moved, F.lit(date)).alias("valid_to"))
    new = joined.filter(moved | F.col("segment").isNull()).select(
        "customer_id", F.col("now").alias("segment"), F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return reduce(DataFrame.unionByName, (periods.filter("valid_to is not null"), still, new))


def revenue_by_segment_in_force(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly sale revenue by the segment that the customer was in when buying; null before the first period.

    Purchase days and period starts of a customer are put into one order, in
    which the last segment is carried forward.  Segments change at midnight, so
    a day is enough, and no row is made per customer and calendar day.
    """
    sales = sale_lines(clean).groupBy("customer_id", F.to_date("invoice_date").alias("day"), "invoice").agg(
        F.sum(F.col("revenue").cast(EXACT)).alias("revenue"))
    days = sales.select("customer_id", "day", F.lit(None).cast("string").alias("segment"), F.lit(1).alias("bought")).distinct()
    starts = periods.select("customer_id", F.col("valid_from").alias("day"), "segment", F.lit(0).alias("bought"))
    order = Window.partitionBy("customer_id").orderBy("day", "bought")
    in_force = days.unionByName(starts).withColumn(
        "segment", F.last("segment", ignorenulls=True).over(order)).filter("bought = 1").drop("bought")
    return sales.join(in_force, ["customer_id", "day"]).groupBy(F.date_format("day", "yyyy-MM").alias("month"), "segment").agg(
        F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("revenue"), F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"))


def revenue_subtotals(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Sale revenue by country, month and value tier with the subtotals of every combination.

    The ``all_`` columns tell a subtotal, which covers every value of a column,
    from the group of lines that have none.
    """
    sales = sale_lines(clean).groupBy("customer_id", "invoice", "country", F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("revenue").cast(EXACT)).alias("revenue"))
    tiers = features.select("customer_id", "value_tier")
    return sales.join(tiers, "customer_id", "left").cube("country", "month", "value_tier").agg(
        *((F.grouping(c) == 1).alias(name) for c, name in (
            ("country", "all_countries"), ("month", "all_months"), ("value_tier", "all_tiers"))),
        F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("revenue"), F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"))
