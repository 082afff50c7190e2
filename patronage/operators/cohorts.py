"""Acquisition cohorts and month-by-month customer histories.

Lines are first reduced to distinct (customer, month) activity, which is at
most one row per customer and calendar month, so later windows partitioned
by customer hold a few dozen rows even for the largest account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.numeric import EXACT
from .cleaning import line_revenue, line_status


def _month_index(ts) -> F.Column:
    """Months since year 0 of a timestamp: 12 * year + month - 1."""
    return F.year(ts) * 12 + F.month(ts) - 1


def customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month index) of activity; lines without a customer ignored."""
    return (lines.filter(F.col("customer_id").isNotNull())
            .select("customer_id", _month_index(F.col("invoice_date")).alias("mi"))
            .distinct())


def _with_cohort(months: DataFrame) -> DataFrame:
    by_customer = Window.partitionBy("customer_id")
    return months.withColumn("cohort_mi", F.min("mi").over(by_customer))


def _cohort_label(mi) -> F.Column:
    year, month = F.floor(mi / 12).cast("int"), (mi % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Distinct active customers per acquisition month and months since it."""
    return cohort_counts(customer_months(lines))


def cohort_counts(months: DataFrame) -> DataFrame:
    """Cohort table from distinct (customer_id, mi) activity rows."""
    active = _with_cohort(months)
    return (active.groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("month_number"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(_cohort_label(F.col("cohort_mi")).alias("cohort_month"),
                    F.col("month_number").cast("int"), "customers")
            .orderBy("cohort_month", "month_number"))


def cohort_retention_rates(retention: DataFrame) -> DataFrame:
    """Retention counts divided by the cohort's size at month 0.

    The retention table has one row per (cohort, month) so it is small; the
    window is partitioned by cohort.
    """
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (retention.withColumn("cohort_size", size)
            .withColumn("retention_rate", F.col("customers") / F.col("cohort_size"))
            .select("cohort_month", "month_number", "customers", "cohort_size", "retention_rate"))


def cohort_revenue_retention(lines: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale revenue of each acquisition cohort per month, and relative to its first month.

    Any line counts as activity, as in ``cohort_retention``; only sale lines
    bring revenue.  The ratio is null for a cohort that bought nothing at first.
    """
    sold = F.when(line_status(cfg) == "sale", line_revenue()).cast(EXACT)
    months = (lines.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", _month_index(F.col("invoice_date")).alias("mi"))
              .agg(F.sum(sold).alias("sold")))
    cells = (_with_cohort(months).groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("month_number"))
             .agg(F.coalesce(F.sum("sold").cast("double"), F.lit(0.0)).alias("revenue")))
    first = F.max(F.when(F.col("month_number") == 0, F.col("revenue"))).over(Window.partitionBy("cohort_mi"))
    return cells.withColumn("first_revenue", first).select(
        _cohort_label(F.col("cohort_mi")).alias("cohort_month"), F.col("month_number").cast("int"), "revenue",
        "first_revenue", F.try_divide("revenue", "first_revenue").alias("revenue_retention"))


def approx_cohort_retention(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Cohort retention with mergeable HLL sketches for the per-cell distinct counts.

    Cohort assignment stays exact; each (cohort, month) cell keeps a sketch
    instead of its member set, so cells of any size cost the same to merge.
    """
    active = _with_cohort(customer_months(lines))
    return (active.groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("month_number"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"))
            .select(_cohort_label(F.col("cohort_mi")).alias("cohort_month"),
                    F.col("month_number").cast("int"), F.col("customers").cast("long")))


def monthly_rfm_snapshots(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Recency, frequency, monetary and returns of every customer at each month start.

    Each sale line, invoice and return contributes to the first snapshot month
    after its time; per customer these monthly increments are accumulated by a
    window over at most one row per snapshot month.
    """
    first_mi, last_mi = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    sale = F.col("kind") == "sale"
    # First snapshot strictly after the line time: the next month start.
    bucket = F.greatest(_month_index(F.col("invoice_date")) + 1, F.lit(first_mi))
    lines = clean.withColumn("snap_mi", bucket).filter(F.col("snap_mi") <= last_mi)
    line_level = lines.groupBy("customer_id", "snap_mi").agg(
        F.sum(F.when(sale, F.col("revenue").cast(EXACT))).alias("d_rev"),
        F.max(F.when(sale, F.col("invoice_date"))).alias("d_last"),
        F.sum(F.when(~sale, F.col("quantity"))).alias("d_ret"))
    invoice_first = (clean.filter(sale).groupBy("customer_id", "invoice")
                     .agg(F.min("invoice_date").alias("t"))
                     .withColumn("snap_mi", F.greatest(_month_index(F.col("t")) + 1, F.lit(first_mi)))
                     .filter(F.col("snap_mi") <= last_mi)
                     .groupBy("customer_id", "snap_mi").agg(F.count(F.lit(1)).alias("d_inv")))
    inc = line_level.join(invoice_first, ["customer_id", "snap_mi"], "full")
    starts = inc.groupBy("customer_id").agg(F.min("snap_mi").alias("s0"))
    grid = starts.select("customer_id", F.explode(F.sequence("s0", F.lit(last_mi))).alias("snap_mi"))
    rows = grid.join(inc, ["customer_id", "snap_mi"], "left")
    upto = (Window.partitionBy("customer_id").orderBy("snap_mi")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    acc = rows.select(
        "customer_id", "snap_mi",
        F.sum(F.coalesce("d_inv", F.lit(0))).over(upto).alias("frequency"),
        F.sum(F.coalesce("d_rev", F.lit(0).cast(EXACT))).over(upto).alias("rev"),
        F.max("d_last").over(upto).alias("last_sale"),
        F.sum(F.coalesce("d_ret", F.lit(0))).over(upto).alias("ret"))
    month_start = F.make_timestamp_ntz(F.floor(F.col("snap_mi") / 12).cast("int"),
                                       (F.col("snap_mi") % 12 + 1).cast("int"), F.lit(1),
                                       F.lit(0), F.lit(0), F.lit(0))
    return (acc.filter(F.col("frequency") > 0)
            .select(F.to_date(month_start).alias("snapshot_month"), "customer_id",
                    F.timestamp_diff("DAY", F.col("last_sale"), month_start).cast("long").alias("recency"),
                    F.col("frequency").cast("long"), F.col("rev").cast("double").alias("monetary"),
                    F.abs(F.col("ret")).cast("long").alias("return_qty")))
