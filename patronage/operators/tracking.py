"""Follow segments over time and score the retention plan against its targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, exact_sum

WINDOW_DAYS = 90
TARGETS = {"champion_orders_per_year": 3.0, "at_risk_winback_rate": 0.12,
           "new_customer_30_day_retention": 0.35, "avg_promo_dependency": 0.4}


def timestamp(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def segment_report(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """Size, revenue and mean dependency of every playbook segment; zeros where it is empty."""
    found = features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("monetary").alias("total_revenue"),
        exact_mean("monetary").alias("avg_monetary"), exact_mean("dependency_score").alias("avg_dependency"))
    return playbook.select("segment").join(found, "segment", "left").select(
        "segment", F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_revenue", "avg_monetary", "avg_dependency")])


def success_metrics(features: DataFrame, clean: DataFrame, start: dt.datetime, summary: DataFrame) -> DataFrame:
    """The plan's four metrics over the ``WINDOW_DAYS`` from ``start``, beside their targets.

    ``features`` are those of the start, ``summary`` is the executive summary at
    the window's end.  A metric without customers has a null value.
    """
    later = clean.filter((F.col("kind") == "sale") & (F.col("invoice_date") >= timestamp(start))
                         & (F.col("invoice_date") < timestamp(start + dt.timedelta(days=WINDOW_DAYS))))
    orders = (later.groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("first"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.min("first").alias("first")))
    joined = features.select("customer_id", "segment").join(orders, "customer_id", "left")

    def measured(metric: str, segment: str, value: Column) -> list[Column]:
        inside = F.col("segment") == segment
        return [F.lit(metric), F.count_if(inside), F.avg(F.when(inside, value))]
    soon = F.coalesce(F.col("first") < timestamp(start + dt.timedelta(days=30)), F.lit(False)).cast("double")
    found = joined.agg(F.array(
        F.struct(*measured("champion_orders_per_year", "Champions",
                           F.coalesce("orders", F.lit(0)) * (365.0 / WINDOW_DAYS))),
        F.struct(*measured("at_risk_winback_rate", "At Risk", F.col("orders").isNotNull().cast("double"))),
        F.struct(*measured("new_customer_30_day_retention", "New Customers", soon))).alias("metrics"))
    rows = found.select(F.inline("metrics").alias("metric", "customers", "value")).unionAll(summary.select(
        F.lit("avg_promo_dependency"), "total_customers", "avg_dependency_unweighted"))
    target = F.create_map(*[F.lit(x) for pair in TARGETS.items() for x in pair])[F.col("metric")]
    met = F.when(F.col("metric") == "avg_promo_dependency", F.col("value") < target).otherwise(F.col("value") >= target)
    return rows.select("metric", "customers", "value", target.alias("target"), met.alias("met"))
