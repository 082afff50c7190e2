"""Retention playbook reports: segment actions beside the live profile.

The playbook and the sunset schedule are configuration tables of fixed size
(one row per segment or step); the profile has one row per populated segment.
All joins here are between such small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum
from .targeting import playbook_campaigns


def retention_playbook(profile: DataFrame, playbook: DataFrame) -> DataFrame:
    """All playbook segments with actions, campaign count and live size and value."""
    p = profile.select("segment", "customers", "avg_monetary", "avg_dependency")
    return (playbook.join(p, "segment", "left")
            .select("segment", F.col("display_order").cast("int"),
                    F.col("retention_priority").cast("int"), "priority", "promo_action", "kpi",
                    "expected_lift", F.size("campaigns").cast("int").alias("campaign_count"),
                    F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
                    F.coalesce("avg_monetary", F.lit(0.0)).alias("avg_monetary"),
                    F.coalesce("avg_dependency", F.lit(0.0)).alias("avg_dependency"))
            .orderBy("display_order"))


def segment_campaigns(playbook: DataFrame, profile: DataFrame) -> DataFrame:
    """Every playbook campaign in order with the audience it would reach now."""
    return (playbook_campaigns(playbook)
            .join(profile.select("segment", "customers"), "segment", "left")
            .select("segment", "campaign_order", "campaign_name", "campaign_description",
                    F.coalesce("customers", F.lit(0).cast("long")).alias("audience"))
            .orderBy("segment", "campaign_order"))


def segment_positioning(profile: DataFrame, playbook: DataFrame,
                        threshold: float = 0.5) -> DataFrame:
    """Populated playbook segments on the organic or promotion-driven side."""
    return (profile.join(playbook.select("segment"), "segment")
            .select("segment", "avg_dependency", "avg_monetary", "customers",
                    F.when(F.col("avg_dependency") >= threshold, "Promo-Driven")
                    .otherwise("Organic").alias("side")))


def promo_exposure(profile: DataFrame) -> DataFrame:
    """Segment revenue times its mean dependency, ascending."""
    return (profile.select("segment", "total_revenue", "avg_dependency",
                           (F.col("total_revenue") * F.col("avg_dependency")).alias("exposure"))
            .orderBy("exposure", "segment"))


def priority_matrix(profile: DataFrame, playbook: DataFrame) -> DataFrame:
    """Action groups with member segments, urgency, customers and revenue."""
    joined = playbook.join(profile.select("segment", "customers", "total_revenue"), "segment", "left")
    members = F.array_sort(F.collect_list(F.struct(
        F.col("display_order").alias("o"), F.col("segment").alias("s"), F.col("urgency").alias("u"))))
    g = joined.groupBy("action_group").agg(
        members.alias("_m"),
        F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(exact_sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.min("display_order").alias("_first"))
    return (g.select("action_group",
                     F.transform("_m", lambda x: x["s"]).alias("segments"),
                     F.coalesce(F.col("_m")[0]["u"], F.lit("medium")).alias("urgency"),
                     "customers", "total_revenue", "_first")
            .orderBy("_first").drop("_first"))


def sunset_impact(schedule: DataFrame, profile: DataFrame, start_date: dt.date | None) -> DataFrame:
    """Sunset steps with due dates and the customers and revenue each affects."""
    start = F.lit(start_date).cast("date")
    return (schedule.join(profile.select("segment", "customers", "total_revenue"), "segment", "left")
            .select(F.col("step_order").cast("int"), "step_label", "segment", "action",
                    F.add_months(start, F.col("offset_months")).alias("due_date"),
                    F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
                    F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))
            .orderBy("step_order"))


def report_display_columns(playbook_report: DataFrame, report_date: dt.date | Column) -> DataFrame:
    """Display strings: grouped counts, pound revenue, 3-place dependency, report date.

    ``format_number`` rounds the binary value with exact halves to even, so
    1984.5 shows as 1,984.
    """
    date = report_date if isinstance(report_date, Column) else F.lit(report_date.isoformat()).cast("date")
    return playbook_report.select(
        "segment",
        F.format_number(F.col("customers"), 0).alias("customers_text"),
        F.concat(F.lit("£"), F.format_number(F.col("avg_monetary"), 0)).alias("avg_revenue_text"),
        F.format_number(F.col("avg_dependency"), 3).alias("dependency_text"),
        F.date_format(date, "d MMMM yyyy").alias("report_date_text"))
