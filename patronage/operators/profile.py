"""Segment profile and the executive summary built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import EXACT, exact_mean, exact_sum, round_half_even


def segment_profile(features: DataFrame) -> DataFrame:
    """One row per populated segment: size, revenue, rounded means and flag rates.

    Means and totals are rounded to 2 places (halves to even); the revenue
    share uses the rounded totals and is rounded to 1 place.  The flag columns
    are fractions even though their names say pct.
    """
    g = features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        exact_mean("monetary").alias("avg_monetary"),
        exact_sum("monetary").alias("total_revenue"),
        exact_mean("dependency_score").alias("avg_dependency"),
        F.avg("satisfaction_flag").alias("pct_satisfied"),
        F.avg("loyal_defa").alias("loyal_defa_pct"),
        F.avg("loyal_defb").alias("loyal_defb_pct"),
    )
    means = ["avg_recency", "avg_frequency", "avg_monetary", "total_revenue", "avg_dependency",
             "pct_satisfied", "loyal_defa_pct", "loyal_defb_pct"]
    g = g.select("segment", "customers", *[round_half_even(c, 2).alias(c) for c in means])
    # At most one row per segment rule: the window sees a handful of rows.
    everything = Window.partitionBy()
    share = F.try_divide(F.col("total_revenue") * 100.0,
                         F.sum(F.col("total_revenue").cast(EXACT)).over(everything).cast("double"))
    return g.withColumn("revenue_share_pct", round_half_even(share, 1))


def executive_summary(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Customers, revenue and segment-level dependency and satisfaction.

    The unweighted means count each segment once, as the published summary
    does; the weighted ones weight each segment by its customers.
    """
    n = features.count()
    return profile.agg(
        F.lit(n).cast("long").alias("total_customers"),
        exact_sum("total_revenue").alias("total_revenue"),
        F.avg("avg_dependency").alias("avg_dependency_unweighted"),
        F.avg("pct_satisfied").alias("avg_satisfied_unweighted"),
        F.try_divide(F.sum(F.col("avg_dependency") * F.col("customers")),
                     F.sum("customers").cast("double")).alias("avg_dependency_weighted"),
        F.try_divide(F.sum(F.col("pct_satisfied") * F.col("customers")),
                     F.sum("customers").cast("double")).alias("avg_satisfied_weighted"),
    )
