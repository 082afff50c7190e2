"""Approximate variants for very large customer bases.

They trade a bounded error for fixed-size, mergeable aggregation state:
quantile summaries instead of a global sort, HLL sketches instead of
distinct sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank accuracy of percentile_approx is 1 / ACCURACY.
ACCURACY = 100_000


def approx_value_tiers(features: DataFrame, cuts=(0.33, 0.66), accuracy: int = ACCURACY) -> DataFrame:
    """Value tiers from approximate revenue percentiles (actual customer values)."""
    row = features.agg(F.percentile_approx("monetary", list(cuts), accuracy).alias("c")).collect()[0]
    if row["c"] is None:
        return features.select("customer_id", "monetary", F.lit(None).cast("string").alias("value_tier"))
    mid, high = row["c"]
    tier = (F.when(F.col("monetary") >= F.lit(high), "High")
            .when(F.col("monetary") >= F.lit(mid), "Mid").otherwise("Low"))
    return features.select("customer_id", "monetary", tier.alias("value_tier"))


def approx_segment_monetary_quantiles(features: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate deciles and quartiles of revenue per segment."""
    ps = [0.1, 0.25, 0.5, 0.75, 0.9]
    g = features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("monetary", ps, accuracy).alias("q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return g.select("segment", "customers", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_country_reach(typed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers and invoices per country, from HLL sketches."""
    return typed.groupBy("country").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)), F.lit(0))
        .cast("long").alias("customers"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", lg_config_k)), F.lit(0))
        .cast("long").alias("invoices"))
