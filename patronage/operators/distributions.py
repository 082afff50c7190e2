"""Distributions and chart data over the customer feature table.

Histograms keep empty bins by joining counts onto the full list of bins, and
close the last bin so the maximum is counted.  Revenue concentration uses the
global positions of ``functions.ordering`` instead of a single-task window.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, exact_sum, histogram_bin, widened_range
from ..functions.ordering import kth_values_by_count, positioned, quantile_positions
from .scoring import segment_of

BOX_SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Lost")


def feature_summary(features: DataFrame) -> DataFrame:
    """Customers, mean dependency and return rate, satisfied share, loyalty agreement."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean("dependency_score").alias("avg_dependency"),
        F.avg("return_rate").alias("avg_return_rate"),
        (100 * F.avg("satisfaction_flag")).alias("pct_satisfied"),
        F.count_if(F.col("loyal_defa") == 1).alias("loyal_defa_count"),
        F.count_if(F.col("loyal_defb") == 1).alias("loyal_defb_count"),
        (100 * F.avg((F.col("loyal_defa") == F.col("loyal_defb")).cast("int"))).alias("agreement_pct"),
    )


def tier_counts(features: DataFrame) -> DataFrame:
    """Customers per value tier, largest first."""
    return (features.groupBy("value_tier").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), "value_tier"))


def segment_distribution(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """All playbook segments in display order with customers and share, zeros included."""
    n = features.count()
    counts = features.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    dim = playbook.select("segment", F.col("display_order").cast("int"))
    out = dim.join(counts, "segment", "left").select(
        "segment", "display_order",
        F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"))
    share = F.col("customers") * 100.0 / F.lit(n) if n else F.lit(None).cast("double")
    return out.withColumn("share_pct", share).orderBy("display_order")


def headline_kpis(features: DataFrame) -> DataFrame:
    """Customers, distinct segments, total revenue, mean order value, Champions."""
    return features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("segment").alias("distinct_segments"),
        exact_sum("monetary").alias("total_revenue"),
        exact_mean("avg_order_val").alias("avg_order_value"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
    )


def revenue_by_segment(features: DataFrame) -> DataFrame:
    """Total revenue per populated segment, ascending, also in thousands."""
    g = features.groupBy("segment").agg(exact_sum("monetary").alias("revenue"))
    return g.withColumn("revenue_thousands", F.col("revenue") / 1000.0).orderBy("revenue", "segment")


def recency_revenue_points(features: DataFrame) -> DataFrame:
    """Per customer: segment, recency and ln(1 + monetary)."""
    return features.select("customer_id", "segment", "recency",
                           F.log1p("monetary").alias("log_revenue"))


def _bins(spark, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("bin"))


def dependency_histogram(features: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of dependency per value tier, each tier over its own range."""
    ranges = features.groupBy("value_tier").agg(
        F.min("dependency_score").alias("lo0"), F.max("dependency_score").alias("hi0"))
    lo, hi = widened_range("lo0", "hi0")
    ranges = ranges.select("value_tier", lo.alias("lo"), hi.alias("hi"))
    # One row per tier present: three at most.
    binned = (features.select("value_tier", "dependency_score")
              .join(F.broadcast(ranges), "value_tier")
              .select("value_tier", histogram_bin("dependency_score", "lo", "hi", bins).alias("bin"))
              .groupBy("value_tier", "bin").agg(F.count(F.lit(1)).alias("customers")))
    grid = ranges.select("value_tier", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    mean = features.agg(exact_mean("dependency_score").alias("m")).collect()[0]["m"]
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (grid.join(binned, ["value_tier", "bin"], "left")
            .select("value_tier", "bin",
                    (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
                    F.lit(mean).cast("double").alias("mean_dependency"))
            .orderBy("value_tier", "bin"))


def frequency_histogram(features: DataFrame, cap: int = 30, bins: int = 40) -> DataFrame:
    """Histogram of frequency capped at ``cap`` in ``bins`` bins, with the uncapped median."""
    spark = features.sparkSession
    x = F.least(F.col("frequency"), F.lit(cap))
    stats = features.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(F.lit(1)).alias("n")
                         ).collect()[0]
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, customers bigint, "
                                         "median_frequency double")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    k_lo, k_hi = quantile_positions(n, Fraction(1, 2))
    mids = kth_values_by_count(features, "frequency", [k_lo, k_hi])
    median = (mids[k_lo] + mids[k_hi]) / 2.0
    counts = (features.select(histogram_bin(x, F.lit(lo), F.lit(hi), bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    width = (hi - lo) / bins
    return (_bins(spark, bins).join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
                    F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
                    F.lit(median).cast("double").alias("median_frequency"))
            .orderBy("bin"))


def segment_mean_scores(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """Mean R, F and M scores per populated segment, in display order."""
    g = features.groupBy("segment").agg(
        F.avg("r_score").alias("avg_r_score"), F.avg("f_score").alias("avg_f_score"),
        F.avg("m_score").alias("avg_m_score"))
    dim = F.broadcast(playbook.select("segment", F.col("display_order").cast("int")))
    return (g.join(dim, "segment", "left")
            .select("segment", "display_order", "avg_r_score", "avg_f_score", "avg_m_score")
            .orderBy(F.col("display_order").asc_nulls_last(), "segment"))


def pareto_curve(features: DataFrame) -> DataFrame:
    """Customers by revenue descending with cumulative shares of customers and revenue."""
    totals = features.agg(F.count(F.lit(1)).alias("n"), exact_sum("monetary").alias("r")).collect()[0]
    n, total = totals["n"], totals["r"]
    if not n:
        return features.sparkSession.createDataFrame(
            [], "customer_id bigint, monetary double, position bigint, cum_pct_customers double, "
                "cum_pct_revenue double")
    pos = positioned(features.select("customer_id", "monetary"),
                     [F.col("monetary").desc(), F.col("customer_id").asc()],
                     running={"monetary": "_cum"})
    pct_rev = (F.col("_cum") * 100.0 / F.lit(total)) if total else F.lit(None).cast("double")
    return pos.select("customer_id", "monetary", F.col("position").cast("long"),
                      (F.col("position") * 100.0 / F.lit(n)).alias("cum_pct_customers"),
                      pct_rev.alias("cum_pct_revenue"))


def pareto_threshold(curve: DataFrame, pct: float = 80.0) -> DataFrame:
    """First position of the curve reaching ``pct`` percent of revenue."""
    first = (curve.filter(F.col("cum_pct_revenue") >= pct)
             .agg(F.min(F.struct("position", "cum_pct_customers")).alias("m")))
    return (first.filter(F.col("m").isNotNull())
            .select(F.lit(float(pct)).alias("threshold_pct"),
                    F.col("m.position").alias("position"),
                    F.col("m.cum_pct_customers").alias("customers_pct")))


def score_heatmap(features: DataFrame) -> DataFrame:
    """Customers on the full 5 x 5 grid of R score by F score, zeros included."""
    spark = features.sparkSession
    grid = spark.range(25).select((F.floor(F.col("id") / 5) + 1).cast("int").alias("r_score"),
                                  (F.col("id") % 5 + 1).cast("int").alias("f_score"))
    counts = features.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customers"))
    return (F.broadcast(grid).join(counts, ["r_score", "f_score"], "left")
            .select("r_score", "f_score",
                    F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"))
            .orderBy(F.col("r_score").desc(), "f_score"))


def rfm_score_cube(features: DataFrame, rules: list[tuple]) -> DataFrame:
    """All 125 score triples with their rule segment, customers and revenue."""
    spark = features.sparkSession
    i = F.col("id")
    grid = spark.range(125).select(
        (F.floor(i / 25) + 1).cast("int").alias("r_score"),
        (F.floor(i / 5) % 5 + 1).cast("int").alias("f_score"),
        (i % 5 + 1).cast("int").alias("m_score"))
    grid = grid.withColumn("segment", segment_of(rules))
    counts = features.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("monetary").alias("revenue"))
    return (F.broadcast(grid).join(counts, ["r_score", "f_score", "m_score"], "left")
            .select("r_score", "f_score", "m_score", "segment",
                    F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
            .orderBy("r_score", "f_score", "m_score"))


def revenue_box_stats(features: DataFrame, segments=BOX_SEGMENTS) -> DataFrame:
    """Quartiles, whiskers and outliers of ln(1 + monetary) for chosen segments.

    Quartiles interpolate between the two order statistics around (n-1)p,
    which come from global positions within each segment.
    """
    v = features.filter(F.col("segment").isin(list(segments))).select(
        "customer_id", "segment", F.log1p("monetary").alias("v"))
    pos = positioned(v, [F.col("segment").asc(), F.col("v").asc(), F.col("customer_id").asc()])
    # Segment sizes and first positions: one row per listed segment.
    sizes = pos.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("p0"))
    rel = pos.join(F.broadcast(sizes), "segment").withColumn("k", F.col("position") - F.col("p0"))
    qs = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}
    picks = []
    for name, (a, b) in qs.items():
        num = (F.col("n") - 1) * a
        lo_k, hi_k = F.floor(num / b), F.ceil(num / b)
        frac = num / b - lo_k
        picks += [F.max(F.when(F.col("k") == lo_k, F.col("v"))).alias(f"{name}_lo"),
                  F.max(F.when(F.col("k") == hi_k, F.col("v"))).alias(f"{name}_hi"),
                  F.max(frac).alias(f"{name}_f")]
    q = rel.groupBy("segment").agg(F.max("n").alias("customers"), *picks)
    q = q.select("segment", "customers", *[
        (F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_f")).alias(n)
        for n in qs])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select("segment", (F.col("q1") - 1.5 * F.col("iqr")).alias("lf"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("uf"))
    w = (v.join(F.broadcast(fences), "segment").groupBy("segment").agg(
        F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("upper_whisker")))
    out = q.join(w, "segment")
    o = (v.join(F.broadcast(out.select("segment", "lower_whisker", "upper_whisker")), "segment")
         .groupBy("segment").agg(F.count_if((F.col("v") < F.col("lower_whisker"))
                                            | (F.col("v") > F.col("upper_whisker"))).alias("outliers")))
    return out.join(o, "segment").select(
        "segment", F.col("customers").cast("long"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", "outliers")


def loyalty_revenue_points(features: DataFrame) -> DataFrame:
    """Dependency against ln(1 + monetary), labelled by the revenue loyalty definition."""
    return features.select(
        "customer_id", "dependency_score", F.log1p("monetary").alias("log_revenue"),
        F.when(F.col("loyal_defa") == 1, "Loyal").otherwise("Discount Hunter").alias("label"))


def loyalty_behaviour_points(features: DataFrame, cap: int = 50) -> DataFrame:
    """Recency against capped frequency, labelled by the behaviour loyalty definition."""
    return features.select(
        "customer_id", "recency", F.least(F.col("frequency"), F.lit(cap)).cast("long")
        .alias("frequency_capped"),
        F.when(F.col("loyal_defb") == 1, "Loyal").otherwise("Non-Loyal").alias("label"))
