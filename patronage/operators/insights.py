"""Business queries over the customer feature table.

Rounded output columns round half away from zero; every label and threshold
is decided on the unrounded value.  Countries are joined through the distinct
(customer, country) pairs of the raw lines, so a customer seen in two
countries counts fully in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, exact_sum, round_half_up
from ..functions.ordering import ntile_of, positioned


def _mean(c) -> Column:
    return exact_mean(c) if c in ("monetary", "dependency_score") else F.avg(c)


def _r(c: Column, places: int) -> Column:
    return round_half_up(c, places)


def loyalty_classes(features: DataFrame) -> DataFrame:
    """Customers split by which of the two loyalty definitions they meet."""
    a, b = F.col("loyal_defa") == 1, F.col("loyal_defb") == 1
    cls = (F.when(a & b, "Loyal (Both Definitions)").when(a, "Loyal by Revenue")
           .when(b, "Loyal by Behaviour").otherwise("Discount Hunter / Inactive"))
    return (features.groupBy(cls.alias("loyalty_class")).agg(
        F.count(F.lit(1)).alias("customers"),
        _r(_mean("monetary"), 2).alias("avg_revenue"),
        _r(_mean("dependency_score"), 3).alias("avg_dependency"),
        _r(F.avg("frequency"), 1).alias("avg_orders"),
        _r(F.avg("recency"), 0).alias("avg_recency_days"),
        _r(100 * _mean("return_rate"), 1).alias("return_rate_pct"),
        _r(100 * F.avg("satisfaction_flag"), 1).alias("pct_satisfied"),
    ).orderBy(F.col("avg_revenue").desc(), "loyalty_class"))


def loyal_quintiles(features: DataFrame, tiles: int = 5) -> DataFrame:
    """Revenue-loyal customers in ``tiles`` revenue tiles, 1 = top spenders."""
    loyal = features.filter(F.col("loyal_defa") == 1).select(
        "customer_id", "recency", "frequency", "monetary", "dependency_score", "tenure_days")
    n = loyal.count()
    cols = ["revenue_quintile", "customers", "avg_recency", "avg_frequency", "avg_revenue",
            "avg_promo_dependency", "avg_tenure_years"]
    if n == 0:
        return _empty(features, "revenue_quintile int, customers bigint, avg_recency double, "
                      "avg_frequency double, avg_revenue double, avg_promo_dependency double, "
                      "avg_tenure_years double")
    pos = positioned(loyal, [F.col("monetary").desc(), F.col("customer_id").asc()])
    return (pos.withColumn("revenue_quintile", ntile_of("position", n, tiles))
            .groupBy("revenue_quintile").agg(
                F.count(F.lit(1)).alias("customers"),
                _r(F.avg("recency"), 0).alias("avg_recency"),
                _r(F.avg("frequency"), 1).alias("avg_frequency"),
                _r(_mean("monetary"), 2).alias("avg_revenue"),
                _r(_mean("dependency_score"), 3).alias("avg_promo_dependency"),
                _r(F.avg(F.col("tenure_days") / 365.25), 1).alias("avg_tenure_years"))
            .select(*cols).orderBy("revenue_quintile"))


def _empty(like: DataFrame, ddl: str) -> DataFrame:
    return like.sparkSession.createDataFrame([], ddl)


def value_tier_drivers(features: DataFrame) -> DataFrame:
    """Behaviour, tenure, promotion reliance, returns and revenue per value tier."""
    return (features.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        _r(F.avg("recency"), 0).alias("avg_recency"),
        _r(F.avg("frequency"), 1).alias("avg_frequency"),
        _r(F.avg("tenure_days"), 0).alias("avg_tenure_days"),
        _r(_mean("dependency_score"), 3).alias("avg_dependency"),
        _r(100 * _mean("return_rate"), 1).alias("avg_return_rate_pct"),
        _r(100 * F.avg("satisfaction_flag"), 1).alias("pct_satisfied"),
        _r(_mean("monetary"), 2).alias("avg_revenue"),
    ).orderBy(F.col("avg_revenue").desc(), "value_tier"))


def churn_warnings(features: DataFrame) -> DataFrame:
    """High-tier customers with a warning sign, labelled by the first sign."""
    rec = F.col("recency") > 90
    dep = F.col("dependency_score") > 0.7
    ret = F.col("return_rate") > 0.3
    flag = (F.when(rec, "Long-Inactive High Value").when(dep, "Promo Dependent")
            .when(ret, "High Returner").otherwise("Monitor"))
    return (features.filter((F.col("value_tier") == "High") & (rec | dep | ret))
            .orderBy(F.col("monetary").desc(), "customer_id")
            .select("customer_id", "segment", "recency", "frequency",
                    _r(F.col("monetary"), 2).alias("lifetime_revenue"),
                    _r(F.col("dependency_score"), 3).alias("promo_dependency"),
                    _r(100 * F.col("return_rate"), 1).alias("return_rate_pct"),
                    "satisfaction_flag", flag.alias("risk_flag")))


def customer_countries(lines: DataFrame) -> DataFrame:
    """Distinct (customer, country) pairs of the raw lines; country as stored."""
    return lines.filter(F.col("customer_id").isNotNull()).select("customer_id", "country").distinct()


def _country_frame(features: DataFrame, lines: DataFrame) -> DataFrame:
    return customer_countries(lines).join(
        features.select("customer_id", "monetary", "dependency_score", "frequency", "recency",
                        "return_rate", "segment"), "customer_id")


def country_demand(features: DataFrame, lines: DataFrame, min_customers: int = 10) -> DataFrame:
    """Per-country revenue and promotion reliance, classed by demand type."""
    dep = _mean("dependency_score")
    g = _country_frame(features, lines).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        _r(exact_sum("monetary"), 0).alias("total_revenue"),
        _r(dep, 3).alias("avg_dependency"),
        _r(F.avg("frequency"), 1).alias("avg_frequency"),
        _r(F.avg("recency"), 0).alias("avg_recency"),
        _r(100 * _mean("return_rate"), 1).alias("avg_return_rate_pct"),
        F.when(dep < 0.4, "Organic Demand").when(dep < 0.65, "Mixed").otherwise("Promo Driven")
        .alias("demand_type"),
    )
    return (g.filter(F.col("customers") >= min_customers)
            .orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_last()))


def country_opportunity(features: DataFrame, lines: DataFrame, min_customers: int = 5,
                        top: int = 15) -> DataFrame:
    """The ``top`` countries by mean revenue times (1 - mean dependency)."""
    mon, dep = _mean("monetary"), _mean("dependency_score")
    g = _country_frame(features, lines).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        _r(mon, 0).alias("avg_revenue_per_customer"),
        _r(dep, 3).alias("avg_dependency"),
        _r(exact_sum("monetary"), 0).alias("total_revenue"),
        _r(mon * (1 - dep), 0).alias("opportunity_score"),
    )
    return (g.filter(F.col("customers") >= min_customers)
            .orderBy(F.col("opportunity_score").desc(), F.col("country").asc_nulls_last())
            .limit(top))


def country_segment_mix(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers and revenue per (country, segment)."""
    return (_country_frame(features, lines).groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("monetary").alias("revenue")))


def promo_sunset_candidates(features: DataFrame) -> DataFrame:
    """Promotion reliance and revenue at risk per (segment, value tier), with an action."""
    dep, mon, freq = _mean("dependency_score"), _mean("monetary"), F.avg("frequency")
    action = (F.when((dep > 0.7) & (freq < 5), "🔴 Phase Out Promos — Low loyalty signal")
              .when((dep > 0.5) & (mon > 500), "🟡 Reduce Gradually — High value, test sensitivity")
              .when(dep < 0.4, "🟢 Maintain — Organically loyal")
              .otherwise("⚪ Monitor — Insufficient signal"))
    return (features.groupBy("segment", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        _r(dep, 3).alias("avg_dependency"),
        _r(mon, 2).alias("avg_revenue"),
        _r(freq, 1).alias("avg_frequency"),
        _r(F.avg("recency"), 0).alias("avg_recency"),
        _r(exact_sum("monetary") * dep, 0).alias("at_risk_revenue"),
        action.alias("promo_action"),
    ).orderBy(F.col("at_risk_revenue").desc(), "segment", "value_tier"))


def promo_rollout_phases(features: DataFrame) -> DataFrame:
    """Each customer's promotion-sunset phase, and the size of each phase."""
    d, m = F.col("dependency_score"), F.col("monetary")
    phase = (F.when((d >= 0.8) & (m < 300), "Phase 1 — Immediate sunset")
             .when((d >= 0.6) & (m < 600), "Phase 2 — Q2 reduction")
             .when(d >= 0.4, "Phase 3 — Test & monitor")
             .otherwise("No change — Organic"))
    return (features.groupBy(phase.alias("rollout_phase")).agg(
        F.count(F.lit(1)).alias("customers"),
        _r(_mean("monetary"), 0).alias("avg_revenue"),
        _r(_mean("dependency_score"), 3).alias("avg_dependency"),
        _r(exact_sum("monetary") * _mean("dependency_score"), 0).alias("projected_risk_revenue"),
    ).orderBy("rollout_phase"))


def ideal_customer_profile(features: DataFrame, tiles: int = 10) -> DataFrame:
    """Top tile by RFM total against everyone else, with targeting cut-offs."""
    n = features.count()
    base = features.select("customer_id", "rfm_total", "recency", "frequency", "monetary",
                           "tenure_days", "dependency_score", "return_rate", "satisfaction_flag")
    if n:
        pos = positioned(base, [F.col("rfm_total").desc(), F.col("customer_id").asc()])
        tagged = pos.withColumn("_top", ntile_of("position", n, tiles) == 1)
    else:
        tagged = base.withColumn("_top", F.lit(True))

    def part(top: bool) -> list[Column]:
        sel = F.col("_top") if top else ~F.col("_top")

        def w(c):
            return F.when(sel, F.col(c) if isinstance(c, str) else c)
        return [
            F.count_if(sel).alias("n"),
            _r(F.avg(w("recency")), 0).alias("avg_recency_days"),
            _r(F.avg(w("frequency")), 1).alias("avg_orders"),
            _r(exact_mean(w("monetary")), 0).alias("avg_revenue"),
            _r(F.avg(w(F.col("tenure_days") / 30)), 1).alias("avg_tenure_months"),
            _r(exact_mean(w("dependency_score")), 3).alias("avg_promo_dependency"),
            _r(100 * F.avg(w("return_rate")), 1).alias("return_rate_pct"),
            _r(100 * F.avg(w("satisfaction_flag")), 0).alias("pct_satisfied"),
            F.max(w("recency")).alias("max_recency_cutoff"),
            F.min(w("frequency")).alias("min_frequency_cutoff"),
            F.min(w("monetary")).alias("min_revenue_cutoff"),
        ]
    names = ["n", "avg_recency_days", "avg_orders", "avg_revenue", "avg_tenure_months",
             "avg_promo_dependency", "return_rate_pct", "pct_satisfied", "max_recency_cutoff",
             "min_frequency_cutoff", "min_revenue_cutoff"]
    top = tagged.agg(*part(True)).select(F.lit("Top 10%").alias("customer_group"), *names)
    rest = tagged.agg(*part(False)).select(F.lit("Remaining 90%").alias("customer_group"), *names)
    return top.unionByName(rest)


def segment_priorities(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """Revenue range, behaviour, tenure and returns per segment, by retention priority."""
    g = features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _r(F.min("monetary"), 0).alias("min_revenue"),
        _r(_mean("monetary"), 0).alias("avg_revenue"),
        _r(F.max("monetary"), 0).alias("max_revenue"),
        _r(F.avg("recency"), 0).alias("avg_recency"),
        _r(F.avg("frequency"), 1).alias("avg_frequency"),
        _r(_mean("dependency_score"), 3).alias("avg_dependency"),
        _r(F.avg(F.col("tenure_days") / 365), 1).alias("avg_tenure_years"),
        _r(100 * _mean("return_rate"), 1).alias("return_rate_pct"),
    )
    # The playbook is configuration with one row per segment.
    prio = F.broadcast(playbook.select("segment", F.col("retention_priority").cast("int")))
    return (g.join(prio, "segment", "left")
            .orderBy(F.col("retention_priority").asc_nulls_last(), "segment"))


def kpi_dashboard(features: DataFrame) -> DataFrame:
    """One row of headline KPIs over all customers."""
    n = F.count(F.lit(1))
    return features.agg(
        n.alias("total_customers"),
        _r(exact_sum("monetary"), 0).alias("total_revenue"),
        _r(_mean("monetary"), 2).alias("avg_customer_revenue"),
        _r(exact_mean("avg_order_val"), 2).alias("avg_order_value"),
        _r(F.avg("frequency"), 1).alias("avg_order_frequency"),
        _r(F.avg("recency"), 0).alias("avg_recency_days"),
        _r(_mean("dependency_score"), 3).alias("avg_promo_dependency"),
        _r(100 * _mean("return_rate"), 1).alias("avg_return_rate_pct"),
        _r(100 * F.avg("satisfaction_flag"), 1).alias("pct_satisfied_customers"),
        F.sum("loyal_defa").cast("long").alias("loyal_customers_defa"),
        F.sum("loyal_defb").cast("long").alias("loyal_customers_defb"),
        _r(F.try_divide(100.0 * F.sum("loyal_defa"), n), 1).alias("loyal_pct_defa"),
        _r(F.try_divide(100.0 * F.sum("loyal_defb"), n), 1).alias("loyal_pct_defb"),
    )
