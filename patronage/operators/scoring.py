"""Population-relative flags, value tiers, RFM scores and rule segments.

Quantiles are exact and linearly interpolated at zero-based position
(N - 1) p, but they are only ever compared with values of the same column, so
no interpolation is needed: with ``lo`` and ``hi`` the sorted values at the
floor and ceiling of that position, ``x >= Q`` is ``x >= hi``, ``x < Q`` is
``x < hi`` and ``x > Q`` is ``x > lo``.  Positions are computed in integers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.numeric import round_half_even
from ..functions.ordering import (kth_values, kth_values_by_count, positioned,
                                  quantile_positions, rank_quintile)
from ..sources.schemas import FEATURES_SCHEMA
from .features import customer_totals, invoice_totals

FEATURE_COLUMNS = tuple(f.name for f in FEATURES_SCHEMA.fields)

RULE_COLUMNS = ("rule_order", "segment", "r_min", "r_max", "f_min", "f_max", "m_min", "m_max")


def load_rules(rules: DataFrame | None, cfg: ModelConfig = DEFAULT_CONFIG) -> list[tuple]:
    """Segment rules as tuples sorted by rule order.

    The rule table is configuration of fixed, small size, so it is collected
    and folded into one expression.
    """
    if rules is None:
        return sorted(cfg.segment_rules)
    rows = rules.select(*RULE_COLUMNS).collect()
    return sorted(tuple(r) for r in rows)


def segment_of(rules: list[tuple], r="r_score", f="f_score", m="m_score") -> Column:
    """Segment of the first rule whose closed ranges contain the three scores."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    expr = None
    for _, segment, r_min, r_max, f_min, f_max, m_min, m_max in rules:
        hit = r.between(r_min, r_max) & f.between(f_min, f_max) & m.between(m_min, m_max)
        expr = F.when(hit, F.lit(segment)) if expr is None else expr.when(hit, F.lit(segment))
    return F.lit(None).cast("string") if expr is None else expr


def population_cuts(base: DataFrame, n: int, cfg: ModelConfig = DEFAULT_CONFIG,
                    freq_ranks: DataFrame | None = None,
                    money_ranks: DataFrame | None = None) -> dict:
    """The exact order statistics the flags, tiers and recency score compare with."""
    def hi(p):
        return quantile_positions(n, p)[1]

    def lo(p):
        return quantile_positions(n, p)[0]

    cuts = {}
    sat_k = hi(cfg.satisfaction_quantile)
    cuts["return_rate"] = kth_values(base, "return_rate", "customer_id", [sat_k])[sat_k]
    t33, t66 = (hi(p) for p in cfg.tier_cuts)
    money = _values_at(money_ranks, "m_pos", "monetary", [t33, t66])
    cuts["tier_mid"], cuts["tier_high"] = money[t33], money[t66]
    med_k = hi(Fraction(1, 2))
    cuts["median_frequency"] = _values_at(freq_ranks, "f_pos", "frequency", [med_k])[med_k]
    bins = cfg.score_bins
    edge_ks = [lo(Fraction(i, bins)) for i in range(1, bins)]
    rec = kth_values_by_count(base, "recency", edge_ks)
    cuts["recency_edges"] = [rec[k] for k in edge_ks]
    return cuts


def _values_at(ranked: DataFrame, pos: str, value: str, ks: list[int]) -> dict:
    rows = ranked.filter(F.col(pos).isin([k + 1 for k in ks])).select(pos, value).collect()
    return {int(r[pos]) - 1: r[value] for r in rows}


def score_customers(base: DataFrame, rules: list[tuple],
                    cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 21-column feature table from the base features."""
    n = base.count()
    if n == 0:
        return base.sparkSession.createDataFrame([], FEATURES_SCHEMA)
    freq_ranks = positioned(base.select("customer_id", "frequency"),
                            [F.col("frequency").asc(), F.col("customer_id").asc()], "f_pos")
    money_ranks = positioned(base.select("customer_id", "monetary"),
                             [F.col("monetary").asc(), F.col("customer_id").asc()], "m_pos")
    cuts = population_cuts(base, n, cfg, freq_ranks, money_ranks)

    # Tables with a row per customer are shuffled: as broadcasts they would all pass through the driver.
    scored = (base
              .join(freq_ranks.select("customer_id", "f_pos").hint("merge"), "customer_id")
              .join(money_ranks.select("customer_id", "m_pos").hint("merge"), "customer_id"))
    tier = (F.when(F.col("monetary") >= F.lit(cuts["tier_high"]), "High")
            .when(F.col("monetary") >= F.lit(cuts["tier_mid"]), "Mid")
            .otherwise("Low"))
    below = sum((F.col("recency") > F.lit(e)).cast("int") for e in cuts["recency_edges"])
    scored = scored.select(
        "*",
        ((F.col("return_rate") < F.lit(cuts["return_rate"]))
         & (F.col("frequency") >= cfg.satisfaction_min_orders)).cast("int").alias("satisfaction_flag"),
        tier.alias("value_tier"),
        ((F.col("frequency") >= F.lit(cuts["median_frequency"]))
         & (F.col("recency") <= cfg.loyal_max_recency)).cast("int").alias("loyal_defb"),
        (F.lit(cfg.score_bins) - below).cast("int").alias("r_score"),
        rank_quintile("f_pos", n, cfg.score_bins).alias("f_score"),
        rank_quintile("m_pos", n, cfg.score_bins).alias("m_score"),
    )
    scored = scored.withColumn(
        "loyal_defa", ((F.col("value_tier") == "High")
                       & (F.col("dependency_score") < cfg.loyal_max_dependency)).cast("int"))
    scored = scored.withColumn(
        "rfm_score", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                              F.col("m_score").cast("string")))
    scored = scored.withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    scored = scored.withColumn("segment", segment_of(rules))
    return scored.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES_SCHEMA.fields])


def promo_season_variant(features_df: DataFrame, clean: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Promotion orders, dependency and revenue loyalty under ``cfg.promo_months``.

    Only the promotion count depends on the season, so it alone is recomputed
    from the lines and joined to the unchanged value tiers.
    """
    totals = customer_totals(invoice_totals(clean, cfg)).filter(F.col("n_orders") > 0)
    dep = round_half_even(F.col("promo_orders") / (F.col("n_orders") + F.lit(cfg.ratio_epsilon)),
                          cfg.dependency_places)
    return (features_df.select("customer_id", "value_tier")
            .join(totals.select("customer_id", "promo_orders", "n_orders"), "customer_id")
            .select("customer_id", F.col("promo_orders").cast("long"), dep.alias("dependency_score"),
                    "value_tier")
            .select("customer_id", "promo_orders", "dependency_score",
                    ((F.col("value_tier") == "High")
                     & (F.col("dependency_score") < cfg.loyal_max_dependency)).cast("int").alias("loyal_defa")))
