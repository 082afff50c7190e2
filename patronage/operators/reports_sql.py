"""Plain-SQL statements of the reports over the feature table, for DuckDB.

Each constant restates one report from the input tables, on top of the
feature-table CTEs of ``features_sql``; they are independent checks of the
Spark operators.  ``_up`` rounds half away from zero, ``_even`` half to
even, both on the scaled double as the operators do.
"""

from __future__ import annotations

import re

from .features_sql import CUSTOMER_FEATURES_CTE, customer_features_cte


def _up(x: str, d: int) -> str:
    return f"round({x})" if d == 0 else f"(round(({x}) * {10 ** d}.0) / {10 ** d}.0)"


def _even(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


F = CUSTOMER_FEATURES_CTE

SEGMENT_PROFILE_CTE = F + f""",
prof0 AS (
  SELECT segment, count(*) AS customers,
    {_even('avg(recency)', 2)} AS avg_recency, {_even('avg(frequency)', 2)} AS avg_frequency,
    {_even('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_monetary, {_even('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE)', 2)} AS total_revenue,
    {_even('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 2)} AS avg_dependency,
    {_even('avg(satisfaction_flag)', 2)} AS pct_satisfied,
    {_even('avg(loyal_defa)', 2)} AS loyal_defa_pct, {_even('avg(loyal_defb)', 2)} AS loyal_defb_pct
  FROM features GROUP BY segment
),
profile AS (
  SELECT *, {_even('100.0 * total_revenue / sum(total_revenue) OVER ()', 1)} AS revenue_share_pct
  FROM prof0
)"""

SEGMENT_PROFILE_SQL = SEGMENT_PROFILE_CTE + "\nSELECT * FROM profile"

LOYALTY_CLASSES_SQL = F + f"""
SELECT CASE WHEN loyal_defa = 1 AND loyal_defb = 1 THEN 'Loyal (Both Definitions)'
            WHEN loyal_defa = 1 THEN 'Loyal by Revenue'
            WHEN loyal_defb = 1 THEN 'Loyal by Behaviour'
            ELSE 'Discount Hunter / Inactive' END AS loyalty_class,
  count(*) AS customers, {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_revenue,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency, {_up('avg(frequency)', 1)} AS avg_orders,
  {_up('avg(recency)', 0)} AS avg_recency_days, {_up('100 * avg(return_rate)', 1)} AS return_rate_pct,
  {_up('100 * avg(satisfaction_flag)', 1)} AS pct_satisfied
FROM features GROUP BY 1"""

LOYAL_QUINTILES_SQL = F + f""",
loyal AS (
  SELECT *, ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS q FROM features
  WHERE loyal_defa = 1
)
SELECT CAST(q AS INTEGER) AS revenue_quintile, count(*) AS customers,
  {_up('avg(recency)', 0)} AS avg_recency, {_up('avg(frequency)', 1)} AS avg_frequency,
  {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_revenue, {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_promo_dependency,
  {_up('avg(tenure_days / 365.25)', 1)} AS avg_tenure_years
FROM loyal GROUP BY q"""

VALUE_TIER_DRIVERS_SQL = F + f"""
SELECT value_tier, count(*) AS customers, {_up('avg(recency)', 0)} AS avg_recency,
  {_up('avg(frequency)', 1)} AS avg_frequency, {_up('avg(tenure_days)', 0)} AS avg_tenure_days,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency,
  {_up('100 * avg(return_rate)', 1)} AS avg_return_rate_pct,
  {_up('100 * avg(satisfaction_flag)', 1)} AS pct_satisfied, {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_revenue
FROM features GROUP BY value_tier"""

CHURN_WARNINGS_SQL = F + f"""
SELECT customer_id, segment, recency, frequency, {_up('monetary', 2)} AS lifetime_revenue,
  {_up('dependency_score', 3)} AS promo_dependency, {_up('100 * return_rate', 1)} AS return_rate_pct,
  satisfaction_flag,
  CASE WHEN recency > 90 THEN 'Long-Inactive High Value'
       WHEN dependency_score > 0.7 THEN 'Promo Dependent'
       WHEN return_rate > 0.3 THEN 'High Returner' ELSE 'Monitor' END AS risk_flag
FROM features
WHERE value_tier = 'High' AND (recency > 90 OR dependency_score > 0.7 OR return_rate > 0.3)"""

_COUNTRY_CTE = F + """,
pairs AS (SELECT DISTINCT customer_id, country FROM invoice_lines WHERE customer_id IS NOT NULL),
cf AS (SELECT p.country, f.* FROM pairs p JOIN features f USING (customer_id))"""

COUNTRY_DEMAND_SQL = _COUNTRY_CTE + f"""
SELECT country, count(*) AS customers, {_up('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE)', 0)} AS total_revenue,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency, {_up('avg(frequency)', 1)} AS avg_frequency,
  {_up('avg(recency)', 0)} AS avg_recency, {_up('100 * avg(return_rate)', 1)} AS avg_return_rate_pct,
  CASE WHEN (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) < 0.4 THEN 'Organic Demand'
       WHEN (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) < 0.65 THEN 'Mixed' ELSE 'Promo Driven' END AS demand_type
FROM cf GROUP BY country HAVING count(*) >= 10"""

COUNTRY_OPPORTUNITY_SQL = _COUNTRY_CTE + f""",
g AS (
  SELECT country, count(*) AS customers, {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 0)} AS avg_revenue_per_customer,
    {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency, {_up('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE)', 0)} AS total_revenue,
    {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary)) * (1 - (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)))', 0)} AS opportunity_score
  FROM cf GROUP BY country HAVING count(*) >= 5
)
SELECT * FROM g ORDER BY opportunity_score DESC, country ASC NULLS LAST LIMIT 15"""

COUNTRY_SEGMENT_MIX_SQL = _COUNTRY_CTE + """
SELECT country, segment, count(*) AS customers, CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) AS revenue
FROM cf GROUP BY country, segment"""

PROMO_SUNSET_CANDIDATES_SQL = F + f"""
SELECT segment, value_tier, count(*) AS customers, {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency,
  {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_revenue, {_up('avg(frequency)', 1)} AS avg_frequency,
  {_up('avg(recency)', 0)} AS avg_recency,
  {_up('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) * (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 0)} AS at_risk_revenue,
  CASE WHEN (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) > 0.7 AND avg(frequency) < 5
         THEN '🔴 Phase Out Promos — Low loyalty signal'
       WHEN (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) > 0.5 AND (CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary)) > 500
         THEN '🟡 Reduce Gradually — High value, test sensitivity'
       WHEN (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) < 0.4 THEN '🟢 Maintain — Organically loyal'
       ELSE '⚪ Monitor — Insufficient signal' END AS promo_action
FROM features GROUP BY segment, value_tier"""

PROMO_ROLLOUT_PHASES_SQL = F + f""",
ph AS (
  SELECT *, CASE WHEN dependency_score >= 0.8 AND monetary < 300 THEN 'Phase 1 — Immediate sunset'
                 WHEN dependency_score >= 0.6 AND monetary < 600 THEN 'Phase 2 — Q2 reduction'
                 WHEN dependency_score >= 0.4 THEN 'Phase 3 — Test & monitor'
                 ELSE 'No change — Organic' END AS rollout_phase
  FROM features
)
SELECT rollout_phase, count(*) AS customers, {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 0)} AS avg_revenue,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency,
  {_up('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) * (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 0)} AS projected_risk_revenue
FROM ph GROUP BY rollout_phase"""

IDEAL_CUSTOMER_PROFILE_SQL = F + f""",
t AS (SELECT *, ntile(10) OVER (ORDER BY rfm_total DESC, customer_id) AS tile FROM features),
grp AS (SELECT 'Top 10%' AS customer_group, 1 AS top UNION ALL SELECT 'Remaining 90%', 0)
SELECT g.customer_group, count(t.customer_id) AS n, {_up('avg(t.recency)', 0)} AS avg_recency_days,
  {_up('avg(t.frequency)', 1)} AS avg_orders, {_up('(CAST(sum(CAST(t.monetary AS DECIMAL(38,12))) AS DOUBLE) / count(t.monetary))', 0)} AS avg_revenue,
  {_up('avg(t.tenure_days / 30)', 1)} AS avg_tenure_months,
  {_up('(CAST(sum(CAST(t.dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(t.dependency_score))', 3)} AS avg_promo_dependency,
  {_up('100 * avg(t.return_rate)', 1)} AS return_rate_pct,
  {_up('100 * avg(t.satisfaction_flag)', 0)} AS pct_satisfied,
  max(t.recency) AS max_recency_cutoff, min(t.frequency) AS min_frequency_cutoff,
  min(t.monetary) AS min_revenue_cutoff
FROM grp g LEFT JOIN t ON (CASE WHEN t.tile = 1 THEN 1 ELSE 0 END) = g.top
GROUP BY g.customer_group"""

SEGMENT_PRIORITIES_SQL = F + f"""
SELECT f.segment, count(*) AS customers, {_up('min(monetary)', 0)} AS min_revenue,
  {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 0)} AS avg_revenue, {_up('max(monetary)', 0)} AS max_revenue,
  {_up('avg(recency)', 0)} AS avg_recency, {_up('avg(frequency)', 1)} AS avg_frequency,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_dependency,
  {_up('avg(tenure_days / 365)', 1)} AS avg_tenure_years,
  {_up('100 * avg(return_rate)', 1)} AS return_rate_pct,
  any_value(p.retention_priority) AS retention_priority
FROM features f LEFT JOIN segment_playbook p USING (segment) GROUP BY f.segment"""

KPI_DASHBOARD_SQL = F + f"""
SELECT count(*) AS total_customers, {_up('CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE)', 0)} AS total_revenue,
  {_up('(CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / count(monetary))', 2)} AS avg_customer_revenue, {_up('(CAST(sum(CAST(avg_order_val AS DECIMAL(38,12))) AS DOUBLE) / count(avg_order_val))', 2)} AS avg_order_value,
  {_up('avg(frequency)', 1)} AS avg_order_frequency, {_up('avg(recency)', 0)} AS avg_recency_days,
  {_up('(CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score))', 3)} AS avg_promo_dependency,
  {_up('100 * avg(return_rate)', 1)} AS avg_return_rate_pct,
  {_up('100 * avg(satisfaction_flag)', 1)} AS pct_satisfied_customers,
  CAST(sum(loyal_defa) AS BIGINT) AS loyal_customers_defa,
  CAST(sum(loyal_defb) AS BIGINT) AS loyal_customers_defb,
  {_up('100.0 * sum(loyal_defa) / count(*)', 1)} AS loyal_pct_defa,
  {_up('100.0 * sum(loyal_defb) / count(*)', 1)} AS loyal_pct_defb
FROM features"""

CHAMPION_LIST_SQL = F + f"""
SELECT customer_id, recency, frequency, {_up('monetary', 2)} AS lifetime_revenue,
  {_up('dependency_score', 3)} AS promo_dependency, satisfaction_flag, tenure_days
FROM features WHERE segment = 'Champions'"""

WINBACK_LIST_SQL = F + f"""
SELECT customer_id, recency, {_up('monetary', 0)} AS revenue, {_up('dependency_score', 3)} AS dependency,
  CASE WHEN monetary > 1000 THEN 'Tier-1: Concierge' WHEN monetary > 500 THEN 'Tier-2: Email Seq'
       ELSE 'Tier-3: Monitor' END AS action
FROM features WHERE segment = 'At Risk'"""

LOST_SUNSET_LIST_SQL = F + f"""
SELECT customer_id, recency, {_up('monetary', 0)} AS revenue,
  CASE WHEN dependency_score > 0.7 THEN 'Phase Out Now' WHEN monetary > 300 THEN 'Last-Chance Offer'
       ELSE 'Suppress' END AS recommendation
FROM features WHERE segment = 'Lost'"""

FEATURE_SUMMARY_SQL = F + """
SELECT count(*) AS customers, (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) AS avg_dependency, avg(return_rate) AS avg_return_rate,
  100 * avg(satisfaction_flag) AS pct_satisfied,
  count(*) FILTER (WHERE loyal_defa = 1) AS loyal_defa_count,
  count(*) FILTER (WHERE loyal_defb = 1) AS loyal_defb_count,
  100 * avg(CASE WHEN loyal_defa = loyal_defb THEN 1 ELSE 0 END) AS agreement_pct
FROM features"""

TIER_COUNTS_SQL = F + "\nSELECT value_tier, count(*) AS customers FROM features GROUP BY value_tier"

SEGMENT_DISTRIBUTION_SQL = F + """
SELECT p.segment, p.display_order, count(f.customer_id) AS customers,
  100.0 * count(f.customer_id) / (SELECT count(*) FROM features) AS share_pct
FROM segment_playbook p LEFT JOIN features f USING (segment)
GROUP BY p.segment, p.display_order"""

HEADLINE_KPIS_SQL = F + """
SELECT count(*) AS total_customers, count(DISTINCT segment) AS distinct_segments,
  CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue, (CAST(sum(CAST(avg_order_val AS DECIMAL(38,12))) AS DOUBLE) / count(avg_order_val)) AS avg_order_value,
  count(*) FILTER (WHERE segment = 'Champions') AS champions
FROM features"""

REVENUE_BY_SEGMENT_SQL = F + """
SELECT segment, CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) AS revenue, CAST(sum(CAST(monetary AS DECIMAL(38,12))) AS DOUBLE) / 1000 AS revenue_thousands
FROM features GROUP BY segment"""

RECENCY_REVENUE_POINTS_SQL = F + """
SELECT customer_id, segment, recency, ln(1 + monetary) AS log_revenue FROM features"""

SEGMENT_MEAN_SCORES_SQL = F + """
SELECT f.segment, any_value(p.display_order) AS display_order, avg(r_score) AS avg_r_score,
  avg(f_score) AS avg_f_score, avg(m_score) AS avg_m_score
FROM features f LEFT JOIN segment_playbook p USING (segment) GROUP BY f.segment"""

SCORE_HEATMAP_SQL = F + """,
grid AS (SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score
         FROM range(1, 6) t1(r), range(1, 6) t2(f))
SELECT g.r_score, g.f_score, count(x.customer_id) AS customers
FROM grid g LEFT JOIN features x ON x.r_score = g.r_score AND x.f_score = g.f_score
GROUP BY g.r_score, g.f_score"""

RFM_SCORE_CUBE_SQL = F + """,
grid AS (SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score,
                CAST(m AS INTEGER) AS m_score
         FROM range(1, 6) t1(r), range(1, 6) t2(f), range(1, 6) t3(m)),
seg AS (
  SELECT g.*, (SELECT segment FROM segment_rules sr
               WHERE g.r_score BETWEEN sr.r_min AND sr.r_max AND g.f_score BETWEEN sr.f_min AND sr.f_max
                 AND g.m_score BETWEEN sr.m_min AND sr.m_max ORDER BY sr.rule_order LIMIT 1) AS segment
  FROM grid g
)
SELECT s.r_score, s.f_score, s.m_score, s.segment, count(x.customer_id) AS customers,
  coalesce(CAST(sum(CAST(x.monetary AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS revenue
FROM seg s LEFT JOIN features x
  ON x.r_score = s.r_score AND x.f_score = s.f_score AND x.m_score = s.m_score
GROUP BY s.r_score, s.f_score, s.m_score, s.segment"""

LOYALTY_REVENUE_POINTS_SQL = F + """
SELECT customer_id, dependency_score, ln(1 + monetary) AS log_revenue,
  CASE WHEN loyal_defa = 1 THEN 'Loyal' ELSE 'Discount Hunter' END AS label FROM features"""

LOYALTY_BEHAVIOUR_POINTS_SQL = F + """
SELECT customer_id, recency, least(frequency, 50) AS frequency_capped,
  CASE WHEN loyal_defb = 1 THEN 'Loyal' ELSE 'Non-Loyal' END AS label FROM features"""

PARETO_CURVE_CTE = F + """,
curve AS (
  SELECT customer_id, monetary,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
    100.0 * row_number() OVER (ORDER BY monetary DESC, customer_id) / count(*) OVER () AS cum_pct_customers,
    100.0 * sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING)
      / nullif(sum(monetary) OVER (), 0) AS cum_pct_revenue
  FROM features
)"""

PARETO_CURVE_SQL = PARETO_CURVE_CTE + "\nSELECT * FROM curve"

PARETO_THRESHOLD_SQL = PARETO_CURVE_CTE + """
SELECT 80.0 AS threshold_pct, position, cum_pct_customers AS customers_pct
FROM curve WHERE position = (SELECT min(position) FROM curve WHERE cum_pct_revenue >= 80)"""

PARETO_TABLE_SQL = F + f""",
pt AS (
  SELECT customer_id, monetary,
    CAST(sum(CAST(monetary AS DECIMAL(38,12))) OVER (ORDER BY monetary DESC) AS DOUBLE) AS cum_revenue,
    CAST(sum(CAST(monetary AS DECIMAL(38,12))) OVER () AS DOUBLE) AS total_revenue,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS rn, count(*) OVER () AS n
  FROM features
)
SELECT customer_id, monetary, cum_revenue, total_revenue,
  {_up('100.0 * rn / n', 2)} AS pct_customers,
  CASE WHEN total_revenue = 0 THEN NULL ELSE {_up('100.0 * cum_revenue / total_revenue', 2)} END AS pct_revenue
FROM pt"""

DEPENDENCY_HISTOGRAM_SQL = F + """,
rg AS (
  SELECT value_tier, min(dependency_score) AS lo0, max(dependency_score) AS hi0 FROM features
  GROUP BY value_tier
),
r AS (
  SELECT value_tier, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rg
),
b AS (
  SELECT f.value_tier, CAST(least(floor((f.dependency_score - r.lo) * 30.0 / (r.hi - r.lo)), 29) AS INTEGER) AS bin
  FROM features f JOIN r USING (value_tier)
),
grid AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(0, 30) t(i))
SELECT g.value_tier, g.bin, g.lo + g.bin * (g.hi - g.lo) / 30.0 AS bin_lo,
  g.lo + (g.bin + 1) * (g.hi - g.lo) / 30.0 AS bin_hi, count(b.bin) AS customers,
  (SELECT (CAST(sum(CAST(dependency_score AS DECIMAL(38,12))) AS DOUBLE) / count(dependency_score)) FROM features) AS mean_dependency
FROM grid g LEFT JOIN b ON b.value_tier = g.value_tier AND b.bin = g.bin
GROUP BY g.value_tier, g.bin, g.lo, g.hi"""

FREQUENCY_HISTOGRAM_SQL = F + """,
x AS (SELECT least(frequency, 30) AS x FROM features),
rg AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM x),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rg),
b AS (SELECT CAST(least(floor((x.x - r.lo) * 40.0 / (r.hi - r.lo)), 39) AS INTEGER) AS bin FROM x, r),
grid AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(0, 40) t(i))
SELECT g.bin, g.lo + g.bin * (g.hi - g.lo) / 40.0 AS bin_lo, g.lo + (g.bin + 1) * (g.hi - g.lo) / 40.0 AS bin_hi,
  count(b.bin) AS customers, (SELECT median(frequency) FROM features) AS median_frequency
FROM grid g LEFT JOIN b USING (bin) GROUP BY g.bin, g.lo, g.hi"""

REVENUE_BOX_STATS_SQL = F + """,
v AS (SELECT segment, ln(1 + monetary) AS v FROM features
      WHERE segment IN ('Champions', 'Loyal Customers', 'At Risk', 'Lost')),
q AS (
  SELECT segment, count(*) AS customers, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY segment
),
w AS (
  SELECT q.segment, min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
    max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q JOIN v USING (segment) GROUP BY q.segment
)
SELECT q.segment, q.customers, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.lower_whisker, w.upper_whisker,
  (SELECT count(*) FROM v WHERE v.segment = q.segment
     AND (v.v < w.lower_whisker OR v.v > w.upper_whisker)) AS outliers
FROM q JOIN w USING (segment)"""

CAMPAIGN_AUDIENCES_SQL = F + """,
camp AS (SELECT segment, CAST(generate_subscripts(campaigns, 1) AS INTEGER) AS campaign_order,
                unnest(campaigns).name AS campaign_name FROM segment_playbook)
SELECT f.customer_id, f.segment, c.campaign_order, c.campaign_name, f.monetary
FROM features f JOIN camp c USING (segment)"""

RFM_SQL_VIEW_SQL = F + """
SELECT customer_id, recency, frequency, monetary, avg_order_val, tenure_days, return_rate,
  satisfaction_flag, dependency_score, value_tier, loyal_defa, loyal_defb, r_score, f_score, m_score,
  rfm_total, segment FROM features"""

def _variant_sql() -> str:
    wide = customer_features_cte((7, 8, 9, 10, 11, 12))
    return wide + """,
tiers AS (
  SELECT customer_id, CASE WHEN monetary >= (SELECT t_high FROM cuts) THEN 'High'
                           WHEN monetary >= (SELECT t_mid FROM cuts) THEN 'Mid' ELSE 'Low' END AS value_tier
  FROM base
)
SELECT b.customer_id, b.promo_orders, b.dependency_score,
  CAST(CASE WHEN t.value_tier = 'High' AND b.dependency_score < 0.5 THEN 1 ELSE 0 END AS INTEGER) AS loyal_defa
FROM base b JOIN tiers t USING (customer_id)"""


PROMO_SEASON_VARIANT_SQL = _variant_sql()


def segment_migration_sql(cutoff: str = "2023-06-01 00:00:00") -> str:
    before = customer_features_cte().replace(
        "FROM invoice_lines",
        f"FROM (SELECT * FROM invoice_lines WHERE invoice_date < TIMESTAMP '{cutoff}')")
    # Rename every CTE of the cutoff run so both runs live in one statement.
    names = ["tagged", "statused", "clean", "sales", "snap", "inv", "agg", "ret", "aov", "base", "n",
             "ranked", "cuts", "scored", "features"]
    for nm in names:
        before = re.sub(rf"\b{nm}\b(?=\s+AS\s*\(|\s|\.|,|\))", f"{nm}_b", before)
    return F + ",\n" + before.strip()[len("WITH "):] + """
SELECT b.segment AS from_segment, f.segment AS to_segment, count(*) AS customers, CAST(sum(CAST(f.monetary AS DECIMAL(38,12))) AS DOUBLE) AS revenue
FROM features f LEFT JOIN features_b b USING (customer_id) GROUP BY 1, 2"""


SEGMENT_MIGRATION_SQL = segment_migration_sql()
