"""Plain-SQL statements of the cleaning and feature definitions, for DuckDB.

They restate, table by table, what the Spark operators compute, and serve as
independent checks of them.  ``CUSTOMER_FEATURES_CTE`` ends with a CTE named
``features`` so that queries over the feature table can be stated on top of
it.  Tables are read under their own names (``invoice_lines``,
``segment_rules`` ...).
"""

from __future__ import annotations

from ..config import ADMIN_CODES

_ADMIN = ", ".join(f"'{c}'" for c in ADMIN_CODES)

CLEAN_LINES_CTE = f"""
WITH tagged AS (
  SELECT *,
    coalesce(upper(stock_code) IN ({_ADMIN}), false) AS _admin,
    coalesce(starts_with(invoice, 'C'), false) AS is_return
  FROM invoice_lines
),
statused AS (
  SELECT *,
    CASE WHEN customer_id IS NULL THEN 'anonymous'
         WHEN _admin THEN 'admin_code'
         WHEN NOT is_return AND coalesce(price <= 0, false) THEN 'unpriced'
         WHEN is_return THEN 'return'
         WHEN quantity > 0 THEN 'sale'
         ELSE 'not_a_sale' END AS status
  FROM tagged
),
clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id,
         country, loaded_at, is_return, quantity * price AS revenue, status AS kind
  FROM statused WHERE status IN ('sale', 'return')
)"""

CLEAN_INVOICE_LINES_SQL = CLEAN_LINES_CTE + "\nSELECT * FROM clean"

CLEANING_AUDIT_SQL = CLEAN_LINES_CTE + """
SELECT count(*) AS raw_lines,
  count(*) FILTER (WHERE status = 'anonymous') AS anonymous_lines,
  count(*) FILTER (WHERE status = 'admin_code') AS admin_lines,
  count(*) FILTER (WHERE status = 'unpriced') AS unpriced_lines,
  count(*) FILTER (WHERE status = 'not_a_sale') AS neither_lines,
  count(*) FILTER (WHERE status = 'sale') AS sale_lines,
  count(*) FILTER (WHERE status = 'return') AS return_lines
FROM statused"""


def base_features_cte(promo_months=(11, 12)) -> str:
    months = ", ".join(str(m) for m in promo_months)
    return CLEAN_LINES_CTE + f""",
sales AS (SELECT * FROM clean WHERE kind = 'sale'),
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS t FROM sales),
inv AS (
  SELECT customer_id, invoice, coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0) AS inv_rev
  FROM sales GROUP BY customer_id, invoice
),
agg AS (
  SELECT customer_id, max(invoice_date) AS last_purchase, min(invoice_date) AS first_purchase,
    count(DISTINCT invoice) AS n_orders,
    coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0) AS monetary,
    sum(quantity) AS total_qty, count(DISTINCT stock_code) AS n_items,
    count(DISTINCT CASE WHEN month(invoice_date) IN ({months}) THEN invoice END) AS promo_orders
  FROM sales GROUP BY customer_id
),
ret AS (
  SELECT customer_id, abs(sum(quantity)) AS return_qty FROM clean
  WHERE kind = 'return' GROUP BY customer_id
),
aov AS (
  SELECT customer_id, CAST(sum(CAST(inv_rev AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS avg_order_val
  FROM inv GROUP BY customer_id
),
base AS (
  SELECT a.customer_id, a.last_purchase, a.first_purchase,
    date_sub('day', a.last_purchase, s.t) AS recency,
    date_sub('day', a.first_purchase, s.t) AS tenure_days,
    a.n_orders AS frequency, a.n_orders, CAST(a.monetary AS DOUBLE) AS monetary,
    CAST(a.total_qty AS BIGINT) AS total_qty, o.avg_order_val, a.n_items,
    CAST(coalesce(r.return_qty, 0) AS BIGINT) AS return_qty,
    coalesce(r.return_qty, 0) / (a.total_qty + coalesce(r.return_qty, 0) + 1e-9) AS return_rate,
    a.promo_orders,
    round_even(a.promo_orders / (a.n_orders + 1e-9) * 10000.0, 0) / 10000.0 AS dependency_score
  FROM agg a CROSS JOIN snap s
  LEFT JOIN ret r USING (customer_id) LEFT JOIN aov o USING (customer_id)
)"""


CUSTOMER_BASE_FEATURES_SQL = base_features_cte() + "\nSELECT * FROM base"


def customer_features_cte(promo_months=(11, 12)) -> str:
    """CTEs ending in ``features``: the 21-column feature table."""
    return base_features_cte(promo_months) + """,
n AS (SELECT count(*) AS n FROM base),
ranked AS (
  SELECT b.*,
    row_number() OVER (ORDER BY frequency, customer_id) AS f_pos,
    row_number() OVER (ORDER BY monetary, customer_id) AS m_pos,
    row_number() OVER (ORDER BY return_rate, customer_id) AS rr_pos,
    row_number() OVER (ORDER BY recency, customer_id) AS r_pos
  FROM base b
),
cuts AS (
  SELECT
    (SELECT return_rate FROM ranked WHERE rr_pos = ((n - 1) * 3 + 3) // 4 + 1) AS rr_cut,
    (SELECT monetary FROM ranked WHERE m_pos = ((n - 1) * 33 + 99) // 100 + 1) AS t_mid,
    (SELECT monetary FROM ranked WHERE m_pos = ((n - 1) * 66 + 99) // 100 + 1) AS t_high,
    (SELECT frequency FROM ranked WHERE f_pos = ((n - 1) + 1) // 2 + 1) AS med_f,
    (SELECT recency FROM ranked WHERE r_pos = (n - 1) * 1 // 5 + 1) AS e1,
    (SELECT recency FROM ranked WHERE r_pos = (n - 1) * 2 // 5 + 1) AS e2,
    (SELECT recency FROM ranked WHERE r_pos = (n - 1) * 3 // 5 + 1) AS e3,
    (SELECT recency FROM ranked WHERE r_pos = (n - 1) * 4 // 5 + 1) AS e4,
    n
  FROM n
),
scored AS (
  SELECT r.*,
    CAST(CASE WHEN r.return_rate < c.rr_cut AND r.frequency >= 2 THEN 1 ELSE 0 END AS INTEGER)
      AS satisfaction_flag,
    CASE WHEN r.monetary >= c.t_high THEN 'High' WHEN r.monetary >= c.t_mid THEN 'Mid'
         ELSE 'Low' END AS value_tier,
    CAST(CASE WHEN r.frequency >= c.med_f AND r.recency <= 90 THEN 1 ELSE 0 END AS INTEGER)
      AS loyal_defb,
    CAST(5 - (CAST(r.recency > c.e1 AS INTEGER) + CAST(r.recency > c.e2 AS INTEGER)
              + CAST(r.recency > c.e3 AS INTEGER) + CAST(r.recency > c.e4 AS INTEGER))
         AS INTEGER) AS r_score,
    CAST(CASE WHEN c.n = 1 THEN 1
         ELSE greatest(1, (5 * (r.f_pos - 1) + c.n - 2) // (c.n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN c.n = 1 THEN 1
         ELSE greatest(1, (5 * (r.m_pos - 1) + c.n - 2) // (c.n - 1)) END AS INTEGER) AS m_score
  FROM ranked r CROSS JOIN cuts c
),
features AS (
  SELECT customer_id, recency, frequency, monetary, avg_order_val, n_items, tenure_days,
    return_rate, satisfaction_flag, dependency_score, promo_orders, n_orders, value_tier,
    CAST(CASE WHEN value_tier = 'High' AND dependency_score < 0.5 THEN 1 ELSE 0 END AS INTEGER)
      AS loyal_defa,
    loyal_defb, r_score, f_score, m_score,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
    (SELECT segment FROM segment_rules sr
      WHERE s.r_score BETWEEN sr.r_min AND sr.r_max AND s.f_score BETWEEN sr.f_min AND sr.f_max
        AND s.m_score BETWEEN sr.m_min AND sr.m_max
      ORDER BY sr.rule_order LIMIT 1) AS segment
  FROM scored s
)"""


CUSTOMER_FEATURES_CTE = customer_features_cte()
CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_CTE + "\nSELECT * FROM features"
