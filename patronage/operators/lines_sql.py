"""Plain-SQL statements of the line-level and playbook reports, for DuckDB.

Independent restatements of the Spark operators over the input tables,
read under their own names.
"""

from __future__ import annotations

from .features_sql import CUSTOMER_BASE_FEATURES_SQL, CUSTOMER_FEATURES_SQL, base_features_cte
from .reports_sql import SEGMENT_PROFILE_CTE

_ADMIN = "('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'AMAZONFEE', 'S')"

TYPED_LINES_CTE = """
WITH typed AS (
  SELECT invoice AS invoice_no, stock_code, description, quantity, invoice_date, price AS unit_price,
    customer_id, country, loaded_at, 'current' AS source FROM invoice_lines
  UNION ALL
  SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS BIGINT),
    strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), CAST(UnitPrice AS DOUBLE),
    CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT), Country, CAST(NULL AS TIMESTAMP), 'legacy'
  FROM legacy_invoice_lines
)"""

INGEST_INVOICE_EXPORTS_SQL = TYPED_LINES_CTE + "\nSELECT * FROM typed"

LINE_QUALITY_REPORT_SQL = TYPED_LINES_CTE + f""",
rep AS (
  SELECT source, sum(c - 1) AS repeated_rows FROM (
    SELECT source, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
      country, count(*) AS c FROM typed GROUP BY ALL) GROUP BY source
)
SELECT t.source, count(*) AS rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE unit_price IS NULL) AS null_price,
  count(*) FILTER (WHERE stock_code IS NULL) AS null_stock_code,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE coalesce(upper(stock_code) IN {_ADMIN}, false)) AS admin_code,
  count(*) FILTER (WHERE coalesce(starts_with(invoice_no, 'C'), false)) AS return_rows,
  count(*) FILTER (WHERE NOT coalesce(starts_with(invoice_no, 'C'), false) AND unit_price <= 0)
    AS nonpositive_price,
  count(*) FILTER (WHERE NOT coalesce(starts_with(invoice_no, 'C'), false) AND quantity <= 0)
    AS nonpositive_quantity,
  CAST(any_value(r.repeated_rows) AS BIGINT) AS repeated_rows
FROM typed t JOIN rep r USING (source) GROUP BY t.source"""

REDELIVERY_REPORT_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
  count(*) AS copies, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(invoice_date) > 24 * 3600e6) AS late_lines,
  max((epoch_us(loaded_at) - epoch_us(invoice_date)) / 3.6e9) AS max_delay_hours,
  count(DISTINCT invoice) FILTER (WHERE epoch_us(loaded_at) - epoch_us(invoice_date) > 24 * 3600e6)
    AS late_invoices
FROM invoice_lines GROUP BY 1"""

MULTI_COUNTRY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS n_countries, list_sort(list(country)) AS countries
FROM (SELECT DISTINCT customer_id, country FROM invoice_lines
      WHERE customer_id IS NOT NULL AND country IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2"""

RFM_AS_OF_CTE = """
WITH rfm AS (
  SELECT customer_id, date_diff('day', CAST(max(invoice_date) AS DATE), DATE '2023-12-10') AS recency,
    count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
  FROM invoice_lines
  WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0
  GROUP BY customer_id
)"""

RFM_AS_OF_SQL = RFM_AS_OF_CTE + "\nSELECT * FROM rfm"

NTILE_SEGMENTS_SQL = RFM_AS_OF_CTE + """,
t AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id NULLS FIRST) AS INTEGER) AS r,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST) AS INTEGER) AS f,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id NULLS FIRST) AS INTEGER) AS m
  FROM rfm
)
SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'Champions'
               WHEN r >= 2 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
               WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
               WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 'Need Attention'
               ELSE 'Lost' END AS segment
FROM t"""

COHORT_RETENTION_CTE = TYPED_LINES_CTE + """,
act AS (
  SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS mi
  FROM typed WHERE customer_id IS NOT NULL
),
coh AS (SELECT customer_id, min(mi) AS c FROM act GROUP BY customer_id),
cohort AS (
  SELECT printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort_month,
    CAST(mi - c AS INTEGER) AS month_number, count(*) AS customers
  FROM act JOIN coh USING (customer_id) GROUP BY 1, 2
)"""

COHORT_RETENTION_SQL = COHORT_RETENTION_CTE + "\nSELECT * FROM cohort"

COHORT_RETENTION_RATES_SQL = COHORT_RETENTION_CTE + """
SELECT cohort_month, month_number, customers,
  max(customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  customers / max(customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month)
    AS retention_rate
FROM cohort"""

COHORT_REVENUE_RETENTION_SQL = COHORT_RETENTION_CTE + f""",
sold AS (
  SELECT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS mi,
    sum(CAST(quantity * unit_price AS DECIMAL(38, 6))) AS revenue
  FROM typed
  WHERE NOT coalesce(starts_with(invoice_no, 'C'), false) AND NOT coalesce(upper(stock_code) IN {_ADMIN}, false)
    AND NOT coalesce(unit_price <= 0, false) AND quantity > 0
  GROUP BY ALL
),
cells AS (
  SELECT printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort_month,
    CAST(mi - c AS INTEGER) AS month_number, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
  FROM act JOIN coh USING (customer_id) LEFT JOIN sold USING (customer_id, mi) GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_number, a.revenue, b.revenue AS first_revenue,
  a.revenue / nullif(b.revenue, 0) AS revenue_retention
FROM cells a JOIN cells b ON a.cohort_month = b.cohort_month AND b.month_number = 0"""

CONTACT_CALENDAR_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), b AS ({CUSTOMER_BASE_FEATURES_SQL}),
c AS (
  SELECT f.customer_id, f.segment, f.n_orders, CAST(b.first_purchase AS DATE) AS first_day,
    CAST(b.last_purchase AS DATE) AS last_day
  FROM f JOIN b USING (customer_id)
),
due AS (
  SELECT customer_id, segment, 'welcome' AS message, unnest([1, 2, 3, 4, 5]) AS message_no,
    first_day + unnest([1, 3, 7, 14, 21]) AS due_date FROM c WHERE segment = 'New Customers'
  UNION ALL
  SELECT customer_id, segment, 'second_purchase', 1, first_day + 14 FROM c
  WHERE segment = 'Potential Loyalists' AND n_orders = 1
  UNION ALL
  SELECT customer_id, segment, 'anniversary', 1, CAST(first_day + INTERVAL 6 MONTH AS DATE) FROM c
  WHERE segment = 'Loyal Customers'
  UNION ALL
  SELECT customer_id, segment, 'anniversary', 2, CAST(first_day + INTERVAL 12 MONTH AS DATE) FROM c
  WHERE segment = 'Loyal Customers'
  UNION ALL
  SELECT customer_id, segment, 'silence', 1, last_day + 30 FROM c WHERE segment = 'Promising'
)
SELECT * FROM due WHERE due_date >= (SELECT max(last_day) + 1 FROM c)"""

STREAMING_COHORT_ACTIVITY_SQL = COHORT_RETENTION_CTE.replace(
    "FROM typed WHERE customer_id IS NOT NULL", "FROM invoice_lines WHERE customer_id IS NOT NULL"
) + "\nSELECT * FROM cohort"

CUSTOMER_TOTALS_SQL = base_features_cte() + """
SELECT customer_id, first_purchase, last_purchase, n_orders, monetary, total_qty, return_qty,
  promo_orders FROM base"""

STREAMING_CLEAN_LINES_SQL = f"""
WITH t AS (
  SELECT *, coalesce(starts_with(invoice, 'C'), false) AS r FROM invoice_lines
),
s AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at,
    CASE WHEN customer_id IS NULL THEN 'anonymous'
         WHEN coalesce(upper(stock_code) IN {_ADMIN}, false) THEN 'admin_code'
         WHEN NOT r AND coalesce(price <= 0, false) THEN 'unpriced'
         WHEN r THEN 'return' WHEN quantity > 0 THEN 'sale' ELSE 'not_a_sale' END AS status
  FROM t
)
SELECT *, CASE WHEN status IN ('sale', 'return') THEN quantity * price END AS revenue FROM s"""

STREAMING_HOURLY_SALES_SQL = """
WITH s AS (SELECT * FROM (""" + STREAMING_CLEAN_LINES_SQL + """) WHERE status = 'sale')
SELECT date_trunc('hour', invoice_date) AS window_start, count(*) AS sale_lines,
  count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
  coalesce(sum(revenue), 0) AS revenue
FROM s GROUP BY 1"""

MONTHLY_RFM_SNAPSHOTS_SQL = TYPED_LINES_CTE + f""",
cl AS (
  SELECT *, coalesce(starts_with(invoice_no, 'C'), false) AS r FROM typed
  WHERE customer_id IS NOT NULL AND NOT coalesce(upper(stock_code) IN {_ADMIN}, false)
),
k AS (
  SELECT *, CASE WHEN r THEN 'return' WHEN quantity > 0 THEN 'sale' END AS kind FROM cl
  WHERE r OR NOT coalesce(unit_price <= 0, false)
),
m AS (SELECT CAST(d AS TIMESTAMP) AS m FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2024-01-01',
      INTERVAL 1 MONTH) t(d)),
sales AS (SELECT * FROM k WHERE kind = 'sale'),
s AS (
  SELECT m.m, x.customer_id, max(x.invoice_date) AS last_sale, count(DISTINCT x.invoice_no) AS frequency,
    coalesce(sum(x.quantity * x.unit_price), 0) AS monetary
  FROM m JOIN sales x ON x.invoice_date < m.m GROUP BY 1, 2
),
rq AS (
  SELECT m.m, x.customer_id, abs(sum(x.quantity)) AS return_qty
  FROM m JOIN k x ON x.invoice_date < m.m AND x.kind = 'return' GROUP BY 1, 2
)
SELECT CAST(s.m AS DATE) AS snapshot_month, s.customer_id, date_sub('day', s.last_sale, s.m) AS recency,
  s.frequency, s.monetary, CAST(coalesce(rq.return_qty, 0) AS BIGINT) AS return_qty
FROM s LEFT JOIN rq USING (m, customer_id)"""

RETENTION_PLAYBOOK_CTE = SEGMENT_PROFILE_CTE + """,
book AS (
  SELECT p.segment, p.display_order, p.retention_priority, p.priority, p.promo_action, p.kpi,
    p.expected_lift, CAST(len(p.campaigns) AS INTEGER) AS campaign_count,
    coalesce(f.customers, 0) AS customers, coalesce(f.avg_monetary, 0.0) AS avg_monetary,
    coalesce(f.avg_dependency, 0.0) AS avg_dependency
  FROM segment_playbook p LEFT JOIN profile f USING (segment)
)"""

RETENTION_PLAYBOOK_SQL = RETENTION_PLAYBOOK_CTE + "\nSELECT * FROM book"

EXECUTIVE_SUMMARY_SQL = SEGMENT_PROFILE_CTE + """
SELECT (SELECT count(*) FROM features) AS total_customers, sum(total_revenue) AS total_revenue,
  avg(avg_dependency) AS avg_dependency_unweighted, avg(pct_satisfied) AS avg_satisfied_unweighted,
  sum(avg_dependency * customers) / sum(customers) AS avg_dependency_weighted,
  sum(pct_satisfied * customers) / sum(customers) AS avg_satisfied_weighted
FROM profile"""

SEGMENT_CAMPAIGNS_SQL = SEGMENT_PROFILE_CTE + """,
camp AS (SELECT segment, CAST(generate_subscripts(campaigns, 1) AS INTEGER) AS campaign_order,
                unnest(campaigns).name AS campaign_name, unnest(campaigns).description AS campaign_description
         FROM segment_playbook)
SELECT c.segment, c.campaign_order, c.campaign_name, c.campaign_description,
  coalesce(p.customers, 0) AS audience
FROM camp c LEFT JOIN profile p USING (segment)"""

SEGMENT_POSITIONING_SQL = SEGMENT_PROFILE_CTE + """
SELECT p.segment, p.avg_dependency, p.avg_monetary, p.customers,
  CASE WHEN p.avg_dependency >= 0.5 THEN 'Promo-Driven' ELSE 'Organic' END AS side
FROM profile p JOIN segment_playbook b USING (segment)"""

PROMO_EXPOSURE_SQL = SEGMENT_PROFILE_CTE + """
SELECT segment, total_revenue, avg_dependency, total_revenue * avg_dependency AS exposure FROM profile"""

PRIORITY_MATRIX_SQL = SEGMENT_PROFILE_CTE + """
SELECT b.action_group, list(b.segment ORDER BY b.display_order) AS segments,
  coalesce(first(b.urgency ORDER BY b.display_order), 'medium') AS urgency,
  CAST(coalesce(sum(p.customers), 0) AS BIGINT) AS customers,
  coalesce(sum(p.total_revenue), 0.0) AS total_revenue
FROM segment_playbook b LEFT JOIN profile p USING (segment) GROUP BY b.action_group"""

SUNSET_IMPACT_SQL = SEGMENT_PROFILE_CTE + """
SELECT s.step_order, s.step_label, s.segment, s.action,
  CAST(CAST((SELECT t FROM snap) AS DATE) + to_months(s.offset_months) AS DATE) AS due_date,
  coalesce(p.customers, 0) AS customers, coalesce(p.total_revenue, 0.0) AS total_revenue
FROM sunset_schedule s LEFT JOIN profile p USING (segment)"""

FULL_REFRESH_SQL = RETENTION_PLAYBOOK_CTE + """
SELECT 'customer_features' AS table_name, (SELECT count(*) FROM features) AS row_count
UNION ALL SELECT 'segment_profile', (SELECT count(*) FROM profile)
UNION ALL SELECT 'retention_playbook', (SELECT count(*) FROM book)"""
