"""Approximate, sampled and learned queries against their stated error bounds."""

import math

from compare import duck_connection
from patronage.plans import jobs


def test_approx_value_tiers_within_rank_error(spark, sf001):
    exact = {r["customer_id"]: r for r in jobs.customer_features(spark, sf001).collect()}
    approx = jobs.approx_value_tiers(spark, sf001).collect()
    n = len(exact)
    order = sorted(exact.values(), key=lambda r: (r["monetary"], r["customer_id"]))
    rank = {r["customer_id"]: i for i, r in enumerate(order)}
    near = [h * (n - 1) for h in (0.33, 0.66)]
    for r in approx:
        if r["value_tier"] != exact[r["customer_id"]]["value_tier"]:
            assert any(abs(rank[r["customer_id"]] - c) <= max(1, 0.001 * n) + 1 for c in near)
    money = sorted((r["monetary"], r["value_tier"]) for r in approx)
    tiers = {"Low": 0, "Mid": 1, "High": 2}
    assert all(tiers[a[1]] <= tiers[b[1]] for a, b in zip(money, money[1:]))


def test_approx_counts_within_five_percent(spark, sf001):
    got = {(r["cohort_month"], r["month_number"]): r["customers"]
           for r in jobs.approx_cohort_retention(spark, sf001).collect()}
    exact = {(r["cohort_month"], r["month_number"]): r["customers"]
             for r in jobs.cohort_retention(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    reach = {r["country"]: r for r in jobs.approx_country_reach(spark, sf001).collect()}
    truth = duck_connection(sf001).execute("""
        SELECT country, count(DISTINCT customer_id), count(DISTINCT invoice) FROM (
          SELECT country, customer_id, invoice FROM invoice_lines UNION ALL
          SELECT Country, CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT), InvoiceNo
          FROM legacy_invoice_lines) GROUP BY country""").fetchall()
    assert set(reach) == {t[0] for t in truth}
    for country, customers, invoices in truth:
        assert abs(reach[country]["customers"] - customers) <= max(0.05 * customers, 0)
        assert abs(reach[country]["invoices"] - invoices) <= 0.05 * invoices


def test_segment_quantiles_are_member_values_in_rank_window(spark, sf001):
    feats = jobs.customer_features(spark, sf001).collect()
    by_seg = {}
    for r in feats:
        by_seg.setdefault(r["segment"], []).append(r["monetary"])
    for row in jobs.approx_segment_monetary_quantiles(spark, sf001).collect():
        vals = sorted(by_seg[row["segment"]])
        n = len(vals)
        assert row["customers"] == n
        qs = [row[c] for c in ("p10", "p25", "p50", "p75", "p90")]
        assert qs == sorted(qs)
        for p, q in zip((0.1, 0.25, 0.5, 0.75, 0.9), qs):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(1, 0.01 * n) + 1


def test_sample_rate_per_segment_and_repeatable(spark, sf001):
    feats = jobs.customer_features(spark, sf001).collect()
    sizes = {}
    for r in feats:
        sizes[r["segment"]] = sizes.get(r["segment"], 0) + 1
    sample = jobs.stratified_customer_sample(spark, sf001).collect()
    kept = {}
    for r in sample:
        kept[r["segment"]] = kept.get(r["segment"], 0) + 1
    for seg, n in sizes.items():
        assert abs(kept.get(seg, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sorted(sample) == sorted(jobs.stratified_customer_sample(spark, sf001).collect())
    assert len({r["customer_id"] for r in sample}) == len(sample)


def test_churn_scores_rank_churners_higher(spark, sf001):
    scores = {r["customer_id"]: r["churn_score"] for r in jobs.churn_propensity_model(spark, sf001).collect()}
    labels = duck_connection(sf001).execute("""
        WITH sales AS (
          SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL
            AND NOT coalesce(upper(stock_code) IN ('POST','D','M','BANK CHARGES','PADS','DOT','AMAZONFEE','S'), false)
            AND NOT starts_with(invoice, 'C') AND quantity > 0 AND NOT coalesce(price <= 0, false))
        SELECT customer_id, max(CASE WHEN invoice_date >= TIMESTAMP '2023-06-01'
                                      AND invoice_date < TIMESTAMP '2023-06-01' + INTERVAL 180 DAY
                                 THEN 1 ELSE 0 END) AS active
        FROM sales GROUP BY customer_id
        HAVING min(invoice_date) < TIMESTAMP '2023-06-01'""").fetchall()
    assert set(scores) == {c for c, _ in labels}
    pos = [scores[c] for c, a in labels if a == 0]
    neg = [scores[c] for c, a in labels if a == 1]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60
    assert all(0.0 <= s <= 1.0 for s in scores.values())


def test_kmeans_groups_every_customer_once(spark, sf001):
    rows = jobs.rfm_kmeans_clusters(spark, sf001).collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} == {0, 1, 2, 3}
    means = {}
    for r in rows:
        means.setdefault(r["cluster"], []).append(r["monetary"])
    m = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert m == sorted(m)
