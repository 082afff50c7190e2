"""Hand-made lines that reach every cleaning rule and the day-count edge cases.

The lines below are made up for the test.
"""

import datetime as dt

import pytest

from patronage.operators import cleaning, features, scoring

LINES = [
    ("1001", "A1", 10, "2011-01-15 09:00", 2.50, 1, "UK"),
    ("1001", "A1", 10, "2011-01-15 09:00", 2.50, 1, "UK"),
    ("1002", "a1", 4, "2011-11-20 10:00", 5.00, 1, "FR"),
    ("C1003", "A1", -6, "2011-11-25 10:00", 2.50, 1, "UK"),
    ("1004", "B2", 1, "2011-12-09 12:50", 100.00, 2, "UK"),
    ("1004", "post", 1, "2011-12-09 12:50", 18.00, 2, "UK"),
    ("1005", "B2", 3, "2011-12-08 18:00", 10.00, 3, "UK"),
    ("1006", "B2", 5, "2011-06-01 08:00", 0.00, 3, "UK"),
    ("1007", "B2", -2, "2011-06-02 08:00", 10.00, 3, "UK"),
    ("C1008", "B2", -1, "2011-12-20 08:00", 0.00, 4, "UK"),
    ("1009", "B2", 2, "2011-12-15 08:00", 10.00, None, "UK"),
    ("1010", None, 2, "2011-03-01 08:00", None, 5, "UK"),
    ("c1011", "B2", 1, "2011-04-01 08:00", 7.00, 6, "UK"),
]

SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
          "invoice_date timestamp_ntz, price double, customer_id bigint, country string, "
          "loaded_at timestamp_ntz")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, s, "X", q, dt.datetime.fromisoformat(d), p, c, k, dt.datetime.fromisoformat(d))
            for i, s, q, d, p, c, k in LINES]
    return spark.createDataFrame(rows, SCHEMA)


def test_audit_counts(lines):
    a = cleaning.cleaning_audit(lines).collect()[0].asDict()
    assert a == {"raw_lines": 13, "anonymous_lines": 1, "admin_lines": 1, "unpriced_lines": 1,
                 "neither_lines": 1, "sale_lines": 7, "return_lines": 2}


def test_base_features(lines):
    base, snapshot = features.customer_base(features.dated_invoices(cleaning.clean_lines(lines)))
    assert snapshot.startswith("2011-12-10 12:50:00")
    got = {r["customer_id"]: r for r in base.collect()}
    assert sorted(got) == [1, 2, 3, 5, 6]
    expect = {  # recency, frequency, monetary, avg_order_val, n_items, tenure_days, dependency
        1: (20, 2, 70.0, 35.0, 2, 329, 0.5),
        2: (1, 1, 100.0, 100.0, 1, 1, 1.0),
        3: (1, 1, 30.0, 30.0, 1, 1, 1.0),
        5: (284, 1, 0.0, 0.0, 0, 284, 0.0),
        6: (253, 1, 7.0, 7.0, 1, 253, 0.0),
    }
    for cid, (rec, freq, mon, aov, items, ten, dep) in expect.items():
        r = got[cid]
        assert (r["recency"], r["frequency"], r["monetary"], r["avg_order_val"], r["n_items"],
                r["tenure_days"], r["dependency_score"]) == (rec, freq, mon, aov, items, ten, dep)
    assert got[1]["return_rate"] == pytest.approx(0.2)


def test_scores_and_segments(lines):
    base, _ = features.customer_base(features.dated_invoices(cleaning.clean_lines(lines)))
    feats = {r["customer_id"]: r for r in
             scoring.score_customers(base, scoring.load_rules(None)).collect()}
    expect = {1: ("High", 1, "354", "Loyal Customers"), 2: ("High", 1, "515", "Potential Loyalists"),
              3: ("Mid", 1, "523", "Potential Loyalists"), 5: ("Low", 0, "131", "Lost"),
              6: ("Low", 0, "242", "Need Attention")}
    for cid, (tier, loyal_b, code, segment) in expect.items():
        r = feats[cid]
        assert (r["value_tier"], r["loyal_defb"], r["rfm_score"], r["segment"]) == (tier, loyal_b, code, segment)
        assert r["satisfaction_flag"] == 0 and r["loyal_defa"] == 0
