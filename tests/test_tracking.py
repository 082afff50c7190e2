"""Segments over time, plan metrics, product picks and forecasts on hand-made rows.

Customers, invoices and products below are made up for the test.
"""

import datetime as dt
import random
from collections import Counter

import pytest

from patronage.operators import baskets, cleaning, models, targeting, tracking
from patronage.plans import jobs

LINES = ("invoice string, stock_code string, quantity bigint, invoice_date timestamp_ntz, "
         "price double, customer_id bigint")
START = dt.datetime(2023, 6, 1)


def sales(spark, rows):
    """Cleaned lines of one unit each from (invoice, stock code, days after START, price, customer)."""
    lines = [(i, s, 1, START + dt.timedelta(days=d), p, c) for i, s, d, p, c in rows]
    return cleaning.clean_lines(spark.createDataFrame(lines, LINES))


def customers(spark, segments):
    rows = [(c, s, 10.0 * c, 0.5) for c, s in segments.items()]
    return spark.createDataFrame(rows, "customer_id bigint, segment string, monetary double, dependency_score double")


def test_reactivation_products(spark):
    clean = sales(spark, [
        ("1", "OLD", 0, 1.0, 1), ("2", "A", 5, 1.0, 1), ("2", "B", 5, 1.0, 1), ("2", None, 5, 1.0, 1),
        ("3", "A", 1, 1.0, 2), ("3", "B", 1, 1.0, 2), ("3", "X", 1, 1.0, 2), ("3", "X", 1, 1.0, 2),
        ("4", "A", 1, 1.0, 3), ("4", "Y", 1, 1.0, 3), ("4", "y", 1, 1.0, 3), ("4", "OLD", 1, 1.0, 3),
        ("5", "B", 1, 1.0, 3), ("5", "Z", 1, 1.0, 3), ("6", "W", 1, 1.0, 3)])
    found = targeting.reactivation_products(customers(spark, {1: "At Risk", 2: "Lost", 4: "At Risk"}), clean)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "X", 2), (1, 2, "Y", 1), (1, 3, "Z", 1)]


def most_rows(plan):
    """The most rows that any step of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return most_rows(plan.plan())
    count, inner = plan.metrics().get("numOutputRows"), plan.children()
    return max([count.get().value() if count.isDefined() else 0, *(most_rows(inner.apply(k)) for k in range(inner.size()))])


@pytest.mark.parametrize("blocks", [False, True])
def test_reactivation_products_without_a_row_for_each_pair(spark, monkeypatch, blocks):
    if blocks:  # a catalogue and customers too many for one task
        for name, limit in {"COUNTERS": 700, "SCORED": 900, "LINES_PER_TASK": 500, "CUSTOMERS_PER_TASK": 4}.items():
            monkeypatch.setattr(baskets, name, limit)
    draw = random.Random(5)
    codes = [f"{k}{letter}" for k in range(30) for letter in "aB"]
    rows = [(str(i), code, i, 1.0, i % 15) for i in range(60) for code in draw.sample(codes, draw.choice([1, 5, 30]))]
    bought, owned = {}, {}
    for invoice, code, _, _, customer in rows:
        bought.setdefault(int(invoice), set()).add(code)
        owned.setdefault(customer, set()).add(code)
    expected = []
    for customer in range(0, 15, 2):
        score = Counter()
        for products in bought.values():
            score.update({code: len(products & bought[45 + customer]) for code in products - owned[customer]})
        best = sorted((-n, code) for code, n in score.items() if n)[:3]
        expected += [(customer, rank, code, -n) for rank, (n, code) in enumerate(best, 1)]
    segments = {c: "Lost" if c % 2 else "At Risk" for c in range(15)}
    found = targeting.reactivation_products(customers(spark, segments), sales(spark, rows))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 10
    assert most_rows(found._jdf.queryExecution().executedPlan()) <= len(rows)


def test_success_metrics(spark):
    clean = sales(spark, [
        ("1", "A", 0, 1.0, 1), ("1", "B", 0, 1.0, 1), ("2", "A", 89, 1.0, 1), ("3", "A", 90, 1.0, 1),
        ("4", "A", 30, 1.0, 3), ("5", "A", 29, 1.0, 4), ("6", "A", -1, 1.0, 2)])
    summary = spark.createDataFrame([(7, 0.4)], "total_customers bigint, avg_dependency_unweighted double")
    segments = {1: "Champions", 2: "Champions", 3: "New Customers", 4: "New Customers"}
    found = {r.metric: tuple(r)[1:] for r in tracking.success_metrics(
        customers(spark, segments), clean, START, summary).collect()}
    assert found == {
        "champion_orders_per_year": (2, pytest.approx(365 / 90), 3.0, True),
        "at_risk_winback_rate": (0, None, 0.12, None),
        "new_customer_30_day_retention": (2, 0.5, 0.35, True),
        "avg_promo_dependency": (7, 0.4, 0.4, False)}


def test_forecast_ignores_later_lines(spark):
    early = [(str(100 * c + k), "A", -30 * k - c, 5.0 * c, c) for c in range(1, 9) for k in range(1, 18, 1 + c % 3)]
    late = [("9999", "A", 0, 1e6, 1), ("9998", "A", 40, 1e6, 99)]
    one, two = (dict(map(tuple, models.customer_value_forecast(sales(spark, rows), START).collect()))
                for rows in (early, early + late))
    assert one == pytest.approx(two) and set(one) == set(range(1, 9))
    assert all(0 <= value < float("inf") for value in one.values()) and sum(one.values()) > 0


def test_backfill_of_one_date(spark, sf0001, fresh_store):
    dates = [dt.date(2020, 1, 1), dt.date(2023, 3, 1), dt.date(2023, 3, 1)]
    rows = jobs.report_backfill(spark, sf0001, report_dates=dates).collect()
    assert len(rows) == 18
    assert all(r[2:] == (0, 0.0, 0.0, 0.0) for r in rows if r.report_date == dates[0])
    alone = jobs.report_backfill(spark, sf0001, report_dates=dates[1:]).collect()
    assert sorted(alone) == sorted(r for r in rows if r.report_date == dates[1])
    assert sum(r.customers for r in alone) > 0


def test_report_date_is_an_argument(spark, sf0001):
    rows = jobs.report_display_columns(spark, sf0001, report_date=dt.date(2027, 1, 10)).collect()
    assert {r.report_date_text for r in rows} == {"10 January 2027"}
