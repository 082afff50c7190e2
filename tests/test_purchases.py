"""Purchase timing, episodes, rules, subtotals and histories against plain loops over the same lines.

All lines are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import defaultdict
from statistics import pstdev

import pytest
from compare import diff

from patronage.operators import baskets, history, purchases

DAY = dt.timedelta(days=1)
SCHEMA = ("customer_id long, invoice string, stock_code string, invoice_date timestamp_ntz, revenue double, "
          "country string, kind string")


def _lines(seed, customers=40, count=700):
    rng, rows = random.Random(seed), []
    for n in range(count):
        day = rng.randrange(rng.choice([50, 500]))
        time = dt.datetime(2023, 1, 1) + day * DAY + dt.timedelta(minutes=rng.choice([0, 0, 600, 601]))
        kind = "return" if rng.random() < 0.2 else "sale"
        rows.append((rng.randrange(customers) ** 2 // customers, f"{'C' if kind == 'return' else ''}{n // 3}",
                     rng.choice([None, "a", "b", "B", "c"]), time, rng.choice([1.5, 0.1, None, 7.0]) , rng.choice([None, "K", "L"]), kind))
    return rows + rows[:30]


@pytest.fixture(scope="module")
def lines(spark):
    rows = _lines(1)
    return rows, spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def days(lines):
    found = defaultdict(set)
    for r in lines[0]:
        if r[-1] == "sale":
            found[r[0]].add(r[3].date())
    return {c: sorted(d) for c, d in found.items()}


def test_overdue_customers(lines, days):
    today, wanted = max(d[-1] for d in days.values()) + DAY, []
    for c, d in days.items():
        gaps = [(b - a).days for a, b in zip(d, d[1:])]
        if len(d) > 2 and (today - d[-1]).days - sum(gaps) / len(gaps) - pstdev(gaps) > 1e-6:
            wanted.append((c, len(d), d[-1], sum(gaps) / len(gaps), pstdev(gaps), (today - d[-1]).days))
    assert wanted and diff(purchases.overdue_customers(purchases.purchase_days(lines[1])).collect(), wanted) == []


def test_a_steady_customer_is_not_overdue_on_the_due_day(spark):
    at = lambda *d: [(1, "i", "a", dt.datetime(2023, 1, x), 1.0, "K", "sale") for x in d]
    overdue = lambda rows: purchases.overdue_customers(purchases.purchase_days(spark.createDataFrame(rows, SCHEMA))).count()
    other = lambda x: (2, "j", "a", dt.datetime(2023, 1, x), 1.0, "K", "sale")
    assert [overdue(at(1, 6, 11) + [other(x)]) for x in (14, 15, 16)] == [0, 0, 1]
    assert overdue(at(1, 2) + [other(30)]) == 0


def test_active_customers(lines, days):
    first, last = min(d[0] for d in days.values()), max(d[-1] for d in days.values())
    calendar = [first + k * DAY for k in range((last - first).days + 1)]
    active = [{c for c, d in days.items() if any(0 <= (x - b).days < 90 for b in d)} for x in calendar]
    wanted = [(x, len(now), len(now - before), len(before - now)) for x, now, before in zip(calendar, active, [set(), *active])]
    assert diff(purchases.active_customers(purchases.purchase_days(lines[1])).collect(), wanted) == []


def test_survival_curve(lines, days):
    end, lengths = max(d[-1] for d in days.values()), []
    for d in days.values():
        lapse = next(a + 90 * DAY for a, b in zip(d, [*d[1:], dt.date.max]) if (b - a).days > 90)
        lengths.append(((min(lapse, end) - d[0]).days, lapse < end))
    wanted, share = [], 1.0
    for n in sorted({n for n, lapsed in lengths if lapsed}):
        risk, gone = sum(m >= n for m, _ in lengths), lengths.count((n, True))
        share *= 1 - gone / risk
        wanted.append((n, risk, gone, share))
    assert len(wanted) > 3 and diff(purchases.customer_survival_curve(purchases.purchase_days(lines[1])).collect(), wanted) == []


def test_survival_of_a_worked_example(spark):
    """Of four customers one lapses after 90 days and one after 100; one was followed for 95 days only."""
    start = dt.datetime(2023, 1, 1)
    rows = [(c, "i", "a", start + n * DAY, 1.0, "K", "sale")
            for c, ns in {1: [0], 2: [0, 10], 3: [105, 150], 4: [0, 90, 180, 200]}.items() for n in ns]
    got = purchases.customer_survival_curve(purchases.purchase_days(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [tuple(r) for r in got] == [(90, 4, 1, 0.75), (100, 2, 1, 0.375)]


@pytest.mark.parametrize("gap", [1, 7, 30])
def test_shopping_episodes(lines, gap):
    wanted = []
    for customer in {r[0] for r in lines[0]}:
        own = sorted((r[3], r[1], r[4] or 0) for r in lines[0] if r[0] == customer and r[-1] == "sale")
        runs = []
        for time, invoice, money in own:
            if not runs or time - runs[-1][-1][0] > gap * DAY:
                runs.append([])
            runs[-1].append((time, invoice, money))
        wanted += [(customer, x[0][0], x[-1][0], len({i for _, i, _ in x}), sum(m for *_, m in x)) for x in runs]
    assert diff(purchases.shopping_episodes(lines[1], gap).collect(), wanted) == []


def test_net_revenue(lines):
    total = defaultdict(lambda: [0.0, 0.0, 0.0])
    for c, _, code, time, money, _, kind in lines[0]:
        if kind == "sale":
            total[f"{time:%Y-%m}"][0] += money or 0
            continue
        sold = [r[3] for r in lines[0] if r[-1] == "sale" and r[0] == c and r[2] == code is not None and r[3] <= time]
        booked = total[f"{max(sold, default=time):%Y-%m}"]
        booked[1] -= money or 0
        booked[2] -= 0 if sold else money or 0
    wanted = [(m, a, b, u, a - b) for m, (a, b, u) in total.items()]
    assert diff(purchases.net_revenue_by_purchase_month(lines[1]).collect(), wanted) == []


@pytest.mark.parametrize("support,confidence", [(0.03, 0.5), (0.1, 0.0), (0.29, 0.29)])
def test_product_rules(spark, support, confidence):
    rng = random.Random(4)
    sets = [{x for x in "abcDd" if rng.random() < 0.55} for _ in range(100)]
    rows = [(1, f"i{k}", x, dt.datetime(2023, 1, 1), 1.0, "K", "sale") for k, s in enumerate(sets) for x in [*s, None, *s]]
    sets = [s for s in sets if s]
    holds = {a: sum(set(a) <= s for s in sets) for n in range(1, 6) for a in itertools.combinations(sorted("abcDd"), n)}
    wanted = []
    for both, n in holds.items():
        for c in both if len(both) > 1 else ():
            given = tuple(x for x in both if x != c)
            if round(n * 100 - support * 100 * len(sets), 6) >= 0 and n and round(n - confidence * holds[given], 9) >= 0:
                share = n / holds[given]
                wanted.append((given, c, n, n / len(sets), share, share / (holds[(c,)] / len(sets))))
    assert wanted and diff(baskets.product_rules(spark.createDataFrame(rows, SCHEMA), support, confidence).collect(), wanted) == []


def test_revenue_subtotals(spark, lines):
    tier = {c: "High" if c % 3 else "Low" for c in range(50)}
    groups = defaultdict(list)
    for r in lines[0]:
        if r[-1] == "sale":
            key = (r[5], f"{r[3]:%Y-%m}", tier[r[0]])
            for flags in itertools.product((False, True), repeat=3):
                groups[tuple(None if f else k for k, f in zip(key, flags)) + flags].append(r)
    wanted = [(*k, sum(r[4] or 0 for r in x), len({r[1] for r in x}), len({r[0] for r in x})) for k, x in groups.items()]
    features = spark.createDataFrame(list(tier.items()), "customer_id long, value_tier string")
    assert diff(history.revenue_subtotals(lines[1], features).collect(), wanted) == []


def test_segment_periods_and_revenue_in_force(spark, lines):
    rng = random.Random(5)
    dates = [dt.date(2023, m, 1) for m in range(2, 12)]
    at = {(d, c): rng.choice("xyz") for c in range(30) for d in dates[rng.randrange(10):]}
    frame = lambda keep: spark.createDataFrame([(d, c, s) for (d, c), s in at.items() if keep(d)],
                                               "report_date date, customer_id long, segment string")
    periods = history.segment_periods(frame(lambda d: True))
    rows = periods.collect()
    for (d, c), s in at.items():
        assert [r.segment for r in rows if r.customer_id == c and r.valid_from <= d < (r.valid_to or dt.date.max)] == [s]
    assert all(a.segment != b.segment for a in rows for b in rows if a.customer_id == b.customer_id and a.valid_to == b.valid_from)
    grown = history.segment_periods(frame(lambda d: d < dates[-2]))
    for d in dates[-2:]:
        grown = history.extended(grown, frame(lambda x, d=d: x == d), d)
    assert sorted(map(str, grown.collect())) == sorted(map(str, rows))

    groups = defaultdict(list)
    for r in lines[0]:
        if r[-1] == "sale":
            held = [p.segment for p in rows if p.customer_id == r[0] and p.valid_from <= r[3].date() < (p.valid_to or dt.date.max)]
            groups[f"{r[3]:%Y-%m}", held[0] if held else None].append(r)
    wanted = [(*k, sum(r[4] or 0 for r in x), len({r[1] for r in x}), len({r[0] for r in x})) for k, x in groups.items()]
    assert diff(history.revenue_by_segment_in_force(lines[1], periods).collect(), wanted) == []


def test_no_purchases(spark):
    none = spark.createDataFrame([], SCHEMA)
    empty = purchases.purchase_days(none)
    for found in (purchases.overdue_customers(empty), purchases.active_customers(empty), purchases.shopping_episodes(none),
                  purchases.customer_survival_curve(empty), purchases.net_revenue_by_purchase_month(none), baskets.product_rules(none)):
        assert found.count() == 0
