"""Repeated and re-delivered lines, and what the reports shuffle to find them."""

import datetime as dt

import pytest

from patronage.operators.quality import line_quality_report, redelivery_report

DAY = dt.datetime(2023, 5, 1)


@pytest.fixture()
def lines(spark):
    """Lines made up for a test; prices of 0.0 and -0.0 are equal, and so are missing values."""
    def row(invoice, code, text, price, load):
        return (invoice, code, text, 1, DAY, price, None, "France", DAY + dt.timedelta(days=load))
    return spark.createDataFrame(
        [row("1", "a", None, 0.0, 0), row("1", "a", None, -0.0, 0), row("1", "a", None, 0.0, 2),
         row("2", None, "a", 1.0, 0), row("2", "a", None, 1.0, 0),
         row("3", "b", "b", None, 1), row("3", "b", "b", None, 1), row("4", "c", "c", 2.0, 1)],
        "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, "
        "price double, customer_id long, country string, loaded_at timestamp_ntz")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_redelivery_groups_only_lines_that_may_repeat(lines):
    report = redelivery_report(lines)
    assert sorted((r.invoice, r.copies, r.loads, r.last_loaded_at - r.first_loaded_at) for r in report.collect()) == [
        ("1", 3, 2, dt.timedelta(days=2)), ("3", 2, 1, dt.timedelta(0))]
    assert "LeftSemi" in _plan(report)


def test_repeated_rows_are_counted_without_shuffling_their_texts(lines):
    typed = lines.withColumnsRenamed({"invoice": "invoice_no", "price": "unit_price"}).selectExpr("*", "'current' as source")
    report = line_quality_report(typed)
    assert [(r["rows"], r.repeated_rows) for r in report.collect()] == [(8, 3)]
    assert not [x for x in _plan(report).splitlines() if "Exchange hashpartitioning" in x and "description" in x]
