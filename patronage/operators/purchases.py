"""When customers buy: gaps between purchases, lapses, active customers and shopping episodes.

Everything starts from the distinct dates or times at which a customer bought,
so repeated lines change nothing and a customer with very many lines has no
more rows than the calendar has days or minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import EXACT
from .cleaning import sale_lines

ACTIVE_DAYS = 90


def purchase_days(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, day) with a sale line."""
    return sale_lines(clean).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()


def _by_customer(order: str) -> Window:
    return Window.partitionBy("customer_id").orderBy(order)


def overdue_customers(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Customers who have waited longer than their mean gap plus its spread.

    Gaps are whole days, so their sums are exact; ``min_days`` purchase dates
    are needed to judge a customer.
    """
    gap = F.datediff("day", F.lag("day").over(_by_customer("day"))).cast("long")
    found = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_purchase"), F.count("gap").alias("n"),
        F.sum("gap").alias("total"), F.sum(F.col("gap") * F.col("gap")).alias("squares"))
    today = days.agg(F.date_add(F.max("day"), 1)).first()[0]
    judged = found.filter(F.col("purchase_days") >= min_days).select(
        "customer_id", "purchase_days", "last_purchase", (F.col("total") / F.col("n")).alias("mean_gap"),
        (F.sqrt(F.col("n") * F.col("squares") - F.col("total") * F.col("total")) / F.col("n")).alias("gap_spread"),
        F.datediff(F.lit(today), "last_purchase").cast("long").alias("waiting_days"))
    return judged.filter(F.col("waiting_days") - F.col("mean_gap") - F.col("gap_spread") > 1e-6)


def active_customers(days: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """For every calendar date, customers with a purchase in the last ``active_days``, and who joined or dropped out.

    Purchases close enough together make one active period.  Only its first day
    and the day after its last one count, so the work follows the number of
    purchases and not customers times days.
    """
    order = _by_customer("day")
    before, after = F.lag("day").over(order), F.lead("day").over(order)
    edges = days.select(
        "day", (before.isNull() | (F.datediff("day", before) > active_days)).cast("long").alias("joined"),
        (after.isNull() | (F.datediff(after, "day") > active_days)).alias("ends"))
    changes = edges.select(F.inline(F.array(
        F.struct("day", "joined", F.lit(0).cast("long").alias("dropped")),
        F.struct(F.date_add("day", active_days).alias("day"), F.lit(0).cast("long").alias("joined"),
                 F.col("ends").cast("long").alias("dropped")))))
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    daily = calendar.join(changes.groupBy("day").agg(F.sum("joined").alias("joined"), F.sum("dropped").alias("dropped")),
                          "day", "left").fillna(0)
    # One row per calendar date.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.sum(F.col("joined") - F.col("dropped")).over(running).alias("active_customers"),
                        "joined", "dropped")


def customer_survival_curve(days: DataFrame, lapse_days: int = ACTIVE_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers who haven't lapsed so many days after their first purchase.

    A customer lapses ``lapse_days`` after the first purchase that no other one
    follows in that time.  Who hasn't lapsed by the last date counts as at risk
    until then.
    """
    end = days.agg(F.max("day")).first()[0]
    after = F.lead("day").over(_by_customer("day"))
    last_of_run = after.isNull() | (F.datediff(after, "day") > lapse_days)
    customers = days.withColumn("lapse", F.when(last_of_run, F.date_add("day", lapse_days))).groupBy("customer_id").agg(
        F.min("day").alias("first"), F.min("lapse").alias("lapse"))
    has_lapsed = F.col("lapse") < F.lit(end)
    lengths = customers.select(
        F.datediff(F.when(has_lapsed, F.col("lapse")).otherwise(F.lit(end)), "first").cast("long").alias("days"),
        has_lapsed.cast("long").alias("lapsed")).groupBy("days").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lapsed").alias("lapsed"))
    # One row per length in days.
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = lengths.withColumn("at_risk", F.sum("customers").over(later)).filter("lapsed > 0")
    return risk.select("days", "at_risk", "lapsed",
                       F.product(1 - F.col("lapsed") / F.col("at_risk")).over(earlier).alias("survival"))


def shopping_episodes(clean: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of a customer's purchases with at most ``gap_days`` times 24 hours between one and the next."""
    sales = sale_lines(clean).groupBy("customer_id", "invoice_date", "invoice").agg(
        F.sum(F.col("revenue").cast(EXACT)).alias("revenue"))
    times = sales.select("customer_id", "invoice_date").distinct()
    order = _by_customer("invoice_date")
    before = F.lag("invoice_date").over(order)
    begins = before.isNull() | (F.col("invoice_date") > before + F.make_dt_interval(F.lit(gap_days)))
    placed = times.withColumn("begin", F.when(begins, F.col("invoice_date"))).withColumn(
        "episode_start", F.max("begin").over(order)).drop("begin")
    invoices = sales.join(placed, ["customer_id", "invoice_date"]).groupBy("customer_id", "episode_start", "invoice").agg(
        F.max("invoice_date").alias("last"), F.sum("revenue").alias("revenue"))
    return invoices.groupBy("customer_id", "episode_start").agg(
        F.max("last").alias("episode_end"), F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def net_revenue_by_purchase_month(clean: DataFrame) -> DataFrame:
    """Monthly sales less the returns of what was sold in that month, whenever it came back.

    A return reverses the customer's latest sale of the product at or before it,
    or counts in its own month if there is none.  Sale times and returns are put
    into one order, in which the last sale time is carried forward; both are
    summed beforehand, so a product bought very often has a row per minute at most.
    """
    money = F.coalesce(F.sum(F.col("revenue").cast(EXACT)), F.lit(0).cast(EXACT)).alias("money")
    # Products without a code match nothing, so their returns keep their own month.
    events = clean.groupBy("customer_id", "stock_code", "invoice_date", "kind").agg(money)
    order = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date", F.desc("kind"))
    sold = F.last(F.when(F.col("kind") == "sale", F.col("invoice_date")), ignorenulls=True).over(order)
    returns = events.filter("stock_code is not null").withColumn("sold", sold).filter("kind = 'return'").unionByName(
        events.filter("stock_code is null and kind = 'return'").withColumn("sold", F.lit(None).cast("timestamp_ntz")))
    zero = F.lit(0).cast(EXACT)
    booked = returns.select(
        F.date_format(F.coalesce("sold", "invoice_date"), "yyyy-MM").alias("month"), zero.alias("gross"),
        (-F.col("money")).alias("back"), F.when(F.col("sold").isNull(), -F.col("money")).otherwise(zero).alias("unmatched"))
    sales = events.filter("kind = 'sale'").select(
        F.date_format("invoice_date", "yyyy-MM").alias("month"), F.col("money").alias("gross"), zero.alias("back"),
        zero.alias("unmatched"))
    total = sales.unionByName(booked).groupBy("month").agg(*(F.sum(c).alias(c) for c in ("gross", "back", "unmatched")))
    return total.select("month", F.col("gross").cast("double").alias("gross_revenue"),
                        F.col("back").cast("double").alias("returned_revenue"),
                        F.col("unmatched").cast("double").alias("unmatched_revenue"),
                        (F.col("gross") - F.col("back")).cast("double").alias("net_revenue"))
