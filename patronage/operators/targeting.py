"""Customer lists for campaigns: Champions, win-back, sunset, audiences, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..functions.ordering import positioned
from ..llm.batches import stored
from .baskets import best_partners, pair_counts

# Timed messages: segment, message, place in its series, date it counts from, months and days after it.
TIMED_MESSAGES = (
    ("New Customers", "welcome", 1, "first_purchase", 0, 1),
    ("New Customers", "welcome", 2, "first_purchase", 0, 3),
    ("New Customers", "welcome", 3, "first_purchase", 0, 7),
    ("New Customers", "welcome", 4, "first_purchase", 0, 14),
    ("New Customers", "welcome", 5, "first_purchase", 0, 21),
    ("Potential Loyalists", "second_purchase", 1, "first_purchase", 0, 14),
    ("Loyal Customers", "anniversary", 1, "first_purchase", 6, 0),
    ("Loyal Customers", "anniversary", 2, "first_purchase", 12, 0),
    ("Promising", "silence", 1, "last_purchase", 0, 30),
)


def champion_list(features: DataFrame) -> DataFrame:
    """Champions with behaviour and value, top spenders first."""
    return (features.filter(F.col("segment") == "Champions")
            .orderBy(F.col("monetary").desc(), "customer_id")
            .select("customer_id", "recency", "frequency",
                    round_half_up(F.col("monetary"), 2).alias("lifetime_revenue"),
                    round_half_up(F.col("dependency_score"), 3).alias("promo_dependency"),
                    "satisfaction_flag", "tenure_days"))


def winback_list(features: DataFrame) -> DataFrame:
    """At Risk customers with revenue at stake and a win-back tier."""
    m = F.col("monetary")
    action = (F.when(m > 1000, "Tier-1: Concierge").when(m > 500, "Tier-2: Email Seq")
              .otherwise("Tier-3: Monitor"))
    return (features.filter(F.col("segment") == "At Risk")
            .orderBy(m.desc(), "customer_id")
            .select("customer_id", "recency", round_half_up(m, 0).alias("revenue"),
                    round_half_up(F.col("dependency_score"), 3).alias("dependency"),
                    action.alias("action")))


def lost_sunset_list(features: DataFrame) -> DataFrame:
    """Lost customers with a sunset recommendation."""
    m = F.col("monetary")
    rec = (F.when(F.col("dependency_score") > 0.7, "Phase Out Now")
           .when(m > 300, "Last-Chance Offer").otherwise("Suppress"))
    return (features.filter(F.col("segment") == "Lost")
            .orderBy(m.desc(), "customer_id")
            .select("customer_id", "recency", round_half_up(m, 0).alias("revenue"),
                    rec.alias("recommendation")))


def playbook_campaigns(playbook: DataFrame) -> DataFrame:
    """One row per playbook campaign with its 1-based place in the segment's list."""
    return playbook.select("segment", F.posexplode("campaigns").alias("_pos", "_c")).select(
        "segment", (F.col("_pos") + 1).cast("int").alias("campaign_order"),
        F.col("_c.name").alias("campaign_name"), F.col("_c.description").alias("campaign_description"))


def campaign_audiences(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """One row per customer and campaign of the customer's segment.

    The campaign list is configuration (a few dozen rows), so it is broadcast
    and each customer row meets only its own segment's campaigns.
    """
    campaigns = F.broadcast(playbook_campaigns(playbook).select("segment", "campaign_order",
                                                                "campaign_name"))
    return (features.select("customer_id", "segment", "monetary").join(campaigns, "segment")
            .select("customer_id", "segment", "campaign_order", "campaign_name", "monetary"))


def stratified_customer_sample(features: DataFrame, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """Keep each customer independently with probability ``fraction``.

    The draw is a hash of the customer id and the seed, so the same seed on the
    same customers gives the same sample however the rows are partitioned;
    every segment is sampled at the same rate.
    """
    u = (F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    return features.filter(u < fraction).select("customer_id", "segment", "monetary")


def contact_calendar(features: DataFrame, base: DataFrame, snapshot: str | None) -> DataFrame:
    """Every timed message that is still due to a customer on the snapshot's date or later.

    The reminder of a second purchase goes only to customers with one order.
    """
    messages = F.array(*(
        F.struct(F.lit(segment).alias("segment"), F.lit(message).alias("message"), F.lit(place).alias("message_no"),
                 F.date_add(F.add_months(F.to_date(start), months), days).alias("due_date"))
        for segment, message, place, start, months, days in TIMED_MESSAGES))
    customers = features.select("customer_id", "segment").join(
        base.select("customer_id", "n_orders", "first_purchase", "last_purchase"), "customer_id")
    return (customers.select("customer_id", "segment", "n_orders", F.explode(messages).alias("m"))
            .filter((F.col("m.segment") == F.col("segment"))
                    & ((F.col("m.message") != "second_purchase") | (F.col("n_orders") == 1))
                    & (F.col("m.due_date") >= F.to_date(F.lit(snapshot).cast("timestamp_ntz"))))
            .select("customer_id", "segment", "m.message", "m.message_no", "m.due_date"))


def reactivation_products(features: DataFrame, clean: DataFrame, products: int = 3) -> DataFrame:
    """Products that others buy with what each At Risk customer bought last.

    A product's score is the number of sale invoices that hold it together with
    a product of the customer's last invoice, summed over those products.
    Products that the customer has bought before are left out.  Lines are
    reduced to one row per customer and invoice, with products as numbers in
    the order of their codes; neither pairs of products nor customers times
    products are ever rows.
    """
    sales = clean.filter((F.col("kind") == "sale") & F.col("stock_code").isNotNull())
    catalogue = stored(positioned(sales.select("stock_code").distinct(), [F.col("stock_code")], "item").select(
        "stock_code", (F.col("item") - 1).cast("int").alias("item")))
    items = catalogue.count()
    visits = stored(sales.select("customer_id", "invoice", "invoice_date", "stock_code").join(catalogue, "stock_code")
                    .groupBy("customer_id", "invoice").agg(F.max("invoice_date").alias("bought"),
                                                           F.collect_set("item").alias("items")))
    every = F.array_distinct(F.flatten(F.collect_list("items")))
    counts = stored(pair_counts(visits.groupBy("invoice").agg(every.alias("items")), items))
    at_risk = features.filter(F.col("segment") == "At Risk").select("customer_id")
    customers = stored(visits.join(at_risk, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.max(F.struct("bought", "invoice", "items")).alias("last"), every.alias("owned")).filter(
        "last.invoice is not null").select("customer_id", F.col("last.items").alias("basket"), "owned"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    return (best_partners(customers, counts, items, products).withColumn("product_rank", F.row_number().over(best))
            .filter(F.col("product_rank") <= products).join(catalogue, "item")
            .select("customer_id", "product_rank", "stock_code", "score"))
