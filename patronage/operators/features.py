"""Per-customer purchase features from cleaned invoice lines.

Lines are reduced first to one row per (customer, invoice) and then to one
row per customer.  Both steps aggregate partially before their shuffle, so a
customer holding a large share of all lines is summed inside each map task
and never lands whole in one task; distinct invoice counts fall out of the
first step instead of a separate distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.numeric import EXACT, round_half_even
from ..session import checkpoint_dir

BASE_COLUMNS = ("customer_id", "last_purchase", "first_purchase", "recency", "tenure_days",
                "frequency", "n_orders", "monetary", "total_qty", "avg_order_val", "n_items",
                "return_qty", "return_rate", "promo_orders", "dependency_score")

TOTAL_COLUMNS = ("customer_id", "first_purchase", "last_purchase", "n_orders", "monetary",
                 "total_qty", "return_qty", "promo_orders")


def invoice_totals(clean: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG,
                   extra_keys: tuple[str, ...] = (), *more: Column) -> DataFrame:
    """One row per (customer, invoice) of kept lines with sale and return sums and ``more`` aggregates."""
    sale = F.col("kind") == "sale"
    ret = F.col("kind") == "return"
    promo = sale & F.month("invoice_date").isin(list(cfg.promo_months))
    return clean.groupBy("customer_id", "invoice", *extra_keys).agg(
        F.count_if(sale).alias("sale_lines"),
        F.sum(F.when(sale, F.col("revenue").cast(EXACT))).alias("sale_revenue"),
        F.sum(F.when(sale, F.col("quantity"))).alias("sale_qty"),
        F.min(F.when(sale, F.col("invoice_date"))).alias("first_sale"),
        F.max(F.when(sale, F.col("invoice_date"))).alias("last_sale"),
        F.max(F.when(promo, F.lit(1))).alias("promo"),
        F.sum(F.when(ret, F.col("quantity"))).alias("return_qty"),
        *more,
    )


def merged_invoices(parts: DataFrame) -> DataFrame:
    """One row per (customer, invoice) from rows of invoice_totals that split it further."""
    return parts.groupBy("customer_id", "invoice").agg(
        F.sum("sale_lines").alias("sale_lines"), F.sum("sale_revenue").cast(EXACT).alias("sale_revenue"),
        F.sum("sale_qty").alias("sale_qty"), F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"), F.max("promo").alias("promo"), F.sum("return_qty").alias("return_qty"))


def customer_totals(invoices: DataFrame) -> DataFrame:
    """Roll invoice rows up to customers; customers with only returns have n_orders 0.

    ``monetary`` stays an exact decimal here so later sums and ranks do not
    depend on the order partitions were combined in.
    """
    return invoices.groupBy("customer_id").agg(
        F.min("first_sale").alias("first_purchase"),
        F.max("last_sale").alias("last_purchase"),
        F.count_if(F.col("sale_lines") > 0).alias("n_orders"),
        F.coalesce(F.sum("sale_revenue"), F.lit(0).cast(EXACT)).alias("monetary"),
        F.coalesce(F.sum("sale_qty"), F.lit(0).cast("long")).alias("total_qty"),
        F.abs(F.coalesce(F.sum("return_qty"), F.lit(0).cast("long"))).alias("return_qty"),
        F.count_if(F.col("promo") == 1).alias("promo_orders"),
    )


def dated_invoices(clean: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """invoice_totals by time as well, with the distinct products sold (case-sensitive).

    All that features need of the lines, in one pass over them; filtered by
    invoice_date it gives the features of any earlier time.
    """
    products = F.collect_set(F.when(F.col("kind") == "sale", F.col("stock_code")))
    return invoice_totals(clean, cfg, ("invoice_date",), products.alias("products"))


def distinct_items(dated: DataFrame) -> DataFrame:
    """Distinct products that each customer bought."""
    return (dated.select("customer_id", F.explode("products").alias("stock_code")).distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_items")))


def snapshot_time(totals: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> str | None:
    """Latest sale time plus the offset, as exact text; None without sales."""
    row = totals.agg(F.date_format(
        F.max("last_purchase") + F.make_dt_interval(F.lit(cfg.snapshot_offset_days)),
        "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()[0]
    return row["t"]


def whole_days(start, end):
    """Whole elapsed days from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", start, end).cast("long")


def customer_base(dated: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> tuple[DataFrame, str | None]:
    """Base features of every customer with a sale, from ``dated_invoices``, and the snapshot time.

    The result is checkpointed: snapshot, quantiles, ranks and the final
    feature table all read it again.
    """
    totals = customer_totals(merged_invoices(dated)).filter(F.col("n_orders") > 0)
    checkpoint_dir(dated.sparkSession)
    joined = totals.join(distinct_items(dated).hint("merge"), "customer_id", "left").checkpoint(eager=True)
    snapshot = snapshot_time(joined, cfg)
    t = F.lit(snapshot).cast("timestamp_ntz")
    eps = F.lit(cfg.ratio_epsilon)
    base = joined.select(
        "customer_id", "last_purchase", "first_purchase",
        whole_days(F.col("last_purchase"), t).alias("recency"),
        whole_days(F.col("first_purchase"), t).alias("tenure_days"),
        F.col("n_orders").alias("frequency"),
        "n_orders",
        F.col("monetary").cast("double").alias("monetary"),
        "total_qty",
        (F.col("monetary").cast("double") / F.col("n_orders")).alias("avg_order_val"),
        F.coalesce(F.col("n_items"), F.lit(0).cast("long")).alias("n_items"),
        "return_qty",
        (F.col("return_qty") / (F.col("total_qty") + F.col("return_qty") + eps)).alias("return_rate"),
        "promo_orders",
        round_half_even(F.col("promo_orders") / (F.col("n_orders") + eps),
                        cfg.dependency_places).alias("dependency_score"),
    )
    return base, snapshot
