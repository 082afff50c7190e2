"""Learned customer groupings and churn scores, with Spark ML.

Both models train on one row per customer with a handful of numeric
features; Spark ML fits them with distributed passes over that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import EXACT
from ..session import checkpoint_dir
from .features import customer_base, dated_invoices
from .tracking import timestamp


def _scaled(df: DataFrame, inputs: list[str]) -> DataFrame:
    raw = VectorAssembler(inputCols=inputs, outputCol="_raw").transform(df)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    return scaler.fit(raw).transform(raw)


def rfm_kmeans_clusters(features: DataFrame, k: int = 4, seed: int = 7,
                        max_iter: int = 40) -> DataFrame:
    """Cluster customers on standardised log recency, frequency and monetary.

    Clusters are renumbered by mean monetary so cluster 0 is the lowest-value
    group, which keeps labels stable across reruns.
    """
    x = features.select(
        "customer_id", "segment", "recency", "frequency", "monetary",
        F.log1p("recency").alias("log_recency"), F.log1p("frequency").alias("log_frequency"),
        F.log1p("monetary").alias("log_monetary"))
    data = _scaled(x, ["log_recency", "log_frequency", "log_monetary"])
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="_c").fit(data)
    assigned = model.transform(data)
    # One row per cluster: k rows.
    order = (assigned.groupBy("_c").agg(F.avg("monetary").alias("_v"))
             .select("_c", F.row_number().over(Window.orderBy("_v", "_c")).alias("_r")))
    return (assigned.join(F.broadcast(order), "_c")
            .select("customer_id", "segment", "recency", "frequency", "monetary",
                    (F.col("_r") - 1).cast("int").alias("cluster")))


def churn_training_frame(base_before: DataFrame, sales_after: DataFrame) -> DataFrame:
    """Customers with a sale before the cutoff, their features and the churn label."""
    active = sales_after.select("customer_id").distinct().withColumn("_active", F.lit(1))
    return (base_before.join(active, "customer_id", "left")
            .withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .drop("_active"))


CHURN_INPUTS = ["log_recency", "log_frequency", "log_monetary", "log_tenure", "return_rate",
                "dependency_score", "log_items"]


def _churn_inputs(frame: DataFrame) -> DataFrame:
    return frame.withColumns({
        "log_recency": F.log1p("recency"), "log_frequency": F.log1p("frequency"),
        "log_monetary": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        "log_tenure": F.log1p("tenure_days"), "log_items": F.log1p("n_items")})


def churn_propensity(clean: DataFrame, cutoff: dt.datetime, label_days: int = 92) -> DataFrame:
    """Score each pre-cutoff customer's chance of making no further purchase.

    Only lines dated before the cutoff are read.  The model learns from an
    earlier point, ``label_days`` before the cutoff: behaviour up to there
    against who bought nothing from there to the cutoff.  It then scores the
    behaviour up to the cutoff itself.
    """
    build = lambda lines: customer_base(dated_invoices(lines))
    at = lambda time: F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    known = clean.filter(F.col("invoice_date") < at(cutoff))
    earlier = at(cutoff - dt.timedelta(days=label_days))
    past, _ = build(known.filter(F.col("invoice_date") < earlier))
    later_sales = known.filter((F.col("kind") == "sale") & (F.col("invoice_date") >= earlier))
    now, _ = build(known)
    assembler = VectorAssembler(inputCols=CHURN_INPUTS, outputCol="_raw")
    training = assembler.transform(_churn_inputs(churn_training_frame(past, later_sales)))
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(training)
    model = LogisticRegression(featuresCol="features", labelCol="churned", regParam=0.01,
                               maxIter=100).fit(scaler.transform(training))
    return model.transform(scaler.transform(assembler.transform(_churn_inputs(now)))).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_score"))


VALUE_INPUTS = ["log_recent", "log_orders", "log_recency"]


def _recent_value(sales: DataFrame, end: dt.datetime, days: int) -> DataFrame:
    """Each customer's revenue and orders in the ``days`` before ``end``, and days since the last sale."""
    recent = F.col("invoice_date") >= timestamp(end - dt.timedelta(days=days))
    invoices = sales.filter(F.col("invoice_date") < timestamp(end)).groupBy("customer_id", "invoice").agg(
        F.sum(F.when(recent, F.col("revenue").cast(EXACT))).alias("revenue"), F.max("invoice_date").alias("last"),
        F.max(recent.cast("int")).alias("recent"))
    return invoices.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("recent"),
        F.log1p(F.sum("recent")).alias("log_orders"),
        F.log1p(F.timestamp_diff("DAY", F.max("last"), timestamp(end))).alias("log_recency")).withColumn(
        "log_recent", F.log1p("recent"))


def customer_value_forecast(clean: DataFrame, cutoff: dt.datetime, days: int = 180) -> DataFrame:
    """Revenue to expect from each earlier customer in the ``days`` from ``cutoff``.

    A forecast is the chance that the customer buys again times recent revenue,
    to which everyone adds a typical customer's.  Chance and scale are learned
    from the same season one year earlier, and only lines dated before the
    cutoff are read.  Without such history every forecast is 0.
    """
    sales = clean.filter((F.col("kind") == "sale") & (F.col("invoice_date") < timestamp(cutoff)))
    before = cutoff - dt.timedelta(days=365)
    later = sales.filter((F.col("invoice_date") >= timestamp(before))
                         & (F.col("invoice_date") < timestamp(before + dt.timedelta(days=days))))
    spent = later.groupBy("customer_id").agg(F.sum(F.col("revenue").cast(EXACT)).cast("double").alias("spent"))
    assembler = VectorAssembler(inputCols=VALUE_INPUTS, outputCol="features")
    training = assembler.transform(_recent_value(sales, before, days).join(spent, "customer_id", "left").withColumns(
        {"returned": F.col("spent").isNotNull().cast("double"), "spent": F.coalesce("spent", F.lit(0.0))}))
    checkpoint_dir(clean.sparkSession)
    training = training.checkpoint()
    now = assembler.transform(_recent_value(sales, cutoff, days))
    if training.isEmpty():
        return now.select("customer_id", F.lit(0.0).alias("expected_revenue"))
    model = LinearRegression(labelCol="returned").fit(training)
    typical = training.filter("recent > 0").agg(F.percentile_approx("recent", 0.5)).first()[0] or 0.0
    chance = F.least(F.greatest(F.col("prediction"), F.lit(0.02)), F.lit(1.0))
    value = chance * (F.col("recent") + typical)
    actual, predicted = model.transform(training).agg(F.sum("spent"), F.sum(value)).first()
    scale = actual / predicted if predicted else 0.0
    return model.transform(now).select("customer_id", (value * scale).alias("expected_revenue"))
