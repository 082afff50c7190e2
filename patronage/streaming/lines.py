"""Structured Streaming jobs over invoice lines as they arrive.

Lines are read with ``readStream`` from a folder (or file pattern) of Parquet
files; each job runs with an ``availableNow`` trigger, so it processes what
has arrived and stops, and a rerun with the same checkpoint picks up only new
files.  Late lines are never dropped: no watermark discards state.

* clean lines go to two exactly-once file sinks, kept lines and quarantine;
* customer totals, hourly sales, cohort activity and lapse alerts merge each
  micro-batch into versioned state (``foreachBatch``) keyed by stream and batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.numeric import EXACT
from ..operators import cleaning, cohorts
from ..operators.upsert import CustomerTotalsLog
from ..session import checkpoint_dir
from ..sources.store import _fs
from .state import MergeState

LINE_SCHEMA = StructType([
    StructField("invoice", StringType()), StructField("stock_code", StringType()),
    StructField("description", StringType()), StructField("quantity", LongType()),
    StructField("invoice_date", TimestampNTZType()), StructField("price", DoubleType()),
    StructField("customer_id", LongType()), StructField("country", StringType()),
    StructField("loaded_at", TimestampNTZType())])


def line_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``folder`` (names matching ``pattern``)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines of one table as a stream, whether it is a file or a folder of part files.

    Fails if the path holds no Parquet file, rather than streaming nothing.
    """
    table, fs = _fs(spark, path)
    if not fs.exists(table):
        raise FileNotFoundError(f"{path} does not exist")
    if not fs.getFileStatus(table).isDirectory():
        return line_stream(spark, table.getParent().toString(), table.getName())
    files = fs.listFiles(table, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return line_stream(spark, path)
    raise FileNotFoundError(f"{path} holds no Parquet file")


def _run(writer, checkpoint: str) -> str:
    """Process what has arrived; returns the stream's own id, which lasts as long as its checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.id


def _merge_batches(stream: DataFrame, state, checkpoint: str, merge) -> None:
    """Run ``merge(batch, batch_key)`` for each micro-batch on the state that belongs to this stream."""
    followed = []

    def each(batch: DataFrame, epoch_id: int) -> None:
        if not followed:
            metadata = "".join(r.value for r in batch.sparkSession.read.text(f"{checkpoint}/metadata").collect())
            followed.append(json.loads(metadata)["id"])
            state.follow(followed[0])
        merge(batch, f"epoch-{epoch_id:012d}")
    stream_id = _run(stream.writeStream.foreachBatch(each), checkpoint)
    if not followed:  # nothing new has arrived
        state.follow(stream_id)


def clean_line_stream(stream: DataFrame, clean_path: str, quarantine_path: str,
                      checkpoint_root: str, cfg: ModelConfig = DEFAULT_CONFIG) -> None:
    """Route kept lines to ``clean_path`` and dropped lines with their reason to quarantine.

    Both are file sinks, whose commit log makes every row land exactly once
    even when a batch is retried.
    """
    classified = cleaning.classify_lines(stream, cfg)
    kept = F.col("status").isin("sale", "return")
    _run(classified.filter(kept).writeStream.format("parquet").option("path", clean_path),
         f"{checkpoint_root}/clean")
    _run(classified.filter(~kept).writeStream.format("parquet").option("path", quarantine_path),
         f"{checkpoint_root}/quarantine")


def customer_totals_stream(stream: DataFrame, log: CustomerTotalsLog, checkpoint: str) -> DataFrame:
    """Merge each micro-batch into the per-customer totals; store and return the table.

    A micro-batch replayed after a restart carries the same epoch id, finds
    its batch already logged and adds nothing.
    """
    _merge_batches(stream, log, checkpoint, log.merge)
    return log.publish()


HOURLY_SCHEMAS = {
    "windows": "window_start timestamp_ntz, sale_lines bigint, revenue decimal(38,12)",
    "invoice_keys": "window_start timestamp_ntz, invoice string",
    "customer_keys": "window_start timestamp_ntz, customer_id bigint",
}


def hourly_sales_state(spark: SparkSession, store, name: str = "hourly_sales_state") -> MergeState:
    return MergeState(spark, store, name, HOURLY_SCHEMAS)


def merge_hourly_batch(state: MergeState, lines: DataFrame, batch_key: str,
                       cfg: ModelConfig = DEFAULT_CONFIG) -> None:
    """Add one batch of lines to the hourly sale totals and distinct key sets."""
    if batch_key in state.merged_batches():
        return
    sales = cleaning.sale_lines(cleaning.clean_lines(lines, cfg)).withColumn(
        "window_start", F.date_trunc("hour", F.col("invoice_date")).cast("timestamp_ntz"))
    totals = sales.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.coalesce(F.sum(F.col("revenue").cast(EXACT)), F.lit(0).cast(EXACT)).cast(EXACT).alias("revenue"))
    windows = state.part("windows").unionByName(totals).groupBy("window_start").agg(
        F.sum("sale_lines").cast("long").alias("sale_lines"),
        F.sum("revenue").cast(EXACT).alias("revenue"))
    inv = state.part("invoice_keys").unionByName(sales.select("window_start", "invoice")).distinct()
    cust = state.part("customer_keys").unionByName(sales.select("window_start", "customer_id")).distinct()
    state.commit({"windows": windows, "invoice_keys": inv, "customer_keys": cust}, batch_key)


def hourly_sales_result(state: MergeState) -> DataFrame:
    inv = state.part("invoice_keys").groupBy("window_start").agg(F.count(F.lit(1)).alias("invoices"))
    cust = state.part("customer_keys").groupBy("window_start").agg(F.count(F.lit(1)).alias("customers"))
    return (state.part("windows").join(inv, "window_start").join(cust, "window_start")
            .select("window_start", "sale_lines", "invoices", "customers",
                    F.col("revenue").cast("double").alias("revenue")))


def hourly_sales_stream(stream: DataFrame, state: MergeState, checkpoint: str,
                        cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly sale totals by invoice time, revised as late lines arrive."""
    _merge_batches(stream, state, checkpoint, lambda batch, key: merge_hourly_batch(state, batch, key, cfg))
    return hourly_sales_result(state)


COHORT_SCHEMAS = {"customer_months": "customer_id bigint, mi int"}


def cohort_activity_state(spark: SparkSession, store, name: str = "cohort_activity_state") -> MergeState:
    return MergeState(spark, store, name, COHORT_SCHEMAS)


def merge_cohort_batch(state: MergeState, lines: DataFrame, batch_key: str) -> None:
    """Add a batch's distinct (customer, month) activity to the state."""
    if batch_key in state.merged_batches():
        return
    months = cohorts.customer_months(lines).select("customer_id", F.col("mi").cast("int"))
    merged = state.part("customer_months").unionByName(months).distinct()
    state.commit({"customer_months": merged}, batch_key)


def cohort_activity_result(state: MergeState) -> DataFrame:
    """Cohort counts from all activity merged so far; a late row can move a cohort."""
    months = state.part("customer_months")
    return cohorts.cohort_counts(months)


def cohort_activity_stream(stream: DataFrame, state: MergeState, checkpoint: str) -> DataFrame:
    _merge_batches(stream, state, checkpoint, lambda batch, key: merge_cohort_batch(state, batch, key))
    return cohort_activity_result(state)


ALERT = "customer_id bigint, last_purchase timestamp_ntz, lapsed_at timestamp_ntz, returned_at timestamp_ntz"
LAPSE_SCHEMAS = {"sales": "customer_id bigint, time timestamp_ntz", "alerts": ALERT,
                 "events": "customer_id bigint, last_purchase timestamp_ntz, event string, batch_key string"}


def lapse_alert_state(spark: SparkSession, store, name: str = "lapse_alert_state") -> MergeState:
    return MergeState(spark, store, name, LAPSE_SCHEMAS)


def merge_lapse_batch(state: MergeState, lines: DataFrame, batch_key: str, cfg: ModelConfig = DEFAULT_CONFIG,
                      lapse_days: int = 90) -> None:
    """Add a batch's sale times, and raise or withdraw the alerts that they or the time passed have changed.

    The state keeps each time at which a customer bought once, all alerts in
    force, and every alert raised or withdrawn with the batch that did it.
    """
    if batch_key in state.merged_batches():
        return
    new = cleaning.sale_lines(cleaning.clean_lines(lines, cfg)).select("customer_id", F.col("invoice_date").alias("time"))
    checkpoint_dir(state.spark)
    sales = state.part("sales").unionByName(new).distinct().checkpoint()
    present = sales.agg(F.max("time").cast("string")).first()[0]
    following = F.lead("time").over(Window.partitionBy("customer_id").orderBy("time"))
    lapse = F.col("time") + F.make_dt_interval(F.lit(lapse_days))
    alerts = sales.select("customer_id", F.col("time").alias("last_purchase"), lapse.alias("lapsed_at"),
                          following.alias("returned_at")).filter(
        (F.col("lapsed_at") < F.lit(present).cast("timestamp_ntz")) &
        (F.col("returned_at").isNull() | (F.col("returned_at") > F.col("lapsed_at")))).checkpoint()
    before, key = state.part("alerts"), ["customer_id", "last_purchase"]
    changes = [one.join(other, key, "left_anti").select(*key, F.lit(event).alias("event"), F.lit(batch_key).alias("batch_key"))
               for one, other, event in ((alerts, before, "raised"), (before, alerts, "withdrawn"))]
    state.commit({"sales": sales, "alerts": alerts,
                  "events": state.part("events").unionByName(changes[0]).unionByName(changes[1])}, batch_key)


def lapse_alert_stream(stream: DataFrame, state: MergeState, checkpoint: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts in force for customers who bought nothing for 90 days, by the latest sale of anyone."""
    _merge_batches(stream, state, checkpoint, lambda batch, key: merge_lapse_batch(state, batch, key, cfg))
    return state.part("alerts")
