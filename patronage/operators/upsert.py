"""Invoice totals of loaded lines, kept current batch by batch, and the customer table built from them.

A batch is a load day or a stream's micro-batch.  It is first written to a log
as totals per invoice, together with a count and checksum of its lines; it
counts only once its marker is written.  Folding moves all logged batches into
the base, which has one row per customer and invoice with the totals of each
batch in it.  From then on the log's folders are no longer read, and a later
merge reads only its own lines.  A batch that has changed is logged again and
replaces its earlier totals wherever they are, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.numeric import EXACT
from ..sources.store import TableStore
from .cleaning import clean_lines

TOTALS = ("batch_key string, is_return boolean, first_time timestamp_ntz, last_time timestamp_ntz, lines bigint, "
          "quantity bigint, revenue decimal(38,12), is_promo boolean")
LOG_SCHEMA = f"customer_id bigint, invoice string, {TOTALS}"
BASE_SCHEMA = f"customer_id bigint, invoice string, parts array<struct<{TOTALS.replace(' ', ':').replace(',:', ',')}>>"
BATCH_SCHEMA = "batch_key string, lines bigint, checksum decimal(38,0)"
FOLDED_SCHEMA = f"{BATCH_SCHEMA}, version string"

# Key of lines without a load time.
UNDATED = ""


def line_checksum() -> list:
    """Number of lines and an order-free sum over them, to see whether a batch has changed."""
    return [F.count(F.lit(1)).alias("lines"), F.sum(F.col("_hash").cast("decimal(38,0)")).alias("checksum")]


class CustomerTotalsLog:
    """Logged batches, the base they are folded into, and the customer table kept beside them.

    Everything lies in a folder named by the configuration, so that totals
    under another promotion season never mix.
    """

    def __init__(self, spark: SparkSession, store: TableStore, name: str, cfg: ModelConfig = DEFAULT_CONFIG):
        self.spark, self.store, self.cfg = spark, store, cfg
        self.root = f"{name}/{hashlib.sha1(repr(cfg).encode()).hexdigest()[:8]}"
        self.follow()

    def follow(self, stream_id: str = "") -> None:
        """Use the totals that belong to one stream; one that starts anew reads everything again, and so starts its own."""
        self.name = f"{self.root}/{stream_id}".rstrip("/")
        self.log_name, self.base_name = f"{self.name}/log", f"{self.name}/base"

    def _base_part(self, part: str, schema: str) -> DataFrame:
        path = self.store.current_path(self.base_name)
        return self.spark.read.schema(schema).parquet(f"{path}/{part}") if path else self.spark.createDataFrame([], schema)

    def _waiting(self) -> list[str]:
        """Folders of committed log versions that the base doesn't hold yet."""
        # One row per batch.
        folded = {r.version for r in self._base_part("folded", FOLDED_SCHEMA).select("version").distinct().collect()}
        return [path for path in self.store.committed_paths(self.log_name) if path.rsplit("/", 1)[-1] not in folded]

    def _log_part(self, paths: list[str], part: str, schema: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, version string")
        return self.spark.read.schema(schema).parquet(*(f"{path}/{part}" for path in paths)).withColumn(
            "version", F.regexp_extract(F.col("_metadata.file_path"), r"/(v\d{20}-[^/]*)/", 1))

    def _batches(self, waiting: list[str]) -> DataFrame:
        """The newest version of every batch, folded or logged."""
        both = self._base_part("folded", FOLDED_SCHEMA).unionByName(self._log_part(waiting, "batches", BATCH_SCHEMA))
        return both.groupBy("batch_key").agg(F.max_by("lines", "version").alias("lines"),
                                             F.max_by("checksum", "version").alias("checksum"), F.max("version").alias("version"))

    def merged_batches(self) -> dict[str, tuple]:
        """(lines, checksum) of each merged batch; one entry per load day or micro-batch."""
        return {r.batch_key: (r.lines, r.checksum) for r in self._batches(self._waiting()).collect()}

    def append(self, lines: DataFrame, batch_key, batches: dict[str, tuple]) -> None:
        """Commit the invoice totals of ``lines``; ``batch_key`` is a name or a column."""
        key = F.lit(batch_key) if isinstance(batch_key, str) else batch_key
        totals = clean_lines(lines, self.cfg).withColumn("batch_key", key).groupBy(
            "customer_id", "invoice", "batch_key", "is_return").agg(
            F.min("invoice_date").alias("first_time"), F.max("invoice_date").alias("last_time"),
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
            F.coalesce(F.sum(F.col("revenue").cast(EXACT)), F.lit(0)).cast(EXACT).alias("revenue"),
            F.max(F.month("invoice_date").isin(list(self.cfg.promo_months))).alias("is_promo"))
        columns = [c.split()[0] for c in LOG_SCHEMA.replace("(38,12)", "").split(", ")]
        done = self.spark.createDataFrame([(k, *v) for k, v in sorted(batches.items())], BATCH_SCHEMA)
        self.store.write_many(self.log_name, {"invoices": totals.select(*columns), "batches": done})

    def merge(self, lines: DataFrame, batch_key: str) -> bool:
        """Merge one batch; False when the batch was merged before."""
        if batch_key in self.merged_batches():
            return False
        self.append(lines, batch_key, {batch_key: (lines.count(), None)})
        return True

    def _current(self, waiting: list[str], touched: DataFrame | None = None) -> DataFrame:
        """Base rows with the waiting batches in place, all or those of the ``touched`` customers."""
        totals = [c.split()[0] for c in TOTALS.replace("(38,12)", "").split(", ")]
        newest = self._batches(waiting).select("batch_key", F.col("version").alias("newest"))  # one row per batch
        logged = self._log_part(waiting, "invoices", LOG_SCHEMA).join(F.broadcast(newest), "batch_key").filter(
            "version = newest").select("customer_id", "invoice", F.array(F.struct(*totals)).alias("parts"))
        again = [r.batch_key for r in self._log_part(waiting, "batches", BATCH_SCHEMA).select("batch_key").distinct().collect()]
        base = self._base_part("invoices", BASE_SCHEMA)
        if touched is not None:
            base, logged = (x.join(touched, "customer_id", "left_semi") for x in (base, logged))
        kept = base.withColumn("parts", F.filter("parts", lambda p: ~p.batch_key.isin(again))).filter("size(parts) > 0")
        return kept.unionByName(logged).groupBy("customer_id", "invoice").agg(F.flatten(F.collect_list("parts")).alias("parts"))

    def fold(self) -> None:
        """Move all logged batches into the base; a stop before its marker leaves log and base as they were.

        The customer table is brought up to date first, while a changed batch's
        earlier totals can still be told from its new ones.
        """
        self.publish()
        waiting = self._waiting()
        if waiting:
            versions = self._log_part(waiting, "batches", BATCH_SCHEMA)
            newest = self._base_part("folded", FOLDED_SCHEMA).unionByName(versions)
            self.store.write_many(self.base_name, {
                "invoices": self._current(waiting).repartitionByRange("customer_id", "invoice").sortWithinPartitions("customer_id"),
                "folded": newest.coalesce(1)})

    def invoices(self, touched: DataFrame | None = None) -> DataFrame:
        """One row per customer and invoice over every merged batch, of the ``touched`` customers if given."""
        parts = self._current(self._waiting(), touched).select("customer_id", "invoice", F.inline("parts"))
        return parts.groupBy("customer_id", "invoice", "is_return").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("lines").alias("lines"),
            F.sum("quantity").alias("quantity"), F.sum("revenue").cast(EXACT).alias("revenue"),
            F.max("is_promo").alias("is_promo"), F.max("batch_key").alias("last_batch"))

    def compute(self, touched: DataFrame | None = None) -> DataFrame:
        """Customer totals from the invoices; customers without a sale are left out."""
        sale = ~F.col("is_return")
        zero = F.lit(0)
        return self.invoices(touched).groupBy("customer_id").agg(
            F.min(F.when(sale, F.col("first_time"))).alias("first_purchase"),
            F.max(F.when(sale, F.col("last_time"))).alias("last_purchase"), F.count_if(sale).alias("n_orders"),
            F.coalesce(F.sum(F.when(sale, F.col("revenue"))), zero.cast(EXACT)).cast("double").alias("monetary"),
            F.coalesce(F.sum(F.when(sale, F.col("quantity"))), zero).cast("long").alias("total_qty"),
            F.abs(F.coalesce(F.sum(F.when(~sale, F.col("quantity"))), zero)).cast("long").alias("return_qty"),
            F.count_if(sale & F.col("is_promo")).alias("promo_orders")).filter("n_orders > 0")

    def publish(self) -> DataFrame:
        """Bring the stored customer table up to date and return it.

        Only customers of log versions that the table doesn't include yet are
        computed anew; a customer whose lines have all gone from a changed
        batch is among them, by the batch's earlier totals.
        """
        table = f"{self.name}/customers"
        versions = [path.rsplit("/", 1)[-1] for path in self.store.committed_paths(self.log_name)]
        latest, included = max(versions, default="v0").replace("-", "x"), self.store.current_tag(table)
        if included == latest:
            return self.store.read(table)
        if included is None:
            return self.store.write(table, self.compute(), tag=latest)
        waiting = self._waiting()
        new = [path for path in waiting if path.rsplit("/", 1)[-1].replace("-", "x") > included]
        keys = [r.batch_key for r in self._log_part(new, "batches", BATCH_SCHEMA).select("batch_key").distinct().collect()]
        before = self._base_part("invoices", BASE_SCHEMA).filter(F.exists("parts", lambda p: p.batch_key.isin(keys)))
        logged = self._log_part(waiting, "invoices", LOG_SCHEMA).filter(F.col("batch_key").isin(keys))
        touched = before.select("customer_id").unionByName(logged.select("customer_id")).distinct()
        merged = self.store.read(table).join(touched, "customer_id", "left_anti").unionByName(self.compute(touched))
        return self.store.write(table, merged, tag=latest)


def log_load_days(log: CustomerTotalsLog, lines: DataFrame) -> None:
    """Log every load day in ``lines`` that is new or whose lines have changed since.

    Other days stay as they are, so a daily run may pass the new day alone.
    All waiting days are committed together: either each of them is merged or none.
    """
    day = F.coalesce(F.date_format("loaded_at", "yyyy-MM-dd"), F.lit(UNDATED))
    # One row per load day of history.
    loaded = {r.day: (r.lines, r.checksum) for r in lines.select(
        day.alias("day"), F.xxhash64(*lines.columns).alias("_hash")).groupBy("day").agg(*line_checksum()).collect()}
    merged = log.merged_batches()
    changed = {d: found for d, found in loaded.items() if merged.get(d) != found}
    if changed:
        dated = [d for d in changed if d != UNDATED]
        first = F.lit(dt.datetime.fromisoformat(min(dated)) if dated else None).cast("timestamp_ntz")
        recent = F.col("loaded_at") >= first  # a range that the Parquet reader can skip by
        recent = recent | F.col("loaded_at").isNull() if UNDATED in changed else recent
        log.append(lines.filter(recent & day.isin(list(changed))), day, changed)


def upsert_by_load_day(log: CustomerTotalsLog, lines: DataFrame) -> DataFrame:
    """Merge every load day that is new or has changed, then return the stored customer table."""
    log_load_days(log, lines)
    return log.publish()
