"""Inputs of a run and the intermediate tables they share.

``RunContext`` reads the input tables of one data folder by name and builds
the feature table once per distinct input: it is materialised in the store
under a fingerprint of the input files and configuration, so every report
over the same inputs reads that table instead of recomputing it, and a
changed input file gets a fresh one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions import numeric, ordering
from ..operators import cleaning, features, profile, scoring, tracking
from ..sources.schemas import FEATURES_SCHEMA
from ..sources.store import TableStore, store_for


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _code_signature() -> str:
    """Hash of the code that defines the feature table, so a code change rebuilds it."""
    text = "".join(inspect.getsource(m) for m in (cleaning, features, scoring, ordering, numeric))
    return hashlib.sha1(text.encode()).hexdigest()


def _file_signature(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return [path, None]
    out = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        out.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    return sorted(out)


class RunContext:
    """Named inputs of ``data_dir`` plus the shared feature and profile tables."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG,
                 store: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.store = store or store_for(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(input_path(self.data_dir, name))

    @property
    def lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @property
    def legacy_lines(self) -> DataFrame:
        return self.table("legacy_invoice_lines")

    @property
    def playbook(self) -> DataFrame:
        return self.table("segment_playbook")

    @property
    def schedule(self) -> DataFrame:
        return self.table("sunset_schedule")

    def rules(self) -> list[tuple]:
        return scoring.load_rules(self.table("segment_rules"), self.cfg)

    def clean(self, lines: DataFrame | None = None) -> DataFrame:
        return cleaning.clean_lines(self.lines if lines is None else lines, self.cfg)

    def fingerprint(self, *names: str) -> str:
        sig = {n: _file_signature(self.spark, input_path(self.data_dir, n)) for n in names}
        sig["config"] = json.dumps(asdict(self.cfg), default=str, sort_keys=True)
        sig["code"] = _code_signature()
        return hashlib.sha1(json.dumps(sig, sort_keys=True, default=str).encode()).hexdigest()[:16]

    def dated_invoices(self) -> DataFrame:
        """The lines reduced to invoices, built once: features of every date start from them."""
        name = f"_shared/dated_invoices-{self.fingerprint('invoice_lines')}"
        if not self.store.exists(name):
            self.store.write(name, features.dated_invoices(self.clean(), self.cfg))
        return self.store.read(name)

    def compute_features(self, dated: DataFrame) -> DataFrame:
        """The feature table from ``dated`` invoices."""
        base, _ = features.customer_base(dated, self.cfg)
        return scoring.score_customers(base, self.rules(), self.cfg)

    def features(self) -> DataFrame:
        """The feature table of the current inputs, built once and reused."""
        name = f"_shared/customer_features-{self.fingerprint('invoice_lines', 'segment_rules')}"
        if self.store.exists(name):
            return self.store.read(name, FEATURES_SCHEMA)
        return self.store.write(name, self.compute_features(self.dated_invoices()))

    def features_before(self, time: dt.datetime) -> DataFrame:
        """The feature table as it stood at ``time``: computed from what is dated before it."""
        return self.compute_features(self.dated_invoices().filter(F.col("invoice_date") < tracking.timestamp(time)))

    def segments_at(self, date: dt.date) -> DataFrame:
        """(report_date, customer_id, segment) at the start of ``date``, built once for the current inputs."""
        name = f"_shared/segments-{self.features_tag()}/{date}"
        if not self.store.exists(name):
            self.store.write(name, self.features_before(dt.datetime.combine(date, dt.time())).select(
                F.lit(date).alias("report_date"), "customer_id", "segment"))
        return self.store.read(name)

    def snapshot(self) -> str | None:
        """Snapshot time of the current export: latest sale plus the offset."""
        name = f"_shared/snapshot-{self.fingerprint('invoice_lines')}"
        if self.store.exists(name):
            return self.store.read(name).collect()[0]["snapshot"]
        sales = cleaning.sale_lines(self.clean()).select(F.col("invoice_date").alias("last_purchase"))
        snap = features.snapshot_time(sales, self.cfg)
        self.store.write(name, self.spark.createDataFrame([(snap,)], "snapshot string"))
        return snap

    def profile(self) -> DataFrame:
        return profile.segment_profile(self.features())

    def features_tag(self) -> str:
        return self.fingerprint("invoice_lines", "segment_rules")
