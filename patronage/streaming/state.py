"""Versioned state for micro-batch merges, committed atomically per batch.

A micro-batch's merge reads the current state parts, writes all new parts as
one version and records the batch key in the same version.  Replaying a batch
(after a restart between the state commit and the stream's own commit) finds
its key and does nothing, so every input row counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.store import TableStore

BATCHES = "batch_key string"


class MergeState:
    """Named parts of one state, read and replaced together."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str, schemas: dict[str, str]):
        self.spark, self.store, self.root = spark, store, name
        self.schemas = {**schemas, "batches": BATCHES}
        self.follow()

    def follow(self, stream_id: str = "") -> None:
        """Use the state that belongs to one stream; one that starts anew reads everything again, and so starts its own."""
        self.name = f"{self.root}/{stream_id}".rstrip("/")
        self.version = self.store.current_path(self.name)
        self._merged = None

    def part(self, part: str) -> DataFrame:
        df = self.store.read_part(self.name, part, self.version) if self.version else None
        return df if df is not None else self.spark.createDataFrame([], self.schemas[part])

    def merged_batches(self) -> set[str]:
        # One row per merged batch.
        if self._merged is None:
            self._merged = {r["batch_key"] for r in self.part("batches").collect()}
        return self._merged

    def commit(self, parts: dict[str, DataFrame], batch_key: str) -> None:
        done = self.merged_batches() | {batch_key}
        batches = self.spark.createDataFrame([(k,) for k in sorted(done)], BATCHES)
        self.version = self.store.write_many(self.name, {**parts, "batches": batches})
        self._merged = done
