"""A folder of named tables, each replaced as a whole.

Every write of a table goes to a new version folder; Spark's commit marks the
folder with ``_SUCCESS`` only after all its files are in place.  Readers take
the newest committed version, so a job stopped part way leaves the previous
version in force and never exposes a partial or mixed table.  Older versions
are left for the operator's retention policy.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import checkpoint_dir
from . import csv_files

STORE_CONF = "patronage.store.dir"


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class TableStore:
    """Named Parquet tables under ``root``, written atomically by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, if any."""
        return next(self.committed_paths(name), None)

    def committed_paths(self, name: str) -> Iterator[str]:
        """Folders of the committed versions of ``name``, newest first by write time."""
        jvm = self.spark.sparkContext._jvm
        base, fs = _fs(self.spark, self.table_dir(name))
        if not fs.exists(base):
            return
        folders = sorted((st.getPath() for st in fs.listStatus(base)
                          if st.isDirectory() and st.getPath().getName().startswith("v")),
                         key=lambda p: p.getName(), reverse=True)
        for folder in folders:
            if (fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
                    or fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_COMMITTED"))):
                yield folder.toString()

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def current_tag(self, name: str) -> str | None:
        """The tag the current version of ``name`` was written with, if any."""
        path = self.current_path(name)
        if path is None:
            return None
        parts = path.rstrip("/").rsplit("/", 1)[-1].split("-")
        return parts[2] if len(parts) > 2 else None

    def new_version(self, name: str, tag: str | None = None) -> str:
        """The folder for a new version of ``name``, which counts once Spark has committed a write to it."""
        return f"{self.table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` in CSV files and return it read back from them."""
        path = self.new_version(name)
        csv_files.write_csv(df, path)
        return csv_files.read_csv(self.spark, path, df.schema)

    def write(self, name: str, df: DataFrame, partitions: int | None = None,
              tag: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        ``tag`` (letters and digits) is kept in the version name, for example
        the fingerprint of the inputs the table was built from.
        """
        path = self.new_version(name, tag)
        out = df if partitions is None else df.coalesce(partitions)
        out.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write_many(self, name: str, tables: dict[str, DataFrame]) -> str:
        """Write several tables as one version of ``name``, committed together.

        Each part is written under the version folder; the ``_COMMITTED``
        marker that makes the version visible is created only after all parts
        are in place.
        """
        path = self.new_version(name)
        for part, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{path}/{part}")
        marker, fs = _fs(self.spark, f"{path}/_COMMITTED")
        fs.create(marker, False).close()
        return path

    def read_part(self, name: str, part: str, version: str | None = None) -> DataFrame | None:
        """One part of a version written by ``write_many`` (the current one by default)."""
        path = version or self.current_path(name)
        return None if path is None else self.spark.read.parquet(f"{path}/{part}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version; with ``schema``, fail unless it matches exactly."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        df = self.spark.read.parquet(path)
        if schema is not None:
            check_schema(df.schema, schema, name)
        return df


def check_schema(actual: StructType, declared: StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless names, order and types all agree."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{name}: stored columns differ from the declared schema; "
            f"missing or retyped {missing}, unexpected {extra}")


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The store for outputs computed from the tables in ``data_dir``.

    The root is ``patronage.store.dir`` when set, else a folder beside the
    session's checkpoints; each input folder gets its own namespace so runs
    over different inputs never read each other's tables.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/patronage-store"
    key = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = os.path.basename(key.rstrip("/")) or "data"
    digest = hashlib.sha1(key.encode()).hexdigest()[:10]
    return TableStore(spark, f"{root}/{tag}-{digest}")
