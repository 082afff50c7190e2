"""Small helpers shared by the text operators: Arrow batches and saved intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import checkpoint_dir

# Rows handled at once inside a task; bounds what numpy holds beside the Arrow batch.
SLICE_ROWS = 512
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of a string column as UTF-8 bytes; a null text is empty."""
    raw = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(raw).to_pylist()]


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return np.ascontiguousarray(hashes, dtype=np.uint64).view(np.int64)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut there.

    Every executor can read the files, so losing one costs no recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the shared checkpoint folder and read from there.

    Takes less space than ``saved`` for long tables.  The shuffle files of this one write
    go as soon as it ends, so a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
