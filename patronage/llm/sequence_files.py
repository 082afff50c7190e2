"""Token ids in Arrow files of equal-length sequences, for training jobs.

Each shard is an Arrow file whose record batches hold fixed-size lists: the ids
of a sequence, in 16 bits if the vocabulary fits, and a mask that is false where
the shard's last sequence is padded.  A reader maps the file into memory and takes any sequence without copying it.
A second small file lists where each document lies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import saved, slices, utf8
from .tokens import encoder_for

SEQUENCE = 1024
BATCH_SEQUENCES = 256


def _batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Up to a batch of sequences from consecutive ids, the last one padded with 0."""
    padded = -len(ids) % length
    mask = np.arange(len(ids) + padded) < len(ids)
    ids = np.concatenate([ids, np.zeros(padded, ids.dtype)])
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)],
                                      names=["input_ids", "mask"])


def _write(where: fs.FileSystem, path: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> None:
    """Write a file under a name of its own, then move it into place as a whole."""
    partial = f"{path}.{uuid.uuid4().hex}"
    with where.open_output_stream(partial) as sink, pa.ipc.new_file(sink, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
    where.move(partial, path)


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id",
                    text_column: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Encode ``docs`` in ascending id order into shards under ``folder``.

    ``folder`` is a path or URI that driver and executors share.  ``end_id``
    follows every document, so null and empty texts have one id.  Null ids come
    first, and rows that repeat an id stand side by side.  Returns the manifest:
    shard (file name without its ending), n_tokens and start, the number of ids
    in all earlier shards.  A task that runs again replaces its own shard.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    vocabulary = encoder_for(tokenizer_json).tokenizer.get_vocab_size()
    kind = np.uint16 if max(vocabulary, end_id + 1) <= 1 << 16 else np.uint32
    schema = _batch(np.zeros(0, kind), length).schema
    target, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
    target.create_dir(root, recursive=True)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(spec.value), np.uint32(end_id).tobytes()
        where, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        shard, ids, lengths = f"part-{TaskContext.get().partitionId():06d}", [], []

        def sequences() -> Iterator[pa.RecordBatch]:
            rest, size = b"", 4 * length * BATCH_SEQUENCES
            for part in slices(batches):
                packed = [x + end for x in encoder.encode(utf8(part.column(1)))]
                ids.append(part.column(0))
                lengths.extend(len(x) // 4 for x in packed)
                rest += b"".join(packed)
                full = len(rest) - len(rest) % size
                for k in range(0, full, size):
                    yield _batch(np.frombuffer(rest[k:k + size], np.uint32).astype(kind), length)
                rest = rest[full:]
            if rest:
                yield _batch(np.frombuffer(rest, np.uint32).astype(kind), length)
        _write(where, f"{path}/{shard}.arrow", schema, sequences())
        if lengths:
            n = np.array(lengths, np.int64)
            index = pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(np.cumsum(n) - n), pa.array(n)],
                                               names=["id", "start", "n_tokens"])
            _write(where, f"{path}/{shard}.index.arrow", index.schema, iter([index]))
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([int(n.sum())])], names=["shard", "n_tokens"])
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = saved(ordered.repartitionByRange(parts, "id").sortWithinPartitions("id")
                   .mapInArrow(compute, "shard string, n_tokens bigint"))
    sizes = shards.orderBy("shard").collect()  # one short row for each file
    starts = np.cumsum([0, *(r.n_tokens for r in sizes)]).tolist()
    return docs.sparkSession.createDataFrame([(r.shard, r.n_tokens, s) for r, s in zip(sizes, starts)],
                                             "shard string, n_tokens bigint, start bigint")


def open_sequences(where: fs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a shard; local files are mapped, so sequences are read without copies."""
    local = isinstance(where, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else where.open_input_file(path))


def read_documents(spark: SparkSession, folder: str, manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(id, start, ids) of every document in the shards; start counts all ids before it."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        for shard, _, base in (row.values() for batch in batches for row in batch.to_pylist()):
            reader, held, first, number = open_sequences(where, f"{path}/{shard}.arrow"), np.zeros(0, np.uint32), 0, 0
            index = open_sequences(where, f"{path}/{shard}.index.arrow").get_batch(0)
            for part in slices(iter([index])):
                starts, sizes = (part.column(k).to_numpy() for k in (1, 2))
                last = int(starts[-1] + sizes[-1])
                pieces = [held[int(starts[0]) - first:]]
                have = first + len(held)
                while have < last:
                    columns = reader.get_batch(number)
                    ids, mask = (columns.column(k).flatten() for k in (0, 1))
                    pieces.append(ids.to_numpy()[:mask.true_count])
                    have, number = have + len(pieces[-1]), number + 1
                held, first = np.concatenate(pieces), int(starts[0])
                packed = [held[s - first:s - first + n].astype("<u4").tobytes() for s, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(starts + base), pa.array(packed, pa.binary())],
                                                 names=["id", "start", "ids"])
    shards = max(1, manifest.count())
    return manifest.repartition(shards, "shard").mapInArrow(compute, f"id {id_type}, start bigint, ids binary")


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one set of shards, on the storage that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sequences-{uuid.uuid4().hex}"
