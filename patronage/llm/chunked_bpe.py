"""BPE encoding that encodes text shared by several documents once.

A rolling hash over the last 32 bytes cuts texts where their content says so,
so equal passages give equal chunks wherever they stand.  Chunks found more
than once are encoded once and joined back to their documents; the rest of a
text is encoded in place.  A cut may run through a word.  The words at both ends
of a shared chunk are therefore encoded anew from the full text, and the ids of
their fragments are taken off the chunk after checking that they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import saved, signed, slices, utf8
from .tokens import encoder_for

CHUNK_BYTES = 512  # mean distance of two cuts; a power of two
# Bits of the filter that tells which chunks may be shared: 8 MB, however many there are.
FILTER_BITS = 1 << 26
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_BYTE_HASH = np.random.default_rng(7).integers(0, 2 ** 32, 256, np.uint32)


def cuts(text: bytes) -> list[tuple[int, int, int]]:
    """Chunk borders as (cut, start of the word it is in, end of that word).

    The start and end of the text are cuts.  A word holds one cut at most.
    """
    codes = np.frombuffer(text, np.uint8)
    rolled = _BYTE_HASH[codes]
    for k in range(5):  # each byte's hash is shifted out after 32 bytes
        step = 1 << k
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    found = np.flatnonzero((rolled >> np.uint32(16)) & np.uint32(CHUNK_BYTES - 1) == 0) + 1
    found = found[found < len(text)]
    found = found[codes[found] & 0xC0 != 0x80]  # never inside a character
    spaces = np.concatenate([[-1], np.flatnonzero(_SPACE[codes]), [len(text)]])
    after = np.searchsorted(spaces, found)
    borders, past = [(0, 0, 0)], 0
    for cut, start, end in zip(found.tolist(), (spaces[after - 1] + 1).tolist(), spaces[after].tolist()):
        if start > past:
            borders.append((cut, start, end))
            past = end
    return [*borders, (len(text), len(text), len(text))]


def _chunks(text: bytes) -> Iterator[tuple[tuple, tuple, int, int]]:
    """(left border, right border, fingerprint's high and low half) of each chunk."""
    borders = cuts(text)
    for left, right in zip(borders, borders[1:]):
        digest = xxhash.xxh3_128_intdigest(text[left[0]:right[0]])
        yield left, right, digest >> 64, digest & (1 << 64) - 1


def _fingerprints(docs: DataFrame) -> DataFrame:
    """(high, low) of every chunk of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([x[2:] for t in utf8(part.column(0)) for x in _chunks(t)], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(signed(found[:, k])) for k in (0, 1)], names=["high", "low"])
    return docs.select("text").mapInArrow(compute, "high bigint, low bigint")


def _filter_of(shared: DataFrame) -> bytes:
    """A fixed-size bitmap of the chunks in ``shared``; false hits only cost a join."""
    slot = f"(low & {FILTER_BITS - 1}L)"
    words = shared.selectExpr(f"shiftright({slot}, 6) as place", f"shiftleft(1L, int({slot} & 63)) as bit").groupBy(
        "place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.tobytes()


def encode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
           decoded: bool = False) -> DataFrame:
    """(id, ids): each whole text as the tokenizer encodes it, without added special tokens.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer
    splits at white space.  ids packs unsigned 32-bit little-endian numbers.
    Null and empty texts have no ids; repeated rows and null ids are kept.  With
    ``decoded``, a column text holds what the ids decode to, as decode() gives it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spec = spark.sparkContext.broadcast(tokenizer_json)
    shared = saved(_fingerprints(rows).groupBy("high", "low").count().filter("count > 1").select("high", "low"))
    bitmap = spark.sparkContext.broadcast(_filter_of(shared))

    def is_shared(low: int) -> bool:
        slot = low & FILTER_BITS - 1
        return bool(bitmap.value[slot >> 3] >> (slot & 7) & 1)

    def result(ids: pa.Array, packed: list[bytes]) -> pa.RecordBatch:
        texts = [pa.array(_decoded(spec.value, packed), pa.string())] if decoded else []
        return pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary()), *texts],
                                          names=["id", "ids", *["text"] * decoded])

    def in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents without a shared chunk."""
        encoder = encoder_for(spec.value)
        for part in slices(batches):
            texts = utf8(part.column(2))
            own = [k for k, t in enumerate(texts) if not any(is_shared(x[3]) for x in _chunks(t))]
            yield result(part.column(1).take(pa.array(own, pa.int64())), encoder.encode([texts[k] for k in own]))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other documents in pieces: own text, then a shared chunk and the fragments at its ends."""
        for part in slices(batches):
            where, places, highs, lows, plain, heads, tails = [], [], [], [], [], [], []
            for row, text in enumerate(utf8(part.column(2))):
                found = list(_chunks(text))
                if not any(is_shared(x[3]) for x in found):
                    continue
                begin = 0  # of the text that is to be encoded in place
                for place, (left, right, high, low) in enumerate(found):
                    if is_shared(low) and left[2] <= right[1]:
                        where.append(row)
                        places.append(place)
                        highs.append(high)
                        lows.append(low)
                        plain.append(text[begin:left[2]])
                        heads.append(text[left[0]:left[2]])
                        tails.append(text[right[1]:right[0]])
                        begin = right[1]
                where.append(row)
                places.append(len(found))
                highs.append(0)
                lows.append(0)
                plain.append(text[begin:])
                heads.append(b"")
                tails.append(b"")
            at = pa.array(where, pa.int64())
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(at), part.column(1).take(at), pa.array(places, pa.int32()),
                *(pa.array(signed(np.array(x, np.uint64))) for x in (highs, lows)),
                *(pa.array(x, pa.binary()) for x in (plain, heads, tails))],
                names=["row", "id", "place", "high", "low", "before", "head", "tail"])

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = {x[2:]: t[x[0][0]:x[1][0]] for t in utf8(part.column(2)) for x in _chunks(t) if is_shared(x[3])}
            keys = np.array(list(found), np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*(pa.array(signed(keys[:, k])) for k in (0, 1)),
                                              pa.array(list(found.values()), pa.binary())], names=["high", "low", "chunk"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec.value)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(
                encoder.encode(part.column(2).to_pylist()), pa.binary())], names=["high", "low", "ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec.value)
        for part in slices(batches):
            whole = []
            for parts in part.column(1).to_pylist():
                out = []
                for x in parts:
                    before, head, tail = encoder.encode([x["before"], x["head"], x["tail"]])
                    chunk = x["ids"] or b""
                    if not (chunk.startswith(head) and chunk.endswith(tail)):
                        raise ValueError("a chunk's ids don't agree with those of the words at its ends")
                    out += [before, chunk[len(head):len(chunk) - len(tail)]]
                whole.append(b"".join(out))
            yield result(part.column(0), whole)

    schema = f"id {kind}, ids binary" + ", text string" * decoded
    encoded = (rows.mapInArrow(chunk_texts, "high bigint, low bigint, chunk binary")
               .groupBy("high", "low").agg(F.first("chunk").alias("chunk"))
               .mapInArrow(encode_chunks, "high bigint, low bigint, ids binary"))
    mixed = rows.mapInArrow(pieces, f"row bigint, id {kind}, place int, high bigint, low bigint, before binary, "
                                    "head binary, tail binary")
    whole = (mixed.join(encoded.hint("merge"), ["high", "low"], "left").groupBy("row")
             .agg(F.first("id").alias("id"), F.array_sort(F.collect_list(
                 F.struct("place", "before", "head", "tail", "ids"))).alias("parts"))
             .select("id", "parts").mapInArrow(assemble, schema))
    return rows.mapInArrow(in_place, schema).unionAll(whole).withColumnRenamed("id", id_column)


def _decoded(spec: str, packed: list[bytes]) -> list[str]:
    return encoder_for(spec).decode([np.frombuffer(x, "<u4").tolist() for x in packed])


def decode(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id") -> DataFrame:
    """(id, ids, text): packed ids back to text, as the tokenizer decodes them."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = _decoded(spec.value, part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[id_column, "ids", "text"])
    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(compute, f"`{id_column}` {kind}, ids binary, text string")
