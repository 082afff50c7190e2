"""Byte strings repeated in the corpus, removed from all but the earliest document by longest previous factors.

In the suffix array of a text, the longest match of each suffix with earlier
text lies at the previous or the next smaller position in suffix order.  One
suffix array of a whole corpus can't be spread over a cluster, so suffixes are
brought together by content: every string of ``length`` bytes has an anchor,
its 24 bytes with the smallest hash, and equal strings agree on it.  Only what
surrounds an anchor that occurs again is sent to the task that orders the
suffixes around it.  Texts stay in blocks on shared storage, laid out so that
results join them without moving them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import utf8

LENGTH = 50
ANCHOR = 24
BLOCK_BYTES = 4 << 20
# Blocks for each task that compares them; anchors are dealt out to as many tasks as there is text.
BLOCKS_PER_PART = 2
CHUNK = 1 << 16  # bytes hashed at once, so that numpy works in the processor's cache
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(24).integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _pack(array: np.ndarray) -> bytes:
    return len(array.tobytes()).to_bytes(8, "little") + pa.compress(array.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b"", kind)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings made of two neighbouring ones."""
    both = left[:len(right)] * _MIX + right
    return both ^ (both >> np.uint64(29))


def anchors(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the anchor, first, last) of each run of strings of ``length`` bytes that share an anchor."""
    found = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(text) - length + 1, CHUNK):
        one = _BYTES[text[start:start + CHUNK + length - 1]]
        eight = one
        for step in (1, 2, 4):
            eight = _joined(eight, eight[step:])
        hashes = _joined(_joined(eight, eight[8:]), eight[16:])
        lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        reach, spread = 1, length - ANCHOR + 1
        while reach < spread:
            step = min(reach, spread - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], len(place)) - 1
        found.append(np.stack([hashes[place[first]].view(np.int64), start + first, start + last]))
    return tuple(np.concatenate(found, axis=1))


def previous_factors(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Longest previous factor of each suffix: what it shares with a suffix of a smaller owner.

    Suffixes are in suffix order; common[k] is what suffixes k and k + 1 share.
    From each suffix the nearest smaller owner is searched on both sides, where
    every step skips what a neighbour has skipped before.
    """
    best = np.zeros(len(owner), np.int64)
    for owners, shared in ((owner, common), (owner[::-1], common[::-1])):
        ahead = np.arange(len(owners)) - 1
        length = np.concatenate([[0], shared])[:len(owners)].astype(np.int64)
        todo = np.flatnonzero((ahead >= 0) & (length > 0))
        todo = todo[owners[ahead[todo]] >= owners[todo]]
        while len(todo):
            via = ahead[todo]
            length[todo], ahead[todo] = np.minimum(length[todo], length[via]), ahead[via]
            todo = todo[(ahead[todo] >= 0) & (length[todo] > 0)]
            todo = todo[owners[ahead[todo]] >= owners[todo]]
        best = np.maximum(best[::-1], np.where(ahead >= 0, length, 0))
    return best[::-1]


def _repeated(texts: np.ndarray, begins: np.ndarray, counts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes, ``counts`` of them from each of ``begins``, has an earlier owner too."""
    each = np.repeat(np.arange(len(begins)), counts)
    if not len(each):
        return np.zeros(0, bool)
    place = begins[each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = np.lib.stride_tricks.sliding_window_view(texts, length)[place].view(f"S{length}")[:, 0]
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    # Shorter matches don't count, so the search for smaller owners ends where less is shared.
    common = np.where(strings[1:] == strings[:-1], length, 0)
    found = np.zeros(len(each), bool)
    found[order] = previous_factors(owner[each][order], common) >= length
    return found


def _text_hashes(texts: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each of the texts from ``begins`` to ``ends``."""
    whole = memoryview(texts)
    return np.fromiter((xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(begins.tolist(), ends.tolist())), np.uint64, len(begins))


def _first_of(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each row, the row with the smallest owner among those of the same key."""
    order = np.lexsort((owner, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    first = np.zeros(len(keys), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


class _Block:
    """Texts of some documents in one array, with the runs of strings that share an anchor."""

    def __init__(self, ids: bytes, sizes: bytes, text: bytes, length: int):
        self.ids, self.sizes, self.text = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64), _unpack(text, np.uint8)
        self.ends = np.cumsum(self.sizes)
        self.length = length

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, first, last, document) of each run; none reaches into the next document."""
        anchor, first, last = anchors(self.text, self.length)
        # A run is shorter than a string, so only the documents that it begins and ends in can hold any of it.
        document, behind = (np.searchsorted(self.ends, x, side="right") for x in (first, last))
        more = behind > document
        anchor, document = np.append(anchor, anchor[more]), np.append(document, behind[more])
        first, last = np.append(first, (self.ends - self.sizes)[behind[more]]), np.append(last, last[more])
        last = np.minimum(last, self.ends[document] - self.length)
        there = first <= last
        return anchor[there], first[there], last[there], document[there]


def _blocks(docs: DataFrame, parts: int) -> DataFrame:
    """(block, ids, sizes, text) of all documents, stored by block."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts], np.int64)
            return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                np.array(ids, np.int64).tobytes(), sizes.tobytes(), _pack(np.frombuffer(b"".join(texts), np.uint8)))],
                names=["ids", "sizes", "text"])
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                some = batch.slice(k, 64)
                ids += some.column(0).to_pylist()
                texts += utf8(some.column(1))
                size += sum(map(len, texts[-some.num_rows:]))
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()
    session, name = docs.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(session).rstrip('/')}/{name}"
    docs.mapInArrow(compute, "ids binary, sizes binary, text binary").withColumn(
        "block", F.monotonically_increasing_id()).write.bucketBy(parts, "block").option("path", path).option(
        "compression", "none").saveAsTable(name)
    return session.table(name)


def _again(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """(block, again): hashes of the block's anchors that other blocks have too."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *row in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.unique(_Block(*row, length).runs()[0].view(np.uint64))
                part = (found % np.uint64(parts)).astype(np.int64)
                rest = found // np.uint64(parts) & np.uint64(0xFFFFFFFFFFFF)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                six = np.ascontiguousarray(rest[order]).view(np.uint8).reshape(-1, 8)[:, :6]
                rows = [(k, six[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([block] * len(rows), pa.int64()),
                                                  pa.array([x for _, x in rows], pa.binary())], names=["part", "block", "hashes"])

    def compare(rows: pa.Table) -> pa.Table:
        packed = rows["hashes"].to_pylist()
        sizes = np.array([len(x) // 6 for x in packed])
        wide = np.zeros((sizes.sum(), 8), np.uint8)
        wide[:, :6] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 6)
        hashes = wide.view(np.uint64)[:, 0]
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        at = np.minimum(np.searchsorted(twice, hashes), max(len(twice) - 1, 0))
        shared = twice[at] == hashes if len(twice) else np.zeros(len(hashes), bool)
        ends = np.cumsum(sizes)
        kept = [np.packbits(shared[a:b]).tobytes() for a, b in zip(ends - sizes, ends)]
        return pa.table({"block": rows["block"], "part": rows["part"], "marks": pa.array(kept, pa.binary())})
    dealt = blocks.select("block", "ids", "sizes", "text").mapInArrow(deal, "part int, block bigint, hashes binary")
    return dealt.groupBy("part").applyInArrow(compare, "block bigint, part int, marks binary").groupBy("block").agg(
        F.collect_list(F.struct("part", "marks")).alias("again"))


def _spans(first: np.ndarray, last: np.ndarray, length: int) -> bytes:
    return np.stack([first, last + length], axis=1).astype("<i8").tobytes()


def _neighbourhoods(blocks: DataFrame, parts: int, length: int) -> DataFrame:
    """What surrounds each anchor that occurs again, dealt out by anchor.

    Of equal surroundings in a block only those of the smallest id go out: the
    others repeat them.  These are settled and travel along in a row without anchors.
    """
    names = ["part", "block", "anchors", "owners", "firsts", "sizes", "texts"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, sizes, text, again in zip(*(c.to_pylist() for c in batch.columns)):
                held = _Block(ids, sizes, text, length)
                anchor, first, last, document = held.runs()
                anchor, owner = anchor.view(np.uint64), held.ids[document]
                known, which, counts = np.unique(anchor, return_inverse=True, return_counts=True)
                part = (known % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                shared = counts > 1
                for x in again or ():
                    mine = order[edges[x["part"]]:edges[x["part"] + 1]]
                    shared[mine] |= np.unpackbits(np.frombuffer(x["marks"], np.uint8), count=len(mine)).astype(bool)
                anchor, first, last, owner = (x[shared[which]] for x in (anchor, first, last, owner))
                same = _first_of(_text_hashes(held.text, first, last + length), owner)
                repeats = owner > owner[same]
                rows = [(block % parts, block, None, None, _spans(first[repeats], last[repeats], length), None, None)]
                chosen = np.flatnonzero(~repeats)
                chosen = chosen[np.argsort(anchor[chosen] % np.uint64(parts), kind="stable")]
                edges = np.searchsorted(anchor[chosen] % np.uint64(parts), np.arange(parts + 1, dtype=np.uint64))
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        some = chosen[a:b]
                        size = last[some] + length - first[some]
                        places = np.repeat(first[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
                        rows.append((k, block, anchor[some].tobytes(), _pack(owner[some]), _pack(first[some]),
                                     size.astype("<u2").tobytes(), _pack(held.text[places])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.int64(), *[pa.binary()] * 5))], names=names)
    marked = blocks.join(_again(blocks, parts, length), "block", "left").select("block", "ids", "sizes", "text", "again")
    return marked.mapInArrow(compute, "part int, block bigint, " + ", ".join(f"{n} binary" for n in names[2:]))


def _removed(rows: DataFrame, length: int) -> DataFrame:
    """(block, spans): what an earlier document holds too, from all neighbourhoods of the same anchors."""
    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(table["anchors"].is_null())
        table = table.filter(table["anchors"].is_valid())
        alone = pa.table({"block": settled["block"], "spans": settled["firsts"]})
        if not table.num_rows:
            return alone
        columns = table.to_pydict()
        blocks = np.array(columns["block"])
        anchor = np.frombuffer(b"".join(columns["anchors"]), np.uint64)
        owner = np.concatenate([_unpack(x, np.int64) for x in columns["owners"]])
        first = np.concatenate([_unpack(x, np.int64) for x in columns["firsts"]])
        size = np.frombuffer(b"".join(columns["sizes"]), "<u2").astype(np.int64)
        texts = np.concatenate([_unpack(x, np.uint8) for x in columns["texts"]])
        home = np.repeat(np.arange(len(blocks)), [len(x) // 8 for x in columns["anchors"]])
        begins = np.cumsum(size) - size
        same = _first_of(_text_hashes(texts, begins, begins + size), owner)
        whole = owner > owner[same]
        # Surroundings that are the first of their kind may still share a part with others around the same anchor.
        chosen = np.flatnonzero(~whole)
        _, which, counts = np.unique(anchor[chosen], return_inverse=True, return_counts=True)
        chosen = chosen[counts[which] > 1]
        strings = size[chosen] - length + 1
        found = _repeated(texts, begins[chosen], strings, owner[chosen], length)
        each = np.repeat(chosen, strings)[found]
        place = first[each] + (np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings))[found]
        starts = np.ones(len(each), bool)
        starts[1:] = (each[1:] != each[:-1]) | (place[1:] != place[:-1] + 1)
        ends = np.append(np.flatnonzero(starts)[1:], len(each)) - 1 if len(each) else np.zeros(0, np.int64)
        home = np.concatenate([home[whole], home[each[starts]]])
        low = np.concatenate([first[whole], place[starts]])
        high = np.concatenate([first[whole] + size[whole] - length, place[ends]])
        order = np.argsort(home, kind="stable")
        edges = np.searchsorted(home[order], np.arange(len(blocks) + 1))
        spans = [_spans(low[order[a:b]], high[order[a:b]], length) for a, b in zip(edges, edges[1:])]
        return pa.concat_tables([alone, pa.table({"block": table["block"], "spans": pa.array(spans, pa.binary())})])
    found = rows.groupBy("part").applyInArrow(compare, "block bigint, spans binary").filter(F.octet_length("spans") > 0)
    return found.groupBy("block").agg(F.collect_list("spans").alias("spans"))


def without_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that a document with a smaller id has too.

    Returns id_column, n_bytes, removed (spans of first and past, in order, as
    places in the text's UTF-8 bytes) and kept (the remaining bytes, which may
    begin or end within a character).  Strings are judged on the texts as given.
    A null text is empty; rows that share an id don't repeat each other; a null
    id comes before all others.  Ids are whole numbers.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    if not ANCHOR < length < 2 ** 15:
        raise ValueError(f"strings must be longer than {ANCHOR} bytes")
    session = docs.sparkSession
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(-2 ** 63)).alias("id"), F.col(text_column).alias("text"))
    blocks = _blocks(chosen, parts)
    shares = max(parts, blocks.count() // BLOCKS_PER_PART)
    spans = _removed(_neighbourhoods(blocks, shares, length), length)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                held = _Block(ids, sizes, text, length)
                low, past = np.frombuffer(b"".join(found or ()), np.int64).reshape(-1, 2).T
                size = len(held.text) + 1
                gone = np.cumsum(np.bincount(low, minlength=size) - np.bincount(past, minlength=size))[:-1] > 0
                for k, (begin, end) in enumerate(zip(held.ends - held.sizes, held.ends)):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[begin:end], [False]])))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(held.ids[k:k + 1]), pa.array([end - begin]),
                        pa.array([[{"first": a, "past": b} for a, b in edges.reshape(-1, 2).tolist()]],
                                 pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))),
                        pa.array([held.text[begin:end][~gone[begin:end]].tobytes()], pa.binary())],
                        names=["id", "n_bytes", "removed", "kept"])
    return blocks.join(spans, "block", "left").select("ids", "sizes", "text", "spans").mapInArrow(
        compute, "id bigint, n_bytes bigint, removed array<struct<first:bigint,past:bigint>>, kept binary").select(
        F.nullif("id", F.lit(-2 ** 63)).alias(id_column), "n_bytes", "removed", "kept")
