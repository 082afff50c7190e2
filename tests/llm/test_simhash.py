"""SimHash groups against a direct computation over all pairs."""

import random

import xxhash

from patronage.llm.components import connected_components
from patronage.llm.simhash import linked_fingerprints, simhash_groups


def _direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _direct_groups(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] > label[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups_match_all_pairs(docs_of):
    rng = random.Random(3)
    words = [f"wörd{i}" for i in range(300)]
    rows = []
    for i in range(40):
        text = " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 60, 400])))
        rows += [(3 * i, text), (3 * i + 1, text.upper() if i % 7 == 0 else text + " end"), (3 * i + 2, text)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "Á b c"), (904, "é" * 5000)]
    want = {i: _direct_fingerprint(t) for i, t in rows}
    got = {r.doc_id: r for r in simhash_groups(docs_of(rows)).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == _direct_groups(want)


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(5)
    prints = {0, 2 ** 64 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of changes of one to three bits
            prints.add(value)
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    to_long = lambda v: v - (1 << 64) if v >> 63 else v
    longs = {to_long(v): v for v in prints}
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in longs], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v: got.get(v, v) for v in longs} == _direct_groups(longs)


def test_empty_table_null_ids_and_repeated_rows(docs_of):
    assert simhash_groups(docs_of([])).count() == 0
    rows = simhash_groups(docs_of([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z w")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_cells_of_fingerprints_are_never_broadcast(spark):
    edges = linked_fingerprints(spark.range(1, 2000).selectExpr("xxhash64(id) as fingerprint").distinct())
    edges.collect()
    assert "BroadcastExchange" not in edges._jdf.queryExecution().executedPlan().toString()


def test_groups_of_documents_are_never_broadcast(docs_of):
    groups = simhash_groups(docs_of([(i, f"some text number {i // 2}") for i in range(200)]))
    assert groups.count() == 200
    groups.collect()
    assert "BroadcastExchange" not in groups._jdf.queryExecution().executedPlan().toString()
