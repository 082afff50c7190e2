"""Phrase search against a direct scan of every document."""

import random
import re

from patronage.llm import decontamination
from patronage.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _direct(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        terms = _words(item)
        for a in range(max(1, len(terms) - size + 1)) if terms else ():
            window = terms[a:a + size]
            for b in range(len(words) - len(window) + 1):
                if words[b:b + len(window)] == window:
                    hit |= set(range(b, b + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_matches_equal_a_direct_scan(spark, docs_of, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 2000)
    monkeypatch.setattr(decontamination, "QUERY_WORDS", 700)
    rng = random.Random(4)
    common = ["the", "of", "é", "Über", "a1", "x"]
    pick = lambda k: [rng.choice(common) if rng.random() < 0.6 else f"w{rng.randrange(400)}" for _ in range(k)]
    items = [(i, ", ".join(pick(rng.choice([1, 3, 9, 10, 11, 40])))) for i in range(30)]
    items += [(30, items[3][1]), (31, None), (32, " ... "), (33, "the the the the the the the the the the the")]
    rows = []
    for i in range(120):
        words = pick(rng.randrange(120))
        if i % 3 == 0:
            item = _words(items[rng.randrange(30)][1])
            cut = rng.randrange(4)
            words[len(words) // 2:len(words) // 2] = item[cut:]
        rows.append((i, " \n".join(words).title()))
    rows += [(200, None), (201, ""), (202, "the " * 30), (203, "w1-w2_w3"), (204, "the " * 9)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs_of(rows), benchmark).collect()}
    assert got == {i: _direct(t, items) for i, t in rows}


def test_proximity_repeated_rows_and_empty_tables(spark, docs_of):
    phrase = [f"t{i}" for i in range(12)]
    moved = phrase[:5] + ["new"] + phrase[5:]
    docs = docs_of([(1, " ".join(phrase)), (1, " ".join(phrase)), (None, " ".join(moved)), (3, " ".join(phrase[::-1]))])
    benchmark = spark.createDataFrame([("b", " ".join(phrase))], "item_id string, text string")
    got = sorted((r.id or 0, r.n_hit, r["items"], r.near_items) for r in contamination(docs, benchmark).collect())
    assert got == [(0, 0, [], ["b"]), (1, 12, ["b"], []), (1, 12, ["b"], []), (3, 0, [], [])]
    assert [r.n_hit for r in contamination(docs, benchmark.limit(0)).collect()] == [0] * 4
    assert contamination(docs_of([]), benchmark).count() == 0


def test_matches_stay_inside_their_document(spark, docs_of):
    """No match begins before a text, and a near one belongs to the text that holds its words."""
    benchmark = spark.createDataFrame([("a", "the the cat"), ("b", " ".join(f"t{i}" for i in range(10)))], "item_id string, text string")
    docs = docs_of([(1, "the cat"), (2, "other words"), (3, " ".join(f"t{i}" for i in range(1, 10)) + " t0 x")]).coalesce(1)
    got = {r.id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in contamination(docs, benchmark).collect()}
    assert got[1] == (2, 0, [], ["a"]) and got[2] == (2, 0, [], [])
    assert got[3][:3] == (11, 0, [])
    late = docs_of([(1, "other t0"), (2, "t1 t0 t2 t3 t4 t5 t6 t7 t8 t9 t0")]).coalesce(1)
    got = {r.id: (r.n_hit, r.near_items) for r in contamination(late, benchmark).collect()}
    assert got == {1: (0, []), 2: (0, ["b"])}
