"""Repeated passages against a direct search for every run of words."""

import random

from patronage.llm.paragraph_dedup import without_repeats
from patronage.llm.passage_dedup import all_repeats, repeated_passages


def _words(rng, count):
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def _direct(rows, size):
    """Words (id, place) inside a run that stands earlier and doesn't overlap that place."""
    seen, cut = {}, set()
    for i, text in sorted(rows):
        words = (text or "").lower().split()
        for k in range(len(words) - size + 1):
            where = seen.setdefault(tuple(words[k:k + size]), (i, k))
            if where[0] != i or k >= where[1] + size:
                cut |= {(i, place) for place in range(k, k + size)}
    return cut


def test_a_passage_inside_different_lines_is_cut_from_all_but_the_first(docs_of):
    rng = random.Random(5)
    passage = " ".join(_words(rng, 60))
    around = [(" ".join(_words(rng, 70)), " ".join(_words(rng, 30))) for _ in range(4)]
    docs = docs_of([(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(around)])
    found = repeated_passages(docs)
    rows = found.collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.kept) for r in rows) == [
        (0, 70, 60, True), (1, 70, 60, False), (2, 70, 60, False), (3, 70, 60, False)]
    assert len({r.component for r in rows}) == 1
    left = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    assert left == {i: f"{a} {passage} {b}" if i == 0 else f"{a} {b}" for i, (a, b) in enumerate(around)}


def test_a_passage_broken_into_short_lines_is_cut(docs_of):
    rng = random.Random(7)
    passage = _words(rng, 60)
    broken = ["\n".join(" ".join(passage[k:k + size]) for k in range(0, 60, size)) for size in (10, 15)]
    docs = docs_of([(1, f"first\n{broken[0]}\nend"), (2, f"second\n{broken[1]}\nend here")])
    left = {r.doc_id: r.text for r in without_repeats(docs, all_repeats(docs)).collect()}
    assert left == {1: f"first\n{broken[0]}\nend", 2: "second\nhere"}


def test_all_repeated_runs_are_found(docs_of):
    rng = random.Random(6)
    base = [_words(rng, 90) for _ in range(5)]
    rows = []
    for i in range(80):
        words = _words(rng, rng.randrange(60))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(50)
            words += rng.choice(base)[start:start + rng.randrange(36, 60)] + _words(rng, rng.randrange(3))
        rows.append((i, "".join(w + rng.choice("    \n") for w in words)))
    rows += [(100, "x " * 500), (101, "a b c " * 100), (102, "X " * 70), (103, None), (104, "")]
    found = repeated_passages(docs_of(rows)).collect()
    cut = {(r.doc_id, r.first_word + k) for r in found if not r.kept for k in range(r.n_words)}
    assert cut == _direct(rows, 40)
    assert {r.component for r in found if r.kept} == {r.component for r in found if not r.kept}


def test_repeated_rows_and_empty_tables(docs_of):
    line = " ".join(f"v{i}" for i in range(45))
    assert repeated_passages(docs_of([(1, line), (1, line), (None, None)])).count() == 0
    assert repeated_passages(docs_of([])).count() == 0


def test_a_passage_first_held_by_a_removed_paragraph_stays_once(docs_of):
    """The second text goes as a near copy of the first, so what it adds must stay where it stands next."""
    rng = random.Random(8)
    common, added = _words(rng, 400), _words(rng, 45)
    docs = docs_of([(1, " ".join(common)), (2, " ".join(common + added)), (3, " ".join(_words(rng, 50) + added)),
                    (4, " ".join(_words(rng, 60) + added))])
    left = {r.doc_id: r.text for r in without_repeats(docs, all_repeats(docs)).collect()}
    assert set(left) == {1, 3, 4} and [" ".join(added) in left[k] for k in (1, 3, 4)] == [False, True, False]


def test_repeats_are_never_broadcast(docs_of):
    rng = random.Random(8)
    line = " ".join(_words(rng, 60))
    docs = docs_of([(i, f"{line}\n{' '.join(_words(rng, 50))}") for i in range(5)])
    left = without_repeats(docs, all_repeats(docs))
    assert sorted(r.text.count("\n") for r in left.collect()) == [0, 0, 0, 0, 1]
    assert "BroadcastExchange" not in left._jdf.queryExecution().executedPlan().toString()
