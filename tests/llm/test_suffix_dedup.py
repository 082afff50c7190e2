"""Removed strings against a search for every string of every document."""

import random

import numpy as np

from patronage.llm import suffix_dedup
from patronage.llm.suffix_dedup import previous_factors, without_repeated_strings


def _direct(rows, length=50):
    seen = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - length + 1):
            seen[text[k:k + length]] = min(i, seen.get(text[k:k + length], i))
    found = []
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] < i:
                gone[k:k + length] = True
        found.append((i, len(text), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()),
                      bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(found)


def _got(docs):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.past - s.first for s in r.removed), len(r.removed), bytes(r.kept))
                  for r in without_repeated_strings(docs).collect())


def test_previous_factors_equal_a_direct_search():
    rng = random.Random(2)
    for _ in range(60):
        owner = np.array([rng.randrange(6) for _ in range(rng.randrange(30))], int)
        common = np.array([rng.choice([0, 3, 5, 9]) for _ in owner[1:]], int)
        wanted = [max([min(common[min(i, j):max(i, j)]) for j in range(len(owner)) if owner[j] < owner[i]], default=0)
                  for i in range(len(owner))]
        assert previous_factors(owner, common).tolist() == wanted


def test_removed_strings_equal_a_direct_search(docs_of, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "CHUNK", 300)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    base = [letters(150) for _ in range(6)]
    rows = []
    for i in range(150):
        text = letters(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(100)
            text += rng.choice(base)[start:start + rng.randrange(30, 80)] + letters(rng.randrange(3))
        rows.append((rng.randrange(1000), text))
    rows += [(2000 + i, "x" * n) for i, n in enumerate((49, 50, 51, 400))] + [(3000 + i, "ab" * 40) for i in range(5)]
    rows += [(None, None), (None, base[0]), (4000, None), (4001, ""), (4002, "\0" * 60), (4003, "\0" * 70), rows[0], rows[1]]
    rng.shuffle(rows)
    assert _got(docs_of(rows)) == _direct(rows)


def test_long_texts_and_empty_tables(docs_of):
    long = "".join(chr(97 + k % 26) + str(k) for k in range(60000))
    assert [r[1:4] for r in _got(docs_of([(2, long), (1, long[1000:200_000]), (3, long)]))] == [
        (199_000, 0, 0), (len(long), 199_000, 1), (len(long), len(long), 1)]
    assert _got(docs_of([])) == []
    assert _got(docs_of([(1, None), (2, None)])) == [(1, 0, 0, 0, b""), (2, 0, 0, 0, b"")]
