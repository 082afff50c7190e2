"""Paragraph clusters against exact Jaccard over all pairs of paragraphs."""

import itertools
import random

from patronage.llm.paragraph_dedup import _possible_pairs, jaccard, repeated_paragraphs, tune_bands, without_repeats


def _corpus():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = [rng.choices(vocabulary, k=60) for _ in range(6)]
    rows = []
    for i in range(90):
        lines = [" ".join(rng.choices(vocabulary, k=50)), "short line"]
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):  # made-up near copies
            words[rng.randrange(60)] = rng.choice(vocabulary)
        if i % 2:
            lines.insert(rng.randrange(3), "  ".join(words).upper())
        rows.append((i, "\n".join(lines)))
    return rows + [(500, None), (501, ""), (502, "\n\n"), (503, "x " * 30000)]


def _direct(rows):
    units = [(i, k, " ".join(line.lower().split()).encode()) for i, t in rows
             for k, line in enumerate((t or "").split("\n")) if len(line.split()) >= 40]
    label = list(range(len(units)))
    for a, b in itertools.combinations(range(len(units)), 2):
        if label[a] != label[b] and jaccard(units[a][2], units[b][2]) >= 0.8:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    groups = {}
    for (i, k, _), name in zip(units, label):
        groups.setdefault(name, set()).add((i, k))
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_clusters_match_all_pairs_and_removal_keeps_one_copy(docs_of):
    rows = _corpus()
    docs = docs_of(rows)
    found = repeated_paragraphs(docs).cache()
    groups = {}
    for r in found.collect():
        groups.setdefault(r.component, set()).add((r.doc_id, r.paragraph, r.kept))
    assert {frozenset((i, k) for i, k, _ in g) for g in groups.values()} == _direct(rows)
    assert all([(i, k) for i, k, kept in g if kept] == [min(g)[:2]] for g in groups.values())
    left = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    cut = {(r.doc_id, r.paragraph) for r in found.collect() if not r.kept}
    for i, text in rows:
        lines = None if text is None else "\n".join(
            line for k, line in enumerate(text.split("\n")) if (i, k) not in cut)
        assert left.get(i, "") == lines


def test_repeated_rows_and_empty_tables(docs_of):
    line = " ".join(f"v{i}" for i in range(45))
    docs = docs_of([(1, line), (1, line), (None, None)])
    found = repeated_paragraphs(docs)
    assert [r.kept for r in found.collect()] == [True, True]
    assert without_repeats(docs, found).count() == 3
    assert repeated_paragraphs(docs_of([])).count() == 0


def test_texts_under_one_id_lose_only_their_own_repeats(docs_of):
    shared, other = (" ".join(f"{name}{i}" for i in range(45)) for name in "vu")
    docs = docs_of([(1, shared), (2, shared + "\nmore"), (2, other + "\nrest")])
    left = without_repeats(docs, repeated_paragraphs(docs)).collect()
    assert sorted(r.text for r in left) == sorted([shared, "more", other + "\nrest"])


def test_bands_reach_the_recall():
    bands, rows = tune_bands()
    assert bands * rows <= 64 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_pairs_ruled_out_before_the_join_are_never_similar(spark):
    rng = random.Random(4)
    shared = [f"s{k}" for k in range(40)]  # made-up paragraphs around one passage, with tails of every length
    texts = []
    for _ in range(60):
        words = shared + [f"t{k}" for k in range(rng.randrange(12))]
        words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words).encode())
    texts = sorted(set(texts))
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "content long, words binary, component long")
    found = {(r.a, r.b) for r in _possible_pairs(rows.select("content", "component", "words")).collect()}
    every = {(i, j) for j in range(len(texts)) for i in range(j)}
    similar = {(i, j) for i, j in every if jaccard(texts[i], texts[j]) >= 0.8}
    assert similar and similar <= found and found < every
