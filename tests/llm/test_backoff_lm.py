"""Backoff scores against counts kept in dictionaries."""

import math
import random
from collections import Counter

import pytest

from patronage.llm import backoff_lm


def direct_scores(rows, order):
    split = [(i, (t or "").lower().split()) for i, t in rows]
    counts = Counter(tuple(ws[a:a + n]) for _, ws in split for n in range(1, order + 1) for a in range(len(ws) - n + 1))
    total = sum(len(ws) for _, ws in split)

    def score(ngram):
        if len(ngram) == 1:
            return max(1, counts[ngram] - 1) / total
        if counts[ngram] > 1:
            return (counts[ngram] - 1) / (counts[ngram[:-1]] - 1)
        return 0.4 * score(ngram[1:])

    for i, ws in split:
        logs = [math.log(score(tuple(ws[max(0, k - order + 1):k + 1]))) for k in range(1, len(ws))]
        yield i, len(logs), round(sum(logs) / len(logs), 6) if logs else None


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_direct_counts(docs_of, order):
    rng = random.Random(8)
    rows = [(i, " \n".join(rng.choices(["a", "B", "é", *(f"w{k}" for k in range(30))], k=rng.randrange(60))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "one"), (103, "a b " * 5000), (103, "a b")]
    found = backoff_lm.score_documents(docs_of(rows).repartition(5), order=order).collect()
    got = [(r.doc_id, r.n_pairs, None if r.score is None else round(r.score, 6)) for r in found]
    assert sorted(got, key=str) == sorted(direct_scores(rows, order), key=str)


def test_empty_table_and_short_order(docs_of):
    assert backoff_lm.score_documents(docs_of([])).count() == 0
    with pytest.raises(ValueError):
        backoff_lm.score_documents(docs_of([(1, "a b")]), order=1)
