"""Mined negatives against a direct comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import hard_negatives
from patronage.llm.hard_negatives import mine, product

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank int, score string"


def _direct(rows, positives=5, negatives=10):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(
                c is not None and math.isfinite(c) for c in vector):
            row = (label, [math.floor(256 * float(np.float32(c))) for c in vector])
            usable[i] = min(usable.get(i, row), row)
    found = set()
    for a, (label, vector) in usable.items():
        if a % 10 == 0:
            ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, (kind, other) in usable.items())
            for score, p, _ in [r for r in ranked if r[2] == label and r[1] != a][:positives]:
                hard = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
                found |= {(a, p, k, n, -score, -s) for k, (s, n, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 65), (64, 64, 64), (70, 9, 40), (0, 20, 20)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-2 ** 28, 2 ** 28, shape[:2]), rng.integers(-2 ** 28, 2 ** 28, shape[1:])
    assert (product(a, b) == a @ b).all()


def test_negatives_equal_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 2000)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.3, 0.1, 0.25, 0.5, rng.random()]) for _ in range(20)], rng.randrange(3), 1, "x")
            for i in range(250)]
    rows += [(300 + i, rows[0][1], i % 3, 1, "x") for i in range(60)]  # copies, and so ties
    rows += [rows[10], (20, rows[3][1], 0, 1, "x"), (None, rows[1][1], 1, 1, "x"), (400, None, 1, 1, "x"),
             (410, rows[1][1], None, 1, "x"), (420, [None] * 20, 1, 1, "x"), (430, [float("nan")] * 20, 1, 1, "x"),
             (440, [float("inf")] * 20, 1, 1, "x"), (450, [0.5, 0.5], 1, 1, "x"), (460, [], 2, 1, "x")]
    got = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _direct(rows)


def test_tables_without_anchors_or_rows(spark):
    rows = [(1, [0.5], 1, 1, "x"), (2, [0.5], 1, 1, "x")]
    for some in ([], rows, [(10, [0.5], 1, 1, "x")], [(10, [], 1, 1, "x"), *rows]):
        assert mine(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
