"""Whitened vectors against the eigenvectors of the whole covariance."""

import numpy as np
import pytest

from patronage.llm.whitening import whiten

SCHEMA = "vec_id bigint, x array<bigint>, component int, n string"


def _check(spark, rows, components=16):
    got = whiten(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), "vec_id", "x", components).collect()
    usable = [(i, x) for i, x in rows if x is not None and None not in x]
    fit = np.array(sorted({tuple(x) for _, x in usable}), float)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == len(usable) * count
    sums = [sum(column) for column in zip(*{tuple(x) for _, x in usable})]
    place = {(i, k): sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in usable for k in range(1, count + 1)}
    assert {(r.vec_id, r.component): int(r.deviation) for r in got} == place
    apart = min(abs(np.diff(values[:count + 1])) / values[0]) > 1e-6 if len(values) > count else True
    by_row = {i: np.array(x, float) - fit.mean(axis=0) for i, x in usable}
    for k in range(count):
        rows_k = [r for r in got if r.component == k + 1]
        white = np.array([r.whitened for r in rows_k])
        assert rows_k[0].n == n and rows_k[0].identity_error < 1e-8
        assert abs(rows_k[0].explained - values[k] / values.sum()) < 1e-9
        if apart:
            wanted = np.array([by_row[r.vec_id] @ vectors[:, k] for r in rows_k]) / np.sqrt(values[k])
            assert min(abs(white - wanted).max(), abs(white + wanted).max()) < 1e-6


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (1_000_000 + rng.normal(size=12) * np.arange(1, 13) * 30).astype(int).tolist()) for i in range(200)]
    rows += [(500 + i, rows[0][1]) for i in range(50)]  # copies count once
    rows += [(600, None), (601, [1, None] * 6)]
    _check(spark, rows)
    _check(spark, rows, 5)


def test_vectors_without_full_spread(spark):
    """Fewer directions than dimensions, equal variances, and numbers too large for 64-bit squares."""
    rng = np.random.default_rng(6)
    flat = rng.integers(-9, 9, (60, 3)) @ rng.integers(-9, 9, (3, 8))
    _check(spark, [(i, x.tolist()) for i, x in enumerate(flat)])
    _check(spark, [(k, [10 if j == k else 0 for j in range(6)]) for k in range(6)])
    _check(spark, [(i, (x * 10 ** 9).tolist()) for i, x in enumerate(flat)])


def test_tables_without_spread_or_rows(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [5, 6], 1, "x"), (2, [5, 6], 1, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "x").count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [5], 1, "x"), (2, [5, 6], 1, "x")], SCHEMA), "vec_id", "x")
