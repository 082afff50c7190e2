"""Language identification: codes, held-out accuracy and odd texts."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from patronage.llm.language_id import codewords, fit, identify, train


def _rows(n, seed):
    """Texts of made-up words with syllables of their own for each language."""
    rng = random.Random(seed)
    syllables = {"aa": "ka ri to mu", "bb": "ßen ich der ung", "cc": "éau que oi ment", "dd": "th ing wh ed",
                 "ee": "сть ов на", "ff": "zx qo vy"}
    return [(i, " ".join("".join(rng.choices(syllables[x].split() + ["a", "e"], k=3)) for _ in range(rng.randint(4, 60))), x)
            for i in range(n) for x in [rng.choice(sorted(syllables))]]


def test_codewords_differ():
    for classes in (2, 3, 4, 5, 6, 12, 40):
        codes = codewords(classes)
        away = [(codes[a] != codes[b]).sum() for a in range(classes) for b in range(a)]
        assert min(away) >= max(1, codes.shape[1] // 4)


def test_held_out_accuracy_and_extra_columns(spark):
    rows = spark.createDataFrame(_rows(900, 1), "doc_id long, text string, lang string")
    model = train(rows, rows_per_language=100)
    fresh = spark.createDataFrame(_rows(300, 2), "doc_id long, text string, score string")
    got = identify(fresh, model, keep=("doc_id", "text")).join(fresh.withColumnRenamed("score", "truth"), "doc_id")
    assert got.filter("lang_pred = truth").count() >= 285
    assert got.agg(F.min("score"), F.max("score")).first()[1] <= 1


def test_odd_texts_and_missing_labels(spark, docs_of):
    docs = docs_of([(1, None), (2, ""), (3, "123 !?"), (4, "\n"), (None, "ка"), (6, "a" * 200000)])
    model = fit(np.eye(2, 2048, dtype=np.float32), ["x", "y"])
    assert [r.lang_pred == "und" for r in identify(docs, model).collect()] == [True] * 4 + [False] * 2
    assert {r.lang_pred for r in identify(docs, train(docs)).collect()} == {"und"}
    single = fit(np.eye(2, 2048, dtype=np.float32), ["x", "x"])
    assert [(r.lang_pred, r.score) for r in identify(docs, single).collect()][-1] == ("x", 1.0)
    assert identify(docs_of([]), model).count() == 0


def test_training_needs_no_more_memory_for_more_languages():
    labels = [f"language {k % 8}" for k in range(4000)]
    profiles = np.random.default_rng(2).random((len(labels), 2048), np.float32).astype(np.float16)
    tracemalloc.start()
    try:
        fit(profiles, labels)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
