"""Line labelling, neighbour votes and the toxicity network on made-up texts."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from patronage.llm import line_crf, quality_neighbours, toxicity_cnn
from patronage.llm.language_id import fit as fit_languages

ODD = [(900, None), (901, ""), (902, " \n\n"), (903, "x"), (904, "é " * 50000), (None, "a b c"), (1, "a"), (1, "a")]


def _texts(n, seed):
    """Plain sentences, or lines full of symbols (label 0); some have an insult made up for the test."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        good, toxic = rng.random() < 0.6, rng.random() < 0.4
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(25, 120))]
        if toxic:
            words[rng.randrange(len(words))] = "blorfhead"
        lines = [" ".join(words[k:k + 12]) + "." for k in range(0, len(words), 12)]
        rows.append((i, "\n".join(lines if good else [x.replace(" ", " ### ").upper() for x in lines]), int(good), int(toxic)))
    return rows


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_text_counts_match_a_direct_count():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices(["a", "é", "b ", " ", "\n", "#", "a b\n", "\x1c", " "], k=rng.randrange(90)))
        words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert line_crf.text_counts(text.encode()) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(hit))


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(2)
    for stay in (-0.7, 0.0, 1.3):
        model = line_crf.LineModel(rng.normal(size=line_crf.FEATURES), stay)
        lines = rng.normal(size=(7, line_crf.FEATURES))
        value = lambda x: (lines @ model.weights) @ x + stay * sum(a == b for a, b in zip(x, x[1:]))
        best = max(value(np.array(x)) for x in itertools.product((0, 1), repeat=7))
        assert abs(value(model.content(lines).astype(int)) - best) < 1e-9


def test_lines_and_neighbours_separate_held_out_texts(spark):
    known = _table(spark, _texts(300, 1))
    model = line_crf.train(known, known, rows_per_class=100)
    fresh = _table(spark, _texts(200, 2))
    got = line_crf.judge(fresh, model).join(fresh, "doc_id")
    assert got.filter("kept = (quality = 1)").count() >= 190
    votes = quality_neighbours.train(known, known, rows_per_class=100)
    got = quality_neighbours.score_quality(fresh, votes).join(fresh, "doc_id")
    assert got.filter((F.col("score") >= 0.7) == (F.col("quality") == 1)).count() >= 190


def test_toxicity_finds_the_insult_in_held_out_texts(spark):
    languages = fit_languages(np.zeros((0, 2048)), [])
    known = _table(spark, _texts(400, 1))
    model = toxicity_cnn.train(known, known, languages)
    fresh = _table(spark, _texts(200, 2))
    got = toxicity_cnn.score_toxicity(fresh, model, languages).join(fresh, "doc_id")
    assert got.filter((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 190


def test_odd_texts_and_missing_labels(spark, docs_of):
    languages = fit_languages(np.zeros((0, 2048)), [])
    unlabelled = _table(spark, [(1, "a b", None, None)])
    for docs, n in ((docs_of(ODD), len(ODD)), (docs_of([]), 0)):
        assert line_crf.judge(docs, line_crf.train(unlabelled, unlabelled)).count() == n
        scored = quality_neighbours.score_quality(docs, quality_neighbours.train(unlabelled, unlabelled))
        assert scored.filter("score between 0 and 1").count() == n
        model = toxicity_cnn.train(unlabelled, unlabelled, languages)
        assert toxicity_cnn.score_toxicity(docs, model, languages).filter("score between 0 and 1").count() == n
