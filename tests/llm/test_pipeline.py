"""Stages of the corpus pipeline on rows made up for the test."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import queries


def test_one_of_each_group_with_repeated_rows_and_nulls(spark):
    text = "the quick brown fox jumps over the lazy dog by the river bank"
    other = "rows of quiet houses stood along a narrow street in the evening rain"
    rows = [(1, text, "en"), (1, text, "en"), (2, text, None), (3, other, "en"), (None, other, "en"),
            (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, "en"), (3, other, "en"), (4, None, "en")]
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, cuts string"


def _folder(spark, path, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Copies, a leak, nulls, texts under one id and columns that clash with the stages' own."""
    rng = random.Random(9)
    letters = {"en": "abcdefgh", "xx": "stuvwxyz"}

    def text(lang, n=60):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randrange(3, 8))) for _ in range(n))
    leak, passage = text("en", 20), text("en", 50)
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "xx"] * 40)]
    rows += [(100, rows[0][1], "en"), (101, f"{text('en')} {leak} {text('en')}", "en"), (102, None, "en"), (103, "", None),
             (104, f"{text('en')} {passage} {text('en')}", None), (105, f"{text('en', 30)} {passage} {text('en', 40)}", "en"),
             (None, text("xx"), "xx"), (None, rows[3][1], "xx"), (106, text("en"), "en"), (106, text("xx"), "xx"), rows[5], rows[5]]
    folder = _folder(spark, tmp_path / "in", [(*r, "s", None, 0.5, "x") for r in rows], [("b", leak), (None, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs
        assert name == "BPE encoding and decoding" or docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect())
    assert ids == [-1, *range(80), 104, 105, 106, 106]
    texts = {r.doc_id: r.text for r in kept["benchmark decontamination"].collect()}
    assert passage in texts[104] and passage not in texts[105] and texts[7] == rows[7][1]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, rows):
    folder = _folder(spark, tmp_path / "in", rows, [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_token_budget_counts_what_each_stage_leaves(spark, tmp_path):
    rng = random.Random(4)

    def text(letters, n=50):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(n))
    leak = text("abcdefgh", 12)
    rows = [(i, text("abcdefgh" if i % 2 else "stuvwxyz"), "en" if i % 2 else "xx", f"s{i % 3}") for i in range(60)]
    rows += [(70 + k, rows[1][1], "en", "s0") for k in range(5)]
    rows += [(80, f"{text('abcdefgh')} {leak}", "en", None), (81, None, None, "s0"), (82, "", "en", "s1")]
    folder = _folder(spark, tmp_path / "in", [(*r, None, None, None) for r in rows], [("b", leak)])
    got = {(r.stage, r.lang, r.source): (r.documents, r.tokens) for r in corpus_pipeline.token_budget(spark, folder).collect()}

    tokenizer = Tokenizer.from_str(queries.tokenizer_json())
    want = defaultdict(lambda: (0, 0))
    for doc_id, body, lang, source in rows:
        tokens = len(tokenizer.encode(body or "", add_special_tokens=False).ids)
        for stage, gone in {"documents": (), "language ID": (81, 82), "SimHash near-dedup": (81, 82, *range(70, 75)),
                            "substring dedup": (81, 82, *range(70, 75)),
                            "benchmark decontamination": (80, 81, 82, *range(70, 75))}.items():
            if doc_id not in gone:
                n, total = want[stage, lang, source]
                want[stage, lang, source] = n + 1, total + tokens
    assert got == dict(want)


def test_token_budget_sends_no_lengths_of_texts_through_the_driver(spark, tmp_path):
    rows = [(i, f"the text of number {i} and some more words", "en", "s", None, None, None) for i in range(30)]
    budget = corpus_pipeline.token_budget(spark, _folder(spark, tmp_path / "in", rows, [("b", "another text")]))
    assert sum(r.documents for r in budget.collect() if r.stage == "documents") == 30
    assert "BroadcastExchange" not in budget._jdf.queryExecution().executedPlan().toString()
