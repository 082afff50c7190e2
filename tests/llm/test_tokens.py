"""Encoding, chunk reuse and sequence files against the tokenizer library itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patronage.llm import chunked_bpe, sequence_files
from patronage.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def spec():
    return open(default_tokenizer(), encoding="utf-8").read()


def _texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghé'12ÄßΣ,.!", k=rng.randint(1, 14)))
    passages = [" ".join(word() for _ in range(400)) for _ in range(4)]
    texts = [rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.randrange(200)))
             + rng.choice(["", " "]) + rng.choice(passages) + word() for _ in range(60)]
    return [*texts, *texts[:9], None, "", " \n ", "x" * 9000, "é" * 9000, "日本語" * 3000, "a b c\x1cd ́e",
            "<|endoftext|>end<|startoftext|> <|ENDOFTEXT|>", "I'll've it's", "� \U0001f600‍\U0001f600", passages[0]]


@pytest.mark.parametrize("at_once", [True, False])
def test_encoding_with_shared_chunks_equals_the_library(docs_of, spec, at_once):
    texts = _texts()
    library = Tokenizer.from_str(spec)
    encoded = chunked_bpe.encode(docs_of(list(enumerate(texts))), spec, decoded=at_once)
    got = {r.doc_id: r for r in (encoded if at_once else chunked_bpe.decode(encoded, spec)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, i
        assert got[i].text == library.decode(ids, skip_special_tokens=False)


def test_chunks_of_a_shared_passage_agree():
    rng = random.Random(1)
    passage = bytes(rng.choices(b"abcdefgh ", k=20000))
    one, two = (
        {(t[a[0]:b[0]]) for a, b, *_ in chunked_bpe._chunks(t)} for t in (b"first " + passage, b"another start " + passage))
    assert len(one & two) >= len(one) - 3 > 10


def test_repeated_rows_null_ids_and_empty_tables(docs_of, spec):
    text = "one two three " * 300
    rows = chunked_bpe.encode(docs_of([(1, text), (1, text), (None, text), (None, None)]), spec).collect()
    assert sorted(len(r.ids) for r in rows) == [0, 3600, 3600, 3600]
    assert chunked_bpe.encode(docs_of([]), spec).count() == 0


@pytest.mark.parametrize("length", [7, 1024])
def test_sequence_files_round_trip(spark, docs_of, spec, tmp_path, length):
    texts = _texts()
    ids = [(7 * i) % 101 for i in range(len(texts) - 1)] + [None]
    docs = docs_of(list(zip(ids, texts)))
    library = Tokenizer.from_str(spec)
    manifest = sequence_files.write_sequences(docs, str(tmp_path), spec, 1, length=length)
    rows = sorted(sequence_files.read_documents(spark, str(tmp_path), manifest).collect(), key=lambda r: r.start)
    order = sorted(zip(ids, texts), key=lambda x: -1 if x[0] is None else x[0])
    stream = [i for _, t in order for i in [*library.encode(t or "", add_special_tokens=False).ids, 1]]
    assert [r.id for r in rows] == [i for i, _ in order]
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == stream
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    with pa.memory_map(str(tmp_path / f"{manifest.first().shard}.arrow")) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.schema.field("input_ids").type == pa.list_(pa.uint16(), length)
        assert batch.column(0)[0].as_py() == stream[:length]


def test_sequence_files_of_an_empty_table(spark, docs_of, spec, tmp_path):
    manifest = sequence_files.write_sequences(docs_of([]), str(tmp_path), spec, 1)
    assert sequence_files.read_documents(spark, str(tmp_path), manifest).count() == 0
