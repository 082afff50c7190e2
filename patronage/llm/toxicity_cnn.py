"""Toxicity with a small convolutional text classifier trained in numpy.

Words and their beginnings are hashed to embeddings.  Filters of one, two and three words slide over
the text, each keeps its largest response, and a logistic layer weighs them.
The decision threshold is set for each language, which is told from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices, utf8
from .language_id import LanguageModel, has_letter, ngram_profile
from .sampling import labelled_texts

BUCKETS = 1 << 17
SIZE = 8  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
FALSE_ALARM = 4.0
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_buckets(text: bytes) -> np.ndarray:
    """(words, 2): the buckets of each word and of its first four bytes, which inflected forms share.

    Three empty words come first, so that every filter fits.
    """
    words = text.translate(_LETTERS).split()
    found = np.zeros((len(words) + 3, 2), np.int64)
    for column, parts in enumerate((words, [w[:4] for w in words])):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(words))
        found[3:, column] = hashes % np.uint64(BUCKETS // 2 - 1) + np.uint64(1 + column * BUCKETS // 2)
    return found


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Embeddings, filters by width, the output layer, and a threshold logit by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # (width, SIZE, FILTERS)
    output: np.ndarray  # one weight per filter, then the bias
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of every filter, and the position where it begins."""
        rows, peaks, places = self.embeddings[words[:, 0]] + self.embeddings[words[:, 1]], [], []
        for kernel in self.filters:
            n = len(rows) - len(kernel) + 1
            response = sum(rows[k:k + n] @ kernel[k] for k in range(len(kernel)))
            places.append(response.argmax(axis=0))
            peaks.append(np.maximum(response.max(axis=0), 0))
        return np.concatenate(peaks), places

    def logit(self, words: np.ndarray) -> float:
        return float(self.pooled(words)[0] @ self.output[:-1] + self.output[-1])


def fit(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 6, rate: float = 0.03) -> ToxicityModel:
    """Train by stochastic gradient descent; words in fewer than three texts stay neutral.

    Embeddings start with how much more often toxic texts have the word.
    """
    rng = np.random.default_rng(3)
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, labels):
        seen[int(label), np.unique(words)] += 1
    sizes = np.maximum([(labels == 0).sum(), (labels == 1).sum()], 1)[:, None]
    odds = np.log((seen[1] + 1) / (sizes[1] + 1)) - np.log((seen[0] + 1) / (sizes[0] + 1))
    known = (seen.sum(axis=0) >= 3)[:, None]
    known[0] = False
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = np.clip(odds, -1, 5)
    embeddings *= known
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0, 0] = 1 / len(kernel)
    output = np.concatenate([np.full(len(WIDTHS) * FILTERS, 0.3), [-1.0]])
    model = ToxicityModel(embeddings, filters, output)
    weight = np.array([0.5 * len(labels) / s for s in sizes[:, 0]])
    for _ in range(rounds if 0 < labels.sum() < len(labels) else 0):
        for k in rng.permutation(len(texts)):
            words, label = texts[k], int(labels[k])
            peaks, places = model.pooled(words)
            error = weight[label] * (_sigmoid(peaks @ output[:-1] + output[-1]) - label)
            back = error * output[:-1] * (peaks > 0)
            output -= rate * error * np.append(peaks, 1)
            for w, (kernel, place) in enumerate(zip(filters, places)):
                for f in np.flatnonzero(back[w * FILTERS:(w + 1) * FILTERS]):
                    span, step = words[place[f]:place[f] + len(kernel)], rate * back[w * FILTERS + f]
                    rows = embeddings[span].sum(axis=1)
                    embeddings[span] -= (step * kernel[:, :, f])[:, None] * known[span]
                    kernel[:, :, f] -= step * rows
    return model


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the most toxic texts above it, where a clean one above it costs FALSE_ALARM of them."""
    order = np.argsort(logits)
    sorted_logits, truth = logits[order], labels[order]
    right = FALSE_ALARM * np.cumsum(truth == 0) / max(1, (truth == 0).sum()) - np.cumsum(truth == 1) / max(1, (truth == 1).sum())
    best = right[:-1].max()
    cuts = np.flatnonzero(right[:-1] >= best - 1e-9)
    return float((sorted_logits[cuts[0]] + sorted_logits[cuts[-1] + 1]) / 2)


def _languages(model: LanguageModel, texts: list[bytes]) -> list[str]:
    if not model.languages or not texts:
        return ["und"] * len(texts)
    best, _ = model.decode(np.array([ngram_profile(t) for t in texts]))
    return [model.languages[k] if has_letter(t) else "und" for k, t in zip(best, texts)]


def train(docs: DataFrame, labels: DataFrame, languages: LanguageModel, text_column: str = "text",
          label_column: str = "toxic", id_column: str = "doc_id", rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on about ``rows_per_class`` rows of each label in ``labels`` and set a threshold per language.

    A third of the sample takes no part in fitting and sets the thresholds.  A
    language with fewer than ten rows of either label uses the common one.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = utf8(part.column(0))
            yield pa.RecordBatch.from_arrays([
                part.column(1), pa.array(_languages(languages, texts), pa.string()),
                pa.array([word_buckets(t).astype("<u4").tobytes() for t in texts], pa.binary())],
                names=["label", "lang", "words"])
    sample = labelled_texts(docs, labels, text_column, label_column, id_column, rows_per_class).mapInArrow(
        hashed, "label int, lang string, words binary").toArrow().sort_by([("words", "ascending")])
    texts = [np.frombuffer(x, "<u4").astype(np.int64).reshape(-1, 2) for x in sample["words"].to_pylist()]
    labels, spoken = np.array(sample["label"].to_pylist(), np.int64), np.array(sample["lang"].to_pylist(), object)
    held = np.arange(len(texts)) % 3 == 0
    model = fit([t for t, h in zip(texts, held) if not h], labels[~held])
    if not 0 < labels[held].sum() < held.sum():
        return model
    logits = np.array([model.logit(t) for t, h in zip(texts, held) if h])
    model.thresholds["und"] = best_threshold(logits, labels[held])
    for lang in set(spoken):
        own = spoken[held] == lang
        if min((labels[held][own] == k).sum() for k in (0, 1)) >= 10:
            model.thresholds[lang] = best_threshold(logits[own], labels[held][own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, languages: LanguageModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score) of every whole text; 0.5 is the threshold of the text's language.

    Null, empty and letterless texts are scored like any other, without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, languages))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, spoken = sent.value
        common = net.thresholds.get("und", 0.0)
        for part in slices(batches):
            texts = utf8(part.column(1))
            cuts = np.array([net.thresholds.get(x, common) for x in _languages(spoken, texts)])
            scores = _sigmoid(np.array([net.logit(word_buckets(t)) for t in texts]) - cuts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=[id_column, "score"])
    chosen = docs.select(F.col(id_column), F.col(text_column).alias("_text_"))
    return chosen.mapInArrow(compute, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, score double")
