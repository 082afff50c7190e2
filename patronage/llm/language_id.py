"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and one linear classifier over byte
n-grams predicts each bit.  Decoding takes the codeword with the smallest loss,
where a classifier weighs the more for a language the better it separated that
language in training.  A small lead over the second language is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import SLICE_ROWS, slices, utf8

UNKNOWN = "und"
BUCKETS = 2048
# Bytes as classifiers see them: A-Z in lower case, other ASCII non-letters as spaces.
_FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
_TRUE_ODDS = 12.0  # turns a difference in loss into odds for the score


def ngram_profile(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-byte n-grams of a whole text."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(_FOLDED).split()) + b" ", np.uint8).astype(np.uint32)
    gram, counts = np.zeros(len(codes), np.uint32), np.zeros(BUCKETS)
    for n in range(1, 4):
        gram = gram[:len(codes) - n + 1] * np.uint32(257) + codes[n - 1:]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def has_letter(text: bytes) -> bool:
    """Whether the text has a letter of any script."""
    return bool(text.translate(_FOLDED).strip()) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def codewords(classes: int) -> np.ndarray:
    """A (classes, bits) matrix of +1 and -1 whose rows differ in many places.

    Up to five classes use every distinct split; more use the best of many
    random codes of about ten bits per doubling of the classes.
    """
    if classes <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, classes).T
    rng, bits = np.random.default_rng(1), int(np.ceil(10 * np.log2(classes)))
    codes = rng.choice(np.array([-1, 1], np.float32), (500, classes, bits))
    agreement = codes @ codes.transpose(0, 2, 1) - 2 * bits * np.eye(classes, dtype=np.float32)
    return codes[np.argmin(agreement.max(axis=(1, 2)))]


@dataclass
class LanguageModel:
    """Bit classifiers, codewords and the weight of each bit for each language."""

    languages: list[str]
    weights: np.ndarray  # (BUCKETS + 1, bits)
    codes: np.ndarray  # (languages, bits)
    trust: np.ndarray  # (languages, bits), each row sums to 1

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each profile, the index of the nearest codeword and its probability."""
        margins = np.clip(profiles @ self.weights[:-1] + self.weights[-1], -1, 1)
        losses = -(margins @ (self.trust * self.codes).T)
        odds = np.exp(_TRUE_ODDS * (losses.min(axis=1, keepdims=True) - losses))
        return losses.argmin(axis=1), (odds / odds.sum(axis=1, keepdims=True)).max(axis=1)


def fit(profiles: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit a ridge classifier to every bit; without rows the model knows no language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros((0, 0)), np.zeros((0, 0)))
    place = np.array([languages.index(x) for x in labels])
    codes = codewords(len(languages))
    rows = np.bincount(place)

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The rows in double precision with their languages, a few at a time to save memory."""
        for start in range(0, len(place), SLICE_ROWS):
            part = profiles[start:start + SLICE_ROWS].astype(np.float64)
            yield np.hstack([part, np.ones((len(part), 1))]), place[start:start + SLICE_ROWS]
    inner, outer = np.diag(np.full(BUCKETS + 1, 1e-3)), np.zeros((BUCKETS + 1, codes.shape[1]))
    for known, at in parts():
        balanced = known / rows[at][:, None]
        outer += balanced.T @ codes[at]
        for first in range(0, BUCKETS + 1, SLICE_ROWS):
            inner[first:first + SLICE_ROWS] += balanced[:, first:first + SLICE_ROWS].T @ known
    weights = np.linalg.solve(inner, outer)
    right = np.zeros(codes.shape)
    for known, at in parts():
        np.add.at(right, at, np.sign(known @ weights) == codes[at])
    trust = right / rows[:, None]
    return LanguageModel(languages, weights, codes, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
          rows_per_language: int = 1000) -> LanguageModel:
    """Fit a model on about ``rows_per_language`` rows of each language.

    The rows are spread over the whole table by a hash of their text; rows
    without text or language are left out.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    shares = {r.lang: rows_per_language / r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return fit(np.zeros((0, BUCKETS)), [])
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = rows.filter(F.pmod(F.xxhash64("text", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [ngram_profile(t).astype(np.float16).tobytes() for t in utf8(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(found, pa.binary())], names=["lang", "profile"])
    sample = chosen.mapInArrow(profiles, "lang string, profile binary").toArrow()
    flat = np.frombuffer(b"".join(sample["profile"].to_pylist()), np.float16).reshape(-1, BUCKETS)
    return fit(flat, sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", ambiguous_below: float = 0.6,
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the ``keep`` columns and lang_pred, score (0 to 1) and ambiguous,
    true where the score is under ``ambiguous_below``.  Null, empty and
    letterless texts, and all texts if the model knows no language, are
    ``und`` with score 0 and not ambiguous.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = utf8(part.column(part.num_columns - 1))
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            rows = [k for k, t in enumerate(texts) if model.languages and has_letter(t)]
            if rows:
                best, sure = model.decode(np.array([ngram_profile(texts[k]) for k in rows]))
                for k, b in zip(rows, best):
                    names[k] = model.languages[b]
                scores[rows] = sure
            unclear = (scores < ambiguous_below) & (np.array(names) != UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores), pa.array(unclear)],
                names=[*keep, "lang_pred", "score", "ambiguous"])
    chosen = docs.select(*(F.col(c) for c in keep), F.col(text_column).alias("_text_"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema[:-1])
    return chosen.mapInArrow(compute, schema + "lang_pred string, score double, ambiguous boolean")
