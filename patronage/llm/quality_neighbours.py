"""Document quality by the votes of the most similar labelled documents.

Texts become hashed counts of character-class n-grams and of repeated words,
weighted by rarity and projected on the leading latent directions of a labelled
sample.  Every document is compared with all labelled vectors in blocks, and
its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices, utf8
from .sampling import labelled_texts

BUCKETS = 2048
REPEATS = 3
# Byte to class: letters and digits share one each, white space and punctuation stay apart.
_CLASS = bytes(97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
               for b in range(256))


def style_profile(text: bytes) -> np.ndarray:
    """Shares of hashed 1- to 4-grams of character classes, then shares of repeated words."""
    codes = np.frombuffer(b" " + text.translate(_CLASS) + b" ", np.uint8).astype(np.uint32)
    gram, counts = np.zeros(len(codes), np.uint32), np.zeros(BUCKETS)
    for n in range(1, 5):
        gram = gram[:max(0, len(codes) - n + 1)] * np.uint32(131) + codes[n - 1:]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    words = np.fromiter(map(hash, text.lower().split()), np.int64)
    pairs = words[1:] * 31 + words[:-1]
    n = max(1, len(words))
    repeats = [(words[1:] == words[:-1]).sum() / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)), 20 / (20 + n)]
    return np.sqrt(np.concatenate([counts / max(1, counts.sum()), repeats])).astype(np.float32)


@dataclass
class NeighbourModel:
    """Term weights, latent directions, and the labelled vectors with their labels."""

    weights: np.ndarray  # (terms,)
    directions: np.ndarray  # (terms, dimensions)
    vectors: np.ndarray  # (labelled rows, dimensions), unit length
    labels: np.ndarray
    neighbours: int

    def embed(self, profiles: np.ndarray) -> np.ndarray:
        latent = (profiles * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, profiles: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled rows; 0.5 without any."""
        if not len(self.labels):
            return np.full(len(profiles), 0.5)
        similar = self.embed(profiles) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, near, axis=1), 1e-6) ** 8
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def fit(profiles: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15) -> NeighbourModel:
    """Weigh terms by rarity, find the latent directions and embed the labelled rows."""
    used = (profiles > 0).mean(axis=0) if len(profiles) else np.zeros(profiles.shape[1])
    weights = (np.log(1 + 1 / np.maximum(used, 1e-3)) * (used > 0)).astype(np.float32)
    weights[BUCKETS:] *= 2
    weighted = profiles * weights
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = NeighbourModel(weights, vectors[:, ::-1][:, :dimensions].astype(np.float32),
                           np.zeros((0, dimensions), np.float32), labels.astype(np.float32), neighbours)
    model.vectors = model.embed(profiles)
    return model


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "quality",
          id_column: str = "doc_id", rows_per_class: int = 1500) -> NeighbourModel:
    """Fit on about ``rows_per_class`` rows of each label in ``labels``, which bounds what tasks receive."""
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            packed = [style_profile(t).astype(np.float16).tobytes() for t in utf8(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(packed, pa.binary())], names=["label", "profile"])
    sample = labelled_texts(docs, labels, text_column, label_column, id_column, rows_per_class).mapInArrow(
        profiles, "label int, profile binary").toArrow()
    flat = np.frombuffer(b"".join(sample["profile"].to_pylist()), np.float16).reshape(-1, BUCKETS + REPEATS)
    return fit(flat.astype(np.float32), np.array(sample["label"].to_pylist(), np.float32))


def score_quality(docs: DataFrame, model: NeighbourModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, score) of every whole text; null and empty texts are scored as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = sent.value.score(np.array([style_profile(t) for t in utf8(part.column(1))]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(float))], names=[id_column, "score"])
    chosen = docs.select(F.col(id_column), F.col(text_column).alias("_text_"))
    return chosen.mapInArrow(compute, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, score double")
