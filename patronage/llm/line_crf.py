"""Quality rules with a linear-chain conditional random field over a document's lines.

Viterbi decoding marks each line as content or boilerplate from its own features
and its neighbours' labels; the share of words in content lines decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices, utf8
from .sampling import labelled_texts

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
FEATURES = 10


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated 8-word windows)."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        n = len(words) - WINDOW + 1
        windows = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        np.subtract.at(edges, starts + WINDOW, 1)
        repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(features, words) of each line that has a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            n, size = len(words), len(line)
            lower = line.lower()
            rows.append((
                1.0, min(n, 100) / 50, min(size / n, 20) / 10, sum(map(bytes.isupper, words)) / n,
                (size - len(line.translate(None, SYMBOLS))) / n, (size - len(line.translate(None, b"0123456789"))) / size,
                1 - len(set(words)) / n, (size - len(line.translate(None, b"!?"))) / n, line[-1:] in b".!?",
                lower in seen))
            seen.add(lower)
            sizes.append(n)
    return np.array(rows, np.float64).reshape(-1, FEATURES), np.array(sizes, np.int64)


@dataclass
class LineModel:
    """Weights of the features for content, and of equal labels on neighbouring lines."""

    weights: np.ndarray
    stay: float

    def content(self, features: np.ndarray) -> np.ndarray:
        """Viterbi decoding: whether each line is content."""
        scores = (features @ self.weights).tolist()
        content, other, back = 0.0, 0.0, []
        for score in scores:
            from_content = (content + self.stay >= other, other + self.stay < content)
            content, other = (max(content + self.stay, other) + score, max(other + self.stay, content))
            back.append(from_content)
        label, labels = content >= other, []
        for from_content in reversed(back):
            labels.append(label)
            label = from_content[0] if label else from_content[1]
        return np.array(labels[::-1], bool)


def fit(documents: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 0.5) -> LineModel:
    """Maximum likelihood by gradient ascent; all lines of a document share its label.

    Without documents of both labels every line counts as content.
    """
    if len(set(labels)) < 2:
        return LineModel(np.eye(FEATURES)[0], 0.0)
    longest, n = max(map(len, documents)), len(documents)
    lines, there = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), bool)
    for k, rows in enumerate(documents):
        lines[k, :len(rows)], there[k, :len(rows)] = rows, True
    truth = np.array(labels, float)[:, None] * there
    share = 0.5 / np.array([labels.count(0), labels.count(1)])[np.array(labels)][:, None] / there.sum(axis=1, keepdims=True)
    weights, stay = np.zeros(FEATURES), 0.0
    both = there[:, 1:]
    for _ in range(rounds):
        scores = lines @ weights
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))  # log sums for content, other
        ahead[:, 0, 0] = scores[:, 0]
        for t in range(1, longest):
            a, b = ahead[:, t - 1, 0], ahead[:, t - 1, 1]
            ahead[:, t, 0], ahead[:, t, 1] = np.logaddexp(a + stay, b) + scores[:, t], np.logaddexp(b + stay, a)
        for t in range(longest - 2, -1, -1):
            a, b = behind[:, t + 1, 0] + scores[:, t + 1], behind[:, t + 1, 1]
            step = np.stack([np.logaddexp(a + stay, b), np.logaddexp(b + stay, a)], axis=1)
            behind[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        expected = np.exp(ahead[:, :, 0] + behind[:, :, 0] - total) * there
        same = (np.exp(ahead[:, :-1, 0] + stay + scores[:, 1:] + behind[:, 1:, 0] - total[:, 1:])
                + np.exp(ahead[:, :-1, 1] + stay + behind[:, 1:, 1] - total[:, 1:]))
        weights = weights + rate * (np.einsum("nt,ntf->f", (truth - expected) * share, lines) * 4 - 0.001 * weights)
        stay += rate * float((((1 - same) * both) * share).sum() - 0.05 * stay)
    return LineModel(weights, stay)


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "quality",
          id_column: str = "doc_id", rows_per_class: int = 800, lines_per_text: int = 200) -> LineModel:
    """Fit on about ``rows_per_class`` documents of each label in ``labels``.

    A document of more than ``lines_per_text`` lines takes part with so many
    consecutive ones, from a place that its text decides.
    """
    def run_of(lines: np.ndarray) -> np.ndarray:
        spare = len(lines) - lines_per_text
        return lines if spare <= 0 else lines[(start := zlib.crc32(lines.tobytes()) % (spare + 1)):start + lines_per_text]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            packed = [run_of(line_features(t)[0]).tobytes() for t in utf8(part.column(0))]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(packed, pa.binary())], names=["label", "lines"])
    sample = labelled_texts(docs, labels, text_column, label_column, id_column, rows_per_class).mapInArrow(
        features, "label int, lines binary").filter(F.octet_length("lines") > 0).toArrow()
    return fit([np.frombuffer(x).reshape(-1, FEATURES) for x in sample["lines"].to_pylist()], sample["label"].to_pylist())


def judge(docs: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text",
          content_share: float = 0.5) -> DataFrame:
    """Count each whole text and decide whether it stays.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of them in
    repeated 8-word windows), content_share and kept: false if base_failed,
    else whether content lines hold ``content_share`` of the words.  Null and
    empty texts have no words and are not kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = utf8(part.column(1))
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, 5)
            shares = []
            for text in texts:
                lines, words = line_features(text)
                shares.append(float(words[model.content(lines)].sum() / words.sum()) if len(words) else 0.0)
            failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
            yield pa.RecordBatch.from_arrays([
                part.column(0), *(pa.array(np.ascontiguousarray(counts[:, k])) for k in range(5)), pa.array(failed),
                pa.array(shares, pa.float64()), pa.array(~failed & (np.array(shares) >= content_share))],
                names=[id_column, *names, "base_failed", "content_share", "kept"])
    chosen = docs.select(F.col(id_column), F.col(text_column).alias("_text_"))
    return chosen.mapInArrow(compute, f"`{id_column}` {chosen.schema[0].dataType.simpleString()}, "
                             + "".join(f"{n} bigint, " for n in names)
                             + "base_failed boolean, content_share double, kept boolean")
