"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred matrix X has a row for each distinct vector and stays spread over
the cluster.  Each step is one pass over it, which forms Xv and then X'u of the
result and returns a few sums.  Every left vector is X times a known short
vector, so it is formed again where needed and never stored; new vectors on
both sides are orthogonalised against all earlier ones.  The singular values
and vectors of the small bidiagonal matrix give deviations and components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import saved, slices

# Sizes relative to the largest that count as nothing: a vector that the earlier ones span, a direction without spread.
SPANNED = 1e-12
NO_SPREAD = 1e-10
# Bytes of vectors that a task reads in each pass.
TASK_BYTES = 64 << 20


@dataclass
class Centre:
    """Number of distinct vectors and their exact sums, which centre a vector without loss."""

    n: int
    sums: list[int]

    def rows(self, packed: pa.Array) -> np.ndarray:
        """Integer vectors packed as bytes, one per row."""
        return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(-1, len(self.sums))

    def centred(self, rows: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (rows - whole) - rest

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sum) squared, exact at any size."""
        sums = np.array(self.sums, object)
        largest = max((abs(self.n * int(x) - s) for edge in (rows.min(axis=0), rows.max(axis=0))
                       for x, s in zip(edge, self.sums)), default=0) if len(rows) else 0
        if largest ** 2 * len(self.sums) < 2 ** 63:
            apart = self.n * rows - sums.astype(np.int64)
            return np.einsum("ij,ij->i", apart, apart).tolist()
        return (((self.n * rows.astype(object)) - sums) ** 2).sum(axis=1).tolist()


@dataclass
class Whitening:
    """Centre, components in columns by falling variance, their variances, and how well they whiten."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _packed(vectors: DataFrame) -> DataFrame:
    """(id, x): integer vectors as bytes, so that equal vectors are equal values."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.column(1)
            flat = column.flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
            ends = np.cumsum(np.concatenate([[0], column.value_lengths().to_numpy(zero_copy_only=False)])) * 8
            rows = [flat[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["id", "x"])
    return vectors.mapInArrow(compute, f"id {vectors.schema['id'].dataType.simpleString()}, x binary")


def _summed(fit: DataFrame, measure) -> np.ndarray:
    """The sum over all tasks of the array that ``measure`` gives for the vectors of each batch."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in slices(batches, 4096):
            found = measure(part.column(0))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])
    sums = fit.select("x").mapInArrow(compute, "sums array<double>")
    return sums.agg(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()


def _orthogonal(vector: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - earlier.T @ (earlier @ vector)
    return vector


def bidiagonalise(fit: DataFrame, centre: Centre, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(right singular vectors in columns, singular values) of the centred matrix, the largest first.

    Ends when the first ``count`` are settled, at the latest after a step per dimension.
    """
    size = len(centre.sums)
    rng = np.random.default_rng(7)
    right = np.zeros((0, size))  # v of each step
    short = np.zeros((0, size))  # w of each step, where u = Xw
    back = np.zeros((0, size))  # X'u of each step
    alphas, betas = [], []
    new = rng.normal(size=size)
    while len(right) < size:
        new = _orthogonal(new, right)
        right = np.vstack([right, new / np.linalg.norm(new)])
        trial = right[-1] - (betas[-1] * short[-1] if betas else 0)
        basis = np.vstack([short, trial])

        def measure(packed: pa.Array, basis=basis) -> np.ndarray:
            x = centre.centred(centre.rows(packed))
            left = x @ basis.T
            return np.concatenate([left.T @ left[:, -1], x.T @ left[:, -1]])
        sums = _summed(fit, measure)
        shares, length, product = sums[:len(short)], sums[len(short)], sums[len(short) + 1:]
        # The trial vector less its share in the earlier left vectors, by linearity.
        trial, product = trial - shares @ short, product - shares @ back
        alpha = np.sqrt(max(length - shares @ shares, 0.0))
        if alpha <= SPANNED * max([*alphas, alpha, 1e-300]):
            alpha, trial, product = 0.0, 0 * trial, 0 * product
        alphas.append(alpha)
        short = np.vstack([short, trial / (alpha or 1)])
        back = np.vstack([back, product / (alpha or 1)])
        new = _orthogonal(back[-1], right)
        beta = np.linalg.norm(new)
        if beta <= SPANNED * max(alphas):
            beta, new = 0.0, rng.normal(size=size)  # a closed subspace: the rest is searched from another direction
        betas.append(beta)
        if len(right) > count and beta and len(right) % 8 == 0:
            left, values, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
            if (beta * np.abs(left[-1, :count]) <= 1e-14 * values[0]).all():
                break
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    return right.T @ turned[:count].T, values[:count]


def fit_whitening(vectors: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """(packed vectors, model) of (id, x) with integer vectors of one length; None without any."""
    packed = saved(_packed(vectors))
    fit = saved(packed.select("x").distinct())
    exact = vectors.select("x").distinct().select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(
        F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("s"))
    sums = sorted(exact.collect())  # one row per dimension
    if not sums:
        return packed, None
    if len({r.n for r in sums}) > 1:
        raise ValueError("the vectors differ in length")
    centre = Centre(sums[0].n, [int(r.s) for r in sums])
    # The passes are many and short, so tasks are no more than cores, unless the vectors need more to fit into memory.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, centre.n * len(sums) * 8 // TASK_BYTES)
    fit = fit.coalesce(tasks)
    directions, values = bidiagonalise(fit, centre, min(components, len(sums)))
    spread = values > NO_SPREAD * max(values[0], 1e-300)
    directions, variances = directions[:, spread], values[spread] ** 2 / centre.n
    scaled = directions / np.sqrt(variances)

    def measure(packed: pa.Array) -> np.ndarray:
        x = centre.centred(centre.rows(packed))
        white = x @ scaled
        return np.append((white.T @ white).ravel(), (x * x).sum())
    checked = _summed(fit, measure) / centre.n
    error = np.abs(checked[:-1].reshape(len(variances), -1) - np.eye(len(variances))).max() if len(variances) else 0.0
    return packed, Whitening(centre, directions, variances, variances / max(checked[-1], 1e-300), float(error))


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 16) -> DataFrame:
    """Every integer vector on the leading components of the distinct vectors, each scaled to variance one.

    Returns a row for each row and component with id_column, component (from
    1), n (distinct vectors), deviation (exact sum of squares of n * x less the
    sums), whitened, explained (share of all variance) and identity_error
    (largest error of the whitened covariance).  Rows with a null vector or a
    null entry are left out; repeated rows and null ids stay.  Components
    without variance don't exist, so equal vectors alone, like an empty table,
    give no rows.  Vectors of different lengths are an error.  Other columns
    are ignored.
    """
    chosen = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("x")).filter(
        "x is not null and size(x) > 0 and not exists(x, c -> c is null)")
    packed, model = fit_whitening(chosen, components)
    kind = chosen.schema["id"].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count, centre = len(model.variances), model.centre
    scaled = model.components / np.sqrt(model.variances)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = centre.rows(part.column(1))
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            total = len(rows) * count
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                pa.array(np.full(total, centre.n)),
                pa.array(centre.deviations(rows), pa.decimal128(38, 0)).take(each),
                pa.array((centre.centred(rows) @ scaled).ravel()), pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(total, model.identity_error))],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return packed.mapInArrow(compute, schema)
