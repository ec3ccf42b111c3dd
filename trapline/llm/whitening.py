"""Whiten vectors by Golub-Kahan-Lanczos bidiagonalisation.

With X the rows less their mean, the method builds orthonormal u and v with

    X v[j] = a[j] u[j] + b[j-1] u[j-1]        X' u[j] = a[j] v[j] + b[j] v[j+1]

The singular values of the small matrix of a and b are those of X, and its right
singular vectors, turned by the v, are the principal components.

Each u has an entry per row of the corpus.  It is never stored: u = X w for a
vector w with an entry per dimension, so tasks work out their part of u, multiply
it back by their rows, and send sums of one number per dimension.  As X'u is
kept for all earlier u, the full reorthogonalisation of u and v also needs nothing
but such short vectors.  A step is thus one pass over the rows, which are
packed into blocks of numbers beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.llm.centroids import is_complete
from trapline.session import shared_dir

TASK_BYTES = 64 << 20
TINY = 1e-11  # a direction with less of the largest deviation counts as empty


@dataclass
class Whitening:
    """``components``: a column per unit eigenvector of the covariance (divisor
    ``n``), by falling ``eigenvalues``; ``trace`` is the whole variance.  The
    mean is ``whole`` + ``rest``, so that rows far from zero lose no digits."""
    n: int
    sums: list[float]
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.whole) - self.rest) @ self.components / np.sqrt(self.eigenvalues)


def _rows(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _blocks(vectors: DataFrame, dims: int, n: int) -> DataFrame:
    """The ``n`` vectors as binary blocks of doubles, kept in the shared folder.
    Small partitions are read together, as each pass starts every task anew."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_rows(batch.column(0), dims).tobytes()], pa.binary())], names=["block"])
    spark = vectors.sparkSession
    shared_dir(spark)
    tasks = max(spark.sparkContext.defaultParallelism, n * dims * 8 // TASK_BYTES)
    return vectors.mapInArrow(pack, "block binary").checkpoint().coalesce(tasks)


def _summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, a short vector, over all blocks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), float).reshape(-1, dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "x"])
    sums = blocks.mapInArrow(partial, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    return np.array([r["x"] for r in sorted(sums)])


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # twice is enough for full precision
        for o in others:
            vector = vector - (o @ vector) * o
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, steps: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(B, V) with X V = U B for orthonormal U and V, and B upper bidiagonal.

    ``product(w)`` is X'(X w), followed by the square of |X w|.  When a
    direction is exhausted, the next starts afresh, orthogonal to all before.
    """
    random, b = np.random.default_rng(0), np.zeros((steps, steps))
    vs, ws, backs, largest = [], [], [], 0.0

    def fresh() -> np.ndarray:
        v = _orthogonal(random.standard_normal(dims), vs)
        return v / np.linalg.norm(v)
    v = fresh()
    for j in range(steps):
        vs.append(v)
        # X v less its share of every earlier u, as X w.
        w = v.copy()
        for u, back in zip(ws, backs):
            w -= (back @ v) * u
        *back, square = product(w)
        back = np.array(back)
        for u, before in zip(ws, backs):  # what rounding left
            share = u @ back
            w, back, square = w - share * u, back - share * before, square - share * share
        a = np.sqrt(max(square, 0.0))
        largest = max(largest, a, b[j - 1, j] if j else 0.0)
        if j + 1 == steps:
            b[j, j] = a
            break
        if a <= TINY * largest or a == 0:
            v = fresh()
            continue
        b[j, j] = a
        ws.append(w / a)
        backs.append(back / a)
        rest = _orthogonal(backs[-1], vs)
        length = np.linalg.norm(rest)
        if length <= TINY * largest:
            v = fresh()
        else:
            b[j, j + 1], v = length, rest / length
    return b, np.column_stack(vs)


def fit_whitening(df: DataFrame, components: int = 32, vector: str = "embedding", steps: int | None = None
                  ) -> tuple[Whitening | None, float]:
    """The whitening of all complete vectors, and its largest error: how far any
    entry of the whitened rows' covariance is from that of the unit matrix.

    Null vectors and those with a null, NaN or infinite component are left out,
    as are vectors of another length than most (of equally frequent lengths,
    the largest counts).  Repeated rows count as often as they occur.  Fewer
    components are found if the rows vary in fewer directions.  Without any,
    the result is (None, 0).  ``steps`` is the number of passes, by default one
    per dimension, which is exact; the first components need fewer.
    """
    complete = df.where(is_complete(F.col(vector)) & (F.size(vector) > 0)).select(F.col(vector).cast("array<double>").alias("v"))
    usual = complete.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None, 0.0
    dims, n = usual
    blocks = _blocks(complete.where(F.size("v") == dims), dims, n)
    sums = _summed(blocks, dims, lambda x: x.sum(axis=0))
    whole = np.round(sums / n)
    rest = _summed(blocks, dims, lambda x: (x - whole).sum(axis=0)) / n

    def product(w: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - rest
            u = centred @ w
            return np.append(u @ centred, u @ u)
        return _summed(blocks, dims, part)
    trace = fsum(_summed(blocks, dims, lambda x: (((x - whole) - rest) ** 2).sum(axis=0))) / n
    if trace == 0:
        return None, 0.0
    b, v = bidiagonalise(product, dims, min(dims, steps or dims))
    _, deviations, turned = np.linalg.svd(b)
    kept = min(components, int((deviations > deviations[0] * TINY * 10).sum()))
    model = Whitening(n, sums.tolist(), whole, rest, v @ turned[:kept].T, deviations[:kept] ** 2 / n, trace)

    def spread(x: np.ndarray) -> np.ndarray:
        y = model.whiten(x)
        return (y.T @ y).ravel()
    covariance = _summed(blocks, dims, spread).reshape(kept, kept) / n
    return model, float(np.abs(covariance - np.eye(kept)).max())


def with_components(df: DataFrame, model: Whitening, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",)
                    ) -> DataFrame:
    """A row for every vector that was fitted and each component: the columns
    ``keep``, ``component`` (numbered from 1 by falling variance) and
    ``whitened``.  Other columns are not read."""
    dims, k = model.components.shape
    rows = df.where((F.size(vector) == dims) & is_complete(F.col(vector))) \
        .select(*keep, F.col(vector).cast("array<double>").alias("_vector"))
    schema = rows.select(*keep, F.lit(0).alias("component"), F.lit(0.0).alias("whitened")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, each = batch.num_rows, pa.array(np.repeat(np.arange(batch.num_rows), k))
            yield pa.record_batch([*(c.take(each) for c in batch.columns[:-1]),
                                   pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                                   pa.array(model.whiten(_rows(batch.column(len(keep)), dims)).ravel())], names=schema.names)
    return rows.mapInArrow(project, schema)
