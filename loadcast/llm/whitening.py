"""Whiten embeddings: a covariance summed over partitions, and its leading eigenvectors by bisection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import stored
from loadcast.sources.tables import read_table

COMPONENTS = 4
NO_SPREAD = 1e-12  # of the trace: a direction with less has no variance but for rounding
CLOSE = 1e-3  # of the norm: eigenvalues nearer than this need their vectors made orthogonal


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``a``, and the reflections that lead there."""
    a, mirrors = np.array(a, float), []
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        v = x / size if size > 0 else x
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w = 2 * (w - (v @ w) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are below each ``x``: sign changes of its Sturm sequence."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0), np.finfo(float).tiny)
    pivot, below = np.ones(len(x)), np.zeros(len(x), int)
    for i, d in enumerate(diagonal):
        pivot = d - x - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling, bisected until no number lies between the bounds."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.spacing(np.abs(high)) + np.finfo(float).tiny
    rank = len(diagonal) - np.arange(k)  # eigenvalues below a bound above the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of the tridiagonal system, with row exchanges; pivots of zero become ``tiny``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # each row's entries from its pivot on
    rows[:, 0], rows[:-1, 1] = diagonal, off
    b = b.copy()
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            b[i], b[i + 1] = b[i + 1], b[i]
        rows[i, 0] = rows[i, 0] or tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1] = below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0
        b[i + 1] -= factor * b[i]
    rows[-1, 0] = rows[-1, 0] or tiny
    for i in range(n - 1, -1, -1):
        b[i] = (b[i] - (rows[i, 1] * b[i + 1] if i + 1 < n else 0) - (rows[i, 2] * b[i + 2] if i + 2 < n else 0)) / rows[i, 0]
    return b


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric ``a``, falling, and their unit eigenvectors as rows.

    Inverse iteration finds each vector; one that belongs to a cluster of close
    eigenvalues is made orthogonal to the cluster's earlier ones each time.
    """
    scale = np.abs(a).max(initial=0) or 1.0
    diagonal, off, mirrors = tridiagonal(a / scale)
    values = leading_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    rng, vectors = np.random.default_rng(0), np.zeros((k, len(a)))
    for i, value in enumerate(values):
        cluster = i
        while cluster and values[cluster - 1] - values[cluster] <= CLOSE * norm:
            cluster -= 1
        x = rng.normal(size=len(a))
        for _ in range(5):
            x = _solve(diagonal - value, off, x / np.linalg.norm(x), np.finfo(float).eps * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[cluster:i].T @ (vectors[cluster:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for v in reversed(mirrors):
        part = vectors[:, len(a) - len(v) :]
        part -= 2 * np.outer(part @ v, v)
    return values * scale, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Whitening:
    """``n`` different vectors with ``sums`` per dimension, and what whitens them: a row of ``components`` and a value in ``variances`` each."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (vectors - mean) @ self.components.T / np.sqrt(self.variances)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size).astype(float)


def _products(rows: DataFrame, size: int, centred, width: int) -> np.ndarray:
    """Sum of the outer products of ``centred(vectors)``: each task adds up its own, and Spark adds the tasks' sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = centred(_matrix(batch["x"], size))
            total += x.T @ x
        for i in range(width):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, i)), pa.array(np.arange(width)), pa.array(total[i])], ["i", "j", "v"])

    parts = rows.select("x").mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((width, width))
    out[parts["i"], parts["j"]] = parts["v"]
    return (out + out.T) / 2


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on the different vectors of whole numbers in ``vectors``, all of one length; None without any.

    Repeated vectors count once. The driver holds one square matrix of the
    vectors' length. Directions without variance are no components, so there may
    be fewer than asked for.
    """
    rows = stored(vectors.select(F.col(vector_col).cast("array<long>").alias("x")).where("x is not null").distinct(), "whitening")
    first = rows.first()
    if first is None:
        return None
    size = len(first["x"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["x"].flatten().to_numpy().reshape(len(batch), size).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(len(batch), sums))], ["i", "s"])

    found = rows.mapInArrow(add, "i long, s long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    n, *sums = (int(r["s"]) for r in sorted(found))
    mean = np.array([s / n for s in sums])
    covariance = _products(rows, size, lambda x: x - mean, size) / n
    trace = float(np.trace(covariance))
    values, axes = leading_eigenvectors(covariance, min(components, size)) if size else (np.zeros(0), np.zeros((0, 0)))
    kept = values > NO_SPREAD * trace
    model = Whitening(n, sums, axes[kept], values[kept], values[kept] / trace if trace else values[kept], 0.0)
    width = len(model.variances)
    if width:
        model.identity_error = float(np.abs(_products(rows, size, model.apply, width) / n - np.eye(width)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, the row's coordinates along the model's components; null for a null vector."""
    docs = vectors.drop("whitened")
    kind, size = docs.schema, len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["x"].is_valid().to_numpy(zero_copy_only=False)
            places = np.append(0, np.cumsum(np.where(known, len(model.variances), 0)))
            found = model.apply(_matrix(batch["x"].drop_null(), size)).ravel()
            lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(found), mask=pa.array(~known))
            yield pa.RecordBatch.from_arrays([batch["row"], lists], ["row", "whitened"])

    rows = docs.select(F.struct("*").alias("row"), F.col(vector_col).cast("array<long>").alias("x"))
    return rows.mapInArrow(project, f"row {kind.simpleString()}, whitened array<double>").select("row.*", "whitened")


def whole_vectors(rows: DataFrame, vector_col: str = "embedding", steps: int = 256) -> DataFrame:
    """``rows`` whose vector has only finite entries, each rounded down to a multiple of 1 / ``steps`` and given as that whole number.

    Vectors of another length than most others (the longer ones, of equally many) are left out too.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    usual = rows.groupBy(F.size(vector_col).alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size(vector_col) == F.lit(usual)).withColumn(vector_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings`` of a folder on a grid of 1/256, a row per vector and component.

    ``deviation`` is the vector's squared distance from the mean, times ``n``
    squared, without rounding; null if it doesn't fit a long.
    """
    rows = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(rows)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    sums = F.array(*[F.lit(s).cast("decimal(38,0)") for s in model.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: (x * F.lit(model.n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    out = whiten(rows, model).select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return out.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
