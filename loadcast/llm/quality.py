"""Score text quality with a Gaussian-kernel ridge model over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import stored
from loadcast.llm.rolling import column_bytes, range_hashes, slices, word_bounds, _BYTE_CODE
from loadcast.sources.tables import read_table

FREQUENCIES = 200  # random Fourier features
WIDTH = 4.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3  # penalty per row
BINS = 512  # of raw scores, for calibration

STATISTICS = ["words", "word_length", "line_length", "lower", "upper", "digits", "beyond_ascii", "symbols", "stops", "blanks", "distinct", "most_frequent", "repeated_neighbours"]

_CLASSES = np.full(256, 6)  # other punctuation and symbols
for _k, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), range(128, 256), b".,;:!?'\"-()", b" \t\n\v\f\r"]):
    _CLASSES[list(_bytes)] = _k
_IN_CLASS = np.stack([_CLASSES == k for k in (0, 1, 2, 3, 6, 4, 5)]).astype(np.float32)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of every text, computed over all of it; an empty text has zeros."""
    data, bounds = column_bytes(texts)
    out = np.zeros((len(bounds) - 1, len(STATISTICS)), np.float32)
    for at, _, part, ends in slices(data, bounds):
        start, end, rows = word_bounds(part, ends)
        codes = range_hashes(_BYTE_CODE[part], start, end)
        full = np.flatnonzero(np.diff(ends))
        if not len(full):
            continue
        size = np.diff(ends)[full]
        out[at + full, 3:10] = np.stack([np.add.reduceat(c[part], ends[full]) for c in _IN_CLASS], axis=1) / size[:, None]
        out[at + full, 2] = np.log1p(size / (1 + np.add.reduceat(part == 10, ends[full], dtype=np.int64)))
        for i in full:
            a, b = rows[i], rows[i + 1]
            if a < b:
                own = codes[a:b]
                _, counts = np.unique(own, return_counts=True)
                out[at + i, [0, 1, 10, 11, 12]] = np.log1p(b - a), (end[a:b] - start[a:b]).mean(), len(counts) / (b - a), counts.max() / (b - a), (own[1:] == own[:-1]).mean() if b - a > 1 else 0
    return out


def rising_fit(weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing step function nearest to the bins' means ``total / weight``."""
    blocks: list[list[float]] = []
    for w, t in zip(weight, total):
        blocks.append([w, t, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(n), t / w) for w, t, n in blocks])


@dataclass
class QualityModel:
    """Scaling of the statistics, the kernel's features, their weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -10, 10)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / FREQUENCIES)
        return np.column_stack([waves, np.ones(len(waves))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def fit_quality_model(rows: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on all ``rows`` with ``statistics`` and a ``label`` of 0 or 1.

    Each partition sums its part of the ridge regression's normal equations;
    Spark adds the parts. The driver solves one system of fixed size. An
    isotonic curve over binned raw scores then turns them into probabilities.
    Without labelled rows every score is 0.5.
    """
    k = len(STATISTICS)
    summary = rows.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(k)]).first()
    rng = np.random.default_rng(seed)
    drawn = rng.normal(size=(k, FREQUENCIES)) / WIDTH, rng.uniform(0, 2 * np.pi, FREQUENCIES)
    if summary[0] is None:
        return QualityModel(np.zeros(k), np.ones(k), *drawn, np.zeros(FREQUENCIES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(summary[:k], float), np.array(summary[k:], float)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), *drawn, np.zeros(FREQUENCIES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FREQUENCIES + 1, FREQUENCIES + 2))
        for batch in batches:
            x = model.features(_matrix(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        return pa.table({"i": parts["i"][:1], "sums": [_matrix(parts["sums"].combine_chunks()).sum(axis=0)]})

    parts = rows.select("statistics", "label").mapInArrow(sums, "i long, sums array<double>")
    equations = np.array([r["sums"] for r in sorted(parts.groupBy("i").applyInArrow(add, "i long, sums array<double>").collect())])
    left, right = equations[:, :-1], equations[:, -1]
    model.weights = np.linalg.solve(left + np.eye(len(left)) * RIDGE * max(1.0, left[-1, -1]), right)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.features(_matrix(batch["statistics"])) @ model.weights, -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.round((raw + 0.5) / 2 * BINS).astype(np.int64)), batch["label"]], ["bin", "label"])

    binned = rows.select("statistics", F.col("label").cast("double")).mapInArrow(bins, "bin long, label double").groupBy("bin").agg(F.count("*"), F.sum("label")).collect()
    bin_, n, positive = np.array(sorted(tuple(r) for r in binned), float).T
    model.raw, model.calibrated = bin_ / BINS * 2 - 0.5, rising_fit(n, positive)
    return model


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``statistics`` of every text, written once for the steps that follow."""
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_statistics(batch["_text"])
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float32()))], [id_col, "statistics"])

    return stored(source.mapInArrow(measure, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, statistics array<float>"), "quality")


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` (with ``statistics``) with ``score`` in their place: the probability that the label is 1."""
    keep = [c for c in rows.columns if c not in ("statistics", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(model.scores(_matrix(batch["statistics"])))], [*keep, "score"])

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "statistics").mapInArrow(score, f"{kinds}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` of a folder as its ``labels`` mark quality; a third of the ids is held out from learning.

    Labels that are null or neither 0 nor 1 are ignored. A document labelled
    more than once counts once for each label.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    rows = with_statistics(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    model = fit_quality_model(stored(rows.where(part != 1).join(labels, "doc_id"), "quality"))
    scored = score_quality(rows.withColumn("held_out", F.coalesce(part == 1, F.lit(False))), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
