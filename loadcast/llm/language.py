"""Tell a text's language with error-correcting output codes over byte n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.rolling import _LOWER_CODE, column_bytes, mix, slices
from loadcast.sources.tables import read_table

BUCKETS = 1 << 13  # of hashed n-grams
GRAM = 3  # bytes of an n-gram
SHARPNESS = 8.0  # how fast a bit's loss falls with the mean log-odds of a text's n-grams
UNKNOWN = "und"


def gram_buckets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte; A-Z count as lower case.

    ``bounds`` are the texts' ends in ``data``. N-grams end with their text, so
    the last ones are shorter.
    """
    code = _LOWER_CODE[data]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(code))  # bytes from here to the text's end
    padded = np.append(code, np.zeros(GRAM - 1, np.uint64))
    out = code
    for k in range(1, GRAM):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(code)], np.uint64(0))
    return (mix(out) & np.uint64(BUCKETS - 1)).astype(np.int32)


def codewords(languages: int) -> np.ndarray:
    """A word of +1 and -1 for each language.

    Up to five languages get every way to split them in two; more get hashed
    bits, about ten times as many as would tell them apart.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.stack([1.0 - 2 * (splits >> i & 1) for i in range(languages)])
    bits = 10 * math.ceil(math.log2(languages))
    hashed = mix(np.arange(1, languages * bits + 1, dtype=np.uint64)).reshape(languages, bits)
    words = 1.0 - 2 * (hashed & np.uint64(1)).astype(float)
    return words[:, np.abs(words.sum(axis=0)) < languages]


@dataclass
class LanguageModel:
    """``weights`` has each n-gram bucket's log-odds for every bit of the codewords."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language.

    Tasks count n-grams by language and Spark adds the counts, so the driver
    receives ``BUCKETS`` numbers a language at most. Every language weighs the
    same in a bit's classifier, however many rows it has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, bounds = column_bytes(batch["text"])
            langs = batch["lang"].to_pylist()
            for at, end, part, ends in slices(data, bounds):
                buckets = gram_buckets(part, ends)
                for lang, a, b in zip(langs[at:end], ends[:-1], ends[1:]):
                    totals[lang] = totals.get(lang, 0) + np.bincount(buckets[a:b], minlength=BUCKETS)
        for lang, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), pa.array(some), pa.array(counts[some])], ["lang", "bucket", "n"])

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    words = codewords(len(languages))
    sides = [np.maximum(side, 0).T @ table / np.maximum(1, np.maximum(side, 0).sum(axis=0))[:, None] for side in (words, -words)] if languages else []
    weights = np.log(np.maximum(sides[0], 1e-9) / np.maximum(sides[1], 1e-9)).T if len(languages) > 1 else np.zeros((BUCKETS, words.shape[1]))
    return LanguageModel(languages, words, weights.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to all columns of ``docs``.

    Each bit's classifier averages its log-odds over the whole text. A
    language's loss is the logistic loss of its codeword's bits; the language
    with the least loss wins, and ``score`` is its share of the likelihood.
    ``ambiguous`` marks texts whose winner has less than half of it. Texts that
    are null or have no letter are ``und`` with score 0, as are all texts if
    the model knows no language. Columns with the added names are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch["_text"])
            margins = np.zeros((len(bounds) - 1, model.words.shape[1]))
            for at, end, part, ends in slices(data, bounds):
                full = np.flatnonzero(np.diff(ends))
                if len(full):
                    buckets = gram_buckets(part, ends)
                    sums = np.stack([np.add.reduceat(w[buckets], ends[full], dtype=np.float64) for w in bits], axis=1)
                    margins[at + full] = sums / np.diff(ends)[full, None]
            loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * model.words[None]).sum(axis=2)
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            score = 1 / share.sum(axis=1)
            letters = batch["_letters"].to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(model.languages, object)[loss.argmin(axis=1)], UNKNOWN)
            out = [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(letters & (score < 0.5))]
            yield pa.RecordBatch.from_arrays([batch["doc"], *out], ["doc", *added])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(False)})
    bits = np.ascontiguousarray(model.weights.T)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.col(text_col).alias("_text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc {kind}, lang_pred string, score double, ambiguous boolean").select("doc.*", *added)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents`` of a folder; a quarter of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_language_model(docs.where(part != 2))
    rows = docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text")
    return predict_languages(rows, model).drop("text")
