"""Score texts for toxicity: a Kneser-Ney character model of toxic texts against one of ordinary texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.common import sent_if_small, spread, stored
from loadcast.llm.quality import rising_fit
from loadcast.llm.rolling import _LOWER, column_bytes, mix, slices
from loadcast.sources.tables import read_table

GRAM = 4  # bytes: a letter and up to three before it in its word
DISCOUNT = 0.75
TOXIC_WORDS = 0.01  # expected share among a toxic text's words
TABLE_ROWS = 1 << 21  # a larger table of n-grams is joined instead of sent to every task: 16 bytes a row
BINS = 200  # per unit of the raw scores' logarithm, for calibration

_EDGE = 1  # stands before and after every word
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def letter_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of letters, and where each row's runs begin; bytes beyond ASCII are letters."""
    inside = np.append(_IS_LETTER[data], False)
    starts, ends = inside.copy(), np.zeros(len(inside), bool)
    starts[1:] &= ~inside[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    starts[inner] = inside[inner]
    ends[1:] = inside[:-1] & (~inside[1:] | starts[1:])
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(start, bounds)


def word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter of each word and at its end, as one number, and where each word's begin.

    A byte of the number is a letter, A-Z as lower case; ``_EDGE`` begins the first n-grams of a word.
    """
    sizes = end - start + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)  # in the word, from 0
    at = np.repeat(start, sizes) + place
    own = np.where(place < np.repeat(sizes, sizes) - 1, _LOWER[data[np.minimum(at, len(data) - 1)]], _EDGE)
    grams = own.copy()
    for k in range(1, GRAM):
        before = np.concatenate([np.zeros(k, np.int64), own[:-k]])[: len(own)]
        grams |= np.where(place >= k, before, np.where(place == k - 1, _EDGE, 0)) << (8 * k)
    return grams, first


def _gram_counts(docs: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts' different words each n-gram occurs, from ``text`` and ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False).astype(bool)
            data, bounds = column_bytes(batch["text"])
            for at, _, part, ends in slices(data, bounds):
                start, end, rows = letter_words(part, ends)
                if not len(start):
                    continue
                grams, first = word_grams(part, start, end)
                row = np.repeat(np.arange(len(ends) - 1), np.diff(rows))
                spelled = np.add.reduceat(mix(grams.astype(np.uint64) ^ mix(np.arange(len(grams), dtype=np.uint64) - np.repeat(first, end - start + 1).astype(np.uint64))), first)
                _, once = np.unique(mix(spelled ^ mix(row.astype(np.uint64))), return_index=True)
                taken = np.zeros(len(start), bool)
                taken[once] = True
                sizes = end - start + 1
                keep, toxic = np.repeat(taken, sizes), np.repeat(labels[at + row], sizes)
                found, which = np.unique(grams[keep], return_inverse=True)
                counts = [np.bincount(which, toxic[keep] == t, len(found)).astype(np.int64) for t in (True, False)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], ["gram", "toxic", "ordinary"])

    return docs.select("text", "label").mapInArrow(count, "gram long, toxic long, ordinary long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _context(gram: str) -> Window:
    """All n-grams that differ in their last letter only, 256 at most."""
    return Window.partitionBy(F.shiftright(gram, 8))


def _backoff(seen: DataFrame) -> DataFrame:
    """Probability of the last letter of each ``gram`` of ``GRAM - 1`` letters, shared by both classes.

    A Kneser-Ney chain: a shorter n-gram counts the different letters it
    follows, not its occurrences, and what is discounted goes to a shorter one.
    """
    levels = [seen.select("gram", (F.col("toxic") + F.col("ordinary")).alias("n"))]
    for size in range(GRAM - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        level = levels[-1].select(shorter.alias("to"), F.when(shorter == F.col("gram"), F.col("n")).otherwise(1).alias("n"))
        levels.append(level.groupBy(F.col("to").alias("gram")).agg(F.sum("n").alias("n")))
    lower = None
    for size, level in enumerate(reversed(levels[1:]), start=1):
        shared = F.lit(1 / 256) if lower is None else F.col("p")
        if lower is not None:
            level = level.withColumn("to", F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))).join(lower.withColumnRenamed("gram", "to"), "to")
        kinds, total = F.count("*").over(_context("gram")), F.sum("n").over(_context("gram"))
        lower = level.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * kinds * shared) / total).alias("p"))
    return lower


def gram_ratios(seen: DataFrame) -> DataFrame:
    """``ratio`` of each ``gram``: how much likelier toxic texts continue with its last letter, as a logarithm.

    Both classes discount their own counts and give the rest to the shared
    backoff. So an n-gram that neither has seen leaves the ratio of these rests,
    which only depends on the letters before; it is listed with last byte 0.
    """
    levels = seen.withColumn("to", F.col("gram").bitwiseAND(F.lit((1 << 8 * (GRAM - 1)) - 1))).join(_backoff(seen).withColumnRenamed("gram", "to"), "to")
    for kind in ("toxic", "ordinary"):
        total, kinds = F.sum(kind).over(_context("gram")), F.count_if(F.col(kind) > 0).over(_context("gram"))
        levels = levels.withColumn(f"{kind}_rest", F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0))
        levels = levels.withColumn(f"{kind}_p", F.coalesce(F.greatest(F.col(kind) - DISCOUNT, F.lit(0)) / F.nullif(total, F.lit(0)), F.lit(0)) + F.col(f"{kind}_rest") * F.col("p"))
    own = levels.select("gram", F.log(F.col("toxic_p") / F.col("ordinary_p")).alias("ratio"))
    rest = levels.groupBy(F.shiftleft(F.shiftright("gram", 8), 8).alias("gram")).agg(F.log(F.first("toxic_rest") / F.first("ordinary_rest")).alias("ratio"))
    return own.unionByName(rest)


def _word_evidence(ratio: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of a word in a toxic text, of whose words only ``TOXIC_WORDS`` are toxic."""
    return np.log1p(TOXIC_WORDS * np.expm1(np.minimum(ratio, 50)))


def _evidence_in_tasks(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``docs`` with ``evidence``, looked up in a table that each task holds."""
    table = ratios.orderBy("gram").toPandas()
    known, ratio = np.append(table["gram"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(table["ratio"].to_numpy(np.float32), np.float32(0))

    def look_up(grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, grams)
        unseen = np.flatnonzero(known[at] != grams)
        found = ratio[at]
        before = grams[unseen] & ~0xFF
        at = np.searchsorted(known, before)
        found[unseen] = np.where(known[at] == before, ratio[at], 0)
        return found

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch["text"])
            out = np.zeros(len(bounds) - 1)
            for at, _, part, ends in slices(data, bounds):
                start, end, words = letter_words(part, ends)
                full = np.flatnonzero(np.diff(words))
                if len(full):
                    grams, first = word_grams(part, start, end)
                    evidence = _word_evidence(np.add.reduceat(look_up(grams), first, dtype=np.float64))
                    out[at + full] = np.add.reduceat(evidence, words[full]) / np.diff(words)[full]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "evidence"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(weigh, f"{kinds}, evidence double")


def _evidence_by_joins(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``docs`` with ``evidence`` from a table of any size: each different word is looked up once."""

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch["text"])
            for at, _, part, ends in slices(data, bounds):
                start, end, words = letter_words(part, ends)
                if len(start):
                    grams, first = word_grams(part, start, end)
                    row = np.repeat(batch["row"].to_numpy()[at : at + len(ends) - 1], np.diff(words))
                    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(grams)), pa.int32()), pa.array(grams))
                    yield pa.RecordBatch.from_arrays([pa.array(row), lists], ["row", "grams"])

    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "toxicity")
    words = rows.select("row", "doc.text").mapInArrow(words_of, "row long, grams array<long>").groupBy("row", "grams").agg(F.count("*").alias("n"))
    words = stored(words.withColumn("word", F.sha2(F.to_json("grams"), 256)), "toxicity")
    parts = words.groupBy("word").agg(F.first("grams").alias("grams")).select("word", F.explode("grams").alias("gram"))
    before = ratios.where("gram & 255 = 0").select(F.col("gram").alias("before"), F.col("ratio").alias("rest"))
    parts = parts.join(ratios, "gram", "left").withColumn("before", F.col("gram").bitwiseAND(F.lit(~0xFF))).join(before, "before", "left")
    ratio = F.sum(F.coalesce("ratio", "rest", F.lit(0.0)))
    evidence = parts.groupBy("word").agg(F.log1p(TOXIC_WORDS * F.expm1(F.least(ratio, F.lit(50.0)))).alias("evidence"))
    weighed = words.join(spread(evidence, "word"), "word").groupBy("row").agg((F.sum(F.col("evidence") * F.col("n")) / F.sum("n")).alias("evidence"))
    return rows.join(weighed, "row", "left").select("doc.*", F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def _evidence(docs: DataFrame, ratios: DataFrame, table_rows: int) -> DataFrame:
    return (_evidence_in_tasks if ratios.count() <= table_rows else _evidence_by_joins)(docs, ratios)


def _bin(evidence: Column) -> Column:
    return F.round(BINS * F.log10(1 + 1e3 * F.greatest(evidence + 0.01, F.lit(0)))).cast("int")


@dataclass
class ToxicityModel:
    """``ratios`` as ``gram_ratios`` returns them, and the probability ``calibrated`` for each of ``bins``."""

    ratios: DataFrame
    bins: np.ndarray
    calibrated: np.ndarray


def fit_toxicity_model(docs: DataFrame, text_col: str = "text", label_col: str = "label", table_rows: int = TABLE_ROWS) -> ToxicityModel:
    """Learn from all ``docs`` whose label is 0 or 1 (toxic).

    Spark counts n-grams and smooths them; the table grows with the labelled
    texts and stays in the shared folder. Null texts count as empty. An isotonic
    curve over the same texts' evidence gives probabilities; without labelled
    texts every score is 0.
    """
    rows = docs.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    ratios = stored(gram_ratios(stored(_gram_counts(rows), "toxicity")), "toxicity")
    binned = _evidence(rows, ratios, table_rows).groupBy(_bin(F.col("evidence")))
    found = sorted(map(tuple, binned.agg(F.count("*"), F.sum("label")).collect()))
    bins, n, toxic = np.array(found or [(0, 1, 0)], float).T
    return ToxicityModel(ratios, bins, rising_fit(n, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", table_rows: int = TABLE_ROWS) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to all columns of ``docs``; a column of that name is replaced.

    The evidence is the words' mean log-likelihood ratio, so it doesn't depend
    on a text's length. A text without letters, or null, has none.
    """
    others = [c for c in docs.columns if c not in ("score", text_col)]
    rows = docs.select(F.struct(*others).alias("doc") if others else F.lit(0).alias("doc"), F.col(text_col).alias("text"))
    weighed = _evidence(rows, model.ratios, table_rows)
    bounds, values = F.array(*map(F.lit, model.bins.tolist())), F.array(*map(F.lit, model.calibrated.tolist()))
    below = F.greatest(F.size(F.filter(bounds, lambda b: b <= _bin(F.col("evidence")))), F.lit(1))
    kept = [F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "score"]
    return weighed.select(*kept, F.element_at(values, below).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` of a folder as its ``labels`` mark toxicity; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity_model(docs.where(part != 0).join(sent_if_small(labels), "doc_id"))
    scored = score_toxicity(docs.withColumn("held_out", F.coalesce(part == 0, F.lit(False))), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
