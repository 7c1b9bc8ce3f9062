"""Remove passages that occur more than once, by checking ever longer windows of words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import Steps, spread
from loadcast.llm.rolling import column_bytes, range_hashes, slices, word_hashes
from loadcast.sources.tables import read_table


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``width`` neighbours."""
    at, covered = np.arange(len(values)), 1

    def better(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    while covered * 2 <= width:
        at = better(at[:-covered], at[covered:])
        covered *= 2
    return better(at[: len(at) - (width - covered)], at[width - covered :]) if width > covered else at


def window_runs(codes: np.ndarray, rows: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Group each text's windows into runs around one short anchor.

    A window's anchor is the quarter-length gram with the smallest hash in it,
    so equal windows have equal anchors at equal places. Neighbouring windows
    with one anchor, and one half-length gram around it, form a run.
    """
    short, half = max(1, window // 4), max(1, window // 2)
    empty = {k: np.zeros(0, np.int64) for k in ("doc", "start", "n", "short", "half", "run")}
    if len(codes) < window:
        return empty
    start = np.arange(len(codes) - window + 1)
    doc = np.searchsorted(rows, start, "right") - 1
    grams = np.arange(len(codes) - short + 1)
    short_hash = range_hashes(codes, grams, grams + short)
    anchor = smallest_in_window(short_hash, window - short + 1)
    middle = np.where(anchor - start <= window - half, anchor, anchor + short - half)
    valid = start + window <= rows[doc + 1]
    start, doc, anchor, middle = (x[valid] for x in (start, doc, anchor, middle))
    if not len(start):
        return empty
    new = np.append(True, (np.diff(start) > 1) | (np.diff(doc) > 0) | (np.diff(anchor) != 0) | (np.diff(middle) != 0))
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(start)))
    start, middle = start[first], middle[first]
    return {"doc": doc[first], "start": start - rows[doc[first]], "n": n, "short": short_hash[anchor[first]].view(np.int64),
            "half": range_hashes(codes, middle, middle + half).view(np.int64), "run": range_hashes(codes, start, start + n + window - 1).view(np.int64)}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, keep_text: bool = True) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts anywhere else.

    The other place may be in the same text, and may overlap. All windows are
    judged on the texts as given, so no occurrence of a repeated passage stays.
    Grams of a quarter of the length are compared first; only where one is
    repeated, the gram of twice its length is, and only where that is repeated
    the whole windows are. Runs of windows that are equal as a whole count as
    one, so a passage in very many texts is compared once.

    Returns per input row ``id_col``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and, with ``keep_text``, ``kept_text``: the kept words
    joined by one space. Null and empty texts have no words. Repeated rows are
    texts of their own, hence repeat each other. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"), F.length(text_col).alias("size"))
    id_type = source.schema["id"].dataType.simpleString()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(["h", "size"])
            data, bounds = column_bytes(batch["text"])
            for at, _, part, ends in slices(data, bounds):
                runs = window_runs(*word_hashes(part, ends), window)
                own = keys.take(pa.array(runs.pop("doc") + at))
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(x) for x in runs.values())], ["h", "size", *runs])

    steps = Steps(docs.sparkSession, "passages")
    runs = steps.stored("all runs", source.select("text", "h", "size").mapInArrow(find_runs, "h long, size int, start long, n long, short long, half long, run long"))
    several = runs.groupBy("short").count().where("count > 1")
    runs = runs.join(spread(several, "short"), "short", "left_semi").drop("short").withColumn("row", F.monotonically_increasing_id())
    runs = steps.stored("runs", runs, last_use_of=("all runs",))
    kinds = steps.stored("all kinds", runs.groupBy("half", "run").agg(F.count("*").alias("times"), F.min("row").alias("row")))
    around = kinds.groupBy("half").agg(F.sum("times").alias("all_times"), F.count("*").alias("kinds")).where("all_times > 1")
    kinds = steps.stored("kinds", kinds.join(spread(around, "half"), "half"), last_use_of=("all kinds",))

    # A run that is the only kind around its gram is repeated as a whole; of the others each window is looked up.
    whole = kinds.where("kinds = 1").select("half", "run", F.lit(None).cast("array<int>").alias("some"))
    unsure = kinds.where("kinds > 1").select("row", "times").join(runs, "row").groupBy("h", "size").agg(
        F.collect_list(F.struct("start", "n", "half", "run", "times")).alias("runs"))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch["text"])
            for at, end, part, ends in slices(data, bounds):
                codes, rows = word_hashes(part, ends)
                lists = batch["runs"].slice(at, end - at)
                own = lists.flatten()
                start, n, half, run, times = (own.field(i).to_numpy() for i in range(5))
                first = start + np.repeat(rows[:-1], lists.value_lengths().to_numpy())
                which = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                begin = first[which] + place
                full = range_hashes(codes, begin, begin + window).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (half[which], run[which], times[which], place.astype(np.int32), full)],
                                                 ["half", "run", "times", "place", "full"])

    texts = source.join(spread(unsure, "h", "size"), ["h", "size"]).select("text", "runs")
    windows = steps.stored("windows", texts.mapInArrow(hash_windows, "half long, run long, times long, place int, full long").distinct())
    again = windows.groupBy("half", "full").agg(F.sum("times").alias("all_times")).where("all_times > 1")
    some = windows.join(spread(again, "half", "full"), ["half", "full"], "left_semi").groupBy("half", "run").agg(F.collect_list("place").alias("some"))
    found = steps.stored("found", whole.unionByName(some), last_use_of=("kinds", "windows"))
    marks = runs.join(found, ["half", "run"]).groupBy("h", "size").agg(F.collect_set(F.struct("start", "n", "some")).alias("marks"))
    marks = steps.stored("marks", marks, last_use_of=("runs", "found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["marks"]):
                all_words = (text.as_py() or "").encode().split()
                left = all_words
                if found.is_valid:
                    starts = np.zeros(len(all_words) + 1, np.int64)
                    for m in found.as_py():
                        for a, n in [(m["start"], m["n"])] if m["some"] is None else [(m["start"] + i, 1) for i in m["some"]]:
                            starts[a] += 1
                            starts[a + n + window - 1] -= 1
                    left = [w for w, covered in zip(all_words, np.cumsum(starts)) if not covered]
                n_words.append(len(all_words))
                n_removed.append(len(all_words) - len(left))
                kept.append(b" ".join(left))
            out = [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])]
            yield pa.RecordBatch.from_arrays(out + [pa.array(kept, pa.binary()).cast(pa.string())] * keep_text, names)

    names = ["id", "n_words", "n_removed", "kept_sha256"] + ["kept_text"] * keep_text
    schema = f"id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    marked = source.join(marks, ["h", "size"], "left").select("id", "text", "marks")
    return marked.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` of a folder without passages of 35 words that occur again."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), keep_text=False)
