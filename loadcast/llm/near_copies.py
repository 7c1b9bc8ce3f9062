"""Group near copies of documents: circulant MinHash finds them, exact Jaccard confirms them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import spread, stored
from loadcast.llm.graph import connected_components
from loadcast.llm.rolling import column_bytes, mix, range_hashes, slices, word_hashes
from loadcast.sources.tables import read_table

BAND_ROWS = 5  # signature coordinates of a band
MISSED = 1e-6  # chance that a pair just at the threshold shares no band
BLOCK_SHINGLES = 400_000  # of the documents compared in one task, on either side
BLOCK_TEXTS = 1_500  # documents on either side; a task compares each pair of them


def shingle_sets(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """Distinct hashed shingles of every text, a slice of texts at a time.

    A text with fewer words than a shingle has is one shingle; without words it has none.
    """
    data, bounds = column_bytes(texts)
    for _, _, part, ends in slices(data, bounds):
        codes, rows = word_hashes(part, ends, lower=True)
        first = np.arange(max(0, len(codes) - words + 1))
        hashes = range_hashes(codes, first, first + words)
        sets = []
        for a, b in zip(rows[:-1], rows[1:]):
            whole = range_hashes(codes[a:b], np.array([0]), np.array([b - a])) if a < b < a + words else None
            sets.append(hashes[a:a] if a == b else np.unique(hashes[a : b - words + 1]) if whole is None else whole)
        yield sets


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def circulant_bands(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Band hashes (one row per set, none of which may be empty) of a circulant MinHash signature.

    The first permutation deals the shingles out over a circle of 2**32 places.
    The second one, turned by one more place each time, ranks the places:
    coordinate ``k`` is the smallest rank under ``k`` turns.
    """
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        code = np.full(len(sets), band + 1, np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            code = mix(code ^ np.minimum.reduceat(_permuted(places + np.uint32(k)), starts).astype(np.uint64))
        out[:, band] = code
    return out


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of those it is connected with by links of the given Jaccard percentage."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers, far below 2**24
    step = max(1, 4_000_000 // len(sets))
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, step):
        lo, hi = np.searchsorted(column, [a, a + step])
        present = np.zeros((len(sets), min(step, int(number[-1]) + 1 - a)), np.float32)
        present[owner[lo:hi], column[lo:hi] - a] = 1
        common += present @ present.T
    links = np.stack([(100 + percent) * own.astype(np.int64) >= percent * (size + sizes) for own, size in zip(common, sizes)])
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        least = np.array([label[own].min() for own in links])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent``.

    Letters A-Z count as lower case. Documents with equal sets form one class,
    and only classes are compared. Classes that share a band of their MinHash
    signatures fall into one cluster; within a cluster all full sets are
    compared, in blocks of bounded size, so a large cluster is many tasks and
    no pair is written out. What remains is connected into components.

    Returns per input row ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id in its component) and ``kept`` (the row has that id). A text
    that is null or has no words has 0 shingles and stands alone. Null ids take
    part but never name a component unless all of its ids are null; then all
    its rows are kept, as are rows that repeat the smallest id. Other columns
    are ignored.
    """
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    id_type = source.schema["id"].dataType.simpleString()

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch["text"], words):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                keys, found = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
                if len(full):
                    for i, row in zip(full, circulant_bands([sets[i] for i in full], bands)):
                        found[i] = row.view(np.int64)
                        keys[:, i] = mix(sets[i]).sum(dtype=np.uint64), mix(~sets[i]).sum(dtype=np.uint64)
                part = batch.slice(at, len(sets))
                at += len(sets)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["h"], pa.array(sizes, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), pa.array(found, pa.list_(pa.int64()))],
                    ["id", "h", "n", "k1", "k2", "bands"])

    rows = stored(source.mapInArrow(signatures, f"id {id_type}, h long, n long, k1 long, k2 long, bands array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "near-copies")
    filled = rows.where("n > 0")
    classes = stored(filled.groupBy("k1", "k2").agg(F.min("row").alias("node"), F.min("id").alias("least_id"), F.first("n").alias("n")), "near-copies")

    banded = filled.join(classes.select(F.col("node").alias("row")), "row", "left_semi").select("row", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("row").alias("hub"), F.count("*").alias("size")).where("size > 1")
    clusters = connected_components(banded.join(spread(hubs, "band"), "band").select(F.col("row").alias("a"), F.col("hub").alias("b")))
    compared = _compare(source, filled, classes, clusters, words, percent)
    components = connected_components(compared)

    named = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(named.join(spread(names, "component"), "component").select("k1", "k2", "component_id"), "near-copies")
    grouped = filled.join(named, ["k1", "k2"]).select("id", "n", "component_id")
    out = grouped.unionByName(rows.where("n = 0").select("id", "n", F.col("id").alias("component_id")))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compare(source: DataFrame, rows: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what belongs together in each cluster of classes."""
    members = clusters.join(classes.select("node", "n"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = members.join(spread(blocks, "component"), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.join(rows.select(F.col("row").alias("node"), "id", "h"), "node").select("node", "component", "blocks", "block", F.col("id").alias("own_id"), F.col("h").alias("own_h"))
    texts = source.join(members, (F.col("h") == F.col("own_h")) & F.col("id").eqNullSafe(F.col("own_id")))
    sides = texts.select("node", "text", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "node", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def connect(group: pa.Table) -> pa.Table:
        sets = [s for part in shingle_sets(group["text"], words) for s in part]
        nodes = group["node"].to_numpy()
        return pa.table({"a": nodes, "b": nodes[linked_to(sets, percent)]})

    return sides.groupBy("component", "low", "high").applyInArrow(connect, "a long, b long").where("a != b")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents`` of a folder whose 3-word shingle sets are at least 85 % alike."""
    return near_copies(read_table(spark, folder, "documents"), words=3, percent=85)
