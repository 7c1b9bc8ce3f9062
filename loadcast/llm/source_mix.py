"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.common import stored, word_count
from loadcast.sources.tables import read_table

BLOCK_WORDS = 256
MAX_PASSES = 3
ROWS_TOGETHER = 1 << 14  # about as many rows are put in order in one window


@dataclass
class Mix:
    """A mix and what it was made from.

    ``rows`` has a row per input row: ``id``, ``row`` (a number of its own),
    ``size`` (words), ``source_size``, ``target`` and ``taken`` (words the mix
    takes of the row, repeats counted). ``pieces`` is the mix itself, in order:
    at ``position`` it takes ``words`` words of ``row``, in pass ``turn`` over
    the row's source.
    """

    rows: DataFrame
    pieces: DataFrame


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, none above ``MAX_PASSES`` times its own size."""
    targets, left, open_ = {}, float(sum(sizes.values())), list(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * unit > MAX_PASSES * sizes[s]]
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        targets |= {s: float(MAX_PASSES * sizes[s]) for s in full}
        left -= sum(MAX_PASSES * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def rising_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1.0 + i % 3 for i, s in enumerate(ordered)}


def _running(rows: DataFrame, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the rows of the same ``source_no`` before each row.

    Rows are summed within parts, and the parts' totals carried on, so that a
    large source is many windows.
    """
    before = F.coalesce(F.sum("_total").over(Window.partitionBy("source_no").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = rows.groupBy("source_no", part).agg(F.sum(value).alias("_total")).select("source_no", part, before.alias("_before"))
    within = Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, ["source_no", part]).withColumn(name, F.col(name) + F.col("_before")).drop("_before"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: dict[str | None, float] | None = None, seed: int = 0, key_col: str | None = None) -> Mix:
    """Mix all documents so that each source has its share of as many words as there are.

    A source's documents are shuffled and laid end to end, repeated up to
    ``MAX_PASSES`` times, and cut into blocks of ``BLOCK_WORDS`` words. The
    schedule gives each source as many slots as its target needs blocks. Slots
    are ordered by a van der Corput sequence, whose points spread evenly over
    the sources' cumulative shares at every length, so each stretch of the mix
    has nearly the target weights. A source's n-th slot takes its n-th block.

    ``weights`` has a positive weight for every source, null included;
    ``rising_weights`` is the default. The list of sources must fit the driver,
    as the weights do. Null, empty and blank texts have no words and are never
    taken. Equal rows are mixed as rows of their own, and ids may be null. Other
    columns are ignored. The same rows and seed give the same mix, however the
    rows are stored: their order follows a hash of their texts and of ``key_col``
    (the id by default).
    """
    spark = docs.sparkSession
    small = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.xxhash64(F.lit(seed), F.col(key_col or id_col), text_col).alias("key"), word_count(text_col).alias("size"), F.col(source_col).alias("source")), "mix")

    found = {r["source"]: (r["size"], r["n"]) for r in small.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes = {s: size for s, (size, _) in found.items()}
    targets = share_out(sizes, weights or rising_weights(list(sizes)))
    recipe, first = [], 0
    for number, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        slots = math.ceil(round(targets[source]) / BLOCK_WORDS)
        recipe.append((source, number, sizes[source], targets[source], round(targets[source]), first, slots))
        first += slots
    recipe = spark.createDataFrame(recipe, "source string, source_no int, source_size long, target double, goal long, first_slot long, slots long")
    small = small.join(F.broadcast(recipe), small["source"].eqNullSafe(recipe["source"])).drop("source")

    bits = max(1, (first - 1).bit_length())
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    stretches = recipe.withColumn("from", F.explode(F.expr(f"filter(sequence(0, slots, {ROWS_TOGETHER}), x -> x < slots)"))).repartition("source_no", "from")
    own = F.explode(F.sequence(F.col("first_slot") + F.col("from"), F.col("first_slot") + F.least(F.col("from") + ROWS_TOGETHER, "slots") - 1))
    slots = stretches.select("source_no", own.alias("id")).select("source_no", mirrored.alias("position"), F.lit(1).alias("one"))
    slots = _running(slots.withColumn("part", F.expr(f"position div {ROWS_TOGETHER}")), "part", ["position"], "one", "block").select("source_no", "block", "position")

    parts = 1 + sum(n for _, n in found.values()) // ROWS_TOGETHER
    laid = small.where("size > 0").withColumn("part", F.pmod("key", F.lit(parts)))
    laid = _running(laid, "part", ["key", "row"], "size", "start")
    turns = laid.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    turns = turns.withColumn("start", F.col("start") + F.col("turn") * F.col("source_size")).withColumn("end", F.least(F.col("start") + F.col("size"), "goal")).where("start < end")
    cut = turns.withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")))
    words = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("start", F.col("block") * BLOCK_WORDS)
    pieces = cut.select("source_no", "block", "row", "turn", "start", words.alias("words")).join(slots, ["source_no", "block"])
    pieces = stored(pieces.select("position", "row", "turn", "start", "words"), "mix").orderBy("position", "start").drop("start")

    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    rows = small.select("id", "row", "size", "source_size", "target").join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))
    return Mix(rows, pieces)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all ``documents`` of a folder takes of each, with rising source weights."""
    rows = mix_sources(read_table(spark, folder, "documents")).rows
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
