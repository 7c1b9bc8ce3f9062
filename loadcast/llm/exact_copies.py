"""Find exact copies of texts with a Bloom filter, so that unique texts never shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import FILTER_SLOTS, maybe_repeated, repeat_filter, spread, stored
from loadcast.sources.tables import read_table


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = FILTER_SLOTS) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    A first pass over the texts' digests fills a Bloom filter with those that
    may be repeated. Rows outside the filter are unique and pass straight
    through; only the others are grouped.

    Returns ``id_col``, ``keep_id`` (the largest id of the equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty.
    Exactly one row of each group has ``kept``: among rows that repeat the
    largest id, any one of them. Null ids rank below all others, so ``keep_id``
    is null only where every id of the group is. Other columns are ignored.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"),
        ).withColumn("h", F.xxhash64("sha")),
        "exact-copies",
    )
    marked = maybe_repeated(digests, "h", repeat_filter(digests.select("h"), slots), slots)
    single = marked.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    several = marked.where("maybe").select("id", "row", "sha")
    groups = several.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    grouped = several.join(spread(groups, "sha"), "sha").select("id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "sha")
    return single.unionByName(grouped).withColumnsRenamed({"id": id_col, "sha": "text_sha256"})


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact copies among all ``documents`` of a folder of tables."""
    return mark_exact_copies(read_table(spark, folder, "documents"))
