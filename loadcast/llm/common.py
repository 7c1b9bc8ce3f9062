"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.session import scratch_dir

WORD = r"[ \t-\r]+"  # what stands between words: blank and the characters 9 to 13

FILTER_SLOTS = 1 << 25  # of a repeat filter: at most 524,288 rows of 16 bytes to broadcast


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    values that depend on row order, such as generated row numbers, stay fixed.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that one job writes on its way, each removed once no later step reads it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self._made: dict[str, str] = {}

    def stored(self, name: str, df: DataFrame, last_use_of: tuple[str, ...] = ()) -> DataFrame:
        """``df`` written and read back as ``stored`` does; it was the last to read the named earlier tables."""
        path = scratch_dir(self.spark, self.purpose)
        df.write.parquet(path)
        self._made[name] = path
        for old in last_use_of:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(old))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(path)


def spread(summary: DataFrame, *keys: str) -> DataFrame:
    """Deal an aggregate's rows out by a hash of its keys instead of the keys themselves.

    A join on the keys then shuffles both sides for itself, and adaptive
    execution may split the other side's hot keys. Directly on the aggregate it
    could not, because the join would reuse the aggregate's own partitions.
    """
    return summary.repartition(F.xxhash64(*keys))


def sent_if_small(table: DataFrame, rows: int = 1 << 22) -> DataFrame:
    """``table`` (of a few numbers a row), to be sent to every task by a join that uses it, unless it has more than ``rows`` rows."""
    return F.broadcast(table) if table.count() <= rows else table


def word_count(text: str | Column) -> Column:
    """Number of words in a text; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD), "")), F.lit(0)).cast("long")


def repeat_filter(hashes: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """A Bloom filter of the values that may occur more than once in column ``h``.

    Each value sets two of ``slots`` slots. The filter holds the slots set at
    least twice, 64 to a row, so it never has more than ``slots / 64`` rows and
    may be broadcast whatever the input's size. A fuller filter lets more
    single values through; it never misses a repeated one.
    """
    return (
        hashes.select(F.explode(_slots("h", slots)).alias("slot"))
        .groupBy("slot").count().where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    )


def maybe_repeated(rows: DataFrame, h: str, repeats: DataFrame, slots: int = FILTER_SLOTS) -> DataFrame:
    """``rows`` with boolean ``maybe``: false only where ``h`` is surely not repeated."""
    out = rows.withColumn("_slots", _slots(h, slots))
    for k in (0, 1):
        words = F.broadcast(repeats.select(F.col("word").alias(f"_w{k}"), F.col("bits").alias(f"_b{k}")))
        out = out.join(words, F.shiftright(F.col("_slots")[k], 6) == F.col(f"_w{k}"), "left")
    hit = [F.expr(f"coalesce(getbit(_b{k}, cast(_slots[{k}] & 63 as int)), 0) = 1") for k in (0, 1)]
    return out.withColumn("maybe", hit[0] & hit[1]).drop("_slots", "_w0", "_b0", "_w1", "_b1")


def _slots(h: str, slots: int) -> Column:
    return F.array(F.pmod(F.col(h), F.lit(slots)), F.pmod(F.xxhash64(F.col(h)), F.lit(slots)))
