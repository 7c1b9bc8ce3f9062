"""Global 1-based positions over a sorted table, without a single-partition window."""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_position(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Sort ``df`` and add the 1-based global row position as ``out``.

    The sort is a range-partitioned shuffle; the sorted table is checkpointed
    so its partitions are fixed. One small job counts the rows of each
    partition (one number per partition reaches the driver), and a second
    pass adds each partition's offset to its local row numbers. No step
    holds more than one partition.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = dict(sorted_df.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    schema = T.StructType(sorted_df.schema.fields + [T.StructField(out, T.LongType(), False)])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pid = batch.column("_pid")[0].as_py()
            start = offsets.get(pid, 0) + seen + 1
            seen += batch.num_rows
            yield batch.append_column(out, pa.array(range(start, start + batch.num_rows), pa.int64()))

    return sorted_df.mapInArrow(number, schema).drop("_pid")
