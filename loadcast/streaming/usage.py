"""Streaming upsert of daily register reads and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadcast.columns import MEASURES, METER
from loadcast.sources.keyed import KeyedTable

USAGE_SCHEMA = T.StructType(
    [
        T.StructField(METER, T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)


def upsert_usage(spark: SparkSession, landing: str, out: str, checkpoints: str, trigger_once: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Merge each landed batch of daily reads into a table keyed by meter and day.

    The later ``received_at`` wins, so a version arriving after a newer one
    does not replace it. Merges are idempotent, so a batch replayed after a
    restart from ``checkpoints`` leaves the table unchanged. A batch takes all
    files that have landed, or at most ``files_per_batch``.
    """
    table = KeyedTable(f"{out}/usage", [METER, "day"], "received_at", "day", USAGE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*USAGE_SCHEMA.fieldNames()))

    stream = (
        spark.readStream.schema(USAGE_SCHEMA)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )
    trigger = {"availableNow": True} if trigger_once else {"processingTime": "30 seconds"}
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoints}/usage").trigger(**trigger).start()
    if trigger_once:
        query.awaitTermination()
    return table.read(spark)
