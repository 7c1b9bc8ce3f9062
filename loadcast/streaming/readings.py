"""Streaming ingest of raw reading files and per-day running totals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.columns import AVERAGED, MEASURES, METER
from loadcast.functions.parsing import parse_reading_time
from loadcast.operators import readings as ops
from loadcast.sources.text import READING_SCHEMA

READING_COLUMNS = [METER, "datetime", "date", *MEASURES]
DAILY_SUMS = ["global_active_power", "global_reactive_power", "sub_metering_1", "sub_metering_2", "sub_metering_3"]


def reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw reading text files as they land in ``landing`` (any depth), fixed schema, '?' as missing."""
    return (
        spark.readStream.schema(READING_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("nullValue", "?")
        .option("emptyValue", "")
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", True)
        .csv(landing)
    )


def parse_stream(raw: DataFrame) -> DataFrame:
    """Canonical names, parsed timestamp (null when it does not parse), coerced measures, day."""
    df = ops.canonical_columns(raw)
    df = df.withColumn("datetime", parse_reading_time(F.col("date_raw"), F.col("time_raw")))
    df = ops.coerce_numeric(df)
    return ops.day_bucket(df)


def _run(query, trigger_once: bool) -> None:
    if trigger_once:
        query.awaitTermination()


def ingest_readings(spark: SparkSession, landing: str, out: str, checkpoints: str, trigger_once: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Append parsed readings to ``out/readings`` and quarantine unparseable rows in ``out/quarantine``.

    Both sinks are Parquet file sinks, whose commit log makes each file's
    rows land exactly once across restarts from ``checkpoints``. Readings
    are not filled here: a later file may still fill a gap.
    """
    parsed = parse_stream(reading_stream(spark, landing, files_per_batch))
    trigger = {"availableNow": True} if trigger_once else {"processingTime": "30 seconds"}
    good = (
        parsed.where(F.col("datetime").isNotNull())
        .select(*READING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{out}/readings")
        .option("checkpointLocation", f"{checkpoints}/readings")
        .trigger(**trigger)
        .start()
    )
    bad = (
        parsed.where(F.col("datetime").isNull())
        .select(METER, "date_raw", "time_raw", F.lit("date or time does not parse").alias("reason"))
        .writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoints}/quarantine")
        .trigger(**trigger)
        .start()
    )
    _run(good, trigger_once)
    _run(bad, trigger_once)
    kinds = [f"{METER} string", "datetime timestamp_ntz", "date date", *[f"{c} double" for c in MEASURES]]
    try:
        return spark.read.schema(", ".join(kinds)).parquet(f"{out}/readings")
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], ", ".join(kinds))


def daily_running_totals(spark: SparkSession, landing: str, out: str, checkpoints: str, trigger_once: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Per meter and day: reading count, sums and means, updated as readings stream in.

    Each batch writes its own part of the totals below ``out/parts``, and reading
    adds the parts up. So the stream keeps no state, late rows count for their
    day however late they arrive, and a batch that is replayed after a restart
    replaces its part.
    """
    values = [*DAILY_SUMS, *AVERAGED]

    def add(batch: DataFrame, batch_id: int) -> None:
        known = [F.count(c).alias(f"{c}_known") for c in AVERAGED]
        part = batch.groupBy(METER, "date").agg(F.count(F.lit(1)).alias("readings"), *[F.sum(c).alias(c) for c in values], *known)
        part.write.mode("overwrite").parquet(f"{out}/parts/batch={batch_id}")

    parsed = parse_stream(reading_stream(spark, landing, files_per_batch)).where(F.col("datetime").isNotNull())
    trigger = {"availableNow": True} if trigger_once else {"processingTime": "30 seconds"}
    query = parsed.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoints}/daily").trigger(**trigger).start()
    _run(query, trigger_once)
    return read_running_totals(spark, out)


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals that ``daily_running_totals`` has written so far."""
    kinds = [f"{METER} string", "date date", "readings long", *[f"{c} double" for c in (*DAILY_SUMS, *AVERAGED)], *[f"{c}_known long" for c in AVERAGED]]
    try:
        parts = spark.read.schema(", ".join(kinds)).parquet(f"{out}/parts")
    except AnalysisException:  # nothing has arrived yet
        parts = spark.createDataFrame([], ", ".join(kinds))
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in DAILY_SUMS]
    means = [F.try_divide(F.sum(c), F.sum(f"{c}_known")).alias(c) for c in AVERAGED]
    return parts.groupBy(METER, "date").agg(F.sum("readings").alias("readings"), *sums, *means)
