"""Jobs over the minute-level reading export: cleaning, filling and daily tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.columns import CALENDAR, DAILY_MEASURES, MEASURES, METER
from loadcast.functions.parsing import is_reading_time, reading_day
from loadcast.operators import daily as daily_ops
from loadcast.operators import fill
from loadcast.operators import readings as ops
from loadcast.session import job_dir, scratch_dir
from loadcast.sources.results import build, build_once, source_state, write_table
from loadcast.sources.tables import raw_readings, read_table, stored_readings

CLEAN_COLUMNS = [METER, "datetime", "date", "date_raw", "time_raw", *MEASURES]


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Canonical names, parsed timestamps (bad rows dropped), numeric measures and the day."""
    df = ops.canonical_columns(raw)
    df = ops.parse_timestamps(df)
    df = ops.coerce_numeric(df)
    return ops.day_bucket(df)


def stored_parsed(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed readings, written first for the gap fills, which read them twice."""
    return write_table(parsed_readings(raw).select(*columns), scratch_dir(raw.sparkSession, "parsed-readings"))


def clean(raw: DataFrame) -> DataFrame:
    """The clean reading table: parsed, coerced and gap-filled in elapsed time per meter."""
    df = stored_parsed(raw, CLEAN_COLUMNS)
    df = fill.interpolate_time(df, [METER], "datetime", MEASURES, bucket_col="date")
    return df.select(*CLEAN_COLUMNS)


def daily_table(readings: DataFrame) -> DataFrame:
    """Daily features from clean readings: rollup, full calendar, row-position fill, calendar columns."""
    df = ops.unmetered_energy(readings)
    df = daily_ops.daily_rollup(df, [METER], "date")
    df = daily_ops.complete_calendar(df, [METER], "date")
    df = fill.interpolate_rows(df, [METER], "date", DAILY_MEASURES)
    return daily_ops.add_calendar(df, "date").select(METER, "date", *DAILY_MEASURES, *CALENDAR)


def canonical_columns(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings with canonical column names."""
    return ops.canonical_columns(raw_readings(spark, base))


def parse_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose date and time parse, with their timestamp."""
    df = ops.parse_timestamps(ops.canonical_columns(raw_readings(spark, base)))
    return df.select(METER, "date_raw", "time_raw", "datetime")


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row with its seven measures as numbers (bad text as null)."""
    raw = raw_readings(spark, base)
    df = ops.coerce_numeric(ops.canonical_columns(raw))
    return df.select(METER, F.col("date_raw").alias("Date"), F.col("time_raw").alias("Time"), *MEASURES)


def limit_readings(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """The first ``n`` raw rows in stored order, with their 0-based ``file_row``.

    Files are taken in path order, and only as many as hold ``n`` rows are read.
    """
    return first_rows(stored_readings(spark, first_files(spark, f"{base.rstrip('/')}/meter_readings.parquet", n)), n)


def first_files(spark: SparkSession, path: str, n: int) -> list[str]:
    """The first files of a Parquet table, in path order, that together have at least ``n`` rows; all if there aren't as many.

    Rows are counted from the files' footers, one more file, then two, then four.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    taken, rows, step = 0, 0, 1
    while rows < n and taken < len(files):
        rows += spark.read.parquet(*map(unquote, files[taken : taken + step])).count()
        taken, step = taken + step, 2 * step
    return [unquote(f) for f in files[: max(1, taken)]]


def first_rows(stored: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows of a table with ``file_path`` and ``row_index``, in file order."""
    head = stored.where(F.col("row_index") < n)
    counts = stored.groupBy("file_path").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_path", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = head.join(F.broadcast(offsets), on="file_path", how="inner")
    out = out.withColumn("file_row", (F.col("_offset") + F.col("row_index")).cast("bigint")).where(F.col("file_row") < n)
    cols = [c for c in stored.columns if c not in ("file_path", "row_index")]
    return out.select("file_row", *cols)


def quarantine_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw reading rows that timestamp parsing drops, unchanged, with the field that ``failed``: Date, Time or both."""
    df = read_table(spark, base, "meter_readings")
    bad_date, bad_time = reading_day(F.col("Date")).isNull(), ~is_reading_time(F.col("Time"))
    failed = F.when(bad_date & bad_time, "both").when(bad_date, "Date").when(bad_time, "Time")
    return df.withColumn("failed", failed).where("failed is not null")


def order_series(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings numbered per meter in ascending time."""
    df = parsed_readings(raw_readings(spark, base))
    return ops.order_series(df, [METER], "datetime", "date").select(METER, "datetime", "rn")


def interpolate_time(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with measures filled linearly in elapsed time per meter."""
    df = stored_parsed(raw_readings(spark, base), [METER, "datetime", "date", *MEASURES])
    df = fill.interpolate_time(df, [METER], "datetime", MEASURES, bucket_col="date")
    return df.select(METER, "datetime", *MEASURES)


def fill_forward_backward(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with measures carried forward, then backward, per meter."""
    df = stored_parsed(raw_readings(spark, base), [METER, "datetime", "date", *MEASURES])
    df = fill.fill_forward_backward(df, [METER], "datetime", MEASURES, bucket_col="date")
    return df.select(METER, "datetime", *MEASURES)


def day_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with their calendar day."""
    return parsed_readings(raw_readings(spark, base)).select(METER, "datetime", "date")


def write_clean(df: DataFrame, path: str) -> None:
    """Write the clean reading table partitioned by day.

    A day's rows go to one task, so that a day is one file. With many shuffle
    partitions, as large exports need, they go to several, by meter. The number
    of tasks is fixed, because creating files takes longer than filling them.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    meters = F.pmod(F.xxhash64(METER), F.lit(1 + tasks // 365))
    df.repartition(tasks, "date", meters).write.mode("overwrite").partitionBy("date").parquet(path)


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    """Clean reading table, written partitioned by day; returns the table as read back.

    Each run writes a new version and commits it with its row count and the
    files it was made from. Earlier versions stay, for results that read them.
    """
    return _stored_clean(spark, base, build)


def _stored_clean(spark: SparkSession, base: str, how: Callable[..., str]) -> DataFrame:
    """The clean reading table of a version that ``how`` (``build`` or ``build_once``) gives."""
    root, state = job_dir(spark, "clean_readings", base), source_state(spark, base, "meter_readings")
    version = how(spark, root, state, ["readings"], lambda out: write_clean(clean(raw_readings(spark, base)), f"{out}/readings"))
    return spark.read.parquet(f"{version}/readings").select(*CLEAN_COLUMNS)


def unmetered_energy(spark: SparkSession, base: str) -> DataFrame:
    """Per clean reading: active energy in Wh per minute not covered by the sub-meters."""
    df = ops.unmetered_energy(clean(raw_readings(spark, base)))
    return df.select(METER, "datetime", "sub_metering_remainder")


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Clean readings rolled up to one row per meter and day."""
    df = ops.unmetered_energy(clean(raw_readings(spark, base)))
    return daily_ops.daily_rollup(df, [METER], "date").select(METER, "date", *DAILY_MEASURES)


def complete_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Daily rollup with every day of each meter's range present."""
    df = ops.unmetered_energy(clean(raw_readings(spark, base)))
    df = daily_ops.daily_rollup(df, [METER], "date")
    return daily_ops.complete_calendar(df, [METER], "date").select(METER, "date", *DAILY_MEASURES)


def day_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How much of each meter's day was really measured; sums of days with few measured minutes are too low or rest on filled values."""
    return ops.day_coverage(parsed_readings(raw_readings(spark, base)))


def write_daily(df: DataFrame, path: str) -> DataFrame:
    """Write a daily table partitioned by meter (one file per meter) and read it back."""
    df.repartition(METER).write.mode("overwrite").partitionBy(METER).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def daily_features(spark: SparkSession, base: str) -> DataFrame:
    """Complete, filled daily table with calendar columns; written partitioned by meter."""
    out = f"{job_dir(spark, 'daily_features', base)}/daily"
    return write_daily(daily_table(clean(raw_readings(spark, base))), out)


def daily_features_from_clean(spark: SparkSession, base: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Daily features of the given days (all by default) from the table that ``clean_readings`` wrote.

    That table is stored by day, so no other day is read, and none has a
    bearing on how gaps are filled. It is written first if it isn't there yet,
    isn't whole, or was made from other files than the export has now.
    """
    readings = _stored_clean(spark, base, build_once)
    if first_day is not None:
        readings = readings.where(F.col("date") >= F.lit(first_day))
    if last_day is not None:
        readings = readings.where(F.col("date") <= F.lit(last_day))
    return write_daily(daily_table(readings), f"{job_dir(spark, 'daily_features_from_clean', base)}/daily")
