"""Reading-level operators: names, timestamps, numbers, order and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.columns import MEASURES, METER, RAW_TO_CANONICAL
from loadcast.functions.parsing import elapsed_micros, is_reading, to_number, valid_reading_time
from loadcast.operators.daily import complete_calendar


def canonical_columns(raw: DataFrame) -> DataFrame:
    """Rename the nine raw headers to canonical names; fail naming any that is missing.

    Header matching is exact; other columns pass through unchanged.
    """
    missing = sorted(canon for raw_name, canon in RAW_TO_CANONICAL.items() if raw_name not in raw.columns)
    if missing:
        raise ValueError(f"raw readings lack required columns: {', '.join(missing)}")
    return raw.withColumnsRenamed(RAW_TO_CANONICAL)


def parse_timestamps(df: DataFrame, date_col: str = "date_raw", time_col: str = "time_raw") -> DataFrame:
    """Add ``datetime`` from day-first date and time text; drop rows that do not parse."""
    texts = F.col(date_col), F.col(time_col)
    return df.where(is_reading(*texts)).withColumn("datetime", valid_reading_time(*texts))


def coerce_numeric(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Cast measure texts to double; anything that is not a plain number becomes null."""
    return df.withColumns({c: to_number(F.col(c)) for c in columns})


def day_bucket(df: DataFrame, time_col: str = "datetime", out: str = "date") -> DataFrame:
    """Add the calendar day of the zone-less timestamp."""
    return df.withColumn(out, F.to_date(F.col(time_col)))


def unmetered_energy(df: DataFrame) -> DataFrame:
    """Add ``sub_metering_remainder``: active energy in Wh per minute not seen by the sub-meters.

    It may be negative and is null when any of the four inputs is null.
    """
    remainder = (
        F.col("global_active_power") * 1000.0 / 60.0
        - F.col("sub_metering_1")
        - F.col("sub_metering_2")
        - F.col("sub_metering_3")
    )
    return df.withColumn("sub_metering_remainder", remainder)


def order_series(
    df: DataFrame,
    keys: list[str] = [METER],
    time_col: str = "datetime",
    bucket_col: str = "date",
    out: str = "rn",
) -> DataFrame:
    """Number each series' rows 1..n in ascending time; equal times take consecutive numbers.

    A series is numbered bucket by bucket (``bucket_col``, a day by default):
    rows are ranked inside their (series, bucket) group, and each bucket is
    offset by the row count of the series' earlier buckets. The offsets come
    from a small table with one row per series and bucket, so a series with
    a large share of all rows is still numbered by many tasks.
    """
    group = [*keys, bucket_col]
    local = F.row_number().over(Window.partitionBy(*group).orderBy(time_col))
    ranked = df.withColumn("_local_rn", local)
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, on=group, how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_local_rn")).cast("bigint"))
        .drop("_local_rn", "_offset")
    )


def with_elapsed(df: DataFrame, time_col: str = "datetime", out: str = "_t") -> DataFrame:
    """Add the timestamp as a long of microseconds, for range frames and interpolation."""
    return df.withColumn(out, elapsed_micros(F.col(time_col)))


def day_coverage(readings: DataFrame, measure: str = "global_active_power", keys: list[str] = [METER], time_col: str = "datetime") -> DataFrame:
    """Per series and day, from its first to its last reading: how many ``minutes`` have a reading, and how many a ``measure``.

    Minutes are kept as bits, 64 to a number. Tasks combine the bits they have
    before the shuffle, and repeated readings change nothing.
    """
    minute = F.hour(time_col) * 60 + F.minute(time_col)
    marked = readings.select(*keys, F.to_date(time_col).alias("date"), F.floor(minute / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), minute % 64).alias("bit"), F.col(measure).isNotNull().alias("known"))
    words = marked.groupBy(*keys, "date", "word").agg(F.bit_or("bit").alias("any"), F.bit_or(F.when(F.col("known"), F.col("bit")).otherwise(0)).alias("measured"))
    counts = words.groupBy(*keys, "date").agg(F.sum(F.bit_count("any")).alias("minutes"), F.sum(F.bit_count("measured")).alias("measured_minutes"))
    whole = complete_calendar(counts, keys, "date").fillna(0, ["minutes", "measured_minutes"])
    return whole.select(*keys, "date", F.col("minutes").cast("int"), F.col("measured_minutes").cast("int"), (F.col("measured_minutes") / 1440).alias("measured_share"))
