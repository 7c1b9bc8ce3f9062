"""Headed, semicolon-separated text exports: meter readings and station months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.columns import STATION_REQUIRED

RAW_READING_COLUMNS = [
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]

# A null marker that cannot occur in text, so that no field value reads as missing.
NO_MARKER = "\u0000"

READING_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.StringType())] + [T.StructField(c, T.StringType()) for c in RAW_READING_COLUMNS]
)


def _text_reader(spark: SparkSession, schema: T.StructType | None = None):
    reader = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("nullValue", "?")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def read_meter_csv(
    spark: SparkSession,
    path: str | list[str],
    key_from_path: str | None = None,
) -> DataFrame:
    """Read raw register exports, every field as text and a lone '?' as missing.

    The series key is the ``meter_id`` column when the files carry one. When
    each file holds one meter and names it in its path instead, pass a regular
    expression with one group, ``key_from_path``, to take the key from the
    file path. Values are never trimmed or cast.
    """
    if key_from_path is None:
        df = _text_reader(spark, READING_SCHEMA).csv(path)
        return df.select("meter_id", *RAW_READING_COLUMNS)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_READING_COLUMNS])
    df = _text_reader(spark, schema).csv(path)
    key = F.regexp_extract(F.col("_metadata.file_path"), key_from_path, 1)
    return df.select(key.alias("meter_id"), *RAW_READING_COLUMNS)


def station_columns(df: DataFrame) -> DataFrame:
    """Keep the station id and the eight fields the weather step needs; fail naming any missing."""
    missing = sorted(c for c in STATION_REQUIRED if c not in df.columns)
    if missing:
        raise ValueError(f"station table lacks required columns: {', '.join(missing)}")
    station = [F.col("NUM_POSTE").cast("string")] if "NUM_POSTE" in df.columns else [F.lit(None).cast("string").alias("NUM_POSTE")]
    measures = [F.col(c).try_cast("double").alias(c) for c in ["LAT", "LON", "RR", "NBJRR1", "NBJRR5", "NBJRR10", "NBJBROU"]]
    return df.select(*station, F.col("AAAAMM").cast("string"), *measures)


def read_station_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read monthly station files (``.csv`` or ``.csv.gz``, ';'-separated, headed).

    Every column is read as text first, so a blank month key cannot change
    how the others are typed; the eight weather fields are then selected by
    exact header name and the measures cast to double. No field text is a
    missing marker: a quoted empty month key stays empty text, while an
    empty unquoted field is missing.
    """
    df = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("inferSchema", False)
        .option("nullValue", NO_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
    return station_columns(df)
