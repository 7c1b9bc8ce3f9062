"""Parquet tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def missing_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn every field that is exactly '?' into null, as the text reader does."""
    return df.withColumns({c: F.when(F.col(c) != "?", F.col(c)) for c in columns})


def raw_readings(spark: SparkSession, base: str) -> DataFrame:
    """The raw reading export stored as Parquet, with '?' read as missing."""
    df = read_table(spark, base, "meter_readings")
    return missing_to_null(df, [c for c in df.columns if c != "meter_id"])


def stored_readings(spark: SparkSession, files: list[str]) -> DataFrame:
    """Raw readings with their file and 0-based row position in the stored file."""
    df = spark.read.parquet(*files)
    cols = df.columns
    return missing_to_null(
        df.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.row_index").alias("row_index"),
            *cols,
        ),
        [c for c in cols if c != "meter_id"],
    )
