"""Jobs over daily register reads: latest versions, splits, windows, scaling and naive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.columns import DEFAULT_FEATURES, MEASURES, METER, TARGET
from loadcast.operators import baselines as naive
from loadcast.operators import daily as daily_ops
from loadcast.operators import evaluate
from loadcast.operators import fill
from loadcast.operators import scaling
from loadcast.operators import split as split_ops
from loadcast.operators import windows as win
from loadcast.session import job_dir
from loadcast.sources.keyed import KeyedTable
from loadcast.sources.results import write_table_set
from loadcast.sources.tables import read_table

USAGE_COLUMNS = [METER, "day", "received_at", *MEASURES]
KEYS = [METER]
T_DAYS, L_DAYS, H_DAYS = 365, 90, 90


def latest_usage(spark: SparkSession, base: str) -> DataFrame:
    """daily_usage reduced to the latest received version per meter and day."""
    df = read_table(spark, base, "daily_usage").select(*USAGE_COLUMNS)
    return daily_ops.latest_versions(df, [METER, "day"], "received_at", series_keys=[METER]).select(*USAGE_COLUMNS)


def split_usage(spark: SparkSession, base: str, test_days: int = T_DAYS, input_days: int = L_DAYS, on_short: str = "drop") -> DataFrame:
    """Latest daily reads flagged in_train / in_test per meter."""
    return split_ops.chronological_split(latest_usage(spark, base), KEYS, "day", test_days, input_days, on_short)


def test_windows(spark: SparkSession, base: str, horizon: int = H_DAYS, features: list[str] = MEASURES) -> DataFrame:
    """Windows over each meter's test rows (positions restart at 0 in the test part)."""
    test = split_usage(spark, base).where("in_test")
    return win.sliding_windows(test, KEYS, "day", features, TARGET, L_DAYS, horizon, 1)


def upsert_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    """Merge all daily reads into an empty keyed table; returns the merged table."""
    reads = read_table(spark, base, "daily_usage").select(*USAGE_COLUMNS)
    table = KeyedTable(f"{job_dir(spark, 'upsert_daily_usage', base)}/usage", [METER, "day"], "received_at", "day", reads.schema)
    table.reset(spark)
    table.merge(reads)
    return table.read(spark).select(*USAGE_COLUMNS)


def interpolate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Latest daily reads with missing measures filled by row position per meter."""
    df = fill.interpolate_rows(latest_usage(spark, base), KEYS, "day", MEASURES)
    return df.select(METER, "day", *MEASURES)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar encodings of every distinct day of daily_usage."""
    return daily_ops.calendar_features(read_table(spark, base, "daily_usage"), "day")


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Train/test flags of each meter's latest daily reads."""
    return split_usage(spark, base).select(METER, "day", "rn", "in_train", "in_test")


def sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    """Supervised windows (L = 90, H = 90) over each meter's test rows."""
    return test_windows(spark, base)


def validation_split(spark: SparkSession, base: str, fraction: float = 0.2) -> DataFrame:
    """Validation flags of the windows of each meter's training part."""
    train = split_usage(spark, base).where("in_train")
    w = win.target_windows(train, KEYS, "day", TARGET, L_DAYS, H_DAYS, 1).select(METER, "sample_index")
    return split_ops.validation_split(w, KEYS, fraction).select(METER, "sample_index", "is_validation")


def fitted_stats(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    flagged = split_usage(spark, base)
    stats = scaling.fit_scaler(flagged.where("in_train"), KEYS, MEASURES, TARGET)
    return flagged, stats


def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Per meter and column: mean and population std on training rows."""
    _, stats = fitted_stats(spark, base)
    return scaling.scaler_rows(stats, KEYS, [*MEASURES, "target"])


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Every daily value scaled with its meter's training statistics."""
    flagged, stats = fitted_stats(spark, base)
    return scaling.standardize(flagged, stats, KEYS, MEASURES, TARGET).select(METER, "day", "target", *MEASURES)


def unstandardize(spark: SparkSession, base: str) -> DataFrame:
    """Scaled targets mapped back to original units."""
    flagged, stats = fitted_stats(spark, base)
    scaled = scaling.standardize(flagged, stats, KEYS, MEASURES, TARGET)
    return scaling.unstandardize(scaled).select(METER, "day", F.col("target").alias("scaled"), "restored")


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Default model features present in daily_usage, with their position."""
    columns = read_table(spark, base, "daily_usage").columns
    if TARGET not in columns:
        raise ValueError(f"target column {TARGET} is not in the table")
    present = [c for c in DEFAULT_FEATURES if c in columns]
    schema = T.StructType([T.StructField("position", T.IntegerType(), False), T.StructField("feature", T.StringType(), False)])
    return spark.createDataFrame(list(enumerate(present)), schema)


def _history(spark: SparkSession, base: str) -> DataFrame:
    return test_windows(spark, base).withColumn("h", win.target_history(F.col("x")))


def forecast_last_value(spark: SparkSession, base: str) -> DataFrame:
    """Last-value forecasts of every test window."""
    df = _history(spark, base)
    return df.select(METER, "sample_index", naive.forecast_last_value(F.col("h"), H_DAYS).alias("prediction"))


def forecast_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Whole-window mean forecasts of every test window."""
    df = _history(spark, base)
    return df.select(METER, "sample_index", naive.forecast_moving_average(F.col("h"), H_DAYS).alias("prediction"))


def forecast_seasonal_naive(spark: SparkSession, base: str) -> DataFrame:
    """Weekly seasonal naive forecasts of every test window."""
    df = _history(spark, base)
    return df.select(METER, "sample_index", naive.forecast_seasonal_naive(F.col("h"), H_DAYS).alias("prediction"))


def flatten_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Last-value forecasts as one row per window and step."""
    df = _history(spark, base).withColumn("prediction", naive.forecast_last_value(F.col("h"), H_DAYS))
    return evaluate.flatten_predictions(df, KEYS, "last_value", H_DAYS, 0)


def multiscale_stats(spark: SparkSession, base: str) -> DataFrame:
    """Recent-history statistics of every test window."""
    df = _history(spark, base)
    return df.select(METER, "sample_index", win.multiscale_stats(F.col("h"), L_DAYS).alias("stats"))


def window_patches(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping 14-day patches of every test window."""
    df = test_windows(spark, base)
    return df.select(METER, "sample_index", win.window_patches(F.col("x"), L_DAYS).alias("patches"))


def window_channels(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature histories of every test window."""
    df = test_windows(spark, base)
    return df.select(METER, "sample_index", win.window_channels(F.col("x"), len(MEASURES)).alias("channels"))


def write_splits(spark: SparkSession, base: str, text: bool = False) -> DataFrame:
    """Write the flagged daily table and its train and test parts; returns the test part as read back."""
    flagged = split_usage(spark, base)
    out = job_dir(spark, "write_splits", base)
    tables = write_table_set(flagged, out, [METER, "day", *MEASURES], text=text)
    return tables["test"]
