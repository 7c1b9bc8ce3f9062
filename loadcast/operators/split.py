"""Chronological train/test flags and the validation part of training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.daily import series_positions


def chronological_split(
    daily: DataFrame,
    keys: list[str],
    order_col: str,
    test_days: int = 365,
    input_days: int = 90,
    on_short: str = "drop",
) -> DataFrame:
    """Flag rows ``in_train`` (first n - T) and ``in_test`` (last T + L) per series, by row count.

    The L warm-up rows carry both flags, so test inputs look back into
    training days. A series with n <= T + L rows is dropped
    (``on_short="drop"``) or fails the job (``on_short="error"``). Adds
    ``rn`` and ``n``.
    """
    if test_days <= 0 or input_days <= 0:
        raise ValueError("test_days and input_days must be positive")
    if on_short not in ("drop", "error"):
        raise ValueError(f"on_short must be 'drop' or 'error', got {on_short!r}")
    t, l = test_days, input_days
    df = series_positions(daily, keys, order_col)
    if on_short == "error":
        msg = F.concat(F.lit("series too short for the split: "), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]))
        df = df.withColumn("n", F.when(F.col("n") > t + l, F.col("n")).otherwise(F.raise_error(msg).cast("int")))
    df = df.where(F.col("n") > t + l)
    return df.withColumns(
        {
            "rn": F.col("rn").cast("int"),
            "in_train": F.col("rn") <= F.col("n") - t,
            "in_test": F.col("rn") > F.col("n") - t - l,
        }
    )


def short_series(daily: DataFrame, keys: list[str], test_days: int = 365, input_days: int = 90) -> DataFrame:
    """Report the series too short for a split, with their row count."""
    counts = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") <= test_days + input_days)


def validation_split(windows: DataFrame, keys: list[str], fraction: float = 0.2) -> DataFrame:
    """Mark the newest ``max(1, round(N * f))`` windows of each series as validation.

    Halves round to even. Series left with no training window are dropped.
    """
    if not 0.0 < fraction < 0.5:
        raise ValueError(f"validation fraction must lie in (0, 0.5), got {fraction}")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = windows.withColumn("_n", n)
    n_val = F.greatest(F.lit(1), F.bround(F.col("_n") * F.lit(fraction)).cast("int"))
    df = df.withColumn("_nval", n_val).where(F.col("_n") - F.col("_nval") >= 1)
    return df.withColumn("is_validation", F.col("sample_index") >= F.col("_n") - F.col("_nval")).drop("_n", "_nval")
