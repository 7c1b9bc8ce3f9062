"""Per-series standardisation fitted on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_STD = 1e-6


def fit_scaler(train: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """Mean and population std per series of every feature and of the target, one row per series.

    Columns ``<feature>_mean``, ``<feature>_std`` and ``target_mean``,
    ``target_std``. A std below 1e-6, or of a column with no value, becomes 1.
    """
    cols = {**{f: F.col(f) for f in features}, "target": F.col(target)}
    aggs = []
    for name, c in cols.items():
        std = F.stddev_pop(c.cast("double"))
        aggs.append(F.avg(c.cast("double")).alias(f"{name}_mean"))
        aggs.append(F.when(std >= MIN_STD, std).otherwise(F.lit(1.0)).alias(f"{name}_std"))
    return train.groupBy(*keys).agg(*aggs)


def scaler_rows(stats: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Long form of ``fit_scaler``: one row per series and column name."""
    entries = [F.struct(F.lit(n).alias("column"), F.col(f"{n}_mean").alias("mean"), F.col(f"{n}_std").alias("std")) for n in names]
    return stats.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.column", "_e.mean", "_e.std")


def standardize(daily: DataFrame, stats: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """Scale features and add ``target``: the raw target scaled once with its own pair.

    The target is scaled from its raw value even when it is also a feature.
    """
    joined = daily.join(stats, on=keys, how="inner")
    scaled = {f: (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_std") for f in features}
    scaled["target"] = (F.col(target) - F.col("target_mean")) / F.col("target_std")
    drop = [f"{n}_{s}" for n in [*features, "target"] for s in ("mean", "std")]
    keep_target = [c for c in drop if c.startswith("target_")]
    return joined.withColumns(scaled).drop(*[c for c in drop if c not in keep_target])


def unstandardize(scaled: DataFrame, column: str = "target", out: str = "restored") -> DataFrame:
    """Map a scaled target back to original units with ``target_mean`` and ``target_std``."""
    return scaled.withColumn(out, F.col(column) * F.col("target_std") + F.col("target_mean"))
