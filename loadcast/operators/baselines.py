"""The three naive forecasters, as array expressions on a window's target history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAIVE_MODELS = ("last_value", "moving_average", "weekly_seasonal_naive")


def forecast_last_value(h: Column, horizon: int) -> Column:
    """H copies of the newest value of the history."""
    return F.array_repeat(F.element_at(h, -1), horizon)


def history_mean(h: Column) -> Column:
    """Mean of the non-null values of an array, null if none."""
    acc = F.aggregate(
        h,
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda a, v: F.when(v.isNull(), a).otherwise(F.struct((a["s"] + v).alias("s"), (a["n"] + 1).alias("n"))),
    )
    return F.try_divide(acc["s"], acc["n"])


def forecast_moving_average(h: Column, horizon: int) -> Column:
    """H copies of the mean of the whole history (not recursive)."""
    return F.array_repeat(history_mean(h), horizon)


def forecast_seasonal_naive(h: Column, horizon: int, season: int = 7) -> Column:
    """Repeat the last p = min(season, len) values in order, cut to H."""
    size = F.size(h)
    p = F.least(F.lit(season), size)
    return F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda k: F.element_at(h, size - p + 1 + F.pmod(k - 1, p)),
    )


def naive_step(model: str, last: Column, mean: Column, recent: Column, step: Column) -> Column:
    """Prediction of one naive model at a 1-based step, from a window's reduced history."""
    if model == "last_value":
        return last
    if model == "moving_average":
        return mean
    if model == "weekly_seasonal_naive":
        p = F.size(recent)
        return F.element_at(recent, F.pmod(step - 1, p) + 1)
    raise ValueError(f"unknown naive model {model!r}")
