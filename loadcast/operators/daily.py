"""Daily tables: rollup, calendar completion, latest versions and calendar encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.columns import AVERAGED, METER, SUMMED
from loadcast.functions.calendar import calendar_columns


def daily_rollup(
    readings: DataFrame,
    keys: list[str] = [METER],
    day_col: str = "date",
    summed: list[str] = SUMMED,
    averaged: list[str] = AVERAGED,
) -> DataFrame:
    """One row per series and day: plain sums (0 over only nulls) and means (null over only nulls).

    Every reading counts, repeated rows each time; absent minutes are not
    inserted, so partial days sum less. The aggregate is partial before the
    shuffle, so only one row per series, day and task crosses the network.
    """
    aggs = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in summed]
    aggs += [F.avg(c).alias(c) for c in averaged]
    return readings.groupBy(*keys, day_col).agg(*aggs)


def complete_calendar(daily: DataFrame, keys: list[str] = [METER], day_col: str = "date") -> DataFrame:
    """Give each series one row per day from its first to its last day; absent days get nulls.

    The calendar is generated per series from its own bounds, so no day
    outside a series' range appears.
    """
    bounds = daily.groupBy(*keys).agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day_col))
    values = [c for c in daily.columns if c not in (*keys, day_col)]
    return days.join(daily, on=[*keys, day_col], how="left").select(*keys, day_col, *values)


def latest_versions(
    df: DataFrame,
    keys: list[str] = [METER, "day"],
    version_col: str = "received_at",
    series_keys: list[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the one with the greatest version.

    Rows tied on the version are interchangeable; among unequal ties the
    choice is still deterministic (the greatest values win, nulls lowest), so
    applying the same input twice, in any order or split, gives the same
    table.

    Without ``series_keys`` this is a grouped aggregate, partial before the
    shuffle. With ``series_keys`` (a prefix of ``keys``, such as the meter)
    it is a window over each series sorted by the remaining keys and then
    newest version first, keeping the first row of every key: the shuffle
    and sort by series are then shared with any later per-series window.
    Use it for series of bounded length such as daily tables.
    """
    values = [c for c in df.columns if c not in keys]
    ordered = [version_col] + [c for c in values if c != version_col]
    if not series_keys:
        best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
        return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])
    rest = [k for k in keys if k not in series_keys]
    w = Window.partitionBy(*series_keys).orderBy(*[F.col(k).asc() for k in rest], *[F.col(c).desc_nulls_last() for c in ordered])
    previous = F.lag(F.struct(*[F.col(k) for k in rest]), 1).over(w)
    first = previous.isNull() | (previous != F.struct(*[F.col(k) for k in rest]))
    return df.withColumn("_first", first).where("_first").select(*keys, *values)


def add_calendar(df: DataFrame, day_col: str = "date") -> DataFrame:
    """Append the six calendar encodings of the day; they are computed, never filled."""
    return df.withColumns(calendar_columns(F.col(day_col)))


def calendar_features(days: DataFrame, day_col: str = "day") -> DataFrame:
    """One row per distinct day with its six calendar encodings."""
    return add_calendar(days.select(day_col).distinct(), day_col)


def series_positions(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Add ``rn`` (1-based position) and ``n`` (series length) per series."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    whole = Window.partitionBy(*keys)
    return df.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(whole))
