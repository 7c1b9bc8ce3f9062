"""Supervised windows over daily series and the array features derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.daily import series_positions


def _check_sizes(input_len: int, horizon: int, stride: int) -> None:
    for name, v in (("input length", input_len), ("horizon", horizon), ("stride", stride)):
        if v <= 0:
            raise ValueError(f"{name} must be positive, got {v}")


def _windowed(df: DataFrame, keys: list[str], order_col: str, input_len: int, horizon: int, stride: int) -> tuple[DataFrame, Window, Window]:
    """Positions per series plus the input (L rows ending here) and output (next H rows) frames."""
    df = series_positions(df, keys, order_col)
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df, w.rowsBetween(1 - input_len, 0), w.rowsBetween(1, horizon)


def _window_rows(df: DataFrame, input_len: int, horizon: int, stride: int) -> DataFrame:
    """Keep rows that end a window's input and number the windows from 0."""
    start = F.col("rn") - input_len
    keep = (F.col("rn") >= input_len) & (F.col("rn") + horizon <= F.col("n")) & (F.pmod(start, F.lit(stride)) == 0)
    return df.where(keep).withColumn("sample_index", (start / stride).cast("int"))


def _nullable_list(c: Column, frame: Window) -> Column:
    """``collect_list`` that keeps nulls in place (plain collect_list drops them)."""
    return F.flatten(F.collect_list(F.array(c)).over(frame))


def sliding_windows(
    daily: DataFrame,
    keys: list[str],
    order_col: str,
    features: list[str],
    target: str,
    input_len: int = 90,
    horizon: int = 90,
    stride: int = 1,
) -> DataFrame:
    """Cut each series into windows: L rows of features in, the next H targets out.

    Window s starts at row s (0-based) for s = 0, stride, ... while
    s + L + H <= n. Each window is built on the row that ends its input, from
    two window frames over the series, so nothing leaves the series'
    partition. Nulls stay in place. A series too short for one window gives
    no rows, with the same schema.
    """
    _check_sizes(input_len, horizon, stride)
    missing = [c for c in [*features, target, order_col, *keys] if c not in daily.columns]
    if missing:
        raise ValueError(f"table lacks window columns: {', '.join(sorted(set(missing)))}")
    df, inp, out = _windowed(daily, keys, order_col, input_len, horizon, stride)
    row = F.array(*[F.col(c).cast("double") for c in features])
    df = df.select(
        *keys,
        "rn",
        "n",
        F.collect_list(row).over(inp).alias("x"),
        _nullable_list(F.col(target).cast("double"), out).alias("y"),
        F.collect_list(order_col).over(inp).alias("input_dates"),
        F.collect_list(order_col).over(out).alias("forecast_dates"),
    )
    return _window_rows(df, input_len, horizon, stride).select(
        *keys, "sample_index", "x", "y", "input_dates", "forecast_dates"
    )


def target_windows(
    daily: DataFrame,
    keys: list[str],
    order_col: str,
    target: str,
    input_len: int = 90,
    horizon: int = 90,
    stride: int = 1,
    season: int = 7,
) -> DataFrame:
    """Windows reduced to what the naive forecasters need, without the feature matrix.

    Per window: ``last`` (newest target), ``mean`` (mean of the L targets,
    nulls ignored), ``recent`` (the last min(season, L) targets, nulls in
    place), ``origin`` (the last input day), and the output ``y`` and
    ``forecast_dates``. These come from
    running window aggregates, so the L x F input matrix is never built.
    """
    _check_sizes(input_len, horizon, stride)
    df, inp, out = _windowed(daily, keys, order_col, input_len, horizon, stride)
    p = min(season, input_len)
    recent = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(1 - p, 0)
    v = F.col(target).cast("double")
    df = df.select(
        *keys,
        "rn",
        "n",
        F.col(order_col).alias("origin"),
        v.alias("last"),
        F.avg(v).over(inp).alias("mean"),
        _nullable_list(v, recent).alias("recent"),
        _nullable_list(v, out).alias("y"),
        F.collect_list(order_col).over(out).alias("forecast_dates"),
    )
    return _window_rows(df, input_len, horizon, stride).drop("rn", "n")


def target_history(x: Column, index: int = 0) -> Column:
    """The history of one feature of a window (the target is feature 0 by default)."""
    return F.transform(x, lambda r: r[index])


def multiscale_stats(h: Column, input_len: int, scales: tuple[int, ...] = (7, 30, 90)) -> Column:
    """Last value, mean, population std and mean first difference over the last m values, per scale.

    Each m is capped at the input length. A scale with a null among its m
    values gives four nulls. The slope is (last - first) / (m - 1), 0 for m = 1.
    """
    parts = []
    for scale in scales:
        m = min(scale, input_len)
        tail = F.slice(h, -m, m)
        complete = F.size(F.filter(tail, lambda v: v.isNull())) == 0
        total = F.aggregate(tail, F.lit(0.0), lambda acc, v: acc + v)
        mean = total / m
        var = F.aggregate(tail, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean)) / m
        last = F.element_at(tail, -1)
        slope = (last - F.element_at(tail, 1)) / (m - 1) if m > 1 else F.lit(0.0)
        for value in (last, mean, F.sqrt(var), slope):
            parts.append(F.when(complete, value.cast("double")))
    return F.array(*parts)


def window_patches(x: Column, input_len: int, patch_len: int = 14, patch_stride: int = 7) -> Column:
    """Overlapping patches of ``patch_len`` rows at ``patch_stride``, each flattened row after row."""
    if input_len < patch_len:
        raise ValueError(f"input length {input_len} is shorter than the patch length {patch_len}")
    count = 1 + (input_len - patch_len) // patch_stride
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.flatten(F.slice(x, i * patch_stride + 1, patch_len)),
    )


def window_channels(x: Column, n_features: int) -> Column:
    """Transpose a day-by-feature window into one history per feature."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)), lambda j: F.transform(x, lambda r: r[j]))
