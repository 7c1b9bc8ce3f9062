"""Gap filling: linear in elapsed time or row position, and forward then backward.

Reading-level series can be very long and one meter may hold a large share
of all rows, so the time-based fills never put a whole series in one task.
They work per (series, bucket) group, where the bucket is the reading day:
inside a group, running window frames find each row's nearest known value
before and after it; across groups, a small table of every group's first
and last known point carries those anchors forward and backward. The result
is exact for gaps of any length.

Daily series have at most one row per day, so ``interpolate_rows`` uses a
plain per-series window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.parsing import elapsed_micros
from loadcast.session import spread


def _neighbours(df: DataFrame, keys: list[str], bucket: str, t: str, values: list[str]) -> DataFrame:
    """The rows that lack a value, with the nearest known (t, v) at or before (``_p_``) and at or after (``_q_``) each.

    Rows at the same time are peers (range frames), so a missing value sees a
    known value recorded at its own time. Ties are broken by value (the
    largest before, the smallest after), so the fill does not depend on the
    order of rows within equal times.

    A row can only be the nearest known one if the row next to it lacks a value
    or it has peers. All others are left out before the neighbours are sought.
    """
    group = [*keys, bucket]
    ordered = Window.partitionBy(*group).orderBy(F.col(t))
    up = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*group).orderBy(F.col(t).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def known(v: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct(F.col(t).alias("t"), F.col(v).alias("v")))

    rest = [c for c in df.columns if c not in (*group, t, *values)]
    narrow = df.select(*group, t, *values, _lacking(values).alias("_lacks"), F.when(_lacking(values), F.struct(F.lit(0).alias("_"), *rest)).alias("_rest"))
    sides = {f"_{side}_{c}": shift(c).over(ordered) for side, shift in (("lag", F.lag), ("lead", F.lead)) for c in ("_lacks", t)}
    beside = F.col("_lacks") | F.coalesce("_lag__lacks", F.lit(False)) | F.coalesce("_lead__lacks", F.lit(False))
    peers = F.col(t).eqNullSafe(F.col(f"_lag_{t}")) | F.col(t).eqNullSafe(F.col(f"_lead_{t}"))
    local = spread(narrow, *group).withColumns(sides).where(beside | peers).drop(*sides)
    local = local.withColumns({f"_lp_{v}": F.max(known(v)).over(up) for v in values})
    local = local.withColumns({f"_lq_{v}": F.min(known(v)).over(down) for v in values}).where("_lacks")

    anchors = df.groupBy(*group).agg(
        *[F.min(known(v)).alias(f"_first_{v}") for v in values],
        *[F.max(known(v)).alias(f"_last_{v}") for v in values],
    )
    earlier = Window.partitionBy(*keys).orderBy(F.col(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = anchors.select(
        *group,
        *[F.last(f"_last_{v}", ignorenulls=True).over(earlier).alias(f"_cp_{v}") for v in values],
        *[F.last(f"_first_{v}", ignorenulls=True).over(later).alias(f"_cq_{v}") for v in values],
    )
    nearest = [F.coalesce(f"_l{k}_{v}", f"_c{k}_{v}").alias(f"_{k}_{v}") for k in ("p", "q") for v in values]
    return local.join(carried, on=group, how="left").select(*group, t, *values, *[F.col("_rest")[c].alias(c) for c in rest], *nearest)


def _lacking(values: list[str]) -> Column:
    return F.greatest(*[F.col(v).isNull() for v in values], F.lit(False))


def _linear(v: str, t: str, p: Column, q: Column) -> Column:
    step = (q["v"] - p["v"]) * F.try_divide(F.col(t) - p["t"], q["t"] - p["t"])
    return F.coalesce(F.col(v), p["v"] + step, p["v"], q["v"])


def _bucketed(df: DataFrame, keys, time_col, values, bucket_col, rule) -> DataFrame:
    """``df`` with its missing values filled; rows that lack none are passed on as they are."""
    columns = df.columns
    if bucket_col not in columns:
        df = df.withColumn(bucket_col, F.to_date(F.col(time_col)))
    lacking = _neighbours(df.withColumn("_t", elapsed_micros(F.col(time_col))), keys, bucket_col, "_t", values)
    filled = lacking.withColumns({v: rule(v, F.col(f"_p_{v}"), F.col(f"_q_{v}")) for v in values})
    return df.where(~_lacking(values)).select(*columns).union(filled.select(*columns))


def interpolate_time(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    values: list[str],
    bucket_col: str = "date",
) -> DataFrame:
    """Fill nulls linearly in elapsed time between the nearest known values of each series.

    Before the first and after the last known value the nearest one is used;
    a value never known in a series stays null; known values never change.
    """
    return _bucketed(df, keys, time_col, values, bucket_col, lambda v, p, q: _linear(v, "_t", p, q))


def fill_forward_backward(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    values: list[str],
    bucket_col: str = "date",
) -> DataFrame:
    """Fill nulls with the last earlier known value, or failing that the next later one."""

    def rule(v: str, p: Column, q: Column) -> Column:
        return F.coalesce(F.col(v), p["v"], q["v"])

    return _bucketed(df, keys, time_col, values, bucket_col, rule)


def interpolate_rows(df: DataFrame, keys: list[str], order_col: str, values: list[str]) -> DataFrame:
    """Fill nulls linearly by row position within each series, nearest value at the edges.

    Positions count rows, not time, so on a complete daily calendar this is
    linear in days. Meant for series of bounded length such as daily tables.
    """
    base = Window.partitionBy(*keys).orderBy(F.col(order_col))
    df = df.withColumn("_pos", F.row_number().over(base))
    up = Window.partitionBy(*keys).orderBy(F.col("_pos")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def known(v: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct(F.col("_pos").alias("t"), F.col(v).alias("v")))

    df = df.withColumns({f"_p_{v}": F.last(known(v), ignorenulls=True).over(up) for v in values})
    df = df.withColumns({f"_q_{v}": F.last(known(v), ignorenulls=True).over(down) for v in values})
    df = df.withColumns({v: _linear(v, "_pos", F.col(f"_p_{v}"), F.col(f"_q_{v}")) for v in values})
    return df.drop("_pos", *[f"_{k}_{v}" for k in ("p", "q") for v in values])
