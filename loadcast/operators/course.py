"""Forecast series too short to learn from, by the yearly course of longer ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR_ROWS = 365


def _season(day: str) -> dict[str, Column]:
    return {"month": F.month(day), "weekday": F.weekday(day)}


def yearly_course(positions: DataFrame, keys: list[str], day_col: str, target: str) -> DataFrame:
    """Mean use of all series relative to their own level, per ``month`` and ``weekday`` (Monday 0): 84 rows at most.

    ``positions`` has each row's ``rn`` among the ``n`` of its series. Only the
    newest year of each series counts, and only series with a mean above 0.
    """
    value = F.col(target).cast("double")
    year = positions.where(F.col("rn") > F.col("n") - YEAR_ROWS).withColumn("level", F.avg(value).over(Window.partitionBy(*keys)))
    return year.where("level > 0").withColumns(_season(day_col)).groupBy("month", "weekday").agg(F.avg(value / F.col("level")).alias("shape")).where("shape is not null")


def follow_course(daily: DataFrame, course: DataFrame, keys: list[str], day_col: str, target: str, horizon: int) -> DataFrame:
    """Forecast each series ``horizon`` days past its newest row by a ``yearly_course``, raised to the level of its own values.

    The level is the sum of the known values over the sum of the course on the
    same days. A series without such days, or with a sum of 0, has no rows. A
    month and weekday that the course lacks has a null ``prediction``.
    """
    course = F.broadcast(course)
    value = F.col(target).cast("double")
    known = daily.withColumns(_season(day_col)).join(course, ["month", "weekday"], "left")
    levels = known.groupBy(*keys).agg(
        F.max(day_col).alias("newest"), F.sum(F.when(F.col("shape").isNotNull(), value)).alias("used"), F.sum(F.when(value.isNotNull(), F.col("shape"))).alias("expected"))
    steps = levels.where("expected > 0").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("forecast_date", F.date_add("newest", F.col("step")))
    steps = steps.withColumns(_season("forecast_date")).join(course, ["month", "weekday"], "left")
    return steps.select(*keys, "step", "forecast_date", (F.col("used") / F.col("expected") * F.col("shape")).alias("prediction"))
