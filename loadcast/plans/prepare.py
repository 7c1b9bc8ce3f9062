"""Model-ready daily tables: prepare, write and reuse committed splits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.columns import CALENDAR, DAILY_MEASURES, METER, WEATHER
from loadcast.operators import readings as ops
from loadcast.operators import split as split_ops
from loadcast.operators.weather import monthly_weather
from loadcast.plans.readings import clean, daily_table
from loadcast.plans.weather import site_weather_days
from loadcast.session import job_dir
from loadcast.sources.results import build_once, source_state, write_table, write_table_set
from loadcast.sources.tables import raw_readings, read_table
from loadcast.sources.text import station_columns

WEATHER_LAGS = {"current": 0, "lagged": 1, "none": None}


def weather_lag(mode: str) -> int | None:
    if mode not in WEATHER_LAGS:
        raise ValueError(f"weather mode must be one of {sorted(WEATHER_LAGS)}, got {mode!r}")
    return WEATHER_LAGS[mode]


def of_long_series(raw: DataFrame, more_than_days: int) -> DataFrame:
    """Raw readings of the meters whose valid readings span more than the given number of days."""
    days = ops.day_bucket(ops.parse_timestamps(ops.canonical_columns(raw)))
    spans = days.groupBy(METER).agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("days"))
    return raw.join(spans.where(F.col("days") > more_than_days), METER, "left_semi")


def prepare(
    raw: DataFrame,
    stations: DataFrame | None = None,
    sites: DataFrame | None = None,
    lag_months: int | None = None,
    test_days: int = 365,
    input_days: int = 90,
    on_short: str = "drop",
) -> DataFrame:
    """Daily features from raw readings, optional site weather, and train/test flags.

    Weather needs both a station table and a lag; a station table without a
    lag, or a negative lag, is an error. Meters with no more than T + L days
    are left out, before their gaps are filled (or fail the job with
    ``on_short="error"``).
    """
    if on_short == "drop":
        raw = of_long_series(raw, test_days + input_days)
    daily = daily_table(clean(raw))
    columns = [METER, "date", *DAILY_MEASURES, *CALENDAR]
    if stations is not None:
        if lag_months is None:
            raise ValueError("a weather table was given without a weather lag")
        if lag_months < 0:
            raise ValueError(f"weather lag must be non-negative, got {lag_months}")
        if sites is None:
            raise ValueError("site weather needs the meter site table")
        site_monthly = monthly_weather(sites, stations)
        daily = site_weather_days(daily, site_monthly, "date", lag_months)
        columns += WEATHER
    flagged = split_ops.chronological_split(daily.select(*columns), [METER], "date", test_days, input_days, on_short)
    return flagged.select(*columns, "in_train", "in_test")


def _inputs(spark: SparkSession, base: str, mode: str):
    lag = weather_lag(mode)
    raw = raw_readings(spark, base)
    if lag is None:
        return raw, None, None, None
    stations = station_columns(read_table(spark, base, "station_months"))
    sites = read_table(spark, base, "meter_sites").select(METER, "latitude", "longitude")
    return raw, stations, sites, lag


def prepare_dataset(
    spark: SparkSession, base: str, test_days: int = 365, input_days: int = 90, mode: str = "current", text: bool = False
) -> DataFrame:
    """Prepare and write the full, train and test daily tables with their parameters.

    Outputs are overwritten; the parameters (T, L, weather mode) are written
    beside them. Returns the full table as read back.
    """
    raw, stations, sites, lag = _inputs(spark, base, mode)
    flagged = prepare(raw, stations, sites, lag, test_days, input_days)
    out = job_dir(spark, "prepare_dataset", base)
    columns = [c for c in flagged.columns if c not in ("in_train", "in_test")]
    tables = write_table_set(flagged, out, columns, text=text)
    params = json.dumps({"test_days": test_days, "input_days": input_days, "weather": mode})
    write_table(spark.createDataFrame([(params,)], "params string"), f"{out}/_params")
    return tables["daily"]


SPLIT_TABLES = ["daily", "train", "test"]


def load_or_prepare_splits(
    spark: SparkSession, base: str, test_days: int = 365, input_days: int = 90, out: str | None = None
) -> DataFrame:
    """Reuse committed splits with the same T, L and reading files, otherwise rebuild and commit them.

    Each build writes a fresh version folder and is committed by appending
    one manifest row after all three tables are written, so a stop at any
    point leaves no half table in use: partial versions are never listed. A
    version that has since lost a table, or part of one, is built anew.
    Returns the full flagged table (weather mode none).
    """
    root = out or job_dir(spark, "load_or_prepare_splits", base)
    params = {"test_days": test_days, "input_days": input_days, "weather": "none"} | source_state(spark, base, "meter_readings")

    def write(version: str) -> None:
        flagged = prepare(raw_readings(spark, base), test_days=test_days, input_days=input_days)
        columns = [c for c in flagged.columns if c not in ("in_train", "in_test")]
        full = write_table(flagged, f"{version}/daily")
        write_table(full.where("in_train").select(*columns), f"{version}/train")
        write_table(full.where("in_test").select(*columns), f"{version}/test")

    return spark.read.parquet(f"{build_once(spark, root, params, SPLIT_TABLES, write)}/daily")
