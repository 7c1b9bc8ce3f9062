"""Jobs with trained forecasters: fit them, keep them as a table, and backtest them on every meter."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcast.columns import METER, TARGET, WEATHER
from loadcast.operators import linear
from loadcast.operators.evaluate import flatten_predictions
from loadcast.operators.fill import interpolate_rows
from loadcast.operators.scaling import fit_scaler
from loadcast.operators.split import chronological_split
from loadcast.operators.weather import monthly_weather
from loadcast.plans.backtest import BACKTEST_TABLES, HORIZONS, KEYS, latest, write_runs
from loadcast.plans.weather import site_weather_days, sites, stations
from loadcast.session import job_dir, scratch_dir
from loadcast.sources.results import build, build_once, source_state, write_table

INPUT_DAYS, TEST_DAYS = 90, 365
RIDGE_PENALTY = 100.0
EPOCHS, PATIENCE, MIN_DELTA = 100, 4, 1e-5
MODEL_SCHEMA = """meter_id string, model string, horizon int, seed int, settings string, train_windows int, weights array<array<double>>,
    history array<struct<epoch: int, train_loss: double, val_loss: double>>, best_epoch int, best_val_loss double"""
RUN_COLUMNS = [METER, "horizon", "train_windows", "windows", "cells", "mse", "mae"]


def scaled_use(daily: DataFrame, filled: DataFrame) -> DataFrame:
    """Scaled daily use of each meter that has a known training value, split into train and test days.

    ``value`` is the use in ``filled``, scaled as the meter's known training
    values are; ``truth`` is the use as read.
    """
    flagged = chronological_split(daily.select(METER, "day", F.col(TARGET).cast("double").alias("truth")), KEYS, "day", TEST_DAYS, INPUT_DAYS)
    scale = fit_scaler(flagged.where("in_train"), KEYS, [], "truth").where("target_mean is not null")
    rows = flagged.join(filled.select(METER, "day", F.col(TARGET).cast("double").alias("value")), [METER, "day"]).join(scale, METER)
    return rows.withColumn("value", F.coalesce((F.col("value") - F.col("target_mean")) / F.col("target_std"), F.lit(0.0)))


def _flat(windows: DataFrame, model: str) -> DataFrame:
    return flatten_predictions(windows.withColumn("model", F.lit(model)), [METER, "horizon", "model"]).withColumn("seed", F.lit(0))


def _scored_ridge(models: DataFrame) -> DataFrame:
    return _flat(linear.forecast_own_windows(models, METER, INPUT_DAYS), "ridge")


def _scored_pooled(use: DataFrame, models: DataFrame) -> DataFrame:
    return _flat(linear.forecast_windows(use.where("in_test"), models, METER, "day", "value", "truth", INPUT_DAYS), "pooled_linear")


def ridge_use(spark: SparkSession, base: str) -> DataFrame:
    """Daily use with gaps filled linearly."""
    daily = latest(spark, base)
    return scaled_use(daily, interpolate_rows(daily.select(METER, "day", TARGET), KEYS, "day", [TARGET]))


def pooled_use(spark: SparkSession, base: str) -> DataFrame:
    """Daily use with gaps filled by the last known value, so that no day knows a later one."""
    daily = latest(spark, base).select(METER, "day", TARGET)
    so_far = Window.partitionBy(METER).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return scaled_use(daily, daily.withColumn(TARGET, F.last(TARGET, ignorenulls=True).over(so_far)))


def ridge_models(spark: SparkSession, base: str, how: Callable[..., str] = build_once) -> str:
    """Folder with a ridge regression for each meter and horizon (``models``), each with the test days it is to forecast."""
    settings = {"penalty": RIDGE_PENALTY, "input_days": INPUT_DAYS, "test_days": TEST_DAYS}

    def write(out: str) -> None:
        use = write_table(ridge_use(spark, base), scratch_dir(spark, "scaled-use"))
        fitted = linear.fit_ridge(use, METER, "day", "value", INPUT_DAYS, HORIZONS, RIDGE_PENALTY, "truth")
        fitted = fitted.withColumns({"model": F.lit("ridge"), "seed": F.lit(0), "settings": F.lit(json.dumps(settings)), "history": F.lit(None), "best_epoch": F.lit(None), "best_val_loss": F.lit(None)})
        write_table(fitted.to(StructType.fromDDL(f"{MODEL_SCHEMA}, {linear.TEST_COLUMNS}")), f"{out}/models")

    params = settings | {"horizons": HORIZONS} | source_state(spark, base, "daily_usage")
    return how(spark, job_dir(spark, "ridge_models", base), params, ["models"], write)


def _backtest(spark: SparkSession, base: str, job: str, models: str, how: Callable[..., str], score: Callable[[int], DataFrame], model: str) -> str:
    """Folder with the backtest of the forecasters in the folder ``models``; ``score`` gives the predictions of a horizon."""
    return how(spark, job_dir(spark, job, base), {"models": models}, BACKTEST_TABLES, lambda out: write_runs({(h, model): score(h) for h in HORIZONS}, out))


def ridge_runs(spark: SparkSession, base: str, how: Callable[..., str] = build_once) -> str:
    """Folder with the backtest of the ridge regressions."""
    folder = ridge_models(spark, base, how)
    models = spark.read.parquet(f"{folder}/models")
    return _backtest(spark, base, "backtest_ridge", folder, how, lambda h: _scored_ridge(models.where(F.col("horizon") == h)), "ridge")


def backtest_ridge(spark: SparkSession, base: str) -> DataFrame:
    """Fit a ridge regression on each meter's own history and backtest it at horizons 90 and 365."""
    out = ridge_runs(spark, base, build)
    fitted = spark.read.parquet(f"{ridge_models(spark, base)}/models").select(METER, "horizon", "train_windows")
    runs = spark.read.parquet(f"{out}/metrics").select(METER, "horizon", "windows", "cells", "mse", "mae")
    return fitted.join(runs, [METER, "horizon"]).select(*RUN_COLUMNS)


def pooled_models(spark: SparkSession, base: str, how: Callable[..., str] = build_once) -> str:
    """Folder with one forecaster per horizon for all meters (``models``), the scaled ``use`` they learn from and forecast, and their training windows per meter."""
    settings = {"epochs": EPOCHS, "patience": PATIENCE, "min_delta": MIN_DELTA, "input_days": INPUT_DAYS, "test_days": TEST_DAYS}

    def write(out: str) -> None:
        use = write_table(pooled_use(spark, base), f"{out}/use")
        rows, counts = [], None
        for horizon in HORIZONS:
            model, windows = linear.fit_shared(use.where("in_train"), KEYS, "day", "value", INPUT_DAYS, horizon, EPOCHS, PATIENCE, MIN_DELTA)
            windows = windows.withColumn("horizon", F.lit(horizon))
            counts = windows if counts is None else counts.unionByName(windows)
            rows.append((None, "pooled_linear", horizon, 0, json.dumps(settings), None, model.weights.tolist(), model.history, model.best_epoch, model.best_loss))
        write_table(counts, f"{out}/train_windows")
        write_table(spark.createDataFrame(rows, MODEL_SCHEMA), f"{out}/models")

    params = settings | {"horizons": HORIZONS} | source_state(spark, base, "daily_usage")
    return how(spark, job_dir(spark, "pooled_models", base), params, ["use", "train_windows", "models"], write)


def pooled_runs(spark: SparkSession, base: str, how: Callable[..., str] = build_once) -> str:
    """Folder with the backtest of the forecasters for all meters."""
    folder = pooled_models(spark, base, how)
    use, models = (spark.read.parquet(f"{folder}/{t}") for t in ("use", "models"))
    return _backtest(spark, base, "fit_forecasters_pooled", folder, how, lambda h: _scored_pooled(use, models.where(F.col("horizon") == h)), "pooled_linear")


def fit_forecasters_pooled(spark: SparkSession, base: str) -> DataFrame:
    """Train one forecaster per horizon on the windows of all meters together, and backtest it on every meter."""
    out = pooled_runs(spark, base, build)
    counts = spark.read.parquet(f"{pooled_models(spark, base)}/train_windows")
    runs = spark.read.parquet(f"{out}/metrics").select(METER, "horizon", "windows", "cells", "mse", "mae")
    return runs.join(counts, [METER, "horizon"], "left").withColumn("train_windows", F.coalesce("train_windows", F.lit(0))).select(*RUN_COLUMNS)


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """Every trained forecaster of the reads as they are now: weights, settings, loss history and best epoch.

    A forecaster for all meters has no ``meter_id``. What isn't trained yet is trained first.
    """
    columns = StructType.fromDDL(MODEL_SCHEMA).names
    ridge, pooled = (spark.read.parquet(f"{models(spark, base)}/models").select(*columns) for models in (ridge_models, pooled_models))
    return ridge.unionByName(pooled)


def score_forecasters(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of every forecaster in the model table for all test windows, in original units.

    The scaled test days are those stored with the forecasters, which are always of the reads as they are now.
    """
    own, shared = ridge_models(spark, base), pooled_models(spark, base)
    ridge = _scored_ridge(spark.read.parquet(f"{own}/models"))
    return ridge.unionByName(_scored_pooled(spark.read.parquet(f"{shared}/use"), spark.read.parquet(f"{shared}/models")))


def scaled_weather(use: DataFrame, site_monthly: DataFrame, lag_months: int, prefix: str) -> DataFrame:
    """Each meter day's site weather of an earlier month, scaled as on the meter's training days; 0 where there is none.

    The five columns are named like the weather's own, after ``prefix``.
    """
    days = site_weather_days(use.select(METER, "day", "in_train"), site_monthly, "day", lag_months)
    scale = fit_scaler(days.where("in_train"), KEYS, WEATHER, WEATHER[0])
    scaled = [F.coalesce((F.col(w) - F.col(f"{w}_mean")) / F.col(f"{w}_std"), F.lit(0.0)).alias(f"{prefix}{w}") for w in WEATHER]
    return days.join(scale, METER).select(METER, "day", *scaled)


def weather_gain(spark: SparkSession, base: str) -> DataFrame:
    """Whether site weather improves each meter's ridge regression, by its squared error on the test days.

    ``mse_none`` is the plain backtest's, taken from a finished one of the same
    reads if there is one. ``mse_lagged`` also sees the previous month's
    weather. ``mse_current`` sees the same month's, which a real forecast can't
    know in full: it bounds what better weather data could bring.
    """
    plain = spark.read.parquet(f"{ridge_runs(spark, base)}/metrics").select(METER, "horizon", "cells", F.col("mse").alias("mse_none"))
    out = job_dir(spark, "weather_gain", base)

    def write(version: str) -> None:
        use = write_table(ridge_use(spark, base), f"{version}/use")
        site_monthly = write_table(monthly_weather(sites(spark, base).join(use.select(METER).distinct(), METER, "left_semi"), stations(spark, base)), f"{version}/weather")
        sets = {"mse_lagged": 1, "mse_current": 0}
        series = use
        for name, lag in sets.items():
            series = series.join(scaled_weather(use, site_monthly, lag, f"{name}_"), [METER, "day"])
        errors = linear.covariate_errors(series, METER, "day", "value", "truth", {name: [f"{name}_{w}" for w in WEATHER] for name in sets}, INPUT_DAYS, HORIZONS, RIDGE_PENALTY)
        write_table(plain.join(errors, [METER, "horizon"], "left").select(METER, "horizon", "cells", "mse_none", *sets), f"{version}/gain")

    version = build(spark, out, source_state(spark, base, "daily_usage", "station_months", "meter_sites"), ["gain"], write)
    return spark.read.parquet(f"{version}/gain")
