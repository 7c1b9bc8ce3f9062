"""Backtests: naive forecasters over every test origin, run grids and combined run tables.

Naive forecasters need only the target history, so their windows are
reduced to running aggregates (``target_windows``) and the feature matrix is
never built. They also run on raw values: scaling with training statistics
and unscaling afterwards cancels out for all three. Predictions are computed
once per model and horizon; seeds are attached afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.columns import MEASURES, METER, TARGET, WEATHER
from loadcast.functions.names import BASELINES
from loadcast.operators import baselines as naive
from loadcast.operators import course
from loadcast.operators import evaluate
from loadcast.operators import report
from loadcast.operators import runs as run_ops
from loadcast.operators import split as split_ops
from loadcast.operators import windows as win
from loadcast.operators.daily import latest_versions, series_positions
from loadcast.operators.fill import interpolate_rows
from loadcast.operators.weather import monthly_weather
from loadcast.plans.usage import USAGE_COLUMNS
from loadcast.plans.weather import site_weather_days, sites, stations
from loadcast.session import job_dir, scratch_dir, spread
from loadcast.sources.results import build, build_once, source_state, write_prediction_parts, write_table
from loadcast.sources.tables import read_table

KEYS = [METER]
HORIZONS = (90, 365)
METRIC_COLUMNS = [METER, "model", "horizon", "seed", "windows", "mse", "mae", "cells"]


def naive_predictions(
    test: DataFrame,
    keys: list[str],
    day_col: str,
    target: str,
    horizons: tuple[int, ...],
    input_len: int,
    models: tuple[str, ...] = tuple(BASELINES),
) -> DataFrame:
    """Long prediction rows of the naive models over every test window and horizon.

    Columns: keys, model, horizon, sample_index, origin (the last input day),
    step, forecast_date, ground_truth, prediction (original units).
    """
    per_horizon = []
    for h in horizons:
        w = win.target_windows(test, keys, day_col, target, input_len, h, 1)
        cells = F.arrays_zip(F.col("forecast_dates").alias("forecast_date"), F.col("y").alias("ground_truth"))
        steps = w.select(*keys, "sample_index", "origin", "last", "mean", "recent", F.posexplode(cells).alias("_pos", "_cell"))
        step = (F.col("_pos") + 1).cast("int")
        preds = F.array(
            *[F.struct(F.lit(m).alias("model"), naive.naive_step(m, F.col("last"), F.col("mean"), F.col("recent"), step).alias("prediction")) for m in models]
        )
        rows = steps.select(
            *keys,
            F.lit(h).cast("int").alias("horizon"),
            "sample_index",
            "origin",
            step.alias("step"),
            F.col("_cell.forecast_date").alias("forecast_date"),
            F.col("_cell.ground_truth").alias("ground_truth"),
            F.explode(preds).alias("_p"),
        )
        per_horizon.append(
            rows.select(*keys, "_p.model", "horizon", "sample_index", "origin", "step", "forecast_date", "ground_truth", "_p.prediction")
        )
    out = per_horizon[0]
    for more in per_horizon[1:]:
        out = out.unionByName(more)
    return out


def run_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Per series, model, horizon and seed: window count and pooled errors."""
    return predictions.groupBy(*keys, "model", "horizon", "seed").agg(
        F.count(F.when(F.col("step") == 1, 1)).cast("int").alias("windows"), *evaluate.error_aggregates()
    )


def check_horizons(horizons, test_days: int) -> None:
    bad = [h for h in horizons if h > test_days or h <= 0]
    if bad:
        raise ValueError(f"horizons {bad} are not within 1..{test_days} (the test length)")


def naive_backtest(
    daily: DataFrame,
    out: str,
    keys: list[str] = KEYS,
    day_col: str = "day",
    target: str = TARGET,
    horizons: tuple[int, ...] = HORIZONS,
    seeds: tuple[int, ...] = (0,),
    test_days: int = 365,
    input_days: int = 90,
    on_short: str = "drop",
) -> DataFrame:
    """Backtest the naive models; write predictions, per-run metrics and the summary under ``out``.

    Predictions are written partitioned by horizon and model, and the
    metrics are computed from the written table. The test days are written
    first: they are few, and each horizon and model reads them. Returns the
    per-run metrics as written.
    """
    check_horizons(horizons, test_days)
    flagged = split_ops.chronological_split(daily, keys, day_col, test_days, input_days, on_short)
    test = write_table(flagged.where("in_test").select(*keys, day_col, target), scratch_dir(daily.sparkSession, "test-days"))
    seed_rows = F.explode(F.array(*[F.lit(s).cast("int") for s in seeds])).alias("seed")
    columns = [*keys, "model", "horizon", seed_rows, "sample_index", "step", "forecast_date", "ground_truth", "prediction"]
    parts = {(h, m): naive_predictions(spread(test, *keys), keys, day_col, target, (h,), input_days, (m,)).select(*columns) for h in horizons for m in BASELINES}
    return write_runs(parts, out, keys)


BACKTEST_TABLES = ["predictions", "metrics", "summary"]


def write_runs(parts: dict[tuple[int, str], DataFrame], out: str, keys: list[str] = KEYS) -> DataFrame:
    """Write the predictions of each horizon and model, and from them per-run metrics and the summary; returns the metrics as written."""
    written = write_prediction_parts(parts, f"{out}/predictions")
    metrics = write_table(run_metrics(written, keys).select(*keys, *METRIC_COLUMNS[1:]), f"{out}/metrics")
    write_table(report.metric_summary(run_ops.naive_run_defaults(metrics), keys), f"{out}/summary")
    return metrics


def latest(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "daily_usage").select(*USAGE_COLUMNS)
    return latest_versions(df, [METER, "day"], "received_at", series_keys=[METER]).select(*USAGE_COLUMNS)


def naive_runs(spark: SparkSession, base: str, on_short: str = "drop", how: Callable[..., str] = build_once) -> str:
    """Folder of a naive backtest of the reads as they are now: an earlier one if there is one, unless ``how`` is ``build``."""
    params = {"input_days": 90, "test_days": 365, "horizons": HORIZONS, "on_short": on_short} | source_state(spark, base, "daily_usage")
    return how(spark, job_dir(spark, "backtest_naive", base), params, BACKTEST_TABLES, lambda out: naive_backtest(latest(spark, base), out, on_short=on_short))


def backtest_naive(spark: SparkSession, base: str, on_short: str = "drop") -> DataFrame:
    """Naive backtest of every meter at horizons 90 and 365 (seed 0). Each run writes a new version; earlier ones stay readable."""
    return spark.read.parquet(f"{naive_runs(spark, base, on_short, build)}/metrics").select(*METRIC_COLUMNS)


def backtest_naive_by_origin(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the naive backtest per model, horizon, origin and step, pooled over all meters.

    ``origin`` is the last day a forecast knows. Steps count a meter's rows after it.
    """
    test = split_ops.chronological_split(latest(spark, base), KEYS, "day").where("in_test")
    rows = naive_predictions(test, KEYS, "day", TARGET, HORIZONS, 90)
    errors = rows.groupBy("model", "horizon", "origin", "step").agg(*evaluate.error_aggregates())
    return errors.select("model", "horizon", "origin", "step", "cells", "mse", "mae")


def next_days(daily: DataFrame, metrics: DataFrame, input_days: int = 90) -> DataFrame:
    """Forecast each meter past its newest day with its best naive model of each horizon in ``metrics``.

    The best model has the lowest ``mse``; ties go to the first in the usual
    order of models. Gaps in the target are filled first, so every forecast has
    a value. A meter without any ``mse`` at a horizon has no forecast there.
    """
    order = F.array_position(F.array(*[F.lit(m) for m in BASELINES]), F.col("model"))
    best = metrics.where("mse is not null").groupBy(METER, "horizon").agg(F.min(F.struct("mse", order.alias("place"), "model")).alias("best"))

    filled = series_positions(interpolate_rows(daily.select(METER, "day", TARGET), KEYS, "day", [TARGET]), KEYS, "day")
    value = F.col(TARGET).cast("double")
    newest = filled.where(F.col("rn") > F.col("n") - input_days).groupBy(METER).agg(
        F.max("day").alias("newest"), F.max_by(value, "day").alias("last"), F.avg(value).alias("mean"),
        F.array_sort(F.collect_list(F.when(F.col("rn") > F.col("n") - 7, F.struct("day", value.alias("value"))))).alias("week"))

    steps = newest.join(best, METER).withColumn("recent", F.col("week.value")).withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon").cast("int"))))
    prediction = F.coalesce(*[F.when(F.col("best.model") == m, naive.naive_step(m, F.col("last"), F.col("mean"), F.col("recent"), F.col("step"))) for m in BASELINES])
    return steps.select(METER, "horizon", "step", F.date_add("newest", F.col("step")).alias("forecast_date"), F.col("best.model").alias("model"),
                        prediction.alias("prediction"), F.col("best.mse").alias("backtest_mse"))


def forecast_next_days(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every meter's use for the 90 and 365 days after its newest read.

    The best forecasters come from a finished backtest of the same reads, if
    there is one. Writes the forecasts, and beside them the meters and horizons ``without_forecast``.
    """
    out = job_dir(spark, "forecast_next_days", base)
    daily = latest(spark, base)
    forecasts = write_table(next_days(daily, spark.read.parquet(f"{naive_runs(spark, base)}/metrics")), f"{out}/forecasts")
    wanted = daily.select(METER).distinct().withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in HORIZONS])))
    write_table(wanted.join(forecasts.where("step = 1"), [METER, "horizon"], "left_anti"), f"{out}/without_forecast")
    return forecasts


def forecast_new_meters(spark: SparkSession, base: str, test_days: int = 365, input_days: int = 90) -> DataFrame:
    """Forecast the coming year of meters with too few reads for a backtest, by the yearly course of all others.

    Writes the course and the forecasts, and beside them the new meters ``without_forecast``.
    """
    out = job_dir(spark, "forecast_new_meters", base)
    rows = series_positions(latest(spark, base).select(METER, "day", TARGET), KEYS, "day")
    established = F.col("n") > test_days + input_days
    shape = write_table(course.yearly_course(rows.where(established), KEYS, "day", TARGET), f"{out}/course")
    new = rows.where(~established)
    forecasts = write_table(course.follow_course(new, shape, KEYS, "day", TARGET, 365), f"{out}/forecasts")
    write_table(new.select(METER).distinct().join(forecasts.where("step = 1"), METER, "left_anti"), f"{out}/without_forecast")
    return forecasts


def error_range(predictions: DataFrame, keys: list[str], outside: float = 0.05) -> DataFrame:
    """The errors (truth minus prediction) that a share of at most ``outside`` lies below (``low_error``) and above (``high_error``), and their number."""
    error = (F.col("ground_truth") - F.col("prediction")).alias("error")
    sorted_ = predictions.select(*keys, error).where("error is not null").groupBy(*keys).agg(F.array_sort(F.collect_list("error")).alias("errors"))
    cells = F.size("errors")
    skipped = F.floor(cells * F.lit(outside) + 1e-9).cast("int")
    return sorted_.select(*keys, F.get("errors", skipped).alias("low_error"), F.get("errors", cells - 1 - skipped).alias("high_error"), cells.cast("long").alias("cells"))


def forecast_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The forecasts of the coming days, each with a range that held 90 % of the same forecaster's errors in the meter's backtest."""
    keys = [METER, "horizon", "model"]
    tested = spark.read.parquet(f"{naive_runs(spark, base)}/predictions")
    forecasts = forecast_next_days(spark, base)
    ranges = error_range(tested.join(forecasts.select(*keys).distinct(), keys, "left_semi"), keys)
    low, high = (F.col("prediction") + F.col(e) for e in ("low_error", "high_error"))
    return forecasts.join(ranges, keys).select(METER, "horizon", "step", "forecast_date", "model", "prediction", low.alias("low"), high.alias("high"), "cells")


def backtest_weather_lagged(spark: SparkSession, base: str) -> DataFrame:
    """Naive backtest over daily reads enriched with the previous month's site weather.

    The enriched table is written first; the naive models read only the
    target, so their results equal the plain backtest.
    """
    out = job_dir(spark, "backtest_weather_lagged", base)
    site_monthly = monthly_weather(sites(spark, base), stations(spark, base))
    enriched = site_weather_days(latest(spark, base), site_monthly, "day", 1).select(METER, "day", *MEASURES, *WEATHER)
    written = write_table(enriched, f"{out}/daily")
    return naive_backtest(written, out).select(*METRIC_COLUMNS)


def run_grid(spark: SparkSession, base: str) -> DataFrame:
    """Accepted experiment requests with settings; rejected ones are written with a reason."""
    grid, rejected = run_ops.run_grid(read_table(spark, base, "run_requests"))
    out = job_dir(spark, "run_grid", base)
    write_table(rejected, f"{out}/rejected")
    return grid


def backtest_requests(spark: SparkSession, base: str) -> DataFrame:
    """Backtest every accepted request for a naive forecaster on all meters.

    All requests of a horizon are served by one run of its forecasters, which is
    committed when it ends. So a suite that was stopped goes on with the
    horizons it lacks, and runs on other reads are never taken for these.
    Writes the requests' metrics and their summary; predictions stay with the
    runs, by horizon and model.
    """
    grid, _ = run_ops.run_grid(read_table(spark, base, "run_requests"))
    wanted = grid.where("is_baseline").select("request_id", "model", "horizon", "seed")
    horizons = sorted(r["horizon"] for r in wanted.select("horizon").distinct().collect())  # days, 365 at most
    root, state = job_dir(spark, "backtest_requests", base), source_state(spark, base, "daily_usage")
    runs = None
    for horizon in horizons:
        params = {"input_days": 90, "test_days": 365, "horizon": horizon} | state
        done = build_once(spark, f"{root}/runs", params, BACKTEST_TABLES, lambda out: naive_backtest(latest(spark, base), out, horizons=(horizon,)))
        metrics = spark.read.parquet(f"{done}/metrics").drop("seed")
        runs = metrics if runs is None else runs.unionByName(metrics)
    columns = ["request_id", *METRIC_COLUMNS[:4], "windows", "cells", "mse", "mae"]
    if runs is None:
        return spark.createDataFrame([], "request_id long, meter_id string, model string, horizon int, seed int, windows int, cells long, mse double, mae double")

    def write(out: str) -> None:
        suite = write_table(wanted.join(runs, ["model", "horizon"]).select(*columns), f"{out}/metrics")
        write_table(report.metric_summary(run_ops.naive_run_defaults(suite), KEYS), f"{out}/summary")

    return spark.read.parquet(f"{build(spark, f'{root}/suites', state, ['metrics', 'summary'], write)}/metrics").select(*columns)


def union_runs(spark: SparkSession, base: str) -> DataFrame:
    """Naive backtest runs, finished earlier if the reads are the same, and archived learned runs as one run table."""
    naive = spark.read.parquet(f"{naive_runs(spark, base)}/metrics")
    archived = report.canonicalise(read_table(spark, base, "run_metrics"))
    learned = archived.where(F.col("model").isin(run_ops.LEARNED_MODELS))
    return run_ops.union_runs(naive, learned, KEYS)
