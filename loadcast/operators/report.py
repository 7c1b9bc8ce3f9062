"""Report tables: model labels, metric summaries, matrices and forecast curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.names import MODEL_ORDER, canonical_model, is_baseline, is_known_model, model_label, model_rank
from loadcast.operators.ordering import with_position


def label_models(models: DataFrame, col: str = "model") -> DataFrame:
    """Per distinct name as typed: canonical name, naive flag, known flag and display label."""
    names = models.select(col).distinct()
    canon = canonical_model(F.col(col))
    return names.select(
        F.col(col).alias("model"),
        canon.alias("canonical"),
        is_baseline(canon).alias("is_baseline"),
        is_known_model(canon).alias("known"),
        model_label(canon).alias("label"),
    )


def canonicalise(runs: DataFrame, col: str = "model") -> DataFrame:
    """Replace model names as typed by their canonical form."""
    return runs.withColumn(col, canonical_model(F.col(col)))


def metric_summary(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per series, model and horizon across seeds: means and sample std of the errors.

    Every row counts, repeats included; the std of a single row is null.
    """
    return runs.groupBy(*keys, "model", "horizon").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("mse").alias("mse_mean"),
        F.stddev_samp("mse").alias("mse_std"),
        F.avg("mae").alias("mae_mean"),
        F.stddev_samp("mae").alias("mae_std"),
        F.avg("best_epoch").alias("best_epoch_mean"),
        F.avg("seconds").alias("seconds_mean"),
    )


def display_order(keys: list[str]) -> list:
    """Sort order for reports: series, horizon, fixed model order, then unknown models by name."""
    rank = model_rank(F.col("model"))
    return [*[F.col(k).asc() for k in keys], F.col("horizon").asc(), F.when(rank > 0, rank).otherwise(F.lit(len(MODEL_ORDER) + 1)).asc(), F.col("model").asc()]


def order_report(summary: DataFrame, keys: list[str]) -> DataFrame:
    """The summary in display order with a 1-based ``position``."""
    ordered = with_position(summary, display_order(keys))
    return ordered.select("position", *keys, "horizon", "model", "mse_mean", "mae_mean")


def metric_pivot(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Horizon-by-model matrices: one row per series, horizon, metric and stat; one column per model."""
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(s).alias("stat"), F.col(f"{m}_{s}").alias("value"))
            for m in ("mse", "mae")
            for s in ("mean", "std")
        ]
    )
    long = summary.where(F.col("model").isin(MODEL_ORDER)).select(*keys, "horizon", "model", F.explode(cells).alias("_c"))
    long = long.select(*keys, "horizon", "_c.metric", "_c.stat", "model", "_c.value")
    wide = long.groupBy(*keys, "horizon", "metric", "stat").pivot("model", MODEL_ORDER).agg(F.first("value"))
    return wide.select(*keys, "horizon", "metric", "stat", *MODEL_ORDER)


def select_forecast_sample(rows: DataFrame, runs: DataFrame, keys: list[str], sample_index: int = 0) -> DataFrame:
    """Forecast rows of one window per run, with the run's series, canonical model and horizon."""
    first = rows.where(F.col("sample_index") == sample_index)
    info = canonicalise(runs.select("run_id", *keys, "model", "horizon"))
    return first.join(info, on="run_id", how="inner").select(
        "run_id", *keys, "model", "horizon", "step", "forecast_date", "ground_truth", "prediction"
    )


def mean_forecast_curve(sample: DataFrame, keys: list[str]) -> DataFrame:
    """Mean prediction and truth across seeds per series, horizon, model and date."""
    return sample.groupBy(*keys, "horizon", "model", "forecast_date").agg(
        F.avg("prediction").alias("prediction_mean"), F.avg("ground_truth").alias("truth_mean")
    )


def truth_curve(curve: DataFrame, keys: list[str]) -> DataFrame:
    """One truth line per series, horizon and date: the mean over models of their mean truth."""
    return curve.groupBy(*keys, "horizon", "forecast_date").agg(F.avg("truth_mean").alias("truth"))


def compare_models(summary: DataFrame, keys: list[str], reference: str = "last_value") -> DataFrame:
    """Per horizon and known model: its mean skill against ``reference``, and on how many series it is best.

    A series' skill is the share of the reference's ``mse_mean`` that the model
    saves; it exists where that is above 0. Models that tie for the best all win.
    """
    known = summary.where(F.col("model").isin(MODEL_ORDER)).select(*keys, "horizon", "model", "mse_mean")
    each = known.groupBy(*keys, "horizon").agg(F.min("mse_mean").alias("least"), F.max(F.when(F.col("model") == reference, F.col("mse_mean"))).alias("reference"))
    skill = F.when(F.col("reference") > 0, 1 - F.col("mse_mean") / F.col("reference"))
    return known.join(each, [*keys, "horizon"]).groupBy("horizon", "model").agg(
        F.count("*").alias("meters"), F.count(skill).alias("compared"), F.avg(skill).alias("skill_mean"), F.count_if(F.col("mse_mean") == F.col("least")).alias("wins"))
