"""Scoring: long prediction rows, pooled errors, batch validation loss and early stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flatten_predictions(
    scored: DataFrame,
    keys: list[str],
    model: str | None = None,
    horizon: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """One row per window and step from ``forecast_dates``, ``y`` and ``prediction`` arrays.

    ``sample_index`` stays 0-based and ``step`` is 1-based. Literal model,
    horizon and seed columns are added when given.
    """
    labels = {}
    if model is not None:
        labels["model"] = F.lit(model)
    if horizon is not None:
        labels["horizon"] = F.lit(horizon).cast("int")
    if seed is not None:
        labels["seed"] = F.lit(seed).cast("int")
    zipped = F.arrays_zip(
        F.col("forecast_dates").alias("forecast_date"), F.col("y").alias("ground_truth"), F.col("prediction").alias("prediction")
    )
    rows = scored.withColumns(labels).select(
        *keys, *labels.keys(), "sample_index", F.posexplode(zipped).alias("_pos", "_cell")
    )
    return rows.select(
        *keys,
        *labels.keys(),
        "sample_index",
        (F.col("_pos") + 1).cast("int").alias("step"),
        F.col("_cell.forecast_date").alias("forecast_date"),
        F.col("_cell.ground_truth").alias("ground_truth"),
        F.col("_cell.prediction").alias("prediction"),
    )


def error_aggregates(prediction: str = "prediction", truth: str = "ground_truth") -> list:
    """Pooled ``mse``, ``mae`` and ``cells`` over rows where both values are present."""
    e = F.col(prediction) - F.col(truth)
    return [
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.count(e).alias("cells"),
    ]


def forecast_errors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """MSE and MAE per run pooled over every window and step; a date counts once per window."""
    return rows.groupBy(*keys).agg(*error_aggregates())


def validation_loss(rows: DataFrame, keys: list[str], batch_size: int = 32) -> DataFrame:
    """Unweighted mean of per-batch MSE over a run's windows in ``sample_index`` order.

    Each window's error is the mean squared error over its steps; batch b holds
    the windows of 0-based rank i with floor(i / batch_size) = b. A short last
    batch weighs as much as a full one.
    """
    e = F.col("prediction") - F.col("ground_truth")
    per_window = rows.groupBy(*keys, "sample_index").agg(F.avg(e * e).alias("_err"))
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("sample_index")) - 1
    batched = per_window.withColumn("_batch", F.floor(rank / batch_size))
    per_batch = batched.groupBy(*keys, "_batch").agg(F.avg("_err").alias("_loss"))
    return per_batch.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("batches"), F.avg("_loss").alias("loss"))


def replay_early_stopping(history, min_delta: float, patience):
    """Replay early stopping over an array of (epoch, val_loss) structs sorted by epoch.

    An epoch improves when val_loss < best - min_delta; the run stops after the
    epoch that makes ``patience`` misses in a row, or at its last epoch.
    Returns a struct of ``best_epoch``, ``best_val_loss`` and ``epochs_run``.
    ``patience`` may be a column, for runs with different settings.
    """
    patience = patience if not isinstance(patience, int) else F.lit(patience)
    start = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("best_epoch"),
        F.lit(0).alias("misses"),
        F.lit(False).alias("stopped"),
        F.lit(0).alias("last"),
    )

    def step(acc, e):
        improved = F.coalesce(e["val_loss"] < acc["best"] - F.lit(min_delta), F.lit(False))
        misses = F.when(improved, F.lit(0)).otherwise(acc["misses"] + 1)
        moved = F.struct(
            F.when(improved, e["val_loss"]).otherwise(acc["best"]).alias("best"),
            F.when(improved, e["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            misses.alias("misses"),
            (misses >= patience).alias("stopped"),
            e["epoch"].alias("last"),
        )
        return F.when(acc["stopped"], acc).otherwise(moved)

    final = F.aggregate(history, start, step)
    return F.struct(
        final["best_epoch"].cast("int").alias("best_epoch"),
        F.when(final["best"] < F.lit(float("inf")), final["best"]).alias("best_val_loss"),
        final["last"].cast("int").alias("epochs_run"),
    )


def best_epoch(losses: DataFrame, keys: list[str], min_delta: float = 1e-5, patience: int = 4) -> DataFrame:
    """Best epoch, best validation loss and epochs run per run, from its epoch history.

    Rows repeating a run and epoch count once. The history of one run is
    bounded by its epoch budget, so it is gathered into one array per run.
    """
    once = losses.groupBy(*keys, "epoch").agg(F.first("val_loss", ignorenulls=True).alias("val_loss"))
    hist = once.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("epoch").cast("int").alias("epoch"), F.col("val_loss").cast("double").alias("val_loss")))).alias("_h")
    )
    r = replay_early_stopping(F.col("_h"), min_delta, patience)
    return hist.select(*keys, r["best_epoch"].alias("best_epoch"), r["best_val_loss"].alias("best_val_loss"), r["epochs_run"].alias("epochs_run"))
