"""Linear forecasters of daily series: a ridge regression for each series, and one model trained on the windows of all.

Both map a window's inputs to every step of the horizon at once. A model's
``weights`` have a row for each input and a column for each step. The inputs of
a window are a one, its scaled history, oldest first, and for the shared model
also where in the year its last day lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.operators.split import validation_split
from loadcast.operators.windows import sliding_windows
from loadcast.session import spread

STEPS_PER_EPOCH = 10
YEAR = 365.25


def window_inputs(history: np.ndarray, last_day: np.ndarray) -> np.ndarray:
    """Inputs of windows from their histories (a row each) and the last input day's number since 1970."""
    angle = 2 * np.pi * np.asarray(last_day, float)[:, None] / YEAR
    return np.column_stack([np.ones(len(history)), history, np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)])


def _with_covariates(values: np.ndarray, covariates: np.ndarray, input_len: int, windows: int) -> np.ndarray:
    """Inputs of the first ``windows`` windows: a one, the history, and each covariate (a column of ``covariates``) on the same days."""
    cut = np.lib.stride_tricks.sliding_window_view(np.column_stack([values, covariates]), input_len, axis=0)[:windows]
    return np.column_stack([np.ones(windows), cut.reshape(windows, -1)])


def solve_ridge(values: np.ndarray, input_len: int, horizon: int, penalty: float, covariates: np.ndarray | None = None) -> np.ndarray | None:
    """Weights with the least squared error over all windows of a series, None if it has no window.

    The normal equations only hold sums of products of the series with itself, lagged, and with its ``covariates``.
    """
    if len(values) < input_len + horizon:
        return None
    windows = np.lib.stride_tricks.sliding_window_view(values, input_len + horizon)
    inputs = _with_covariates(values, np.empty((len(values), 0)) if covariates is None else covariates, input_len, len(windows))
    equations = inputs.T @ inputs + np.diag([0.0] + [penalty] * (inputs.shape[1] - 1))
    return np.linalg.solve(equations, inputs.T @ windows[:, input_len:])


TEST_COLUMNS = "test_days array<date>, test_values array<double>, test_truths array<double>, target_mean double, target_std double"


def fit_ridge(series: DataFrame, key: str, day_col: str, value: str, input_len: int, horizons: tuple[int, ...], penalty: float, truth: str | None = None) -> DataFrame:
    """``key``, ``horizon``, ``train_windows`` and ``weights`` of each series and horizon with training windows.

    ``value`` is scaled and never null. Each series is fitted by one task; daily
    series are short. The penalty spares the intercept.

    With ``truth``, ``series`` also has ``in_train``, ``in_test``, ``target_mean``
    and ``target_std``. Only its training days are fitted, and each model keeps
    the test days (``TEST_COLUMNS``), for ``forecast_own_windows``.
    """
    kind = series.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, horizon int, train_windows int, weights array<array<double>>" + (f", {TEST_COLUMNS}" if truth else "")
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(day_col)
        train, kept = rows, {}
        if truth:
            train, test = rows.filter(rows["in_train"]), rows.filter(rows["in_test"])
            kept = {"test_days": test[day_col].to_pylist(), "test_values": test[value].to_pylist(), "test_truths": test[truth].to_pylist()} | {c: rows[c][0].as_py() for c in ("target_mean", "target_std")}
        values = train[value].to_numpy().astype(float)
        fitted = [(h, solve_ridge(values, input_len, h, penalty)) for h in horizons]
        return pa.Table.from_pylist([{key: rows[key][0].as_py(), "horizon": h, "train_windows": len(values) - input_len - h + 1, "weights": w.tolist()} | kept for h, w in fitted if w is not None], schema)

    used = [truth, "in_train", "in_test", "target_mean", "target_std"] if truth else []
    return spread(series.select(key, day_col, value, *used), key).groupBy(key).applyInArrow(fit, columns)


@dataclass
class Moments:
    """Sums over windows that give the squared error, and its gradient, of any weights."""

    inputs: np.ndarray
    targets: np.ndarray
    squares: float
    windows: int

    def loss(self, weights: np.ndarray) -> float:
        error = self.squares - 2 * (weights * self.targets).sum() + (weights * (self.inputs @ weights)).sum()
        return max(0.0, float(error)) / max(1, self.windows * weights.shape[1])

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        return (self.inputs @ weights - self.targets) / max(1, self.windows)


def _moments(windows: DataFrame, input_len: int, horizon: int) -> dict[bool, Moments]:
    """Moments of the training (False) and validation (True) windows: each task sums its own, and Spark adds the sums."""
    width = input_len + 5

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width + 1, width + horizon))
        for batch in batches:
            held = batch["is_validation"].to_numpy(zero_copy_only=False)
            x = window_inputs(batch["history"].flatten().to_numpy().reshape(-1, input_len), batch["last_day"].to_numpy())
            y = batch["y"].flatten().to_numpy().reshape(-1, horizon)
            for part in (0, 1):
                own = held == bool(part)
                total[part, :width] += x[own].T @ np.column_stack([x[own], y[own]])
                total[part, width, :2] += (y[own] ** 2).sum(), own.sum()
        for part in (0, 1):
            yield pa.RecordBatch.from_arrays([pa.array([bool(part)] * (width + 1)), pa.array(np.arange(width + 1)), pa.array(total[part].tolist())], ["held", "i", "sums"])

    def together(parts: pa.Table) -> pa.Table:
        sums = parts["sums"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
        return pa.table({"held": parts["held"][:1], "i": parts["i"][:1], "sums": [np.sort(sums, axis=0).sum(axis=0)]})  # sorted, so that the order of tasks changes nothing

    kinds = "held boolean, i long, sums array<double>"
    rows = windows.mapInArrow(add, kinds).groupBy("held", "i").applyInArrow(together, kinds).collect()
    table = np.zeros((2, width + 1, width + horizon))
    for r in rows:
        table[int(r["held"]), r["i"]] = r["sums"]
    return {bool(p): Moments(table[p, :width, :width], table[p, :width, width:], float(table[p, width, 0]), int(table[p, width, 1])) for p in (0, 1)}


@dataclass
class SharedModel:
    weights: np.ndarray
    best_epoch: int = 0
    best_loss: float | None = None
    history: list[tuple[int, float, float]] = field(default_factory=list)


def descend(train: Moments, held: Moments, epochs: int, patience: int, min_delta: float) -> SharedModel:
    """Gradient descent with momentum from zero weights, stopped after ``patience`` epochs without a better validation loss.

    Returns the best epoch's weights. Without training windows they stay zero,
    which forecasts each series' mean.
    """
    weights = last = np.zeros_like(train.targets)
    best = SharedModel(weights)
    if not train.windows:
        return best
    rate = 1 / np.linalg.eigvalsh(train.inputs / train.windows)[-1]
    misses, step = 0, 0
    for epoch in range(1, epochs + 1):
        for _ in range(STEPS_PER_EPOCH):
            step += 1
            ahead = weights + (step - 1) / (step + 2) * (weights - last)
            last, weights = weights, ahead - rate * train.gradient(ahead)
        loss = held.loss(weights)
        best.history.append((epoch, train.loss(weights), loss))
        if best.best_loss is None or loss < best.best_loss - min_delta:
            best.weights, best.best_epoch, best.best_loss, misses = weights, epoch, loss, 0
        else:
            misses += 1
            if misses == patience:
                break
    return best


def fit_shared(train: DataFrame, keys: list[str], day_col: str, value: str, input_len: int, horizon: int, epochs: int = 100, patience: int = 4, min_delta: float = 1e-5) -> tuple[SharedModel, DataFrame]:
    """Train one forecaster on the windows of all series, the newest of each held back for validation.

    A window is a row of its own, so even one series' windows may lie in many
    tasks. They are read once: the summed moments give the gradient at any
    weights. Also returns each series' number of ``train_windows``.
    """
    windows = validation_split(sliding_windows(spread(train, *keys), keys, day_col, [value], value, input_len, horizon), keys)
    rows = windows.select(F.flatten("x").alias("history"), "y", F.unix_date(F.element_at("input_dates", -1)).alias("last_day"), "is_validation")
    moments = _moments(rows, input_len, horizon)
    counts = windows.where("not is_validation").groupBy(*keys).agg(F.count("*").cast("int").alias("train_windows"))
    return descend(moments[False], moments[True], epochs, patience, min_delta), counts


def _forecast_columns(table: DataFrame, key: str) -> str:
    return f"`{key}` {table.schema[key].dataType.simpleString()}, horizon int, sample_index int, forecast_dates array<date>, y array<double>, prediction array<double>"


def _forecasts(name: pa.Scalar, horizon: int, weights: np.ndarray, days: np.ndarray, values: np.ndarray, truths: np.ndarray, mean: float, std: float, input_len: int, schema: pa.Schema) -> pa.Table:
    """Forecasts of every window of one series, whose ``days`` are numbers since 1970, by one model."""
    n = max(0, len(values) - input_len - horizon + 1)
    if n == 0:
        return schema.empty_table()
    history = np.lib.stride_tricks.sliding_window_view(values, input_len)[:n]
    inputs = window_inputs(history, days[input_len - 1 :][:n])[:, : len(weights)]
    found = inputs @ weights * std + mean
    ahead = np.arange(n)[:, None] + input_len + np.arange(horizon)
    ends = pa.array(np.arange(n + 1) * horizon, pa.int32())
    y = truths[ahead].ravel()
    columns = [
        pa.array([name.as_py()] * n, name.type), pa.array(np.full(n, horizon), pa.int32()), pa.array(np.arange(n), pa.int32()),
        pa.ListArray.from_arrays(ends, pa.array(days[ahead].ravel()).cast(pa.date32())),
        pa.ListArray.from_arrays(ends, pa.array(y, mask=np.isnan(y))), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))]
    return pa.table(columns, names=schema.names)


def forecast_windows(test: DataFrame, models: DataFrame, key: str, day_col: str, value: str, truth: str, input_len: int) -> DataFrame:
    """Forecast every window of each series with the few ``models`` that all series share, in original units.

    ``test`` also has ``target_mean`` and ``target_std``, by which ``value`` was
    scaled. ``models`` has ``weights`` by ``horizon``. Returns ``key``,
    ``horizon``, ``sample_index``, ``forecast_dates``, ``y`` (the truth as
    given) and ``prediction``.
    """
    shared = [(r["horizon"], np.array(r["weights"])) for r in models.select("horizon", "weights").collect()]
    columns = _forecast_columns(test, key)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def forecast(series: pa.Table) -> pa.Table:
        series = series.sort_by(day_col)
        values, truths, days = series[value].to_numpy().astype(float), series[truth].to_numpy().astype(float), series[day_col].combine_chunks().cast(pa.int32()).to_numpy()
        mean, std = series["target_mean"][0].as_py(), series["target_std"][0].as_py()
        return pa.concat_tables([schema.empty_table(), *(_forecasts(series[key][0], h, w, days, values, truths, mean, std, input_len, schema) for h, w in shared)])

    rows = spread(test.select(key, day_col, value, truth, "target_mean", "target_std"), key)
    return rows.groupBy(key).applyInArrow(forecast, columns)


def forecast_own_windows(models: DataFrame, key: str, input_len: int) -> DataFrame:
    """Forecast the test windows that each series' own models keep (see ``fit_ridge``); returns what ``forecast_windows`` does.

    Weights are far larger than the days they forecast, so each model is applied
    where it is read, and nothing is shuffled.
    """
    columns = _forecast_columns(models, key)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                model = {c: batch[c][i] for c in batch.schema.names}
                weights = model["weights"].values
                days, values, truths = (model[c].values for c in ("test_days", "test_values", "test_truths"))
                yield from _forecasts(
                    model[key], model["horizon"].as_py(), weights.flatten().to_numpy(zero_copy_only=False).reshape(len(weights), -1), days.cast(pa.int32()).to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False),
                    truths.to_numpy(zero_copy_only=False).astype(float), model["target_mean"].as_py(), model["target_std"].as_py(), input_len, schema).to_batches()

    return models.select(key, "horizon", "weights", "test_days", "test_values", "test_truths", "target_mean", "target_std").mapInArrow(forecast, columns)


def covariate_errors(series: DataFrame, key: str, day_col: str, value: str, truth: str, sets: dict[str, list[str]], input_len: int, horizons: tuple[int, ...], penalty: float) -> DataFrame:
    """Squared error of a ridge regression of each series that also sees covariates, for each of several ``sets`` of them.

    ``series`` is as in ``forecast_windows``, with ``in_train``, ``in_test`` and
    the sets' columns, scaled and never null. A forecast sees the covariates of
    its input days only. Returns ``key``, ``horizon`` and, named like each set,
    the mean over all known cells of the test windows, null if there is none.
    Series without a training window at a horizon have no row. Each series is
    fitted and scored by one task, and no prediction leaves it.
    """
    kind = series.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, horizon int, " + ", ".join(f"`{name}` double" for name in sets)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def measure(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(day_col)
        values, truths = rows[value].to_numpy().astype(float), rows[truth].to_numpy().astype(float)
        train, test = (np.flatnonzero(rows[part].to_numpy()) for part in ("in_train", "in_test"))
        std, mean = rows["target_std"][0].as_py(), rows["target_mean"][0].as_py()
        found = []
        for horizon in horizons:
            n = len(test) - input_len - horizon + 1
            if n < 1 or len(train) < input_len + horizon:
                continue
            ahead = np.lib.stride_tricks.sliding_window_view(truths[test], horizon)[input_len:]
            errors = {}
            for name, used in sets.items():
                covariates = np.column_stack([rows[c].to_numpy() for c in used])
                weights = solve_ridge(values[train], input_len, horizon, penalty, covariates[train])
                away = _with_covariates(values[test], covariates[test], input_len, n) @ weights * std + mean - ahead
                known = away[~np.isnan(away)]
                errors[name] = float((known**2).mean()) if len(known) else None
            found.append({key: rows[key][0].as_py(), "horizon": horizon} | errors)
        return pa.Table.from_pylist(found, schema)

    used = dict.fromkeys(c for names in sets.values() for c in names)
    rows = series.select(key, day_col, value, truth, "in_train", "in_test", "target_mean", "target_std", *used)
    return spread(rows, key).groupBy(key).applyInArrow(measure, columns)
