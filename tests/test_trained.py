"""Trained forecasters, resumed suites and reused results, on made-up daily reads."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.columns import MEASURES, STATION_FIELDS
from loadcast.operators import course, linear
from loadcast.plans import backtest, prepare, trained
from loadcast.sources.results import write_prediction_parts

START = dt.date(2021, 1, 1)
USAGE = "meter_id string, day date, received_at timestamp_ntz, " + ", ".join(f"{c} double" for c in MEASURES)


def use_of(meter, days, seed=0):
    """A year's course with noise, and some values missing."""
    rng = np.random.default_rng([meter, seed])
    values = 500 + 100 * meter + 200 * np.cos(2 * np.pi * np.arange(days) / 365.25) + rng.normal(0, 30, days)
    return [None if rng.random() < 0.03 else float(v) for v in values]


def write_usage(spark, folder, meters, seed=0):
    rows = [(f"m{m}", START + dt.timedelta(i), dt.datetime(2025, 1, 1), *[v] * 7) for m, days in meters.items() for i, v in enumerate(use_of(m, days, seed))]
    spark.createDataFrame(rows, USAGE).repartition(3).write.mode("overwrite").parquet(f"{folder}/daily_usage.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("usage"))
    write_usage(spark, out, {1: 1000, 2: 860, 3: 470, 4: 300})
    requests = [(1, "last_value", 30), (2, "Last-Value", 30), (3, "moving_average", 90), (4, "lstm", 90), (5, "last_value", 500)]
    spark.createDataFrame([(i, m, h, i, "smoke", dt.datetime(2025, 1, 1)) for i, m, h in requests], "request_id long, model string, horizon int, seed int, preset string, requested_at timestamp_ntz").write.parquet(f"{out}/run_requests.parquet")
    spark.createDataFrame([("m1", 48.0, 2.0), ("m2", None, 2.0), ("m3", 48.0, 2.0)], "meter_id string, latitude double, longitude double").write.parquet(f"{out}/meter_sites.parquet")
    rng = np.random.default_rng(0)
    months = [("s", 48.0, 2.1, f"{y}{m:02}", *rng.uniform(0, 20, 4).tolist(), None) for y in (2021, 2022, 2023) for m in range(1, 13)]
    spark.createDataFrame(months, "NUM_POSTE string, LAT double, LON double, AAAAMM string, " + ", ".join(f"{f} double" for f in STATION_FIELDS)).write.parquet(f"{out}/station_months.parquet")
    return out


def test_ridge_recovers_known_coefficients():
    rng, values = np.random.default_rng(0), [0.0, 1.0]
    for _ in range(20000):
        values.append(0.2 + 0.3 * values[-2] + 0.5 * values[-1] + rng.normal(0, 1))
    one, two = linear.solve_ridge(np.array(values), 2, 2, 1e-6).T
    assert np.allclose(one, [0.2, 0.3, 0.5], atol=0.04)
    assert np.allclose(two, [0.2 + 0.5 * 0.2, 0.5 * 0.3, 0.3 + 0.5 * 0.5], atol=0.04)
    assert linear.solve_ridge(np.zeros(3), 2, 2, 1.0) is None


def test_ridge_backtest_equals_least_squares(spark, folder):
    found = {(r.meter_id, r.horizon): r for r in trained.backtest_ridge(spark, folder).collect()}
    assert set(found) == {("m1", 90), ("m1", 365), ("m2", 90), ("m2", 365)}  # the others have no training window
    for m, days in ((1, 1000), (2, 860)):
        truth = np.array([np.nan if v is None else v for v in use_of(m, days)])
        known = np.flatnonzero(~np.isnan(truth))
        filled, train = np.interp(np.arange(days), known, truth[known]), truth[: days - 365]
        mean, std = np.nanmean(train), np.nanstd(train)
        z = (filled - mean) / std
        for h in (90, 365):
            cut = lambda x: np.lib.stride_tricks.sliding_window_view(x, 90 + h)
            w = cut(z[: days - 365])
            centre = w.mean(axis=0)
            x, y = w[:, :90] - centre[:90], w[:, 90:] - centre[90:]
            weights = np.linalg.lstsq(np.vstack([x, 10 * np.eye(90)]), np.vstack([y, np.zeros((90, h))]), rcond=None)[0]
            test = cut(z[days - 455 :])
            error = ((test[:, :90] - centre[:90]) @ weights + centre[90:]) * std + mean - cut(truth[days - 455 :])[:, 90:]
            r = found[f"m{m}", h]
            assert (r.train_windows, r.windows, r.cells) == (len(w), len(test), np.isfinite(error).sum())
            assert np.allclose([r.mse, r.mae], [np.nanmean(error**2), np.nanmean(np.abs(error))])


def test_new_series_follow_the_course_of_others(spark):
    # Made-up reads: use doubles on Sundays; the newest series has no known value, and Fridays are unknown everywhere.
    def reads(name, days, level):
        dates = [START + dt.timedelta(i) for i in range(days)]
        return [(name, d, None if d.weekday() == 4 or not level else level * (2.0 if d.weekday() == 6 else 1.0)) for d in dates]

    rows = spark.createDataFrame(reads("long", 365, 10.0) + reads("zero", 365, None), "meter_id string, day date, use double").selectExpr("*", "365 as n", "dayofyear(day) as rn")
    shape = course.yearly_course(rows, ["meter_id"], "day", "use")
    assert shape.count() == 72
    new = spark.createDataFrame(reads("new", 10, 3.0) + reads("silent", 10, None), "meter_id string, day date, use double")
    found = course.follow_course(new, shape, ["meter_id"], "day", "use", 40).orderBy("step").collect()
    assert [(r.meter_id, r.step, r.forecast_date) for r in found] == [("new", s, START + dt.timedelta(9 + s)) for s in range(1, 41)]
    assert all(r.prediction is None if r.forecast_date.weekday() == 4 else r.prediction == pytest.approx(6 if r.forecast_date.weekday() == 6 else 3) for r in found)


def test_pooled_forecaster(spark, folder):
    found = {(r.meter_id, r.horizon): r for r in trained.fit_forecasters_pooled(spark, folder).collect()}
    assert set(found) == {(m, h) for m in ("m1", "m2", "m3") for h in (90, 365)} and found["m3", 90].train_windows == 0
    for h in (90, 365):
        error, cells = 0, 0
        for m, days in ((1, 1000), (2, 860), (3, 470)):
            truth = np.array([np.nan if v is None else v for v in use_of(m, days)])
            away = np.lib.stride_tricks.sliding_window_view(truth[days - 365 :], h) - np.nanmean(truth[: days - 365])
            error, cells = error + np.nansum(away**2), cells + np.isfinite(away).sum()
        assert cells == sum(r.cells for r in found.values() if r.horizon == h)
        assert sum(r.mse * r.cells for r in found.values() if r.horizon == h) < 0.5 * error
    again = {(r.meter_id, r.horizon): r for r in trained.fit_forecasters_pooled(spark, folder).collect()}
    assert all(again[k].mse == pytest.approx(r.mse, rel=1e-9) for k, r in found.items())


def test_stored_models_give_the_predictions_of_their_backtest(spark, folder):
    models = trained.model_table(spark, folder)
    assert {(r.meter_id, r.model, r.horizon) for r in models.collect()} == {(m, "ridge", h) for m in ("m1", "m2") for h in (90, 365)} | {(None, "pooled_linear", h) for h in (90, 365)}
    history = models.where("model = 'pooled_linear'").first()
    assert min(e.val_loss for e in history.history) >= history.best_val_loss - 1e-5 and history.history[history.best_epoch - 1].val_loss == history.best_val_loss
    keys = ["meter_id", "model", "horizon", "sample_index", "step"]
    scored = trained.score_forecasters(spark, folder).select(*keys, "prediction")
    then = [spark.read.parquet(f"{runs(spark, folder)}/predictions") for runs in (trained.ridge_runs, trained.pooled_runs)]
    then = then[0].unionByName(then[1]).select(*keys, F.col("prediction").alias("then"))
    assert scored.count() == then.count() == scored.join(then, keys).where("abs(prediction - then) < 1e-6").count()


def test_test_days_teach_nothing():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = x @ rng.normal(size=(3, 2))
    train, held = (linear.Moments(x[p].T @ x[p], x[p].T @ y[p], (y[p] ** 2).sum(), len(x[p])) for p in (slice(0, 200), slice(200, 300)))
    model = linear.descend(train, held, 100, 4, 1e-5)
    assert np.allclose(held.loss(model.weights), ((x[200:] @ model.weights - y[200:]) ** 2).mean()) and model.best_loss < 1e-3
    nothing = linear.Moments(0 * train.inputs, 0 * train.targets, 0.0, 0)
    assert not linear.descend(nothing, held, 5, 4, 1e-5).weights.any()


def test_suite_resumes_after_a_stop(spark, folder, monkeypatch):
    run, done = backtest.naive_backtest, []

    def stops(daily, out, horizons, **options):
        if len(done) == 1:
            done.append("stopped")
            raise RuntimeError("stopped")
        done.append(horizons)
        return run(daily, out, horizons=horizons, **options)

    monkeypatch.setattr(backtest, "naive_backtest", stops)
    with pytest.raises(RuntimeError):
        backtest.backtest_requests(spark, folder)
    rows = sorted(map(tuple, backtest.backtest_requests(spark, folder).collect()))
    assert done == [(30,), "stopped", (90,)]
    assert [(r[0], r[1]) for r in rows] == [(i, m) for i in (1, 2, 3) for m in ("m1", "m2", "m3")]
    monkeypatch.undo()
    naive = {(r.meter_id, r.model, r.horizon): r.mse for r in backtest.backtest_naive(spark, folder).collect()}
    assert all(r[7] == pytest.approx(naive[r[1:4]]) for r in rows if r[3] == 90)
    assert sorted(map(tuple, backtest.backtest_requests(spark, folder).collect())) == rows


def test_earlier_results_stay_readable_and_new_reads_count(spark, tmp_path):
    folder = str(tmp_path)
    write_usage(spark, folder, {1: 460})
    first = backtest.backtest_naive(spark, folder)
    before = sorted(map(tuple, first.collect()))
    assert backtest.forecast_next_days(spark, folder).count() == 455
    write_usage(spark, folder, {1: 460}, seed=1)
    assert backtest.naive_runs(spark, folder) != backtest.naive_runs(spark, folder, how=backtest.build)
    assert sorted(map(tuple, first.collect())) == before != sorted(map(tuple, backtest.backtest_naive(spark, folder).collect()))


def test_range_holds_nine_tenths_of_the_errors(spark):
    rows = [("m", 5.0, 5.0 - e) for e in range(1, 21)] + [("m", None, 1.0), ("n", 3.0, 1.0), ("o", None, 1.0)]
    found = backtest.error_range(spark.createDataFrame(rows, "meter_id string, ground_truth double, prediction double"), ["meter_id"])
    assert sorted(map(tuple, found.collect())) == [("m", 2.0, 19.0, 20), ("n", 2.0, 2.0, 1)]


def test_forecasts_have_ranges(spark, folder):
    rows = backtest.forecast_ranges(spark, folder).collect()
    assert len(rows) == backtest.forecast_next_days(spark, folder).count() and all(r.low <= r.high and r.cells for r in rows)


def test_splits_follow_the_reading_files(spark, tmp_path):
    def write(days):
        rows = [("m", f"{d.day}/{d.month}/{d.year}", "12:00:00", *["1.5"] * 7) for d in (START + dt.timedelta(i) for i in range(days))]
        names = ["Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity", "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
        spark.createDataFrame(rows, ["meter_id", "Date", "Time", *names]).write.mode("overwrite").parquet(f"{tmp_path}/meter_readings.parquet")

    write(460)
    first = prepare.load_or_prepare_splits(spark, str(tmp_path))
    assert first.count() == 460 and prepare.load_or_prepare_splits(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    write(465)
    assert prepare.load_or_prepare_splits(spark, str(tmp_path)).count() == 465 and first.count() == 460


def test_predictions_are_written_where_they_were_made(spark, tmp_path):
    rows = spark.range(0, 900, numPartitions=3).selectExpr("id", "90 as horizon", "'ridge' as model", "spark_partition_id() as task")
    written = write_prediction_parts({(90, "ridge"): rows, (365, "ridge"): rows.withColumn("horizon", F.lit(365))}, str(tmp_path / "p"))
    assert written.groupBy("horizon", "model").count().orderBy("horizon").collect() == [(90, "ridge", 900), (365, "ridge", 900)]
    files = written.select("horizon", "task", F.input_file_name().alias("file")).distinct()
    assert files.count() == 6 and files.select("file").distinct().count() == 6  # no row has left its task


def test_few_short_series_are_fitted_by_many_tasks(spark):
    train = spark.range(400).selectExpr("concat('m', id % 4) as meter_id", "date_add(date'2021-01-01', int(id div 4)) as day", "cast(id % 7 as double) as value")
    fitted = linear.fit_ridge(train, "meter_id", "day", "value", 10, (5,), 1.0)
    assert fitted.rdd.getNumPartitions() >= 8
    assert fitted.count() == 4


def test_weights_are_not_shuffled_when_applied(spark, folder):
    models = spark.read.parquet(f"{trained.ridge_models(spark, folder)}/models")
    forecasts = linear.forecast_own_windows(models, "meter_id", 90)
    assert "Exchange" not in forecasts._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in forecasts.groupBy("meter_id", "horizon").count().collect()} == {("m1", 90, 276), ("m2", 90, 276), ("m1", 365, 1), ("m2", 365, 1)}


def test_model_table_is_filled_without_a_backtest(spark, tmp_path, monkeypatch):
    write_usage(spark, str(tmp_path), {1: 860})
    monkeypatch.setattr(trained, "write_runs", lambda *_: pytest.fail("backtested"))
    assert trained.model_table(spark, str(tmp_path)).count() == 4
