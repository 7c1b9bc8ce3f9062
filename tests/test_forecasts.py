"""Forecasts past the newest read, errors by origin, and daily tables from stored readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.columns import METER, TARGET
from loadcast.plans import backtest, readings


def test_next_days_use_each_meters_best_model(spark):
    # Made-up reads: value i on day i, day 5 absent, the newest value missing.
    start = dt.date(2024, 1, 1)
    rows = [("m", start + dt.timedelta(days=i), float(i) if i < 9 else None) for i in range(10) if i != 5]
    metrics = [("m", 3, "weekly_seasonal_naive", 1.0), ("m", 3, "last_value", 2.0), ("m", 2, "moving_average", 1.0),
               ("m", 2, "last_value", 1.0), ("m", 4, "last_value", None), ("gone", 3, "last_value", 1.0)]
    daily = spark.createDataFrame(rows, f"{METER} string, day date, {TARGET} double")
    found = backtest.next_days(daily, spark.createDataFrame(metrics, f"{METER} string, horizon int, model string, mse double"), input_days=8)
    got = sorted((r.horizon, r.step, (r.forecast_date - start).days, r.model, r.prediction) for r in found.collect())
    seasonal = "weekly_seasonal_naive"  # the last seven rows begin with day 2
    assert got == [(2, 1, 10, "last_value", 8.0), (2, 2, 11, "last_value", 8.0), (3, 1, 10, seasonal, 2.0), (3, 2, 11, seasonal, 3.0), (3, 3, 12, seasonal, 4.0)]


def test_errors_by_origin_add_up_to_the_backtest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sums = [F.sum("cells"), F.sum(F.col("cells") * F.col("mse")), F.sum(F.col("cells") * F.col("mae"))]
    by_origin = backtest.backtest_naive_by_origin(spark, folder).groupBy("model", "horizon").agg(*sums).collect()
    whole = backtest.backtest_naive(spark, folder).groupBy("model", "horizon").agg(*sums).collect()
    assert len(whole) == 6
    for a, b in zip(sorted(by_origin), sorted(whole)):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_daily_table_from_stored_readings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    full = readings.daily_features(spark, folder).toPandas().sort_values([METER, "date"], ignore_index=True)
    stored = readings.daily_features_from_clean(spark, folder).toPandas().sort_values([METER, "date"], ignore_index=True)
    assert len(full) and (full[[METER, "date"]] == stored[[METER, "date"]]).all(axis=None)
    assert full.drop(columns=[METER, "date"]).to_numpy() == pytest.approx(stored.drop(columns=[METER, "date"]).to_numpy(), nan_ok=True)
    first, last = dt.date(2022, 3, 1), dt.date(2022, 3, 31)
    days = [r.date for r in readings.daily_features_from_clean(spark, folder, first, last).select("date").distinct().collect()]
    assert days and first <= min(days) and max(days) <= last


def test_daily_table_follows_new_readings(spark, data_root, tmp_path):
    export = spark.read.parquet(f"{data_root}/sf0.001/meter_readings.parquet")
    meters = [r[0] for r in export.select(METER).where(F.col(METER).isNotNull()).distinct().orderBy(METER).limit(2).collect()]
    for n, meter in enumerate(meters, start=1):
        export.where(F.col(METER) == meter).write.mode("append").parquet(f"{tmp_path}/meter_readings.parquet")
        for _ in range(2):
            daily = readings.daily_features_from_clean(spark, str(tmp_path))
            assert {r[0] for r in daily.select(METER).distinct().collect()} == set(meters[:n])
    assert len(meters) == 2 and len(list((tmp_path / "meter_readings.parquet").glob("*.parquet"))) >= 2
