"""Operators on small hand-built series with exact expected values.

All inputs here are made up for the tests; two interleaved series catch
leakage between keys.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from loadcast.operators import baselines, daily, evaluate, fill, report, scaling, split, windows
from loadcast.operators.readings import canonical_columns, coerce_numeric, parse_timestamps


def day(i, start=dt.date(2020, 1, 1)):
    return start + dt.timedelta(days=i)


def test_daily_rollup_sums_means_and_remainder(spark):
    from loadcast.plans.readings import clean, daily_table

    rows = [
        ("a", "5/3/2021", "7:15:00", "6", "0.5", "240", "25", "10", "0", "30"),
        ("a", "5/3/2021", "19:40:30", "3", "0.25", "236", "13", "0", "20", "0"),
        ("a", "6/3/2021", "0:00:00", "1.5", "0", "238", "6", "0", "5", "12"),
        ("b", "05/03/2021", "00:00:00", "10", "?", "NaN", "x", "", " ", "1,250"),
    ]
    cols = "meter_id Date Time Global_active_power Global_reactive_power Voltage Global_intensity Sub_metering_1 Sub_metering_2 Sub_metering_3".split()
    raw = spark.createDataFrame(rows, cols).withColumn("Global_reactive_power", F.when(F.col("Global_reactive_power") != "?", F.col("Global_reactive_power")))
    out = {(r.meter_id, r.date): r for r in daily_table(clean(raw)).collect()}
    d1 = out[("a", dt.date(2021, 3, 5))]
    assert (d1.global_active_power, d1.sub_metering_1, d1.sub_metering_2, d1.sub_metering_3) == (9, 10, 20, 30)
    assert d1.sub_metering_remainder == pytest.approx(90.0)  # 9 kW-minutes are 150 Wh, less 60 metered
    assert (d1.voltage, d1.global_intensity) == (238, 19)
    d2 = out[("a", dt.date(2021, 3, 6))]
    assert d2.sub_metering_remainder == pytest.approx(8.0)
    b = out[("b", dt.date(2021, 3, 5))]
    assert b.global_reactive_power == 0 and b.voltage is None and b.sub_metering_remainder == 0
    assert d1.dayofweek_sin == pytest.approx(math.sin(2 * math.pi * 4 / 7))


def test_canonical_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([("a", "1/1/2020")], "meter_id string, Date string")
    with pytest.raises(ValueError, match="global_active_power, global_intensity, global_reactive_power"):
        canonical_columns(df)


def test_parse_and_coerce_edge_cases(spark):
    df = spark.createDataFrame(
        [("1/1/2007", "0:05:00", " 1.5 "), ("31/02/2010", "00:00:00", "NaN"), ("x", "00:00:00", "NA"), ("1/1/2007", "24:00:00", "1e999")],
        "date_raw string, time_raw string, v string",
    )
    parsed = parse_timestamps(df).collect()
    assert [r.datetime for r in parsed] == [dt.datetime(2007, 1, 1, 0, 5)]
    values = [r.v for r in coerce_numeric(df, ["v"]).collect()]
    assert values == [1.5, None, None, None]


def series(spark, values, minutes=True):
    rows = []
    for key in ("a", "b"):
        for i, v in values:
            t = dt.datetime(2020, 1, 1) + (dt.timedelta(minutes=i) if minutes else dt.timedelta(days=i))
            rows.append((key, t, None if v is None else float(v) + (100 if key == "b" else 0)))
    return spark.createDataFrame(rows, "meter_id string, datetime timestamp_ntz, v double")


def test_fills_find_the_nearest_known_values_among_repeated_times(spark):
    draw = random.Random(5)
    start = dt.datetime(2020, 1, 1, 23)
    rows = [(i, "a", start + dt.timedelta(minutes=draw.randrange(150)), *[draw.choice([None, float(draw.randrange(9))]) if draw.random() < 0.5 else float(i % 7) for _ in "vw"]) for i in range(260)]
    df = spark.createDataFrame(rows, "i int, meter_id string, datetime timestamp_ntz, v double, w double")
    linear = {r.i: r for r in fill.interpolate_time(df, ["meter_id"], "datetime", ["v", "w"]).collect()}
    carried = {r.i: r for r in fill.fill_forward_backward(df, ["meter_id"], "datetime", ["v", "w"]).collect()}
    assert len(linear) == len(carried) == len(rows)
    for place, name in ((3, "v"), (4, "w")):
        known = [(r[2], r[place]) for r in rows if r[place] is not None]
        for r in rows:
            before, after = max((k for k in known if k[0] <= r[2]), default=None), min((k for k in known if k[0] >= r[2]), default=None)
            last, line = (before or after)[1], (before or after)[1]
            if before and after and before[0] < after[0]:
                line += (after[1] - before[1]) * ((r[2] - before[0]) / (after[0] - before[0]))
            assert carried[r[0]][name] == (last if r[place] is None else r[place])
            assert linear[r[0]][name] == pytest.approx(line if r[place] is None else r[place])


def test_fills_pass_complete_rows_on_without_moving_them(spark):
    df = series(spark, [(0, None), (1, 1), (2, 5)]).withColumn("note", F.lit("x"))
    for operator in (fill.interpolate_time, fill.fill_forward_backward):
        plan = operator(df, ["meter_id"], "datetime", ["v"])._jdf.queryExecution().optimizedPlan()
        assert plan.nodeName() == "Union"
        assert not any(step in plan.children().head().toString() for step in ("Repartition", "Window", "Join"))


def test_interpolate_time_and_fill_forward_backward(spark):
    df = series(spark, [(0, None), (1, 1), (2, None), (5, 9), (6, None)])
    got = sorted((r.meter_id, r.datetime, r.v) for r in fill.interpolate_time(df, ["meter_id"], "datetime", ["v"]).collect())
    assert [r[2] for r in got if r[0] == "a"] == [1, 1, 3, 9, 9]
    assert [r[2] for r in got if r[0] == "b"] == [101, 101, 103, 109, 109]
    got = sorted((r.meter_id, r.datetime, r.v) for r in fill.fill_forward_backward(df, ["meter_id"], "datetime", ["v"]).collect())
    assert [r[2] for r in got if r[0] == "a"] == [1, 1, 1, 9, 9]


def test_interpolate_time_across_days(spark):
    df = series(spark, [(0, 10), (1, None), (2, None), (3, 40)], minutes=False)
    got = sorted((r.meter_id, r.datetime, r.v) for r in fill.interpolate_time(df, ["meter_id"], "datetime", ["v"]).collect())
    assert [r[2] for r in got if r[0] == "a"] == [10, 20, 30, 40]


def test_interpolate_rows_by_position(spark):
    df = series(spark, [(0, None), (1, 1), (2, None), (5, 9), (6, None)])
    got = sorted((r.meter_id, r.datetime, r.v) for r in fill.interpolate_rows(df, ["meter_id"], "datetime", ["v"]).collect())
    assert [r[2] for r in got if r[0] == "a"] == [1, 1, 5, 9, 9]


def test_complete_calendar_then_fill(spark):
    df = spark.createDataFrame([("a", day(0), 10.0), ("a", day(3), 40.0), ("b", day(1), 5.0)], "meter_id string, date date, v double")
    full = daily.complete_calendar(df, ["meter_id"], "date")
    got = sorted((r.meter_id, r.date, r.v) for r in fill.interpolate_rows(full, ["meter_id"], "date", ["v"]).collect())
    assert [r[2] for r in got] == [10, 20, 30, 40, 5]


def daily_series(spark, n, keys=("a", "b")):
    rows = [(k, day(i), float(i) + (1000 if k == "b" else 0), 100.0 + i) for k in keys for i in range(n)]
    return spark.createDataFrame(rows, "meter_id string, day date, target double, feature double")


def test_chronological_split_and_short_series(spark):
    df = daily_series(spark, 20)
    out = split.chronological_split(df, ["meter_id"], "day", 5, 3).where("meter_id = 'a'").orderBy("day").collect()
    assert [r.day for r in out if r.in_train] == [day(i) for i in range(15)]
    assert [r.day for r in out if r.in_test] == [day(i) for i in range(12, 20)]
    short = daily_series(spark, 8)
    assert split.chronological_split(short, ["meter_id"], "day", 5, 3).count() == 0
    with pytest.raises(Exception, match="too short"):
        split.chronological_split(short, ["meter_id"], "day", 5, 3, on_short="error").collect()


def test_sliding_windows_shapes_and_stride(spark):
    df = daily_series(spark, 8)
    w = windows.sliding_windows(df, ["meter_id"], "day", ["target", "feature"], "target", 3, 2).where("meter_id = 'a'").orderBy("sample_index").collect()
    assert len(w) == 4 and len(w[0].x) == 3 and len(w[0].x[0]) == 2
    assert w[0].y == [3.0, 4.0] and w[0].forecast_dates == [day(3), day(4)]
    w2 = windows.sliding_windows(df, ["meter_id"], "day", ["target"], "target", 3, 2, stride=2).where("meter_id = 'a'").orderBy("sample_index").collect()
    assert [r.y for r in w2] == [[3.0, 4.0], [5.0, 6.0]]
    assert windows.sliding_windows(daily_series(spark, 4), ["meter_id"], "day", ["target"], "target", 3, 2).count() == 0
    with pytest.raises(ValueError):
        windows.sliding_windows(df, ["meter_id"], "day", ["target"], "target", 0, 2)


def test_validation_split_rounds_half_to_even(spark):
    rows = [("a", i) for i in range(10)] + [("b", 0)]
    df = spark.createDataFrame(rows, "meter_id string, sample_index int")
    out = split.validation_split(df, ["meter_id"], 0.25).collect()
    assert sorted(r.sample_index for r in out if r.is_validation) == [8, 9]
    assert all(r.meter_id == "a" for r in out)
    with pytest.raises(ValueError):
        split.validation_split(df, ["meter_id"], 0.5)


def test_scaler_uses_training_rows_only(spark):
    rows = [("a", day(i), float(t), float(f), tr) for i, (t, f, tr) in enumerate([(1, 10, True), (2, 20, True), (3, 30, True), (100, 1000, False)])]
    df = spark.createDataFrame(rows, "meter_id string, day date, target double, feature double, in_train boolean")
    stats = scaling.fit_scaler(df.where("in_train"), ["meter_id"], ["target", "feature"], "target")
    s = stats.collect()[0]
    assert s.target_std == pytest.approx(0.816497, abs=1e-6)
    out = scaling.standardize(df, stats, ["meter_id"], ["target", "feature"], "target").orderBy("day").collect()
    assert [round(r.target, 6) for r in out] == [-1.224745, 0.0, 1.224745, 120.024997]
    back = scaling.unstandardize(scaling.standardize(df, stats, ["meter_id"], ["target", "feature"], "target")).orderBy("day").collect()
    assert [r.restored for r in back] == pytest.approx([1, 2, 3, 100])


def test_naive_forecasters(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0, 2.0, 6.0],), ([float(i) for i in range(1, 9)],)], "h array<double>")
    r = df.select(
        baselines.forecast_last_value(F.col("h"), 4).alias("lv"),
        baselines.forecast_moving_average(F.col("h"), 2).alias("ma"),
        baselines.forecast_seasonal_naive(F.col("h"), 10).alias("sn"),
    ).collect()
    assert r[0].lv == [3, 3, 3, 3] and r[1].ma == [3, 3]
    assert r[2].sn == [2, 3, 4, 5, 6, 7, 8, 2, 3, 4]


def test_errors_batch_loss_and_early_stopping(spark):
    rows = [(1, 0, 1, 1.0, 2.0), (1, 0, 2, 2.0, 2.0), (1, 1, 1, 3.0, 1.0), (1, 1, 2, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "run_id long, sample_index int, step int, ground_truth double, prediction double")
    e = evaluate.forecast_errors(df, ["run_id"]).collect()[0]
    assert (e.mse, e.mae, e.cells) == (1.25, 0.75, 4)
    per = spark.createDataFrame([(1, 0, 1, 0.0, 1.0), (1, 1, 1, 0.0, 1.0), (1, 2, 1, 0.0, 2.0)], "run_id long, sample_index int, step int, ground_truth double, prediction double")
    assert evaluate.validation_loss(per, ["run_id"], 2).collect()[0].loss == 2.5
    losses = spark.createDataFrame([(1, i + 1, 0.0, v) for i, v in enumerate([1.0, 0.94, 0.88, 0.9, 0.9, 0.1])] + [(1, 2, 0.0, 0.94)], "run_id long, epoch int, train_loss double, val_loss double")
    b = evaluate.best_epoch(losses, ["run_id"], 0.1, 2).collect()[0]
    assert (b.best_epoch, b.epochs_run) == (3, 5)


def test_metric_summary_sample_std(spark):
    runs = spark.createDataFrame([("m", "lstm", 90, 1.0, 1.0, 1, 2.0), ("m", "lstm", 90, 3.0, 1.0, 3, None), ("m", "Last-Value", 90, 1.0, 1.0, 0, None)], "meter_id string, model string, horizon int, mse double, mae double, best_epoch int, seconds double")
    out = {r.model: r for r in report.metric_summary(report.canonicalise(runs), ["meter_id"]).collect()}
    assert out["lstm"].mse_std == pytest.approx(1.414214, abs=1e-6) and out["last_value"].mse_std is None
    assert out["lstm"].seconds_mean == 2.0


def test_multiscale_stats_and_patches(spark):
    df = spark.createDataFrame([([float(i) for i in range(1, 9)],)], "h array<double>")
    s = df.select(windows.multiscale_stats(F.col("h"), 8, (7,)).alias("s")).collect()[0].s
    assert s == pytest.approx([8, 5, 2, 1])
    x = spark.createDataFrame([([[float(i)] for i in range(90)],)], "x array<array<double>>")
    p = x.select(windows.window_patches(F.col("x"), 90).alias("p")).collect()[0].p
    assert len(p) == 11 and p[-1] == [float(i) for i in range(70, 84)]
    c = x.select(windows.window_channels(F.col("x"), 1).alias("c")).collect()[0].c
    assert c[0] == [float(i) for i in range(90)]


def test_latest_versions_is_order_free(spark):
    rows = [("a", day(0), dt.datetime(2020, 1, 2), 1.0), ("a", day(0), dt.datetime(2020, 1, 3), None), ("a", day(1), dt.datetime(2020, 1, 2), 5.0), ("a", day(1), dt.datetime(2020, 1, 2), 5.0)]
    df = spark.createDataFrame(rows, "meter_id string, day date, received_at timestamp_ntz, v double")
    once = sorted(daily.latest_versions(df).collect())
    twice = sorted(daily.latest_versions(df.union(df).repartition(3)).collect())
    assert once == twice and [r.v for r in once] == [None, 5.0]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_fill_shuffles_rows_as_they_came(spark):
    rows = spark.createDataFrame([("a", dt.datetime(2021, 1, 1, 0, m), v, 1.0) for m, v in enumerate([None, 1.0, None])], "k string, at timestamp_ntz, v double, w double")
    filled = fill.interpolate_time(rows, ["k"], "at", ["v", "w"])
    shuffled = plan_of(filled).split("REPARTITION_BY_NUM")[1].split("Exchange")[0]
    assert "struct" not in shuffled  # window inputs are several times as wide as the rows
    assert [(r.v, r.w) for r in filled.orderBy("at").collect()] == [(1.0, 1.0)] * 3


def test_times_are_checked_once(spark):
    days = ["1/1/2021", "28/02/0000", "29/2/2020", "29/2/2021", "31/4/2021", "31/12/9999", "0/1/2021", "1/13/2021", "1/1/21", None]
    df = spark.createDataFrame([(d, t) for d in days for t in ("0:00:00", "23:59:59", "24:00:00", None)], "date_raw string, time_raw string")
    parsed = parse_timestamps(df)
    assert "RLIKE" not in plan_of(parsed).split("Filter")[0]  # the form is checked where rows are dropped, not again for the rows that stay
    assert sorted(str(r.datetime) for r in parsed.select(F.col("datetime").cast("string")).collect()) == [f"{d} {t}" for d in ("0000-02-28", "2020-02-29", "2021-01-01", "9999-12-31") for t in ("00:00:00", "23:59:59")]


def test_number_is_parsed_once(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("-2.5",), ("2d",), (None,)], "v string")
    parsed = coerce_numeric(df, ["v"])
    assert plan_of(parsed).count("RLIKE") == 1
    assert [r.v for r in parsed.collect()] == [None, None, -2.5, None, None]


@pytest.mark.parametrize("job", ["interpolate_time", "fill_forward_backward"])
def test_gap_fill_jobs_parse_readings_once(spark, tmp_path, job):
    from loadcast.columns import RAW_TO_CANONICAL
    from loadcast.plans import readings

    cells = [("a", "1/1/2021", f"0:0{m}:00", *[v] * 7) for m, v in enumerate(["1", "?", "3"])]
    spark.createDataFrame(cells, ["meter_id", *RAW_TO_CANONICAL]).write.parquet(f"{tmp_path}/meter_readings.parquet")
    filled = getattr(readings, job)(spark, str(tmp_path))
    assert "RLIKE" not in plan_of(filled)  # it reads parsed readings, both for the rows and for each day's first and last values
    assert [r.voltage for r in filled.orderBy("datetime").collect()] == [1, 2 if job == "interpolate_time" else 1, 3]
