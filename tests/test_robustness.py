"""Behaviour at the edges: time zones, places far apart or near cell borders, and outputs that lost a part."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from loadcast.functions.parsing import is_reading_time, parse_reading_time, reading_day
from loadcast.plans.usage import select_features
from loadcast.sources.results import commit_version, committed_version, read_predictions, write_predictions, write_table


def test_reading_times_ignore_the_session_zone(spark):
    texts = [("26/03/2023", "02:30:00"), ("1/3/2022", "7:05:00"), ("1/3/2022", "7:5:0"), ("31/02/2022", "10:00:00"), ("1/3/2022", "24:00:00"), (None, "1:00:00")]
    df = spark.createDataFrame(texts, "d string, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = [r[0] for r in df.select(parse_reading_time(F.col("d"), F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2023-03-26 02:30:00", "2022-03-01 07:05:00", None, None, None, None]
    good = [tuple(r) for r in df.select(reading_day(F.col("d")).isNotNull(), is_reading_time(F.col("t"))).collect()]
    assert good == [(True, True), (True, True), (True, False), (False, True), (True, False), (False, True)]


def test_a_committed_version_must_be_whole(spark, tmp_path):
    root = str(tmp_path)
    for name in ("train", "test"):
        write_table(spark.range(20).repartition(2), f"{root}/v1/{name}")
    commit_version(spark, root, "v1", "p", ["train", "test"])
    assert committed_version(spark, root, "p", ["train", "test"]) == "v1"
    assert committed_version(spark, root, "other", ["train", "test"]) is None
    part = next(f for f in os.listdir(f"{root}/v1/train") if f.startswith("part-"))
    os.remove(f"{root}/v1/train/{part}")
    assert committed_version(spark, root, "p", ["train", "test"]) is None


def test_one_horizon_and_model_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40).select(F.col("id").alias("run_id"), F.lit(0).alias("sample_index"), F.lit(1).alias("step"), F.lit(90).alias("horizon"), F.lit("last_value").alias("model"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_predictions(rows, str(tmp_path / "p"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "p").glob("horizon=90/model=last_value/part-*"))) > 1
    assert read_predictions(spark, str(tmp_path / "p"), rows.schema, 90).count() == 40


def test_quarantine_and_parsing_share_out_all_readings(spark, data_root):
    from loadcast.plans.readings import parse_timestamps, quarantine_readings
    from loadcast.sources.tables import read_table

    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        bad = quarantine_readings(spark, folder)
        assert bad.count() + parse_timestamps(spark, folder).count() == read_table(spark, folder, "meter_readings").count()
        assert {r[0] for r in bad.select("failed").distinct().collect()} <= {"Date", "Time", "both"}


def test_select_features_keep_their_order_whatever_the_tables(spark, tmp_path):
    names = ["voltage", "sub_metering_2", "other", "global_active_power", "global_reactive_power"]
    spark.range(1).select(*[F.lit(1.0).alias(c) for c in names]).write.parquet(f"{tmp_path}/daily_usage.parquet")
    assert [tuple(r) for r in select_features(spark, str(tmp_path)).collect()] == list(enumerate(["global_active_power", "global_reactive_power", "voltage", "sub_metering_2"]))
