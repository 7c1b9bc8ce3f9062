"""Merges and streams that are stopped, restarted and replayed give the table of an undisturbed run. All reads are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadcast.columns import MEASURES
from loadcast.plans.readings import first_files, first_rows
from loadcast.sources import keyed
from loadcast.sources.tables import stored_readings
from loadcast.sources.text import READING_SCHEMA
from loadcast.streaming.readings import daily_running_totals, ingest_readings
from loadcast.streaming.usage import USAGE_SCHEMA, upsert_usage

READS = [("a", dt.date(2024, 1, 31), 1, 5.0), ("a", dt.date(2024, 2, 1), 1, 6.0), ("b", dt.date(2024, 2, 1), 1, 7.0)]
CORRECTIONS = [("a", dt.date(2024, 1, 31), 2, 50.0), ("b", dt.date(2024, 2, 1), 0, 70.0), ("c", dt.date(2024, 3, 1), 1, 8.0)]
MERGED = [("a", dt.date(2024, 1, 31), 2, 50.0), ("a", dt.date(2024, 2, 1), 1, 6.0), ("b", dt.date(2024, 2, 1), 1, 7.0), ("c", dt.date(2024, 3, 1), 1, 8.0)]
SCHEMA = "meter_id string, day date, version int, value double"


def test_merge_takes_effect_as_a_whole(spark, tmp_path, monkeypatch):
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in (READS, CORRECTIONS))
    table = keyed.KeyedTable(str(tmp_path), ["meter_id", "day"], "version", "day", first.schema)
    rows = lambda: sorted(map(tuple, table.read(spark).collect()))
    assert rows() == []
    table.merge(first)
    before = table.read(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed.KeyedTable, "_commit", stop)  # all files are written, but not committed
    with pytest.raises(RuntimeError):
        table.merge(second)
    assert rows() == READS
    monkeypatch.undo()
    table.merge(second)
    assert rows() == MERGED and sorted(map(tuple, before.collect())) == READS
    table.merge(second)
    table.merge(first)
    table.merge(first.limit(0))
    assert rows() == MERGED
    table.reset(spark)
    assert rows() == []


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def test_upsert_stream_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    read = lambda m, day, hour, v: (m, day, dt.datetime(2024, 5, 1, hour), *[v] * len(MEASURES))
    folder = str(tmp_path)
    land(spark, folder, "one", [read(*r) for r in READS], USAGE_SCHEMA)
    start = lambda: upsert_usage(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoints", files_per_batch=1)
    assert start().count() == 3
    land(spark, folder, "two", [read(*r) for r in CORRECTIONS], USAGE_SCHEMA)
    merge = keyed.KeyedTable.merge

    def merge_and_stop(table, batch):
        merge(table, batch)
        raise RuntimeError("stopped before the stream noted the batch")

    monkeypatch.setattr(keyed.KeyedTable, "merge", merge_and_stop)
    with pytest.raises(Exception, match="stopped"):
        start()
    monkeypatch.undo()
    assert sorted((r.meter_id, r.day, r.received_at.hour, r.voltage) for r in start().collect()) == MERGED


def readings(day, count, meter="a"):
    return "".join(f"{meter};{day};10:{i:02d}:00;{i};1;230;2;0;0;?\n" for i in range(count))


def land_text(folder, name, text):
    os.makedirs(f"{folder}/landing", exist_ok=True)
    with open(f"{folder}/landing/{name}.csv", "w") as file:
        file.write(";".join(READING_SCHEMA.fieldNames()) + "\n" + text)


def test_reading_streams_count_each_file_once(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(f"{folder}/landing")
    ingest = lambda: ingest_readings(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/a")
    totals = lambda: {(r.meter_id, str(r.date)): (r.readings, r.global_active_power, r.voltage) for r in daily_running_totals(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/b", files_per_batch=1).collect()}
    land_text(folder, "one", readings("1/2/2024", 3) + readings("31/2/2024", 1))
    assert ingest().count() == 3 and totals() == {("a", "2024-02-01"): (3, 3.0, 230.0)}
    land_text(folder, "two", readings("01/02/2024", 2) + readings("2/2/2024", 4, "b"))
    for _ in range(2):
        assert ingest().count() == 9
        assert totals() == {("a", "2024-02-01"): (5, 4.0, 230.0), ("b", "2024-02-02"): (4, 6.0, 230.0)}


def test_first_rows_read_only_the_first_files(spark, tmp_path):
    path = f"{tmp_path}/some readings"
    for i in range(5):
        spark.range(i * 10, i * 10 + 10).select(F.lit("m").alias("meter_id"), F.col("id").cast("string").alias("Date")).coalesce(1).write.mode("append").parquet(path)
    names = sorted(spark.read.parquet(path).inputFiles())
    assert len(first_files(spark, path, 10)) == 1 and len(first_files(spark, path, 11)) == 3 and len(first_files(spark, path, 99)) == 5
    rows = first_rows(stored_readings(spark, first_files(spark, path, 25)), 25)
    assert sorted(r.file_row for r in rows.collect()) == list(range(25)) and len(rows.inputFiles()) == 3 < len(names)
