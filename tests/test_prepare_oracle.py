"""Prepared daily tables against their reference SQL, and reuse of committed splits."""

import pytest

from loadcast.plans import prepare, prepare_sql
from loadcast.session import scratch_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepare_dataset_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(prepare.prepare_dataset(spark, base), duck(base), prepare_sql.PREPARE_DATASET)


def test_prepare_lagged_matches_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same(prepare.prepare_dataset(spark, base, mode="lagged"), duck(base), prepare_sql.PREPARE_DATASET_LAGGED)


def test_prepare_without_weather_has_no_weather_columns(spark, data_root):
    base = f"{data_root}/sf0.01"
    df = prepare.prepare_dataset(spark, base, mode="none")
    assert not any(c.startswith("weather_") for c in df.columns)
    assert_same(df, duck(base), prepare_sql.PREPARE_WITHOUT_WEATHER)


def test_weather_without_lag_is_an_error(spark, data_root):
    base = f"{data_root}/sf0.001"
    from loadcast.sources.tables import raw_readings, read_table
    from loadcast.sources.text import station_columns

    stations = station_columns(read_table(spark, base, "station_months"))
    with pytest.raises(ValueError, match="without a weather lag"):
        prepare.prepare(raw_readings(spark, base), stations, read_table(spark, base, "meter_sites"), None)
    with pytest.raises(ValueError, match="non-negative"):
        prepare.prepare(raw_readings(spark, base), stations, read_table(spark, base, "meter_sites"), -1)


def test_load_or_prepare_reuses_committed_and_rebuilds_on_mismatch(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = scratch_dir(spark, "splits-test")
    first = prepare.load_or_prepare_splits(spark, base, out=out)
    assert_same(first, duck(base), prepare_sql.PREPARE_WITHOUT_WEATHER)
    again = prepare.load_or_prepare_splits(spark, base, out=out)
    assert again.inputFiles() == first.inputFiles()
    other = prepare.load_or_prepare_splits(spark, base, test_days=300, out=out)
    assert set(other.inputFiles()).isdisjoint(first.inputFiles())
