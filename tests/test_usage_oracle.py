"""Daily-usage jobs against their reference SQL."""

import pytest

from loadcast.plans import backtest, usage, usage_sql
from tests.oracle import assert_same, duck

CASES = [
    ("upsert_daily_usage", usage.upsert_daily_usage, usage_sql.UPSERT_DAILY_USAGE),
    ("interpolate_rows", usage.interpolate_rows, usage_sql.INTERPOLATE_ROWS),
    ("calendar_features", usage.calendar_features, usage_sql.CALENDAR_FEATURES),
    ("chronological_split", usage.chronological_split, usage_sql.CHRONOLOGICAL_SPLIT),
    ("sliding_windows", usage.sliding_windows, usage_sql.SLIDING_WINDOWS),
    ("validation_split", usage.validation_split, usage_sql.VALIDATION_SPLIT),
    ("fit_scaler", usage.fit_scaler, usage_sql.FIT_SCALER),
    ("standardize", usage.standardize, usage_sql.STANDARDIZE),
    ("unstandardize", usage.unstandardize, usage_sql.UNSTANDARDIZE),
    ("forecast_last_value", usage.forecast_last_value, usage_sql.FORECAST_LAST_VALUE),
    ("forecast_moving_average", usage.forecast_moving_average, usage_sql.FORECAST_MOVING_AVERAGE),
    ("forecast_seasonal_naive", usage.forecast_seasonal_naive, usage_sql.FORECAST_SEASONAL_NAIVE),
    ("flatten_predictions", usage.flatten_predictions, usage_sql.FLATTEN_PREDICTIONS),
    ("multiscale_stats", usage.multiscale_stats, usage_sql.MULTISCALE_STATS),
    ("window_patches", usage.window_patches, usage_sql.WINDOW_PATCHES),
    ("window_channels", usage.window_channels, usage_sql.WINDOW_CHANNELS),
    ("forecast_new_meters", backtest.forecast_new_meters, usage_sql.FORECAST_NEW_METERS),
    ("write_splits", usage.write_splits, usage_sql.WRITE_SPLITS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_new_meters_match_reference_sql(spark, data_root):
    base = f"{data_root}/sf0.1"  # the smaller tables have no new meters
    assert assert_same(backtest.forecast_new_meters(spark, base), duck(base), usage_sql.FORECAST_NEW_METERS)
