"""Reading-level jobs against their reference SQL, at two scales and on the odd tables."""

import pytest

from loadcast.plans import readings, readings_sql
from tests.oracle import assert_same, duck

CASES = [
    ("canonical_columns", readings.canonical_columns, readings_sql.CANONICAL_COLUMNS, None),
    ("parse_timestamps", readings.parse_timestamps, readings_sql.PARSE_TIMESTAMPS, None),
    ("coerce_numeric", readings.coerce_numeric, readings_sql.COERCE_NUMERIC, None),
    ("limit_readings", readings.limit_readings, readings_sql.LIMIT_READINGS, None),
    ("order_series", readings.order_series, readings_sql.ORDER_SERIES, None),
    ("day_bucket", readings.day_bucket, readings_sql.DAY_BUCKET, None),
    ("interpolate_time", readings.interpolate_time, readings_sql.INTERPOLATE_TIME, None),
    ("fill_forward_backward", readings.fill_forward_backward, readings_sql.FILL_FORWARD_BACKWARD, None),
    ("clean_readings", readings.clean_readings, readings_sql.CLEAN_READINGS, None),
    ("unmetered_energy", readings.unmetered_energy, readings_sql.UNMETERED_ENERGY, None),
    ("daily_rollup", readings.daily_rollup, readings_sql.DAILY_ROLLUP, ["meter_id", "date"]),
    ("complete_calendar", readings.complete_calendar, readings_sql.COMPLETE_CALENDAR, ["meter_id", "date"]),
    ("daily_features", readings.daily_features, readings_sql.DAILY_FEATURES, ["meter_id", "date"]),
    ("day_coverage", readings.day_coverage, readings_sql.DAY_COVERAGE, ["meter_id", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, key):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql, key=key)
