"""Reference SQL (DuckDB dialect) for the prepared daily tables, used to test them."""

from loadcast.columns import CALENDAR, DAILY_MEASURES, WEATHER
from loadcast.plans.readings_sql import DAILY_FEATURES_CTE, row_fill_cte
from loadcast.plans.weather_sql import MONTHLY_WEATHER_CTE


def _flags(source: str, t: int = 365, l: int = 90) -> str:
    return (
        f"fpos AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY date) AS rn, "
        f"count(*) OVER (PARTITION BY meter_id) AS n FROM {source})"
        f", prepared AS (SELECT * EXCLUDE (rn, n), rn <= n - {t} AS in_train, rn > n - {t} - {l} AS in_test FROM fpos WHERE n > {t} + {l})"
    )


def prepared_with_weather(lag_months: int) -> str:
    month = f"strftime(f.date - to_months({lag_months}), '%Y%m')"
    return (
        "WITH " + DAILY_FEATURES_CTE + ", " + MONTHLY_WEATHER_CTE
        + ", wjoined AS (SELECT f.*, " + ", ".join(f"m.{w}" for w in WEATHER)
        + f" FROM features f LEFT JOIN site_monthly m ON m.meter_id = f.meter_id AND m.month = {month})"
        + ", " + row_fill_cte("wjoined", "wfilled", "date", WEATHER, ["meter_id", "date", *DAILY_MEASURES, *CALENDAR])
        + ", " + _flags("wfilled")
        + " SELECT * FROM prepared"
    )


PREPARE_DATASET = prepared_with_weather(0)

PREPARE_DATASET_LAGGED = prepared_with_weather(1)

PREPARE_WITHOUT_WEATHER = "WITH " + DAILY_FEATURES_CTE + ", " + _flags("features") + " SELECT * FROM prepared"
