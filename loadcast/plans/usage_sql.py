"""Reference SQL (DuckDB dialect) for the daily-usage jobs, used to test them."""

from loadcast.columns import MEASURES
from loadcast.plans.readings_sql import CALENDAR_SELECT, row_fill_cte

_VALUES_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in MEASURES)

LATEST_CTE = (
    "latest AS (SELECT meter_id, day, received_at, " + ", ".join(MEASURES) + " FROM daily_usage "
    f"QUALIFY row_number() OVER (PARTITION BY meter_id, day ORDER BY received_at DESC, {_VALUES_DESC}) = 1)"
)


def split_cte(t: int = 365, l: int = 90) -> str:
    return (
        LATEST_CTE
        + ", pos AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY day) AS rn, "
        "count(*) OVER (PARTITION BY meter_id) AS n FROM latest)"
        f", flagged AS (SELECT *, rn <= n - {t} AS in_train, rn > n - {t} - {l} AS in_test FROM pos WHERE n > {t} + {l})"
    )


def windows_cte(part: str, horizon: int, l: int = 90, features: list[str] = MEASURES, name: str = "win") -> str:
    """Windows of the ``part`` (in_train or in_test) rows; h is the target history."""
    feats = ", ".join(features)
    frame_in = f"OVER (PARTITION BY meter_id ORDER BY prn ROWS BETWEEN {l - 1} PRECEDING AND CURRENT ROW)"
    frame_out = f"OVER (PARTITION BY meter_id ORDER BY prn ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    return (
        f"{name}_rows AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY day) AS prn, "
        f"count(*) OVER (PARTITION BY meter_id) AS m FROM flagged WHERE {part})"
        f", {name}_all AS (SELECT meter_id, CAST(prn - {l} AS INTEGER) AS sample_index, prn, m, "
        f"list([{feats}]) {frame_in} AS x, list(global_active_power) {frame_out} AS y, "
        f"list(day) {frame_in} AS input_dates, list(day) {frame_out} AS forecast_dates, "
        f"list(global_active_power) {frame_in} AS h FROM {name}_rows)"
        f", {name} AS (SELECT * FROM {name}_all WHERE prn >= {l} AND prn + {horizon} <= m)"
    )


UPSERT_DAILY_USAGE = "WITH " + LATEST_CTE + " SELECT * FROM latest"

INTERPOLATE_ROWS = (
    "WITH " + LATEST_CTE + ", " + row_fill_cte("latest", "filled", "day", MEASURES, ["meter_id", "day"]) + " SELECT * FROM filled"
)

CALENDAR_FEATURES = "SELECT day, " + CALENDAR_SELECT.format(d="day") + " FROM (SELECT DISTINCT day FROM daily_usage)"

CHRONOLOGICAL_SPLIT = "WITH " + split_cte() + " SELECT meter_id, day, CAST(rn AS INTEGER) AS rn, in_train, in_test FROM flagged"

SLIDING_WINDOWS = (
    "WITH " + split_cte() + ", " + windows_cte("in_test", 90)
    + " SELECT meter_id, sample_index, x, y, input_dates, forecast_dates FROM win"
)

VALIDATION_SPLIT = (
    "WITH " + split_cte() + ", " + windows_cte("in_train", 90)
    + ", counted AS (SELECT *, count(*) OVER (PARTITION BY meter_id) AS nw FROM win)"
    + ", flagged_w AS (SELECT *, greatest(1, CAST(round_even(nw * 0.2, 0) AS INTEGER)) AS nval FROM counted)"
    + " SELECT meter_id, sample_index, sample_index >= nw - nval AS is_validation FROM flagged_w WHERE nw - nval >= 1"
)


def _stat_rows(source: str) -> str:
    parts = []
    for c, src in [*[(m, m) for m in MEASURES], ("target", "global_active_power")]:
        parts.append(
            f"SELECT meter_id, '{c}' AS \"column\", avg({src}) AS mean, "
            f"CASE WHEN stddev_pop({src}) >= 1e-6 THEN stddev_pop({src}) ELSE 1.0 END AS std FROM {source} GROUP BY meter_id"
        )
    return " UNION ALL ".join(parts)


FIT_SCALER_CTE = split_cte() + ", stats AS (" + _stat_rows("(SELECT * FROM flagged WHERE in_train)") + ")"

FIT_SCALER = "WITH " + FIT_SCALER_CTE + " SELECT * FROM stats"

_SCALED = ", ".join(
    f"({m} - (SELECT s.mean FROM stats s WHERE s.meter_id = f.meter_id AND s.\"column\" = '{m}')) / "
    f"(SELECT s.std FROM stats s WHERE s.meter_id = f.meter_id AND s.\"column\" = '{m}') AS {m}"
    for m in MEASURES
)
_TARGET = (
    "(global_active_power - (SELECT s.mean FROM stats s WHERE s.meter_id = f.meter_id AND s.\"column\" = 'target')) / "
    "(SELECT s.std FROM stats s WHERE s.meter_id = f.meter_id AND s.\"column\" = 'target')"
)

STANDARDIZE = "WITH " + FIT_SCALER_CTE + f" SELECT meter_id, day, {_TARGET} AS target, {_SCALED} FROM flagged f"

UNSTANDARDIZE = (
    "WITH " + FIT_SCALER_CTE + f", sc AS (SELECT meter_id, day, {_TARGET} AS scaled FROM flagged f)"
    + " SELECT sc.meter_id, day, scaled, scaled * s.std + s.mean AS restored FROM sc JOIN stats s "
    "ON s.meter_id = sc.meter_id AND s.\"column\" = 'target'"
)

_TEST90 = "WITH " + split_cte() + ", " + windows_cte("in_test", 90)

FORECAST_LAST_VALUE = _TEST90 + " SELECT meter_id, sample_index, list_transform(range(90), lambda k: h[-1]) AS prediction FROM win"

FORECAST_MOVING_AVERAGE = _TEST90 + " SELECT meter_id, sample_index, list_transform(range(90), lambda k: list_avg(h)) AS prediction FROM win"

_SEASONAL = "list_transform(generate_series(1, {H}), lambda k: h[len(h) - least(7, len(h)) + 1 + ((k - 1) % least(7, len(h)))])"

FORECAST_SEASONAL_NAIVE = _TEST90 + " SELECT meter_id, sample_index, " + _SEASONAL.format(H=90) + " AS prediction FROM win"

FLATTEN_PREDICTIONS = (
    _TEST90
    + ", steps AS (SELECT meter_id, sample_index, y, forecast_dates, h, unnest(generate_series(1, 90)) AS step FROM win)"
    + " SELECT meter_id, 'last_value' AS model, 90 AS horizon, 0 AS seed, sample_index, CAST(step AS INTEGER) AS step, "
    "forecast_dates[step] AS forecast_date, y[step] AS ground_truth, h[-1] AS prediction FROM steps"
)


def _scale_stats(m: int) -> str:
    tail = f"h[-{m}:]" if m > 1 else "h[-1:]"
    ok = f"list_count({tail}) = {m}"
    mean = f"list_avg({tail})"
    std = f"sqrt(list_avg(list_transform({tail}, lambda v: (v - {mean}) * (v - {mean}))))"
    slope = f"({tail}[-1] - {tail}[1]) / {m - 1}" if m > 1 else "0.0"
    return ", ".join(f"CASE WHEN {ok} THEN CAST({e} AS DOUBLE) END" for e in (f"{tail}[-1]", mean, std, slope))


MULTISCALE_STATS = _TEST90 + " SELECT meter_id, sample_index, [" + ", ".join(_scale_stats(m) for m in (7, 30, 90)) + "] AS stats FROM win"

WINDOW_PATCHES = (
    _TEST90 + " SELECT meter_id, sample_index, list_transform(range(11), lambda i: flatten(x[7 * i + 1: 7 * i + 14])) AS patches FROM win"
)

WINDOW_CHANNELS = (
    _TEST90 + " SELECT meter_id, sample_index, list_transform(range(1, 8), lambda j: list_transform(x, lambda r: r[j])) AS channels FROM win"
)

WRITE_SPLITS = "WITH " + split_cte() + " SELECT meter_id, day, " + ", ".join(MEASURES) + " FROM flagged WHERE in_test"

FORECAST_NEW_METERS = "WITH " + LATEST_CTE + """
, pos AS (SELECT meter_id, day, global_active_power AS v, month(day) AS m, isodow(day) AS w,
    row_number() OVER (PARTITION BY meter_id ORDER BY day DESC) AS back, count(*) OVER (PARTITION BY meter_id) AS n FROM latest)
, year AS (SELECT * FROM pos WHERE n > 455 AND back <= 365)
, level AS (SELECT meter_id, avg(v) AS mean FROM year GROUP BY meter_id HAVING avg(v) > 0)
, shape AS (SELECT m, w, avg(v / mean) AS shape FROM year JOIN level USING (meter_id) GROUP BY m, w HAVING count(v) > 0)
, new AS (SELECT meter_id, sum(v) FILTER (v IS NOT NULL AND shape IS NOT NULL) / sum(shape) FILTER (v IS NOT NULL) AS level, max(day) AS newest
    FROM pos LEFT JOIN shape USING (m, w) WHERE n <= 455 GROUP BY meter_id HAVING sum(shape) FILTER (v IS NOT NULL) > 0)
, ahead AS (SELECT *, newest + step AS forecast_date FROM new, (SELECT CAST(unnest(range(1, 366)) AS INTEGER) AS step))
SELECT meter_id, step, forecast_date, level * shape AS prediction
FROM ahead LEFT JOIN shape ON m = month(forecast_date) AND w = isodow(forecast_date)"""
