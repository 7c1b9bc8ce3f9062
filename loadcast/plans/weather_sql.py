"""Reference SQL (DuckDB dialect) for the weather jobs, used to test them."""

from loadcast.columns import DEFAULT_SITE, STATION_FIELDS, WEATHER
from loadcast.plans.readings_sql import row_fill_cte
from loadcast.plans.usage_sql import LATEST_CTE

_FIELDS = list(STATION_FIELDS)


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))"
    )


VALID_CTE = (
    "stations_ok AS (SELECT NUM_POSTE, AAAAMM, LAT, LON, " + ", ".join(_FIELDS)
    + " FROM station_months WHERE regexp_full_match(AAAAMM, '[0-9]{6}'))"
)

VALID_MONTHS = "WITH " + VALID_CTE + " SELECT * FROM stations_ok"

SITES_CTE = "sites AS (SELECT meter_id, latitude, longitude FROM meter_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

HAVERSINE_KM = (
    "WITH " + SITES_CTE
    + ", locs AS (SELECT DISTINCT LAT, LON FROM station_months WHERE LAT IS NOT NULL AND LON IS NOT NULL)"
    + " SELECT meter_id, LAT AS station_lat, LON AS station_lon, "
    + _haversine("latitude", "longitude", "LAT", "LON") + " AS distance_km FROM sites, locs"
)

STATIONS_IN_RADIUS = (
    "WITH " + VALID_CTE + ", " + SITES_CTE
    + ", d AS (SELECT meter_id, NUM_POSTE, AAAAMM, " + _haversine("latitude", "longitude", "LAT", "LON")
    + " AS distance_km FROM sites, stations_ok WHERE LAT IS NOT NULL AND LON IS NOT NULL)"
    + " SELECT * FROM d WHERE distance_km <= 50"
)


def _idw_select(dist: str) -> str:
    w = f"CASE WHEN {dist} IS NOT NULL THEN 1 / pow(greatest({dist}, 1), 2) END"
    parts = []
    for f, out in STATION_FIELDS.items():
        mean = f"sum(({w}) * {f}) / nullif(sum(CASE WHEN {f} IS NOT NULL THEN {w} END), 0)"
        parts.append(f"({mean}){' / 10' if f == 'RR' else ''} AS {out}")
    return ", ".join(parts)


_LAT, _LON = DEFAULT_SITE
IDW_MONTHLY_CTE = (
    VALID_CTE + ", idw AS (SELECT AAAAMM AS month, "
    + _idw_select(_haversine(str(_LAT), str(_LON), "LAT", "LON")) + " FROM stations_ok GROUP BY AAAAMM)"
)

IDW_MONTHLY = "WITH " + IDW_MONTHLY_CTE + " SELECT * FROM idw"


def _site_monthly_cte(radius: float | None) -> str:
    dist = _haversine("s.latitude", "s.longitude", "v.LAT", "v.LON")
    pairs = (
        "pairs AS (SELECT s.meter_id, v.AAAAMM AS month, " + dist + " AS distance_km, " + ", ".join(f"v.{f}" for f in _FIELDS)
        + " FROM meter_sites s, stations_ok v WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND v.LAT IS NOT NULL AND v.LON IS NOT NULL)"
    )
    if radius is None:
        agg = "agg AS (SELECT meter_id, month, " + _idw_select("distance_km") + " FROM pairs GROUP BY meter_id, month)"
        grid = (
            "grid AS (SELECT s.meter_id, m.month FROM meter_sites s, (SELECT DISTINCT AAAAMM AS month FROM stations_ok) m)"
            ", joined AS (SELECT g.meter_id, g.month, " + ", ".join(f"a.{w}" for w in WEATHER)
            + " FROM grid g LEFT JOIN agg a ON a.meter_id = g.meter_id AND a.month = g.month)"
        )
        return VALID_CTE + ", " + pairs + ", " + agg + ", " + grid
    agg = (
        "joined AS (SELECT meter_id, month, " + _idw_select("distance_km")
        + f" FROM pairs WHERE distance_km <= {radius} GROUP BY meter_id, month)"
    )
    return VALID_CTE + ", " + pairs + ", " + agg


MONTHLY_WEATHER_CTE = _site_monthly_cte(None) + ", " + row_fill_cte("joined", "site_monthly", "month", WEATHER, ["meter_id", "month"])

MONTHLY_WEATHER = "WITH " + MONTHLY_WEATHER_CTE + " SELECT * FROM site_monthly"

MONTHLY_WEATHER_RADIUS = (
    "WITH " + _site_monthly_cte(50.0) + ", " + row_fill_cte("joined", "site_monthly", "month", WEATHER, ["meter_id", "month"])
    + " SELECT * FROM site_monthly"
)

_WEIGHT = "1 / pow(greatest(" + _haversine("s.latitude", "s.longitude", "v.LAT", "v.LON") + ", 1), 2)"

WEATHER_COVERAGE = "WITH " + VALID_CTE + " " + " UNION ALL ".join(
    f"""SELECT s.meter_id, m.month, '{out}' AS field, count(DISTINCT v.NUM_POSTE) AS stations, coalesce(sum({_WEIGHT}) FILTER (v.NUM_POSTE IS NOT NULL), 0) AS weight
    FROM meter_sites s CROSS JOIN (SELECT DISTINCT AAAAMM AS month FROM stations_ok) m
    LEFT JOIN stations_ok v ON v.AAAAMM = m.month AND v.{f} IS NOT NULL AND v.LAT IS NOT NULL AND v.LON IS NOT NULL
        AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    GROUP BY s.meter_id, m.month"""
    for f, out in STATION_FIELDS.items()
)

LAGGED_MONTH_KEY = (
    "SELECT day, lag, strftime(day - to_months(lag), '%Y%m') AS month "
    "FROM (SELECT DISTINCT day FROM daily_usage), (SELECT unnest([0, 1]) AS lag)"
)

JOIN_MONTHLY_COVARIATES = (
    "WITH " + IDW_MONTHLY_CTE + ", " + LATEST_CTE
    + ", one AS (SELECT 'all' AS meter_id, * FROM idw)"
    + ", " + row_fill_cte("one", "monthly", "month", WEATHER, ["month"])
    + ", days AS (SELECT l.meter_id, l.day, " + ", ".join(f"m.{w}" for w in WEATHER)
    + " FROM latest l LEFT JOIN monthly m ON m.month = strftime(l.day, '%Y%m'))"
    + ", " + row_fill_cte("days", "filled", "day", WEATHER, ["meter_id", "day"])
    + " SELECT * FROM filled"
)

DAILY_WEATHER_FEATURES = (
    "WITH " + MONTHLY_WEATHER_CTE + ", " + LATEST_CTE
    + ", days AS (SELECT l.meter_id, l.day, " + ", ".join(f"m.{w}" for w in WEATHER)
    + " FROM latest l LEFT JOIN site_monthly m ON m.meter_id = l.meter_id AND m.month = strftime(l.day - INTERVAL 1 MONTH, '%Y%m'))"
    + ", " + row_fill_cte("days", "filled", "day", WEATHER, ["meter_id", "day"])
    + " SELECT * FROM filled"
)

READ_STATION_CSV = "SELECT NUM_POSTE, AAAAMM, LAT, LON, " + ", ".join(_FIELDS) + " FROM station_months"
