"""Reference SQL (DuckDB dialect) for the reading-level jobs, used to test them.

The SQL states each result directly: fills use one window per whole meter,
unlike the bucketed Spark plan, so the two are independent.
"""

from loadcast.columns import MEASURES, RAW_TO_CANONICAL

_RAW_MEASURES = [k for k in RAW_TO_CANONICAL if k not in ("Date", "Time")]


def _unknown(c: str) -> str:
    return f"CASE WHEN {c} = '?' THEN NULL ELSE {c} END"


def _number(c: str) -> str:
    pattern = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({c}), '{pattern}') AND isfinite({v}) THEN {v} END"


RAW_READINGS_CTE = (
    "raw AS (SELECT meter_id, "
    + ", ".join(f"{_unknown(c)} AS {c}" for c in ["Date", "Time", *_RAW_MEASURES])
    + " FROM meter_readings)"
)

PARSED_READINGS_CTE = (
    RAW_READINGS_CTE
    + ", parsed AS (SELECT meter_id, Date AS date_raw, Time AS time_raw, "
    + "try_strptime(Date || ' ' || Time, '%d/%m/%Y %H:%M:%S') AS datetime, "
    + ", ".join(f"{_number(r)} AS {c}" for r, c in zip(_RAW_MEASURES, MEASURES))
    + " FROM raw)"
    + ", valid AS (SELECT *, CAST(datetime AS DATE) AS date, epoch_us(datetime) AS tu FROM parsed WHERE datetime IS NOT NULL)"
)


def _neighbours(v: str, order: str, frame: str) -> str:
    """Nearest known (position, value) at or before and at or after each row; ties by value."""
    up = f"OVER (PARTITION BY meter_id ORDER BY {order} {frame} BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = f"OVER (PARTITION BY meter_id ORDER BY {order} {frame} BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    known = f"CASE WHEN {v} IS NOT NULL THEN struct_pack(t := {order}, v := {v}) END"
    return f"max({known}) {up} AS p_{v}, min({known}) {down} AS q_{v}"


def _linear(v: str, order: str) -> str:
    p, q = f"p_{v}", f"q_{v}"
    return f"coalesce({v}, {p}.v + ({q}.v - {p}.v) * ({order} - {p}.t) / nullif({q}.t - {p}.t, 0), {p}.v, {q}.v)"


CLEAN_READINGS_CTE = (
    PARSED_READINGS_CTE
    + ", nb AS (SELECT *, "
    + ", ".join(_neighbours(v, "tu", "RANGE") for v in MEASURES)
    + " FROM valid)"
    + ", clean AS (SELECT meter_id, datetime, date, date_raw, time_raw, "
    + ", ".join(f"{_linear(v, 'tu')} AS {v}" for v in MEASURES)
    + " FROM nb)"
)

CANONICAL_COLUMNS = (
    "WITH " + RAW_READINGS_CTE + " SELECT meter_id, Date AS date_raw, Time AS time_raw, "
    + ", ".join(f"{r} AS {c}" for r, c in zip(_RAW_MEASURES, MEASURES))
    + " FROM raw"
)

READ_METER_CSV = "WITH " + RAW_READINGS_CTE + " SELECT * FROM raw"

PARSE_TIMESTAMPS = "WITH " + PARSED_READINGS_CTE + " SELECT meter_id, date_raw, time_raw, datetime FROM valid"

COERCE_NUMERIC = (
    "WITH " + PARSED_READINGS_CTE + " SELECT meter_id, date_raw AS Date, time_raw AS Time, "
    + ", ".join(MEASURES) + " FROM parsed"
)

LIMIT_READINGS = (
    "SELECT file_row_number AS file_row, meter_id, "
    + ", ".join(f"{_unknown(c)} AS {c}" for c in ["Date", "Time", *_RAW_MEASURES])
    + " FROM meter_readings_stored WHERE file_row_number < 10000"
)

ORDER_SERIES = (
    "WITH " + PARSED_READINGS_CTE
    + " SELECT meter_id, datetime, row_number() OVER (PARTITION BY meter_id ORDER BY datetime) AS rn FROM valid"
)

DAY_BUCKET = "WITH " + PARSED_READINGS_CTE + " SELECT meter_id, datetime, date FROM valid"

INTERPOLATE_TIME = "WITH " + CLEAN_READINGS_CTE + " SELECT meter_id, datetime, " + ", ".join(MEASURES) + " FROM clean"

FILL_FORWARD_BACKWARD = (
    "WITH " + PARSED_READINGS_CTE
    + ", nb AS (SELECT *, " + ", ".join(_neighbours(v, "tu", "RANGE") for v in MEASURES) + " FROM valid)"
    + " SELECT meter_id, datetime, " + ", ".join(f"coalesce({v}, p_{v}.v, q_{v}.v) AS {v}" for v in MEASURES) + " FROM nb"
)

CLEAN_READINGS = "WITH " + CLEAN_READINGS_CTE + " SELECT * FROM clean"

_REMAINDER = "global_active_power * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3"

UNMETERED_ENERGY = "WITH " + CLEAN_READINGS_CTE + f" SELECT meter_id, datetime, {_REMAINDER} AS sub_metering_remainder FROM clean"

_SUMMED = ["global_active_power", "global_reactive_power", "sub_metering_1", "sub_metering_2", "sub_metering_3", "sub_metering_remainder"]
_AVERAGED = ["voltage", "global_intensity"]
_DAILY = _SUMMED + _AVERAGED

DAILY_ROLLUP_CTE = (
    CLEAN_READINGS_CTE
    + f", rem AS (SELECT *, {_REMAINDER} AS sub_metering_remainder FROM clean)"
    + ", rollup AS (SELECT meter_id, date, "
    + ", ".join([f"coalesce(sum({c}), 0) AS {c}" for c in _SUMMED] + [f"avg({c}) AS {c}" for c in _AVERAGED])
    + " FROM rem GROUP BY meter_id, date)"
)

DAILY_ROLLUP = "WITH " + DAILY_ROLLUP_CTE + " SELECT * FROM rollup"

COMPLETE_CALENDAR_CTE = (
    DAILY_ROLLUP_CTE
    + ", bounds AS (SELECT meter_id, min(date) AS lo, max(date) AS hi FROM rollup GROUP BY meter_id)"
    + ", days AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)"
    + ", complete AS (SELECT d.meter_id, d.date, " + ", ".join(f"r.{c}" for c in _DAILY)
    + " FROM days d LEFT JOIN rollup r ON d.meter_id = r.meter_id AND d.date = r.date)"
)

COMPLETE_CALENDAR = "WITH " + COMPLETE_CALENDAR_CTE + " SELECT * FROM complete"

CALENDAR_SELECT = (
    "sin(2 * pi() * (isodow({d}) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow({d}) - 1) / 7) AS dayofweek_cos, "
    "sin(2 * pi() * dayofyear({d}) / 366) AS dayofyear_sin, cos(2 * pi() * dayofyear({d}) / 366) AS dayofyear_cos, "
    "sin(2 * pi() * month({d}) / 12) AS month_sin, cos(2 * pi() * month({d}) / 12) AS month_cos"
)


def row_fill_cte(source: str, name: str, order: str, values: list[str], keep: list[str]) -> str:
    """CTEs filling ``values`` of ``source`` linearly by row position per meter."""
    return (
        f"{name}_pos AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY {order}) AS pos FROM {source})"
        f", {name}_nb AS (SELECT *, " + ", ".join(_neighbours(v, "pos", "ROWS") for v in values) + f" FROM {name}_pos)"
        f", {name} AS (SELECT " + ", ".join(keep) + (", " if keep else "") + ", ".join(f"{_linear(v, 'pos')} AS {v}" for v in values)
        + f" FROM {name}_nb)"
    )


DAILY_FEATURES_CTE = (
    COMPLETE_CALENDAR_CTE
    + ", " + row_fill_cte("complete", "filled", "date", _DAILY, ["meter_id", "date"])
    + ", features AS (SELECT meter_id, date, " + ", ".join(_DAILY) + ", " + CALENDAR_SELECT.format(d="date") + " FROM filled)"
)

DAILY_FEATURES = "WITH " + DAILY_FEATURES_CTE + " SELECT * FROM features"

INGESTED_READINGS = "WITH " + PARSED_READINGS_CTE + " SELECT meter_id, datetime, date, " + ", ".join(MEASURES) + " FROM valid"

STREAMED_DAILY_TOTALS = (
    "WITH " + PARSED_READINGS_CTE + " SELECT meter_id, date, count(*) AS readings, "
    + ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in ["global_active_power", "global_reactive_power", "sub_metering_1", "sub_metering_2", "sub_metering_3"])
    + ", avg(voltage) AS voltage, avg(global_intensity) AS global_intensity FROM valid GROUP BY meter_id, date"
)

DAY_COVERAGE = (
    "WITH " + PARSED_READINGS_CTE
    + ", seen AS (SELECT meter_id, date, count(DISTINCT date_trunc('minute', datetime)) AS minutes, "
    + "count(DISTINCT CASE WHEN global_active_power IS NOT NULL THEN date_trunc('minute', datetime) END) AS measured FROM valid GROUP BY ALL)"
    + ", bounds AS (SELECT meter_id, min(date) AS lo, max(date) AS hi FROM seen GROUP BY meter_id)"
    + ", days AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)"
    + " SELECT meter_id, date, coalesce(minutes, 0) AS minutes, coalesce(measured, 0) AS measured_minutes, coalesce(measured, 0) / 1440 AS measured_share FROM days LEFT JOIN seen USING (meter_id, date)"
)
