"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "meter_readings", "daily_usage", "meter_sites", "station_months", "run_requests", "run_metrics",
    "forecast_rows", "epoch_losses",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(
        f"CREATE VIEW meter_readings_stored AS SELECT * FROM read_parquet('{base}/meter_readings.parquet', file_row_number=true)"
    )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):+.6e}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    quoted = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql})")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-7, abs_: float = 1e-6, key: list[str] | None = None) -> int:
    """Assert both results hold the same rows (as multisets, floats within tolerance)."""
    cols = spark_df.columns
    a = sorted(rows_of_spark(spark_df), key=lambda r: tuple(_key(x) for x in r))
    b = sorted(rows_of_duck(con, sql, cols), key=lambda r: tuple(_key(x) for x in r))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a = sorted(a, key=lambda r: tuple(_key(r[i]) for i in idx))
        b = sorted(b, key=lambda r: tuple(_key(r[i]) for i in idx))
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark {x!r} vs sql {y!r}\nspark row {ra}\nsql row {rb}"
    return len(a)
