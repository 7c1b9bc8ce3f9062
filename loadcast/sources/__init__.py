"""Readers and writers: Parquet tables, headed text exports and result tables."""

from loadcast.sources.tables import read_table, raw_readings, stored_readings
from loadcast.sources.text import read_meter_csv, read_station_csv, station_columns, READING_SCHEMA

__all__ = [
    "read_table",
    "raw_readings",
    "stored_readings",
    "read_meter_csv",
    "read_station_csv",
    "station_columns",
    "READING_SCHEMA",
]
