"""Column names shared by the operators.

Raw headers are those of the minute-level register export; canonical names
are the lower-case forms every later step uses.
"""

METER = "meter_id"

# Raw export headers and their canonical names, in export order.
RAW_TO_CANONICAL = {
    "Date": "date_raw",
    "Time": "time_raw",
    "Global_active_power": "global_active_power",
    "Global_reactive_power": "global_reactive_power",
    "Voltage": "voltage",
    "Global_intensity": "global_intensity",
    "Sub_metering_1": "sub_metering_1",
    "Sub_metering_2": "sub_metering_2",
    "Sub_metering_3": "sub_metering_3",
}

# The seven measures of a reading, in export order.
MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

TARGET = "global_active_power"

# Daily rollup: columns summed per day, then columns averaged per day.
SUMMED = [
    "global_active_power",
    "global_reactive_power",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
    "sub_metering_remainder",
]
AVERAGED = ["voltage", "global_intensity"]
DAILY_MEASURES = SUMMED + AVERAGED

CALENDAR = [
    "dayofweek_sin",
    "dayofweek_cos",
    "dayofyear_sin",
    "dayofyear_cos",
    "month_sin",
    "month_cos",
]

# Station fields and the weather columns they become.
STATION_FIELDS = {
    "RR": "weather_rain_mm",
    "NBJRR1": "weather_rain_days_1mm",
    "NBJRR5": "weather_rain_days_5mm",
    "NBJRR10": "weather_rain_days_10mm",
    "NBJBROU": "weather_fog_days",
}
WEATHER = list(STATION_FIELDS.values())
STATION_REQUIRED = ["AAAAMM", "LAT", "LON", "RR", "NBJRR1", "NBJRR5", "NBJRR10", "NBJBROU"]

# Default model features, in model order: measures, remainder, calendar, weather.
DEFAULT_FEATURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
    "sub_metering_remainder",
] + CALENDAR + WEATHER

# Default site for single-location weather (latitude, longitude in degrees).
DEFAULT_SITE = (48.7786, 2.2906)
EARTH_RADIUS_KM = 6371.0
