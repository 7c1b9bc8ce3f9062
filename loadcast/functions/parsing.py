"""Parsing of the register export's text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date and 24-hour time; day, month and hour may lack a leading zero.
_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DAY_OF_ANY_MONTH = r"\A(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/[0-9]{4}\z"
_TIME = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
_NUMBER = r"^\s*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*$"


def reading_day(date_text: Column) -> Column:
    """Calendar day of a day-first date text, or null if there is no such day."""
    return F.when(date_text.rlike(_DATE), F.regexp_replace(date_text, _DATE, "$3-$2-$1").try_cast("date"))


def is_reading_time(time_text: Column) -> Column:
    """Whether a text is a time of day, from 0:00:00 to 23:59:59; false for null."""
    return F.coalesce(time_text.rlike(_TIME), F.lit(False))


def parse_reading_time(date_text: Column, time_text: Column) -> Column:
    """Wall-clock timestamp of a reading, or null when the text does not parse.

    Impossible days (31/02) and times (24:00:00, 12:61:00) give null instead of
    rolling over. The result is zone-less (``timestamp_ntz``) and never passes
    through the session's time zone, so no clock change can shift it.
    """
    return F.when(date_text.rlike(_DATE) & is_reading_time(time_text), valid_reading_time(date_text, time_text))


def is_reading(date_text: Column, time_text: Column) -> Column:
    """Whether ``parse_reading_time`` gives a timestamp; only days from the 29th on are looked up in the calendar."""
    return is_reading_time(time_text) & (date_text.rlike(_DAY_OF_ANY_MONTH) | parse_reading_time(date_text, time_text).isNotNull())


def valid_reading_time(date_text: Column, time_text: Column) -> Column:
    """The same timestamp for texts known to parse, whose form isn't checked again."""
    day, month, year = F.substring_index(date_text, "/", 1), F.substring_index(F.substring_index(date_text, "/", 2), "/", -1), F.substring_index(date_text, "/", -1)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time_text).try_cast("timestamp_ntz")


def to_number(text: Column) -> Column:
    """Decimal value of a text field, or null for anything that is not a plain number.

    Surrounding white space is ignored. Missing markers ('?', 'NaN', 'NA', '-'),
    thousands separators and spreadsheet errors all give null, and so does a
    number too large for a double: no NaN or infinity ever comes out.
    """
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))  # nullif parses a text once, a condition on the value twice


def elapsed_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
