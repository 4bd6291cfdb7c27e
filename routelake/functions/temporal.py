"""Trip time and calendar keys.

Trip times are wall-clock readings with no zone, held as TIMESTAMP_NTZ. Every
key here is computed from date and clock fields, never through the session
time zone, so a reading inside a daylight-saving gap (02:30 on a spring-forward
night) keeps its clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routelake.functions._util import as_col

# Accepted trip-time text: exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
TRIP_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Accepted time-of-day text after trimming: H:mm or HH:mm.
TIME_OF_DAY_PATTERN = r"\A(\d{1,2}):(\d{2})\z"


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_trip_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; NULL unless it names a real date and time.

    Day-first dates, a ``T`` separator, fractional seconds, bare dates,
    30 February, hour 24 or second 60 all give NULL.
    """
    c = as_col(text)
    shaped = c.rlike(TRIP_TIME_PATTERN) & (_field(c, 18, 2) < 60)
    return F.when(shaped, F.try_make_timestamp_ntz(
        _field(c, 1, 4), _field(c, 6, 2), _field(c, 9, 2),
        _field(c, 12, 2), _field(c, 15, 2), _field(c, 18, 2)))


def to_minute(ts: Column | str) -> Column:
    """The time with seconds dropped (no rounding)."""
    t = as_col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t),
                                F.hour(t), F.minute(t), F.lit(0))


def time_of_day(ts: Column | str) -> Column:
    """Zero-padded ``HH:mm``; 1,440 buckets."""
    t = as_col(ts)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d", F.hour(t), F.minute(t)))


def clock_seconds(ts: Column | str) -> Column:
    """Seconds on the clock since the start of 1970, as if no clock were ever changed."""
    t = as_col(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def minute_of_day(ts: Column | str) -> Column:
    """Minutes since midnight, 0 to 1439."""
    t = as_col(ts)
    return F.hour(t) * 60 + F.minute(t)


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(as_col(ts))


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(as_col(ts))


def calendar_year(ts: Column | str) -> Column:
    return F.year(trip_date(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(trip_date(ts))


def iso_year(ts: Column | str) -> Column:
    """ISO week-year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), trip_date(ts))


def week_start(ts_or_date: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(F.to_date(as_col(ts_or_date)), "week")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))


def normalize_time_of_day(text: Column | str) -> Column:
    """Staged time-of-day text as ``HH:mm``; NULL unless H:mm or HH:mm with a real clock time."""
    c = F.trim(as_col(text))
    hour = F.regexp_extract(c, TIME_OF_DAY_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(c, TIME_OF_DAY_PATTERN, 2).try_cast("int")
    ok = c.rlike(TIME_OF_DAY_PATTERN) & (hour <= 23) & (minute <= 59)
    return F.when(ok, F.format_string("%02d:%02d", hour, minute))
