"""Event-time text and window arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload event time: year-month-day, one space, hour:minute:second; 4-digit
# year, 1 or 2 digits elsewhere, nothing before or after. Read as UTC.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def parse_event_time(text: Column) -> Column:
    """Strictly parse payload time text to a UTC timestamp; NULL if not a real date-time."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), real_event_time(text))


def real_event_time(text: Column) -> Column:
    """The UTC timestamp of a text that has the layout of ``EVENT_TIME_PATTERN``; NULL if there is no such date-time."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")  # Z makes it UTC in any session


def format_event_time(ts: Column) -> Column:
    """Zero-padded yyyy-MM-dd HH:mm:ss text of a timestamp, in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def window_end(ts: Column, seconds: int = 60) -> Column:
    """End of the tumbling window (aligned to the epoch, i.e. whole UTC minutes) holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    start = micros - F.pmod(micros, size)
    return F.timestamp_micros(start + size)


def window_start(ts: Column, seconds: int = 60) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
