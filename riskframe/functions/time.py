"""Event-time parsing and UTC calendar parts.

All results are independent of ``spark.sql.session.timeZone``: text is parsed with an
explicit UTC offset and calendar parts are derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: ISO date and time with 'T' or a space, optional trailing 'Z'.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[Z]`` as a UTC timestamp; anything else gives null."""
    t = _col(text)
    iso = F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 8), F.lit("Z"))
    return F.when(t.rlike(EVENT_TIME_SHAPE), iso.try_cast("timestamp"))


def utc_timestamp_literal(iso_utc: str) -> Column:
    """A timestamp literal from ``YYYY-MM-DDTHH:MM:SSZ`` text, read as UTC whatever the session zone."""
    return F.to_timestamp(F.lit(iso_utc), "yyyy-MM-dd'T'HH:mm:ssX")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Day of week in UTC, Monday = 0 ... Sunday = 6."""
    return F.weekday(utc_date(ts))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Floor of (end - start) in whole days of 86,400 s; negative spans stay negative."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def is_night(hour: Column) -> Column:
    """Night is 22:00 to 04:59."""
    return (hour >= 22) | (hour < 5)
