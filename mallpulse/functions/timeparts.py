"""UTC time parts computed from epoch arithmetic, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_day_text(ts: str | Column) -> Column:
    """The UTC date of a timestamp as ``yyyy-MM-dd`` text."""
    return utc_day(ts).cast("string")


def truncate(ts: str | Column, micros: int) -> Column:
    """Floor a timestamp to a multiple of ``micros`` since the epoch."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / micros) * micros)


def utc_minute(ts: str | Column) -> Column:
    return truncate(ts, _MICROS_PER_MINUTE)


def utc_hour(ts: str | Column) -> Column:
    return truncate(ts, _MICROS_PER_HOUR)


def utc_midnight(day: dt.date) -> Column:
    """The instant a given UTC day begins, as a constant that filters can push to the scan."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * _MICROS_PER_DAY))


def next_utc_midnight(day: str | Column) -> Column:
    """The instant a UTC day ends (the following midnight)."""
    d = _c(day)
    return F.timestamp_micros((F.unix_date(d).cast("bigint") + 1) * _MICROS_PER_DAY)


def utc_hh_mm(ts: str | Column) -> Column:
    """``HH:mm`` label of a timestamp in UTC."""
    minutes = F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_MINUTE)
    minute_of_day = F.pmod(minutes, 1440)
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60).cast("int"),
                           F.pmod(minute_of_day, 60).cast("int"))
