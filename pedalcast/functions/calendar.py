"""Calendar and time expressions.

Every function returns a Column and is evaluated on the JVM inside
whole-stage code generation.  Calendar parts are UTC because plans pin the
session time zone to UTC (see ``pedalcast.session.use_utc``).
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | _dt.datetime | Column


def ts(value: TimeLike) -> Column:
    """A timestamp Column from a literal ('yyyy-MM-dd HH:mm:ss', UTC) or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def hours_after(t: TimeLike, hours: float) -> Column:
    """``t`` plus a number of hours (may be negative or fractional)."""
    return ts(t) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def days_before(t: TimeLike, days: int) -> Column:
    """``t`` minus whole days, as an exact 24-hour interval per day."""
    return ts(t) - F.make_dt_interval(F.lit(int(days)))


def hour_bucket(t: Column) -> Column:
    """The clock hour a timestamp falls in (truncated)."""
    return F.date_trunc("hour", t)


def utc_date(t: Column) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(t)


def hour_of_day(t: Column) -> Column:
    """Hour 0..23."""
    return F.hour(t)


def weekday_index(t: Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(t)


def weekday_name(t: Column) -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(t, "EEEE")


def cyclic_hour(hour: Column) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*hour/24, placing hour 23 next to hour 0."""
    angle = hour.cast("double") * F.lit(2.0 * math.pi / 24.0)
    return F.sin(angle), F.cos(angle)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Unix seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def iso_utc(t: Column) -> Column:
    """ISO-8601 text in UTC with a trailing Z, e.g. 2026-02-23T00:00:00Z."""
    return F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def time_grid(start: Column, end: Column, step_minutes: int) -> Column:
    """Array of timestamps start, start + step, ... strictly before ``end``.

    Empty when ``end <= start``.  ``sequence`` includes its end point, so the
    last slot is computed explicitly instead.
    """
    step_s = int(step_minutes) * 60
    span = F.unix_seconds(end) - F.unix_seconds(start)
    last_k = F.floor((span - F.lit(1)) / F.lit(step_s))
    return F.when(
        span > 0,
        F.transform(
            F.sequence(F.lit(0).cast("bigint"), last_k.cast("bigint")),
            lambda k: F.timestamp_seconds(F.unix_seconds(start) + k * F.lit(step_s)),
        ),
    ).otherwise(F.array().cast("array<timestamp>"))
