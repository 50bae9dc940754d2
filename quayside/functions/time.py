"""Calendar and tick helpers, all in UTC and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_SECONDS = 300  # the change feed drains every 5 minutes

ENGLISH_WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start_monday(d: Column) -> Column:
    return F.date_trunc("week", d).cast("date")


def english_weekday(d: Column) -> Column:
    """'Monday' ... 'Sunday' for a date (dayofweek is 1 for Sunday)."""
    names = F.array(*[F.lit(n) for n in ENGLISH_WEEKDAYS])
    return F.element_at(names, F.dayofweek(d))


def tick_of(ts: Column, seconds: int = TICK_SECONDS) -> Column:
    """The feed tick that moves a row landed at ``ts``: the next boundary after the interval
    ``[boundary - seconds, boundary)`` that contains it."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros((F.floor(micros / F.lit(step)) + 1) * F.lit(step))
