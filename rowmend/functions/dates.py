"""UTC calendar arithmetic that does not depend on the session's time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to whole days using exact integer floor division."""
    micros_per_day = F.lit(MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by clock changes such as DST."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(micros_to_days(F.unix_micros(timestamp)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")


def utc_month_bounds(month: date) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) timestamps of a UTC month.

    Unlike a filter on `utc_month`, a filter on these bounds is pushed down, so the scan can skip other months' files.
    """
    start = calendar.timegm((month.year, month.month, 1, 0, 0, 0))
    end = start + calendar.monthrange(month.year, month.month)[1] * SECONDS_PER_DAY
    return F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(end))
