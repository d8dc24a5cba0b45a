"""Time expressions: retention cutoffs, day stamps and reference dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value) -> Column:
    """A literal for Python dates and times, or the column itself."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            # A wall-clock time: built from its text so that no time zone
            # (the Python process's or the session's) shifts it.
            return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
        return F.lit(value)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def retention_cutoff(as_of, days) -> Column:
    """23:59:59.000 on the calendar day ``days`` before the date of ``as_of``.

    A cell is old when its ``ts`` is strictly before this instant; zero days
    gives the end of the ``as_of`` day itself.
    """
    day = F.date_sub(to_column(as_of).cast("date"), to_column(days).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))


def day_stamp(ts: Column) -> Column:
    """``yyyyMMdd`` of the calendar date (calendar year, not week-year)."""
    return F.date_format(ts, "yyyyMMdd")


def month_stamp(ts: Column) -> Column:
    """The first six digits of :func:`day_stamp`."""
    return F.substring(day_stamp(ts), 1, 6)


def reference_day(text: Column) -> Column:
    """Midnight of a ``yyyy-MM-dd`` or ``yyyyMMdd`` date text; null if neither form."""
    dash = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    flat = F.when(text.rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    return F.coalesce(dash, flat).cast("date").cast("timestamp_ntz")
