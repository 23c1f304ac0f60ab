"""Calendar expressions shared by the date dimension and the fact load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date key given to readings outside the calendar, and its calendar date.
UNKNOWN_DATE_KEY = 19000101
UNKNOWN_DATE = dt.date(1900, 1, 1)

# Calendar span of the date dimension (inclusive).
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as a bigint."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def calendar_date_key(ts: Column, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> Column:
    """Date key of a wall-clock time, or the unknown-date key outside the calendar."""
    d = ts.cast("date")
    inside = d.between(F.lit(start), F.lit(end))
    return F.when(inside, date_key(d)).otherwise(F.lit(UNKNOWN_DATE_KEY).cast("bigint"))


def year_of_key(key: Column) -> Column:
    """Calendar year of a ``yyyyMMdd`` key (19000101 gives 1900)."""
    return F.floor(key / 10000).cast("int")


def month_of_key(key: Column) -> Column:
    return (F.floor(key / 100) % 100).cast("int")


def month_name(d: Column) -> Column:
    """Three-letter English month name ('Jan'..'Dec')."""
    return F.date_format(d, "MMM")


def day_name(d: Column) -> Column:
    """Three-letter English day name ('Sun'..'Sat')."""
    return F.date_format(d, "EEE")


def day_of_week_sunday0(d: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def is_weekend(d: Column) -> Column:
    return day_of_week_sunday0(d).isin(0, 6)


def days_in_span(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def parse_years(spec) -> list[int] | None:
    """Years from a list of years and inclusive ranges ('2021-2023'); None for 'all'."""
    if spec == "all" or spec is None:
        return None
    if isinstance(spec, (int, str)):
        spec = [spec]
    years = set()
    for item in spec:
        if isinstance(item, int):
            years.add(item)
            continue
        text = str(item).strip()
        if text == "all":
            return None
        if "-" in text:
            lo, hi = (int(p) for p in text.split("-", 1))
            years.update(range(min(lo, hi), max(lo, hi) + 1))
        else:
            years.add(int(text))
    return sorted(years)
