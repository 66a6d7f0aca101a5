"""Calendar helpers: date parsing, month bounds and validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the extracts: ISO and day-first dotted.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy")


def parse_date_text(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first format that fits; NULL if none does."""
    t = F.trim(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def month_end(c: Column) -> Column:
    return F.last_day(c)


def previous_month_end(c: Column) -> Column:
    return F.date_sub(F.trunc(c, "month"), 1)


def valid_on(day: Column, start: str | Column, end: str | Column) -> Column:
    """Inclusive validity test; a NULL end never matches."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (s <= day) & (day <= e)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def py_month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def py_month_end(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def month_ends_in_range(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """(month start, as-of day) for every calendar month meeting [start, end];
    the as-of day is the last day of the month that lies in the range."""
    out = []
    m = py_month_start(start)
    while m <= end:
        out.append((m, min(py_month_end(m), end)))
        m = py_month_end(m) + dt.timedelta(days=1)
    return out
