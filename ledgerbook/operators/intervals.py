"""Joins to versioned tables whose rows are valid over a closed date interval.

Every join here has an equality key (the entity) plus an interval test, so
Spark plans a hash or sort-merge join on the key with the interval as a
residual filter. When one side carries many dates and the other many
versions, the versions are keyed by month too: each version is expanded to the
months it meets within the requested span, and the join uses (entity, month).
A version with an open or far end date expands only over the span, never over
its whole life.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def versions_valid_on(versions: DataFrame, day: dt.date, start: str, end: str) -> DataFrame:
    """Versions valid on one day, both ends inclusive; a NULL end never matches."""
    d = F.lit(day)
    return versions.where((F.col(start) <= d) & (d <= F.col(end)))


def with_month_keys(
    versions: DataFrame, start: str, end: str, span_start: dt.date, span_end: dt.date,
    month_col: str = "_month",
) -> DataFrame:
    """Expand each version to the first days of the months its interval meets,
    clipped to [span_start, span_end]. Versions outside the span vanish. A NULL
    end is kept as a single month row only if its start lies in the span, so
    that interval tests that treat NULL as never-matching still see the row."""
    s = F.greatest(F.trunc(F.col(start), "month"), F.lit(span_start.replace(day=1)))
    e_raw = F.coalesce(F.col(end), F.col(start))
    e = F.least(F.trunc(e_raw, "month"), F.lit(span_end.replace(day=1)))
    return versions.where(s <= e).withColumn(
        month_col, F.explode(F.sequence(s, e, F.expr("INTERVAL 1 MONTH")))
    )


def posting_day_range(postings: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last posting day (one aggregate row)."""
    r = postings.agg(F.min("oper_date").alias("lo"), F.max("oper_date").alias("hi")).collect()[0]
    return None if r["lo"] is None else (r["lo"], r["hi"])


def versions_by_day(versions: DataFrame, start: str, end: str, lo: dt.date, hi: dt.date,
                    day_col: str = "oper_date") -> DataFrame:
    """Each version repeated for every day of [lo, hi] it is valid on (both
    ends inclusive; a NULL end never matches). For small dimensions: the result
    is bounded by versions times days, with no join."""
    s = F.greatest(F.col(start), F.lit(lo))
    e = F.least(F.col(end), F.lit(hi))
    return versions.where(F.col(end).isNotNull() & (s <= e)).withColumn(
        day_col, F.explode(F.sequence(s, e))
    )
