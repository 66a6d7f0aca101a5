"""Daily account turnover: credit and debit sums per account and day, in the
account's own currency and converted to roubles.

Rules shared by every variant:

* each posting gives a credit leg and a debit leg; a self-posting gives both;
* a leg pairs with every account version valid on its day (both ends
  inclusive) and, unless ``any_version`` is set, begun in that day's month;
  a leg with no such version is dropped;
* a version's rate is every rate row of its currency whose interval contains
  the day (a NULL end never matches); a leg counts once per (version, rate row)
  pair, or once with no rate when the currency has no such row.

``semantics="intended"`` counts a missing or NULL rate as 1 and absent sides as
0. ``semantics="literal"`` reproduces the original daily fill: the rouble
amount is NULL when the rate is 1, missing or NULL, and a measure with no
value is NULL.

Plan shape: the legs are stacked from one scan and summed per (day, account)
*before* any join, since the rate is constant within such a group and exact
decimals make ``sum(a) * r == sum(a * r)``. Partial aggregation absorbs busy
accounts. Only then are versions and rates joined, and the result is summed
again per (day, account) so overlapping versions still give one row per key.
The day's month is part of both the join key and the last sum's key, so the last
sum finds its rows where the join has put them and needs no shuffle of its own.
Rows that are going to be written by day are dealt by month for the join, each
month in ``parts`` parts. Then a task has few days, and the write needs no shuffle either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.functions.money import amount, converted, rate
from ledgerbook.operators.broadcast import broadcast_if_small
from ledgerbook.operators.legs import posting_legs
from ledgerbook.operators.spread import PART, dealt, dealt_by_period, month_number, tasks_for
from ledgerbook.schemas import AMOUNT, CONVERTED

INTENDED = "intended"
LITERAL = "literal"


def _check(semantics: str) -> None:
    if semantics not in (INTENDED, LITERAL):
        raise ValueError(f"semantics must be 'intended' or 'literal', not {semantics!r}")


def rated_sums(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date,
    any_version: bool = False, days: list[dt.date] | None = None, parts: int | None = None,
) -> DataFrame:
    """Credit and debit sums (``c``, ``d``) per day and account, once for each
    pair of a valid account version and a rate row (``_rate``) of its currency.
    Rows are dealt by account, by account and month (``_month``), or by month in ``parts`` parts."""
    p = postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))
    if days is not None:
        p = p.where(F.col("oper_date").isin(days))  # reaches the scan, also below the merge by key
    legs = posting_legs(p, keep=("oper_date",))
    per_day = legs.groupBy("oper_date", "account_rk").agg(
        F.sum(F.when(F.col("side") == "C", F.col("amount"))).alias("c"),
        F.sum(F.when(F.col("side") == "D", F.col("amount"))).alias("d"),
    ).withColumn("_month", F.trunc("oper_date", "month"))

    v = accounts.where(
        (F.col("data_actual_date") <= F.lit(end)) & (F.col("data_actual_end_date") >= F.lit(start))
    ).select(
        "account_rk", "currency_rk",
        F.col("data_actual_date").alias("_vs"),
        F.col("data_actual_end_date").alias("_ve"),
        F.trunc("data_actual_date", "month").alias("_vmonth"),
    )
    # Versions grow with the accounts: their estimated size may be small enough to broadcast when they aren't.
    # They decide over how many tasks the sums are dealt that join them.
    day, tasks = F.col("oper_date"), tasks_for(postings)
    if any_version:
        joined = per_day.join(dealt(v, "account_rk", tasks=tasks).hint("merge"), "account_rk").where((F.col("_vs") <= day) & (day <= F.col("_ve")))
    else:
        # The version must begin in the day's month: an equality on the month,
        # so the join key is (account, month).
        key, v = ["account_rk", "_month"], v.withColumnRenamed("_vmonth", "_month")
        if parts:
            per_day, v = [dealt_by_period(x, month_number(F.col("_month")), parts, "account_rk", tasks=tasks) for x in (per_day, v)]
            key.append(PART)
        else:
            v = dealt(v, *key, tasks=tasks)
        joined = per_day.join(v.hint("merge"), key).where((F.col("_vs") <= day) & (day <= F.col("_ve")))

    r = rates.where(
        (F.col("data_actual_date") <= F.lit(end)) & (F.col("data_actual_end_date") >= F.lit(start))
    ).select(
        "currency_rk",
        F.col("data_actual_date").alias("_rs"),
        F.col("data_actual_end_date").alias("_re"),
        F.col("reduced_cource").alias("_rate"),
    )
    # Rates are few per currency and do not grow with the data.
    r = broadcast_if_small(r)
    return joined.join(
        r,
        (joined["currency_rk"] == r["currency_rk"]) & (r["_rs"] <= day) & (day <= r["_re"]),
        "left",
    )


def rouble_factor(semantics: str) -> Column:
    """What an amount is multiplied with: a missing rate is 1, or a rate of 1 is missing."""
    if semantics == INTENDED:
        return rate(F.coalesce(F.col("_rate"), F.lit(1)))
    return F.nullif(rate(F.col("_rate")), F.lit(1).cast("decimal(14,8)"))


def turnover_measures(semantics: str, prefix: str = "") -> list[Column]:
    """Aggregates of :func:`rated_sums` that give the four measures of a turnover row."""
    found = []
    for side, name in (("c", "credit_amount"), ("d", "debet_amount")):
        own = amount(F.col(side))
        for value, kind, suffix in ((own, AMOUNT, ""), (converted(own * rouble_factor(semantics)), CONVERTED, "_rub")):
            total = F.sum(value).cast(kind)
            if semantics == INTENDED:
                total = F.coalesce(total, F.lit(0).cast(kind))
            found.append(total.alias(f"{prefix}{name}{suffix}"))
    return found


def turnover_for_days(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    semantics: str = INTENDED,
    any_version: bool = False,
    days: list[dt.date] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Turnover rows for every day in [start, end] (optionally only those in
    ``days``), one row per (on_date, account_rk) that has a kept leg. With
    ``parts``, they lie by month, each in so many parts, ready to be written by day."""
    return turnover_with_month(postings, accounts, rates, start, end, semantics, any_version, days, parts).drop("_month", PART)


def turnover_with_month(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date,
                        semantics: str = INTENDED, any_version: bool = False, days: list[dt.date] | None = None,
                        parts: int | None = None) -> DataFrame:
    """:func:`turnover_for_days` with the month of each day (``_month``), by which monthly sums need no shuffle."""
    _check(semantics)
    return _summed(rated_sums(postings, accounts, rates, start, end, any_version, days, parts), turnover_measures(semantics))


def _summed(sums: DataFrame, measures: list[Column]) -> DataFrame:
    """:func:`rated_sums` to one row per (on_date, account_rk). Month and part add no group, but are what the rows are dealt by."""
    dealt_by = ["_month", PART] if PART in sums.columns else ["_month"]
    return sums.groupBy(F.col("oper_date").alias("on_date"), "account_rk", *dealt_by).agg(*measures)


def both_turnovers(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Turnover rows with the measures of both semantics, from one pass over the
    postings; the literal ones are named ``literal_...``."""
    sums = rated_sums(postings, accounts, rates, start, end)
    return _summed(sums, [*turnover_measures(INTENDED), *turnover_measures(LITERAL, "literal_")]).drop("_month")


def zero_fill(turnover: DataFrame) -> DataFrame:
    """The manual repair of the literal mart: NULL measures become 0."""
    return turnover.select(
        "on_date", "account_rk",
        F.coalesce("credit_amount", F.lit(0).cast(AMOUNT)).alias("credit_amount"),
        F.coalesce("credit_amount_rub", F.lit(0).cast(CONVERTED)).alias("credit_amount_rub"),
        F.coalesce("debet_amount", F.lit(0).cast(AMOUNT)).alias("debet_amount"),
        F.coalesce("debet_amount_rub", F.lit(0).cast(CONVERTED)).alias("debet_amount_rub"),
    )


def monthly_turnover(turnover: DataFrame) -> DataFrame:
    """Daily turnover rows, with or without ``_month``, summed to one row per (month, account_rk)."""
    month = F.col("_month") if "_month" in turnover.columns else F.trunc("on_date", "month")
    return turnover.groupBy(month.alias("month"), "account_rk").agg(
        F.sum("credit_amount").cast(AMOUNT).alias("credit_amount"),
        F.sum("credit_amount_rub").cast(CONVERTED).alias("credit_amount_rub"),
        F.sum("debet_amount").cast(AMOUNT).alias("debet_amount"),
        F.sum("debet_amount_rub").cast(CONVERTED).alias("debet_amount_rub"),
        F.count(F.lit(1)).alias("active_days"),
    )
