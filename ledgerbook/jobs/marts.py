"""Mart jobs: daily turnover, the monthly trial balance, their backfills and the
end-to-end month-end chain.

Every job takes the Spark session and the folder of landed extracts, reads the
stored detail tables (or merges the landed lines if none are stored), writes the mart periods it refreshes to the ledger's
warehouse and returns those rows as read back from the mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, py_month_end
from ledgerbook.jobs.load import open_ledger
from ledgerbook.jobs.views import currency_days
from ledgerbook.operators.broadcast import broadcast_if_small
from ledgerbook.operators.spread import month_parts
from ledgerbook.plans.daily_balances import balances_by_day
from ledgerbook.plans.detail import Ledger
from ledgerbook.plans.trial_balance import months_for_day, months_for_range, trial_balance
from ledgerbook.plans.turnover import INTENDED, LITERAL, turnover_for_days, zero_fill
from ledgerbook.schemas import DAILY_BALANCE_SCHEMA
from ledgerbook.sinks.marts import (
    DAILY_BALANCE_MART, clear_marts, days_between, read_f101_mart, read_turnover_mart, refresh_f101, refresh_periods,
    refresh_turnover,
)
from ledgerbook.workspace import Warehouse

BUSINESS_START = dt.date(2017, 12, 1)
BUSINESS_END = dt.date(2018, 3, 31)


def opened(spark: SparkSession, input_dir: str) -> tuple[Ledger, Warehouse]:
    """The ledger of an input folder and its warehouse."""
    wh = Warehouse.for_input(spark, input_dir)
    return open_ledger(spark, input_dir, wh), wh


def _dims(ledger: Ledger) -> dict[str, DataFrame]:
    return {
        "accounts": ledger.accounts,
        "chart": ledger.chart,
        "currencies": ledger.currencies,
        "rates": ledger.rates,
        "balances": ledger.balances,
    }


# ------------------------------------------------------------------ turnover

def compute_turnover(ledger: Ledger, start: dt.date, end: dt.date, semantics: str = INTENDED,
                     any_version: bool = False, parts: int | None = None) -> DataFrame:
    return turnover_for_days(
        ledger.postings, ledger.accounts, ledger.rates, start, end, semantics, any_version, parts=parts
    )


def refresh_turnover_range(
    spark: SparkSession, ledger: Ledger, wh: Warehouse, start: dt.date, end: dt.date,
    semantics: str = INTENDED, any_version: bool = False,
) -> DataFrame:
    """Overwrite every day of [start, end] in the turnover mart, clearing days
    with no rows, and return the refreshed rows."""
    days = days_between(start, end)
    parts = None if any_version else month_parts(ledger.postings, days)
    rows = compute_turnover(ledger, start, end, semantics, any_version, parts)
    refresh_turnover(wh, rows, days, semantics, end, gathered=parts is not None)
    return read_turnover_mart(wh, semantics).where(F.col("on_date").between(F.lit(start), F.lit(end)))


def fill_account_turnover(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-15") -> DataFrame:
    """One day's credit and debit turnover per account, in own currency and in
    roubles (missing or NULL rates count as 1), replacing that day in the
    turnover mart with begin, delete, insert and end audit records."""
    d = as_date(d)
    ledger, wh = opened(spark, input_dir)
    return refresh_turnover_range(spark, ledger, wh, d, d, INTENDED)


def fill_account_turnover_literal(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-15") -> DataFrame:
    """One day's turnover as the original fill computed it: rouble amounts are
    NULL at a rate of 1 or none, and measures without values are NULL."""
    d = as_date(d)
    ledger, wh = opened(spark, input_dir)
    return refresh_turnover_range(spark, ledger, wh, d, d, LITERAL)


def fill_account_turnover_any_version(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-15") -> DataFrame:
    """Daily turnover that also counts account versions begun before the
    day's month (for monthly account snapshots that started early), and
    replaces the day in the turnover mart."""
    d = as_date(d)
    ledger, wh = opened(spark, input_dir)
    return refresh_turnover_range(spark, ledger, wh, d, d, INTENDED, any_version=True)


def backfill_account_turnover(spark: SparkSession, input_dir: str, start: str | dt.date = "2017-12-01",
                              end: str | dt.date = "2018-03-31") -> DataFrame:
    """Refresh the turnover mart for every day of a range in one job; equal to
    the daily fill run for each day, days without legs cleared."""
    ledger, wh = opened(spark, input_dir)
    return refresh_turnover_range(spark, ledger, wh, as_date(start), as_date(end), INTENDED)


def backfill_account_turnover_literal(spark: SparkSession, input_dir: str, start: str | dt.date = "2017-12-01",
                                      end: str | dt.date = "2018-03-31") -> DataFrame:
    """Refresh the literal turnover mart for every day of a range."""
    ledger, wh = opened(spark, input_dir)
    return refresh_turnover_range(spark, ledger, wh, as_date(start), as_date(end), LITERAL)


def zero_fill_turnover(spark: SparkSession, input_dir: str, start: str | dt.date = "2018-01-01",
                       end: str | dt.date = "2018-01-31") -> DataFrame:
    """The manual repair of the literal turnover mart: refresh the range, then
    rewrite its days with NULL measures set to 0."""
    start, end = as_date(start), as_date(end)
    ledger, wh = opened(spark, input_dir)
    literal = refresh_turnover_range(spark, ledger, wh, start, end, LITERAL)
    refresh_turnover(wh, zero_fill(literal), days_between(start, end), LITERAL, end)
    return read_turnover_mart(wh, LITERAL).where(F.col("on_date").between(F.lit(start), F.lit(end)))


# ------------------------------------------------------------------ balances

def daily_account_balances(spark: SparkSession, input_dir: str, start: str | dt.date = "2018-01-01",
                           end: str | dt.date = "2018-03-31") -> DataFrame:
    """Balance of every account version at the end of every day it is valid on,
    rolled forward from the last reported balance, in own currency and in
    roubles (NULL without a single rate that day). Replaces the days of the
    range in the daily balance mart."""
    start, end = as_date(start), as_date(end)
    ledger, wh = opened(spark, input_dir)
    classes, rates = currency_days(ledger, span=(start, end))
    day = ["on_date", "currency_rk"]
    days = days_between(start, end)
    parts = month_parts(ledger.postings, days)
    rows = balances_by_day(ledger.postings, ledger.balances, ledger.accounts, start, end, parts)
    for known in (classes, rates):  # one row per day and currency
        rows = rows.join(broadcast_if_small(known.withColumnRenamed("oper_date", "on_date")), day, "left")
    # 23 digits times those of a rate are 38, so the product is exact
    roubles = F.when(F.col("is_local"), F.col("balance")).otherwise(F.col("balance").cast("decimal(23,4)") * F.col("rate"))
    rows = rows.withColumn("balance_rub", roubles.cast("decimal(38,12)")).select(*DAILY_BALANCE_SCHEMA.names)
    refresh_periods(wh, DAILY_BALANCE_MART, rows, "on_date", days, end, gathered=parts is not None)
    mart = wh.read("dm", DAILY_BALANCE_MART, DAILY_BALANCE_SCHEMA).select(*DAILY_BALANCE_SCHEMA.names)
    return mart.where(F.col("on_date").between(F.lit(start), F.lit(end)))


# ------------------------------------------------------------------ trial balance

def _month_span(months: list[tuple[dt.date, dt.date]]) -> tuple[dt.date, dt.date]:
    return months[0][0], py_month_end(months[-1][0])


def refresh_f101_months(
    spark: SparkSession, ledger: Ledger, wh: Warehouse, months: list[tuple[dt.date, dt.date]],
    semantics: str = INTENDED, turnover_semantics: str | None = None, zero_filled: bool = False,
    write_report: bool = True,
) -> DataFrame:
    """Refresh the turnover of every day of the months, then build and write
    the report of each month as of its day; returns the report rows."""
    turnover_semantics = turnover_semantics or semantics
    lo, hi = _month_span(months)
    turnover = refresh_turnover_range(spark, ledger, wh, lo, hi, turnover_semantics)
    if zero_filled:
        refresh_turnover(wh, zero_fill(turnover), days_between(lo, hi), turnover_semantics, hi)
        turnover = read_turnover_mart(wh, turnover_semantics).where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    rows = trial_balance(_dims(ledger), turnover, months, semantics)
    if not write_report:
        return rows
    refresh_f101(wh, rows, [m for m, _ in months], semantics, months[-1][1])
    starts = [m for m, _ in months]
    return read_f101_mart(wh, semantics).where(F.col("from_date").isin(starts))


def fill_f101_round(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """The month's trial balance as of day d: opening balance, debit and credit
    turnover and closing balance per chapter, ledger account and account type,
    in local, foreign and total roubles. Refreshes the month's turnover first."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_day(as_date(d)), INTENDED)


def fill_f101_round_literal(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """The trial balance as the original report computed it, on the literal
    turnover: opening balances repeated per active day, NULLs propagating and
    credits added to the closing balance of local asset accounts."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_day(as_date(d)), LITERAL)


def fill_f101_round_literal_on_intended_turnover(spark: SparkSession, input_dir: str,
                                                 d: str | dt.date = "2018-01-31") -> DataFrame:
    """The original report logic on corrected turnover, which exposes its
    closing-balance sign error for local asset accounts. Not written to a mart."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_day(as_date(d)), LITERAL,
                               turnover_semantics=INTENDED, write_report=False)


def fill_f101_round_zero_filled(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """The historical run: literal turnover, the manual zero fill, then the
    literal report."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_day(as_date(d)), LITERAL,
                               zero_filled=True, write_report=False)


def backfill_f101_round(spark: SparkSession, input_dir: str, start: str | dt.date = "2018-01-01",
                        end: str | dt.date = "2018-03-31") -> DataFrame:
    """Turnover, then the trial balance, for every month meeting the range in
    one job; each month as of its last day within the range."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_range(as_date(start), as_date(end)), INTENDED)


def backfill_f101_round_literal(spark: SparkSession, input_dir: str, start: str | dt.date = "2018-01-01",
                                end: str | dt.date = "2018-03-31") -> DataFrame:
    """The literal trial balance for every month of the range, after the
    literal turnover of those months."""
    ledger, wh = opened(spark, input_dir)
    return refresh_f101_months(spark, ledger, wh, months_for_range(as_date(start), as_date(end)), LITERAL)


def rebuild_all_marts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Empty both marts (schemas kept) and rebuild turnover and trial balances
    for the whole business span; returns the report mart after the rebuild."""
    ledger, wh = opened(spark, input_dir)
    clear_marts(wh)
    refresh_f101_months(spark, ledger, wh, months_for_range(BUSINESS_START, BUSINESS_END), INTENDED)
    return read_f101_mart(wh, INTENDED)


__all__ = [
    "fill_account_turnover", "fill_account_turnover_literal", "fill_account_turnover_any_version",
    "backfill_account_turnover", "backfill_account_turnover_literal", "zero_fill_turnover",
    "daily_account_balances",
    "fill_f101_round", "fill_f101_round_literal", "fill_f101_round_literal_on_intended_turnover",
    "fill_f101_round_zero_filled", "backfill_f101_round", "backfill_f101_round_literal",
    "rebuild_all_marts", "refresh_f101_months", "refresh_turnover_range",
]
