"""Posting analytics over the postings detail table: extremes, daily
statistics, legs, account activity and statements, and line-level checks of
the posting extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date
from ledgerbook.functions.money import round_half_even_int
from ledgerbook.jobs.load import open_ledger
from ledgerbook.operators.broadcast import broadcast_bounded
from ledgerbook.operators.legs import account_legs as legs_of
from ledgerbook.plans.detail import Ledger
from ledgerbook.schemas import AMOUNT, DAY_SUM

POSTINGS_VIEW = "ds_ft_posting_f"
EXTREMES_FUNCTION = "posting_extremes"
EXTREMES_INT_FUNCTION = "posting_extremes_int"


def extremes_by_day(postings: DataFrame) -> DataFrame:
    """Largest and smallest credit and debit amounts per posting day, as exact
    signed decimals; a side with no amount gives NULLs."""
    return postings.groupBy("oper_date").agg(
        F.max("credit_amount").alias("max_credit_amount"),
        F.min("credit_amount").alias("min_credit_amount"),
        F.max("debet_amount").alias("max_debet_amount"),
        F.min("debet_amount").alias("min_debet_amount"),
    )


def register_extremes_functions(spark: SparkSession, postings: DataFrame) -> None:
    """Register the postings detail table as a view and two SQL table
    functions over it: ``posting_extremes(day)`` with exact amounts and
    ``posting_extremes_int(day)`` with amounts rounded half to even to INT,
    as the original function declared them. A day without postings gives no
    row."""
    postings.createOrReplaceTempView(POSTINGS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {EXTREMES_FUNCTION}(on_day DATE)
        RETURNS TABLE (oper_date DATE, max_credit_amount DECIMAL(19,4), min_credit_amount DECIMAL(19,4),
                       max_debet_amount DECIMAL(19,4), min_debet_amount DECIMAL(19,4))
        RETURN SELECT oper_date, max(credit_amount), min(credit_amount), max(debet_amount), min(debet_amount)
               FROM {POSTINGS_VIEW} WHERE {POSTINGS_VIEW}.oper_date = {EXTREMES_FUNCTION}.on_day
               GROUP BY oper_date
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {EXTREMES_INT_FUNCTION}(on_day DATE)
        RETURNS TABLE (oper_date DATE, max_credit_amount INT, min_credit_amount INT,
                       max_debet_amount INT, min_debet_amount INT)
        RETURN SELECT oper_date,
                      CAST(bround(max(credit_amount), 0) AS INT), CAST(bround(min(credit_amount), 0) AS INT),
                      CAST(bround(max(debet_amount), 0) AS INT), CAST(bround(min(debet_amount), 0) AS INT)
               FROM {POSTINGS_VIEW} WHERE {POSTINGS_VIEW}.oper_date = {EXTREMES_INT_FUNCTION}.on_day
               GROUP BY oper_date
    """)


def posting_extremes_day(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-20") -> DataFrame:
    """One day's largest and smallest credit and debit amounts, exactly,
    through the SQL table function ``posting_extremes``."""
    register_extremes_functions(spark, open_ledger(spark, input_dir).postings)
    return spark.sql(f"SELECT * FROM {EXTREMES_FUNCTION}(DATE '{as_date(d).isoformat()}')")


def posting_extremes_day_literal(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-20") -> DataFrame:
    """One day's extremes as the original function declared them: rounded
    half to even to 32-bit integers (a value out of range fails the job)."""
    register_extremes_functions(spark, open_ledger(spark, input_dir).postings)
    return spark.sql(f"SELECT * FROM {EXTREMES_INT_FUNCTION}(DATE '{as_date(d).isoformat()}')")


def extremes_as_int(extremes: DataFrame) -> DataFrame:
    cols = ["max_credit_amount", "min_credit_amount", "max_debet_amount", "min_debet_amount"]
    return extremes.select("oper_date", *[round_half_even_int(F.col(c)).alias(c) for c in cols])


def posting_extremes_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Posting extremes of every posting day at once, for monitoring outliers."""
    return extremes_by_day(open_ledger(spark, input_dir).postings)


def daily_stats(postings: DataFrame) -> DataFrame:
    """Per posting day: postings, side totals, NULL amounts, distinct accounts
    per side and self-postings."""
    return postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(DAY_SUM).alias("credit_total"),
        F.coalesce(F.sum("debet_amount"), F.lit(0)).cast(DAY_SUM).alias("debet_total"),
        F.count(F.when(F.col("credit_amount").isNull(), 1)).alias("null_credit"),
        F.count(F.when(F.col("debet_amount").isNull(), 1)).alias("null_debet"),
        F.countDistinct("credit_account_rk").alias("credit_accounts"),
        F.countDistinct("debet_account_rk").alias("debet_accounts"),
        F.count(F.when(F.col("credit_account_rk") == F.col("debet_account_rk"), 1)).alias("self_postings"),
    )


def daily_posting_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily posting statistics: counts, side totals, active accounts and
    self-postings per business day."""
    return daily_stats(open_ledger(spark, input_dir).postings)


def account_legs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every loaded posting split into its credit and debit legs."""
    return legs_of(open_ledger(spark, input_dir).postings)


def account_activity_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per account and month: legs, credit legs, active days and distinct
    counterparties, to spot dormant and dominant accounts."""
    legs = legs_of(open_ledger(spark, input_dir).postings)
    return legs.groupBy(F.trunc("oper_date", "month").alias("month"), "account_rk").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(F.col("side") == "C", 1)).alias("credit_legs"),
        F.countDistinct("oper_date").alias("active_days"),
        F.countDistinct("counter_account_rk").alias("counterparties"),
    )


def statement(postings: DataFrame, account: int, start: dt.date, end: dt.date) -> DataFrame:
    """Legs of one account over a date range with signed amounts (debits
    positive) and the account's net movement per day on every row.

    The day totals are a grouped aggregate joined back by day rather than a
    window, so a very busy account is summed with partial aggregation instead
    of being gathered into one task per day."""
    legs = legs_of(
        postings.where(F.col("oper_date").between(F.lit(start), F.lit(end)))
        .where((F.col("credit_account_rk") == account) | (F.col("debet_account_rk") == account))
    ).where(F.col("account_rk") == account)
    signed = F.when(F.col("side") == "D", F.col("amount")).otherwise(-F.col("amount")).cast("decimal(20,4)")
    legs = legs.withColumn("signed_amount", signed)
    day_net = legs.groupBy("oper_date").agg(
        F.coalesce(F.sum("signed_amount"), F.lit(0)).cast(DAY_SUM).alias("day_net")
    )
    # day_net has one row per day of the requested range.
    return legs.join(broadcast_bounded(day_net), "oper_date").select(
        "oper_date", "credit_account_rk", "debet_account_rk", "side",
        "counter_account_rk", "signed_amount", "day_net",
    )


def account_statement(spark: SparkSession, input_dir: str, account: int = 10001,
                      start: str | dt.date = "2018-01-01", end: str | dt.date = "2018-01-31") -> DataFrame:
    """Statement of one account over a date range: every leg with its
    counter-account, signed amount and the day's net movement."""
    return statement(open_ledger(spark, input_dir).postings, int(account), as_date(start), as_date(end))


def posting_side_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Loaded postings whose credit and debit amounts differ, one-sided
    postings included; both-NULL postings are not listed."""
    p = open_ledger(spark, input_dir).postings
    c, d = F.col("credit_amount"), F.col("debet_amount")
    one_sided = c.isNull() != d.isNull()
    return p.where(one_sided | (c != d)).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
        (d - c).cast("decimal(20,4)").alias("difference"),
        one_sided.alias("one_sided"),
    )


def replaced_posting_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Posting keys carried by several distinct accepted lines, with the
    amounts the latest line kept and the totals of the amounts it overwrote."""
    lines = Ledger(spark, input_dir).accepted_lines("ft_posting_f")
    key = ["oper_date", "credit_account_rk", "debet_account_rk"]
    # Copies of a line share file_name and row_no: collapse them first.
    distinct_lines = lines.groupBy(*key, "file_name", "row_no").agg(
        F.first("file_ts").alias("file_ts"),
        F.first("credit_amount").alias("credit_amount"),
        F.first("debet_amount").alias("debet_amount"),
    )
    per_key = distinct_lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
        F.max_by(F.struct("credit_amount", "debet_amount"), F.struct("file_ts", "file_name", "row_no")).alias("w"),
        F.sum("credit_amount").alias("tc"),
        F.sum("debet_amount").alias("td"),
    ).where(F.col("lines") >= 2)
    zero = F.lit(0).cast(AMOUNT)
    return per_key.select(
        *key, "lines", "files",
        F.col("w.credit_amount").alias("kept_credit"),
        F.col("w.debet_amount").alias("kept_debet"),
        (F.coalesce("tc", zero) - F.coalesce("w.credit_amount", zero)).cast(DAY_SUM).alias("lost_credit_total"),
        (F.coalesce("td", zero) - F.coalesce("w.debet_amount", zero)).cast(DAY_SUM).alias("lost_debet_total"),
    )


def late_posting_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per business day: posting lines, those that arrived more than a day
    after the day's first extract, and those that arrived after the month
    closed, with the first and last extract times."""
    lines = Ledger(spark, input_dir).lines("ft_posting_f")
    # One row per (day, file): copies of a line share its file, so distinct
    # line numbers count each line once. The result has one row per file and
    # day, small enough for a per-day window.
    per_file = lines.groupBy("oper_date", "file_name", "file_ts").agg(
        F.countDistinct("row_no").alias("n")
    )
    w = Window.partitionBy("oper_date")
    per_file = per_file.withColumn("first_ts", F.min("file_ts").over(w))
    close = F.add_months(F.trunc("oper_date", "month"), 1).cast("timestamp_ntz")
    return per_file.groupBy("oper_date").agg(
        F.sum("n").alias("lines"),
        F.min("first_ts").alias("first_ts"),
        F.max("file_ts").alias("last_ts"),
        F.sum(F.when(F.col("file_ts") > F.col("first_ts") + F.expr("INTERVAL 24 HOURS"), F.col("n")).otherwise(0)).alias("late_lines"),
        F.sum(F.when(F.col("file_ts") >= close, F.col("n")).otherwise(0)).alias("after_close"),
    ).select("oper_date", F.col("lines").cast("long"), "first_ts", "last_ts",
             F.col("late_lines").cast("long"), F.col("after_close").cast("long"))
