"""Trial balances against each other: one month's closing with the next month's
opening, and the report as published with the report over all lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date
from ledgerbook.jobs.load import open_ledger
from ledgerbook.jobs.marts import backfill_f101_round
from ledgerbook.jobs.reports import compute_f101
from ledgerbook.plans.detail import Ledger
from ledgerbook.plans.trial_balance import months_for_day, months_for_range
from ledgerbook.schemas import CONVERTED, F101_MEASURES

GROUP = ("chapter", "ledger_account", "characteristic")


def opening_breaks(report: DataFrame, months: list[dt.date]) -> DataFrame:
    """Closing balances of each month beside the opening balances of the next.

    ``months`` are the first days of consecutive months. Both sides are stacked
    and grouped, so groups that only one month has, and groups without a
    chapter, need no outer join."""
    closing = report.where(F.col("from_date").isin(months[:-1])).select(
        "from_date", *GROUP, F.col("balance_out_rub").alias("closing_rub"), F.col("balance_out_val").alias("closing_val")
    )
    opening = report.where(F.col("from_date").isin(months[1:])).select(
        F.add_months("from_date", -1).alias("from_date"), *GROUP,
        F.col("balance_in_rub").alias("opening_rub"), F.col("balance_in_val").alias("opening_val"),
    )
    sides = ("closing_rub", "opening_rub", "closing_val", "opening_val")
    both = closing.unionByName(opening, allowMissingColumns=True).groupBy("from_date", *GROUP).agg(
        *[F.max(c).alias(c) for c in sides]
    )
    zero = F.lit(0).cast(CONVERTED)
    rub, val = [
        (F.coalesce(f"opening_{x}", zero) - F.coalesce(f"closing_{x}", zero)).cast("decimal(35,12)") for x in ("rub", "val")
    ]
    return both.select(
        "from_date", *GROUP, "closing_rub", "opening_rub", rub.alias("difference_rub"),
        "closing_val", "opening_val", val.alias("difference_val"), ((rub != 0) | (val != 0)).alias("breaks"),
    )


def f101_month_over_month(spark: SparkSession, input_dir: str, start: str | dt.date = "2018-01-01",
                          end: str | dt.date = "2018-03-31") -> DataFrame:
    """Per ledger account, a month's closing balance against the next month's
    opening balance; changed exchange rates show as differences of the foreign part."""
    months = [m for m, _ in months_for_range(as_date(start), as_date(end))]
    return opening_breaks(backfill_f101_round(spark, input_dir, start, end), months)


class LedgerAsOf(Ledger):
    """A ledger as it was when only the lines up to ``until`` had arrived."""

    def __init__(self, spark: SparkSession, input_dir: str, until: str | dt.datetime):
        super().__init__(spark, input_dir)
        self.until = str(until)

    def lines(self, table: str) -> DataFrame:
        return super().lines(table).where(F.col("file_ts") <= F.lit(self.until).cast("timestamp_ntz"))


def report_changes(published: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that only one of two reports has, or whose measures differ."""
    measures = F.struct(*F101_MEASURES)
    rows = published.select("from_date", *GROUP, measures.alias("was")).unionByName(
        current.select("from_date", *GROUP, measures.alias("now")), allowMissingColumns=True
    )
    both = rows.groupBy("from_date", *GROUP).agg(
        F.first("was", ignorenulls=True).alias("was"), F.first("now", ignorenulls=True).alias("now")
    ).where(~F.col("was").eqNullSafe(F.col("now")))
    status = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    zero = F.lit(0).cast(CONVERTED)
    return both.select(
        "from_date", *GROUP, status.alias("status"),
        *[(F.coalesce(f"now.{m}_total", zero) - F.coalesce(f"was.{m}_total", zero)).cast("decimal(35,12)").alias(f"{m}_diff")
          for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")],
    )


def f101_restatement(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31",
                     t: str | dt.datetime = "2018-02-10 00:00:00") -> DataFrame:
    """What changed in the trial balance of d since it was published at t,
    through lines that arrived later."""
    months = months_for_day(as_date(d))
    return report_changes(
        compute_f101(LedgerAsOf(spark, input_dir, t), months), compute_f101(open_ledger(spark, input_dir), months)
    )
