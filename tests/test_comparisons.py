"""Trial balances compared with each other, and the mart with its postings."""

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from helpers import norm_rows
from ledgerbook.jobs import comparisons, marts, reports
from ledgerbook.plans.detail import Ledger
from ledgerbook.schemas import F101_SCHEMA
from ledgerbook.sinks.marts import read_turnover_mart
from ledgerbook.workspace import Warehouse

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def report(spark, rows):
    """Made-up report rows: (month, chapter, ledger account, opening, closing), all in roubles."""
    found = []
    for month, chapter, account, opening, closing in rows:
        measures = {f"balance_{k}_{part}": Dec(v if part != "val" else 0)
                    for k, v in (("in", opening), ("out", closing)) for part in ("rub", "val", "total")}
        row = {"from_date": month, "to_date": month, "chapter": chapter, "ledger_account": account, "characteristic": "A", **measures}
        found.append(tuple(row.get(c, Dec(0)) for c in F101_SCHEMA.names))
    return spark.createDataFrame(found, F101_SCHEMA)


def test_opening_breaks_lists_the_broken_account(spark):
    rows = report(spark, [(JAN, "A", "30102", 1, 5), (FEB, "A", "30102", 5, 9), (JAN, None, "30109", 0, 7), (FEB, None, "30109", 6, 6),
                          (FEB, "A", "30114", 3, 3)])
    found = {r.ledger_account: (r.from_date, r.closing_rub, r.opening_rub, r.difference_rub, r.breaks)
             for r in comparisons.opening_breaks(rows, [JAN, FEB]).collect()}
    assert found == {"30102": (JAN, 5, 5, 0, False), "30109": (JAN, 7, 6, -1, True), "30114": (JAN, None, 3, 3, True)}


def test_report_changes(spark):
    was = report(spark, [(JAN, "A", "1", 1, 1), (JAN, None, "2", 1, 1), (JAN, "A", "3", 2, 2)])
    now = report(spark, [(JAN, "A", "1", 1, 1), (JAN, None, "2", 1, 4), (JAN, "A", "4", 5, 5)])
    found = {(r.ledger_account, r.status, r.balance_in_diff, r.balance_out_diff) for r in comparisons.report_changes(was, now).collect()}
    assert found == {("2", "changed", 0, 3), ("3", "removed", -2, -2), ("4", "added", 5, 5)}


def test_comparisons_on_extracts(spark, tiny_dir):
    breaks = comparisons.f101_month_over_month(spark, tiny_dir).collect()
    assert {r.from_date for r in breaks} == {JAN, FEB}
    assert comparisons.f101_restatement(spark, tiny_dir, t="2100-01-01 00:00:00").count() == 0
    first = comparisons.f101_restatement(spark, tiny_dir, t="1900-01-01 00:00:00")
    assert {r.status for r in first.collect()} == {"added"}


def test_reconciliation_shows_a_damaged_mart_day(spark, tiny_dir, tmp_path):
    ledger, wh, day = Ledger(spark, tiny_dir), Warehouse(spark, str(tmp_path)), dt.date(2018, 1, 15)
    marts.refresh_turnover_range(spark, ledger, wh, day, day + dt.timedelta(days=1))
    postings = ledger.postings.where(F.col("oper_date").between(day, day + dt.timedelta(days=1)))
    before = norm_rows(reports.reconcile_turnover(postings, read_turnover_mart(wh)).collect())
    wh.replace_periods("dm", "dm_account_turnover_f", wh.stage(read_turnover_mart(wh).where("false")), "on_date", [day])
    after = norm_rows(reports.reconcile_turnover(postings, read_turnover_mart(wh)).collect())
    changed = set(after) - set(before)
    assert [r[0] for r in changed] == [day] and all(r[2] == 0 and r[3] == -r[1] for r in changed)
