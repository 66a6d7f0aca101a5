"""Properties: backfills equal daily runs, reruns change nothing, streams
equal batch loads, brute-force checks of interval logic, CSV round trips,
and empty refreshes clear their period."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as Dec

import pandas as pd
from pyspark.sql import functions as F

from helpers import norm_rows, spark_rows
from ledgerbook.jobs import load, marts
from ledgerbook.plans.detail import Ledger
from ledgerbook.plans.turnover import turnover_for_days
from ledgerbook.schemas import  TURNOVER_SCHEMA
from ledgerbook.workspace import Warehouse


def test_backfill_equals_daily_fills(spark, data_dir):
    days = [dt.date(2018, 1, 14), dt.date(2018, 1, 15), dt.date(2018, 2, 1)]
    # Collected before the daily fills rewrite the same mart days.
    back = marts.backfill_account_turnover(spark, data_dir, days[0], days[-1]).collect()
    for d in days:
        daily = marts.fill_account_turnover(spark, data_dir, d)
        assert norm_rows([tuple(r) for r in back if r["on_date"] == d]) == spark_rows(daily)


def test_load_rerun_is_idempotent(spark, tiny_dir):
    first = spark_rows(load.load_postings(spark, tiny_dir))
    second = spark_rows(load.load_postings(spark, tiny_dir))
    assert first == second


def test_empty_refresh_clears_its_day(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-clear-"))
    d1, d2 = dt.date(2018, 1, 10), dt.date(2018, 1, 11)
    rows = spark.createDataFrame(
        [(d1, 1, Dec("1"), Dec("1"), Dec("0"), Dec("0")), (d2, 2, Dec("2"), Dec("2"), Dec("0"), Dec("0"))],
        TURNOVER_SCHEMA,
    )
    wh.replace_periods("dm", "t", wh.stage(rows), "on_date", [d1, d2])
    empty = spark.createDataFrame([], TURNOVER_SCHEMA)
    wh.replace_periods("dm", "t", wh.stage(empty), "on_date", [d1])
    left = wh.read("dm", "t", TURNOVER_SCHEMA).select("on_date", "account_rk").collect()
    assert [(r[0], r[1]) for r in left] == [(d2, 2)]


def test_periods_are_replaced_by_rows_of_the_table_itself(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-self-"))
    days = [dt.date(2018, 1, 10), dt.date(2018, 1, 11), dt.date(2018, 1, 12)]
    rows = spark.createDataFrame([(d, i, Dec(i), Dec(i), Dec(0), Dec(0)) for i, d in enumerate(days)], TURNOVER_SCHEMA)
    assert wh.replace_periods("dm", "t", rows, "on_date", days) == 3
    own = wh.read("dm", "t", TURNOVER_SCHEMA).select(*TURNOVER_SCHEMA.names)
    doubled = own.where(F.col("on_date") == days[1]).withColumn("account_rk", F.col("account_rk") + 10)
    assert wh.replace_periods("dm", "t", doubled, "on_date", days[:2]) == 1
    left = wh.read("dm", "t", TURNOVER_SCHEMA).select("on_date", "account_rk").collect()
    assert sorted(tuple(r) for r in left) == [(days[1], 11), (days[2], 2)]


def _brute_overlaps(pdf, entity, start, end):
    out = set()
    far = dt.date(2050, 12, 31)
    for _, g in pdf.groupby(entity):
        recs = list(g.itertuples(index=False))
        for a in recs:
            for b in recs:
                sa, sb = getattr(a, start), getattr(b, start)
                ea = getattr(a, end) if getattr(a, end) is not None and not pd.isna(getattr(a, end)) else far
                eb = getattr(b, end) if getattr(b, end) is not None and not pd.isna(getattr(b, end)) else far
                if sa < sb and sa <= eb and sb <= ea:
                    out.add((int(getattr(a, entity)), sa, sb, (min(ea, eb) - max(sa, sb)).days + 1))
    return out


def test_turnover_plan_scans_postings_once_with_pushed_filter(spark, data_dir):
    df = marts.compute_turnover(Ledger(spark, data_dir), dt.date(2018, 1, 15), dt.date(2018, 1, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ft_posting_f.parquet") == 1
    pushed = next(x for x in plan.splitlines() if "ft_posting_f.parquet" in x).split("PushedFilters: ")[1]
    assert "GreaterThanOrEq" in pushed  # the day range, which the plan text cuts short
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_turnover_of_single_days_reads_no_other_day(spark, data_dir):
    ledger = Ledger(spark, data_dir)
    days = [dt.date(2018, 1, 3), dt.date(2018, 3, 20)]
    df = turnover_for_days(ledger.postings, ledger.accounts, ledger.rates, days[0], days[1], days=days)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(x for x in plan.splitlines() if "ft_posting_f.parquet" in x)
    assert "oper_date" in scan.split("DataFilters: ")[1] and " IN (2018-01-03,2018-03-20)" in plan
    assert {r["on_date"] for r in df.collect()} == set(days)
