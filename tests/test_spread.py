"""Joins with busy keys, and both report semantics from one pass."""

import datetime as dt
import os
import statistics

from pyspark.sql import functions as F

from ledgerbook.jobs import marts, reports
from ledgerbook.operators import spread
from ledgerbook.operators.merge import line_files, merge_into
from ledgerbook.operators.spread import busy_keys, join_spread, month_parts
from ledgerbook.plans.detail import Ledger
from ledgerbook.plans.turnover import monthly_turnover, turnover_for_days, turnover_with_month
from ledgerbook.schemas import EXTRACTS

KEY = ["day", "account"]


def test_busy_account_is_dealt_over_tasks(spark):
    rows = spark.range(60_000).selectExpr("id", "1 day", "if(id % 2 = 0, 7, id % 3000) account")  # half on one account
    other = spark.range(2900).selectExpr("1 day", "id account", "id * 2 value")
    busy = busy_keys(rows, KEY)
    assert [r.account for r in busy.collect()] == [7]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spread = join_spread(rows, other, KEY, "left", busy)
        sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) <= 2 * statistics.median(sizes)
    want = sorted(rows.join(other, KEY, "left").collect())
    assert sorted(join_spread(rows, other, KEY, "left", busy).collect()) == want
    assert join_spread(rows, other, KEY, busy=busy).count() == rows.join(other, KEY).count()


def test_even_or_null_keys_are_not_busy(spark):
    assert busy_keys(spark.range(9000).selectExpr("1 day", "id % 900 account"), KEY) is None
    assert busy_keys(spark.range(90).selectExpr("1 day", "cast(null as long) account"), KEY) is None
    assert busy_keys(spark.range(0).selectExpr("1 day", "id account"), KEY) is None


def test_semantics_are_compared_in_one_pass(spark, tiny_dir):
    for job in (reports.f101_semantics_diff, reports.turnover_semantics_diff):
        plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ft_posting_f") == 1


def test_trial_balance_differences_match_both_reports(spark, data_dir):
    key = ["from_date", "chapter", "ledger_account", "characteristic"]
    names = ("balance_in", "turn_deb", "turn_cre", "balance_out")

    def totals(rows):
        return {tuple(r[k] for k in key): [r[f"{n}_total"] for n in names] for r in rows.collect()}

    corrected, original = (totals(job(spark, data_dir)) for job in (marts.fill_f101_round, marts.fill_f101_round_literal))
    found = {tuple(r[k] for k in key): r for r in reports.f101_semantics_diff(spark, data_dir).collect()}
    assert set(found) == set(corrected) == set(original)
    for k, row in found.items():
        diffs = [a - (b or 0) for a, b in zip(corrected[k], original[k])]
        assert [row[f"{n}_diff"] for n in names] == diffs
        assert row.differs == (any(diffs) or None in original[k])


def test_monthly_turnover_sums_where_versions_are_joined(spark):
    postings = spark.sql("""select date'2018-01-10' + int(id % 2) oper_date, id % 3 credit_account_rk, 7L debet_account_rk,
        2.5 credit_amount, 2.5 debet_amount from range(6)""")
    versions = "date'2018-01-01' data_actual_date, date'2018-01-31' data_actual_end_date"
    accounts = spark.sql(f"select id account_rk, 1L currency_rk, {versions} from range(9)")
    accounts = accounts.union(accounts.where("account_rk = 2"))  # two versions count twice
    rates = spark.sql(f"select 1L currency_rk, {versions}, cast(2 as decimal(14, 8)) reduced_cource")
    months = monthly_turnover(turnover_with_month(postings, accounts, rates, dt.date(2018, 1, 1), dt.date(2018, 1, 31)))
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # sums per day, then both sides of the join
    got = {r.account_rk: (float(r.credit_amount), float(r.debet_amount_rub), r.active_days) for r in months.collect()}
    assert got == {0: (5, 0, 2), 1: (5, 0, 2), 2: (10, 0, 2), 7: (0, 30, 2)}


def test_lines_of_growing_tables_are_merged_in_all_partitions(spark, tiny_dir):
    plan = lambda table: Ledger(spark, tiny_dir).detail(table)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan("ft_posting_f")
    assert "REPARTITION_BY_NUM" not in plan("md_currency_d")


def test_merged_lines_lie_by_day_without_another_shuffle(spark, tiny_dir):
    spec = EXTRACTS["ft_posting_f"]
    lines = Ledger(spark, tiny_dir).accepted_lines("ft_posting_f")
    files = F.broadcast(line_files(lines))
    merged = merge_into(None, lines, spec, files, parts=2)
    days = merged.select("oper_date", F.spark_partition_id().alias("task")).distinct().groupBy("oper_date").count()
    assert max(r[1] for r in days.collect()) <= 2
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange shufflepartitionid") == 1
    assert sorted(merged.collect(), key=str) == sorted(merge_into(None, lines, spec, files).collect(), key=str)


def test_tasks_grow_with_the_files_behind_the_rows(spark, tiny_dir, monkeypatch):
    settings = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread.tasks_for(Ledger(spark, tiny_dir).postings) == settings
    monkeypatch.setattr(spread, "BYTES_PER_TASK", 1000)
    postings = Ledger(spark, tiny_dir).postings
    size = os.path.getsize(os.path.join(tiny_dir, "ft_posting_f.parquet"))
    assert postings.rdd.getNumPartitions() == spread.tasks_for(postings) == -(-size // 1000) > settings


def written_by_day_without_another_shuffle(make, most):
    """``make`` gives rows per day, with ``parts`` in few tasks per day and after as many shuffles."""
    plain, by_month = make(None), make(2)
    exchanges = lambda rows: rows._jdf.queryExecution().executedPlan().toString().count("Exchange shufflepartitionid")
    assert (exchanges(plain), exchanges(by_month)) == (0, most)
    days = by_month.select("on_date", F.spark_partition_id().alias("task")).distinct().groupBy("on_date").count().collect()
    assert len(days) > 31 and max(r[1] for r in days) <= 2
    assert sorted(by_month.select(plain.columns).collect(), key=str) == sorted(plain.collect(), key=str)


def test_turnover_of_months_lies_by_day_without_another_shuffle(spark, tiny_dir):
    ledger, span = Ledger(spark, tiny_dir), (dt.date(2017, 12, 20), dt.date(2018, 3, 10))
    written_by_day_without_another_shuffle(
        lambda parts: turnover_for_days(ledger.postings, ledger.accounts, ledger.rates, *span, parts=parts), 2)


def test_parts_of_months_grow_with_the_files(spark, tiny_dir, monkeypatch):
    postings, days = Ledger(spark, tiny_dir).postings, [dt.date(2018, 1, 31), dt.date(2018, 2, 1)]
    assert month_parts(postings, days) == 1
    assert month_parts(postings, days[:1]) is None
    monkeypatch.setattr(spread, "BYTES_PER_TASK", 1000)
    size = os.path.getsize(os.path.join(tiny_dir, "ft_posting_f.parquet"))
    assert month_parts(postings, days) == -(-size // 2000)
