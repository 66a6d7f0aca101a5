"""Reports and controls built on the marts: roll-forward and identity checks,
exposure, restatements, differences between the corrected and the original
semantics, and the incremental and end-to-end refresh chains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, month_ends_in_range, parse_date_text, py_month_end
from ledgerbook.jobs.load import open_ledger
from ledgerbook.operators.broadcast import broadcast_bounded, broadcast_if_small
from ledgerbook.operators.chunking import MESSAGE_PIECE, chunk_text
from ledgerbook.operators.intervals import posting_day_range, with_month_keys
from ledgerbook.operators.spread import dealt, month_parts
from ledgerbook.plans.detail import Ledger
from ledgerbook.plans.trial_balance import (
    both_trial_balances, intended_contributions, months_for_day, months_for_range, position_amounts, trial_balance,
)
from ledgerbook.plans.turnover import INTENDED, both_turnovers, monthly_turnover, turnover_for_days, turnover_with_month, zero_fill
from ledgerbook.schemas import CONVERTED, DAY_SUM
from ledgerbook.sinks.marts import TURNOVER_MART, read_message_log, read_turnover_mart, refresh_turnover
from ledgerbook.workspace import Warehouse, path_exists

BUSINESS_START = dt.date(2017, 12, 1)
BUSINESS_END = dt.date(2018, 3, 31)
REPORT_START = dt.date(2018, 1, 1)
REPORT_END = dt.date(2018, 3, 31)


def _dims(ledger: Ledger) -> dict[str, DataFrame]:
    return {"accounts": ledger.accounts, "chart": ledger.chart, "currencies": ledger.currencies,
            "rates": ledger.rates, "balances": ledger.balances}


def compute_f101(ledger: Ledger, months, semantics: str = INTENDED, turnover_semantics: str | None = None,
                 zero_filled: bool = False) -> DataFrame:
    """Trial balance rows for the months, computed without writing any mart."""
    ts = turnover_semantics or semantics
    lo, hi = months[0][0], py_month_end(months[-1][0])
    turnover = turnover_with_month(ledger.postings, ledger.accounts, ledger.rates, lo, hi, ts)
    if zero_filled:
        turnover = zero_fill(turnover)
    return trial_balance(_dims(ledger), turnover, months, semantics)


def span_turnover(ledger: Ledger, semantics: str = INTENDED,
                  start: dt.date = BUSINESS_START, end: dt.date = BUSINESS_END) -> DataFrame:
    """Daily turnover over a span, with the month of each day."""
    return turnover_with_month(ledger.postings, ledger.accounts, ledger.rates, start, end, semantics)


# ------------------------------------------------------------------ turnover reports

def monthly_account_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily turnover over the business span summed per account and month,
    with the number of active days."""
    return monthly_turnover(span_turnover(open_ledger(spark, input_dir)))


def turnover_by_ledger_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily rouble turnover per chapter and five-digit ledger account: each
    turnover row pairs with the account versions valid that day and, through
    the account number's prefix, the chart versions valid that day.

    The month is part of the join and of the groups, so turnover rows stay where
    they were summed until each task has its own totals per day and ledger account."""
    ledger = open_ledger(spark, input_dir)
    t, key = span_turnover(ledger), ["account_rk", "_month"]
    acc = with_month_keys(ledger.accounts, "data_actual_date", "data_actual_end_date", BUSINESS_START, BUSINESS_END).select(
        *key, F.col("data_actual_date").alias("_vs"), F.col("data_actual_end_date").alias("_ve"),
        F.substring("account_number", 1, 5).alias("ledger_account"),
    )
    chart = ledger.chart.select(
        F.col("ledger_account").cast("string").alias("ledger_account"), "chapter",
        F.col("start_date").alias("_cs"), F.col("end_date").alias("_ce"),
    )
    day = F.col("on_date")
    j = (
        t.join(dealt(acc, *key).hint("merge"), key).where((F.col("_vs") <= day) & (day <= F.col("_ve")))
        .join(broadcast_if_small(chart), "ledger_account").where((F.col("_cs") <= day) & (day <= F.col("_ce")))
    )
    return j.groupBy("on_date", "_month", "chapter", "ledger_account").agg(
        F.countDistinct("account_rk").alias("accounts"),
        F.sum("credit_amount_rub").cast("decimal(38,12)").alias("credit_rub"),
        F.sum("debet_amount_rub").cast("decimal(38,12)").alias("debit_rub"),
    ).drop("_month")


def turnover_semantics_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and account, the rouble turnover the original daily fill lost
    against the corrected one (an original NULL counting as 0)."""
    ledger = open_ledger(spark, input_dir)
    both = both_turnovers(ledger.postings, ledger.accounts, ledger.rates, BUSINESS_START, BUSINESS_END)
    lost = {
        name: (F.col(m) - F.coalesce(f"literal_{m}", F.lit(0).cast(CONVERTED))).cast("decimal(35,12)")
        for name, m in (("credit_rub_lost", "credit_amount_rub"), ("debit_rub_lost", "debet_amount_rub"))
    }
    return both.select("on_date", "account_rk", *[x.alias(name) for name, x in lost.items()]).where(
        (F.col("credit_rub_lost") != 0) | (F.col("debit_rub_lost") != 0)
    )


def balance_rollforward_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per account and month (January to March 2018): opening balance plus the
    month's own-currency turnover against the next month-end balance extract."""
    ledger = open_ledger(spark, input_dir)
    months = [m for m, _ in month_ends_in_range(REPORT_START, REPORT_END)]
    cal = spark.createDataFrame(
        [(m, py_month_end(m), m - dt.timedelta(days=1)) for m in months],
        "month date, month_end date, prev_end date",
    )
    acc = ledger.accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "char_type")
    # Each version is keyed by the months whose last day it covers.
    acc_m = acc.where(
        (F.col("data_actual_end_date") >= F.col("data_actual_date")) & (F.col("data_actual_date") <= F.lit(REPORT_END))
    ).withColumn(
        "month", F.explode(F.sequence(
            F.trunc("data_actual_date", "month"),
            F.trunc(F.least("data_actual_end_date", F.lit(REPORT_END)), "month"),
            F.expr("INTERVAL 1 MONTH"),
        ))
    ).join(broadcast_bounded(cal), "month").where(
        (F.col("data_actual_date") <= F.col("month_end")) & (F.col("month_end") <= F.col("data_actual_end_date"))
    )
    bal = ledger.balances.select("on_date", "account_rk", "balance_out")
    opening = bal.select(F.date_add("on_date", 1).alias("month"), "account_rk", F.col("balance_out").alias("opening"))
    closing = bal.select(F.trunc("on_date", "month").alias("month"), "on_date", "account_rk",
                         F.col("balance_out").alias("closing_actual"))
    closing = closing.where(F.col("on_date") == F.last_day("on_date")).drop("on_date")
    t = monthly_turnover(span_turnover(ledger, INTENDED, REPORT_START, REPORT_END)).select(
        "month", "account_rk", F.col("credit_amount").alias("C"), F.col("debet_amount").alias("D")
    )
    j = (acc_m.join(opening, ["month", "account_rk"], "left")
         .join(closing, ["month", "account_rk"], "left")
         .join(t, ["month", "account_rk"], "left"))
    z = F.lit(0).cast(DAY_SUM)
    C = F.coalesce(F.col("C"), z).cast(DAY_SUM)
    D = F.coalesce(F.col("D"), z).cast(DAY_SUM)
    expected = F.when(F.col("char_type") == "A", F.col("opening") - C + D).when(
        F.col("char_type") == "P", F.col("opening") + C - D
    ).cast("decimal(30,4)")
    return j.select(
        "month", "account_rk", F.col("data_actual_date").alias("version_date"), "char_type",
        F.col("opening").cast("decimal(19,4)").alias("opening"),
        C.alias("credit_turnover"), D.alias("debit_turnover"),
        expected.alias("closing_expected"),
        F.col("closing_actual").cast("decimal(19,4)").alias("closing_actual"),
        (F.col("closing_actual") - expected).cast("decimal(31,4)").alias("difference"),
    )


def currency_exposure_month_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total balances per balance date and currency, in the currency and in
    roubles at the single rate in force that day."""
    ledger = open_ledger(spark, input_dir)
    bal = ledger.balances.select("on_date", "account_rk", "balance_out")
    acc = ledger.accounts.select("account_rk", "currency_rk", F.col("data_actual_date").alias("_vs"),
                                 F.col("data_actual_end_date").alias("_ve"))
    cur = bal.join(acc, "account_rk").where(
        (F.col("_vs") <= F.col("on_date")) & (F.col("on_date") <= F.col("_ve"))
    ).groupBy("on_date", "account_rk").agg(
        F.countDistinct("currency_rk").alias("_n"), F.first("currency_rk").alias("currency_rk")
    ).where(F.col("_n") == 1).drop("_n")
    per_cur = bal.join(cur, ["on_date", "account_rk"]).groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_out").cast(DAY_SUM).alias("balance_total")
    )
    r = ledger.rates.select("currency_rk", F.col("data_actual_date").alias("_rs"),
                            F.col("data_actual_end_date").alias("_re"), "reduced_cource")
    rt = per_cur.select("on_date", "currency_rk").join(r, "currency_rk").where(
        (F.col("_rs") <= F.col("on_date")) & (F.col("on_date") <= F.col("_re"))
    ).groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("_n"), F.first("reduced_cource").alias("_r")
    ).select("on_date", "currency_rk", F.when(F.col("_n") == 1, F.col("_r")).alias("rate"))
    j = per_cur.join(rt, ["on_date", "currency_rk"], "left")
    # A DECIMAL(23,4) total times a DECIMAL(14,8) rate is exactly DECIMAL(38,12).
    rub = (F.col("balance_total").cast("decimal(23,4)") * F.col("rate")).cast("decimal(38,12)")
    return j.select("on_date", "currency_rk", "accounts", "balance_total", "rate", rub.alias("balance_rub"))


def periods_needing_restatement(spark: SparkSession, input_dir: str,
                                t: str | dt.datetime = "2018-02-01 00:00:00") -> DataFrame:
    """Report months whose inputs changed after watermark t: postings mark
    their day's month, account versions every month they meet, balances the
    month after their date."""
    ledger = open_ledger(spark, input_dir)
    wm = F.lit(str(t)).cast("timestamp_ntz")
    lo, hi = REPORT_START, REPORT_END.replace(day=1)
    p = ledger.lines("ft_posting_f").where(F.col("file_ts") > wm).select(
        F.trunc("oper_date", "month").alias("from_date"), F.lit("postings").alias("source")
    )
    a_lines = ledger.lines("md_account_d").where(F.col("file_ts") > wm)
    a_from = F.greatest(F.trunc("data_actual_date", "month"), F.lit(lo))
    a_to = F.least(F.trunc(F.coalesce("data_actual_end_date", F.lit(REPORT_END)), "month"), F.lit(hi))
    a = a_lines.where(a_from <= a_to).select(
        F.explode(F.sequence(a_from, a_to, F.expr("INTERVAL 1 MONTH"))).alias("from_date"),
        F.lit("accounts").alias("source"),
    )
    b = ledger.lines("ft_balance_f").where(F.col("file_ts") > wm).select(
        F.trunc(F.date_add(parse_date_text(F.col("on_date")), 1), "month").alias("from_date"),
        F.lit("balances").alias("source"),
    ).where(F.col("from_date").isNotNull())
    marks = p.unionByName(a).unionByName(b).where(F.col("from_date").between(F.lit(lo), F.lit(hi)))
    return marks.groupBy("from_date", "source").agg(F.count(F.lit(1)).alias("lines"))


def restated_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-end balances that later files restated: distinct accepted lines
    per key, with the balance of the earliest and of the final line."""
    lines = Ledger(spark, input_dir).accepted_lines("ft_balance_f")
    key = ["on_date", "account_rk"]
    distinct_lines = lines.groupBy(*key, "file_name", "row_no").agg(
        F.first("file_ts").alias("file_ts"), F.first("balance_out").alias("balance_out")
    )
    order = F.struct("file_ts", "file_name", "row_no")
    per_key = distinct_lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("balance_out"), order).alias("f"),
        F.max_by(F.struct("balance_out"), order).alias("l"),
    ).where(F.col("versions") >= 2)
    return per_key.select(
        *key, "versions",
        F.col("f.balance_out").alias("first_balance"), F.col("l.balance_out").alias("final_balance"),
        (F.col("l.balance_out") - F.col("f.balance_out")).cast("decimal(20,4)").alias("change"),
    )


# ------------------------------------------------------------------ trial balance reports

def f101_chapter_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """The trial balance of January to March 2018 totalled per month, chapter
    and account type, with the number of ledger accounts."""
    tb = compute_f101(open_ledger(spark, input_dir), months_for_range(REPORT_START, REPORT_END))
    return tb.groupBy("from_date", "chapter", "characteristic").agg(
        F.countDistinct("ledger_account").alias("ledger_accounts"),
        *[F.sum(c).cast(CONVERTED).alias(c) for c in
          ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")],
    )


def identity_failures(tb: DataFrame) -> DataFrame:
    """Report rows breaking total = rub + val, the closing-balance identity of
    their account type, or having a type other than A or P."""
    total_ok = None
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        ok = F.col(f"{m}_total") == (F.col(f"{m}_rub") + F.col(f"{m}_val"))
        total_ok = ok if total_ok is None else (total_ok & ok)
    a_ok = F.col("balance_out_total") == (F.col("balance_in_total") - F.col("turn_cre_total") + F.col("turn_deb_total"))
    p_ok = F.col("balance_out_total") == (F.col("balance_in_total") + F.col("turn_cre_total") - F.col("turn_deb_total"))
    ch = F.col("characteristic")
    closing_ok = F.when(ch == "A", a_ok).when(ch == "P", p_ok).otherwise(F.lit(True))
    is_type = ch.isin("A", "P")
    rules = F.array_sort(F.array_compact(F.array(
        F.when(~F.coalesce(closing_ok, F.lit(False)), F.lit("closing")),
        F.when(~F.coalesce(total_ok, F.lit(False)), F.lit("total")),
        F.when(~F.coalesce(is_type, F.lit(False)), F.lit("type")),
    )))
    return tb.select("from_date", "chapter", "ledger_account", "characteristic", rules.alias("rules")).where(
        F.size("rules") > 0
    )


def f101_identity_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Corrected trial-balance rows of January to March 2018 that break the
    report's identities, as a control before publishing."""
    return identity_failures(compute_f101(open_ledger(spark, input_dir), months_for_range(REPORT_START, REPORT_END)))


def f101_semantics_diff(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """The corrected against the original trial balance per report row."""
    ledger = open_ledger(spark, input_dir)
    months = months_for_day(as_date(d))
    lo, hi = months[0][0], py_month_end(months[0][0])
    turnover = both_turnovers(ledger.postings, ledger.accounts, ledger.rates, lo, hi)
    both = both_trial_balances(position_amounts(**_dims(ledger), turnover=turnover, months=months))
    names, differs = ("balance_in", "turn_deb", "turn_cre", "balance_out"), F.lit(False)
    for name in names:
        old = F.col(f"literal_{name}_total")
        diff = (F.col(f"{name}_total") - F.coalesce(old, F.lit(0).cast(CONVERTED))).cast("decimal(35,12)")
        both = both.withColumn(f"{name}_diff", diff)
        differs = differs | (F.col(f"{name}_diff") != 0) | old.isNull()
    return both.select("from_date", "chapter", "ledger_account", "characteristic", *[f"{n}_diff" for n in names], differs.alias("differs"))


def account_f101_positions(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """Account-level detail behind the corrected trial balance: every position
    with its group, currency class and four rouble amounts."""
    ledger = open_ledger(spark, input_dir)
    months = months_for_day(as_date(d))
    lo, hi = months[0][0], py_month_end(months[0][0])
    turnover = turnover_for_days(ledger.postings, ledger.accounts, ledger.rates, lo, hi, INTENDED)
    p = position_amounts(ledger.accounts, ledger.chart, ledger.currencies, ledger.rates, ledger.balances,
                         turnover, months)
    c = intended_contributions(p)
    return c.select(
        "account_rk", "data_actual_date", "chart_start_date", "currency_date", "rate_date",
        "chapter", "ledger_account", F.col("char_type").alias("characteristic"),
        F.col("_local").alias("is_local"),
        F.col("_o").alias("balance_in"), F.col("_D").alias("turn_deb"), F.col("_C").alias("turn_cre"),
        F.col("_close").alias("balance_out"),
    )


# ------------------------------------------------------------------ refresh chains and audit

def incremental_turnover_refresh(spark: SparkSession, input_dir: str,
                                 t: str | dt.datetime = "2018-02-01 00:00:00") -> DataFrame:
    """Recompute turnover only for the days touched by posting lines that
    arrived after watermark t (rejected lines included), over all lines, and
    record the new watermark."""
    ledger = Ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    wm = F.lit(str(t)).cast("timestamp_ntz")
    new_lines = ledger.lines("ft_posting_f").where(F.col("file_ts") > wm)
    touched = new_lines.select("oper_date").where(F.col("oper_date").isNotNull()).distinct()
    days = sorted(r[0] for r in touched.collect())  # bounded by the calendar
    if not days:
        return read_turnover_mart(wh).where(F.lit(False))
    parts = month_parts(ledger.postings, days)
    rows = turnover_for_days(ledger.postings, ledger.accounts, ledger.rates, days[0], days[-1],
                             INTENDED, days=days, parts=parts)
    refresh_turnover(wh, rows, days, INTENDED, days[-1], gathered=parts is not None)
    new_mark = new_lines.agg(F.max("file_ts").alias("watermark"))
    wh.overwrite("logs", "turnover_watermark", new_mark)
    return read_turnover_mart(wh).where(F.col("on_date").isin(days))


def month_end_close(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-31") -> DataFrame:
    """The month-end chain: load all six extracts, refresh every day of d's
    month in the turnover mart, then build the month's trial balance on it."""
    from ledgerbook.jobs.load import load_all, stored_ledger
    from ledgerbook.jobs.marts import refresh_f101_months

    from ledgerbook.sinks.marts import create_marts

    ledger = Ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    create_marts(wh)
    load_all(ledger, wh)
    return refresh_f101_months(spark, stored_ledger(ledger, wh), wh, months_for_day(as_date(d)), INTENDED)


def refresh_audit_log(spark: SparkSession, input_dir: str, d: str | dt.date = "2018-01-15") -> DataFrame:
    """Run the daily turnover refresh for d and return the four audit messages
    it wrote to the message log: begin, delete, insert and end."""
    from ledgerbook.jobs.marts import refresh_turnover_range

    d = as_date(d)
    ledger = open_ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    refresh_turnover_range(spark, ledger, wh, d, d, INTENDED)
    log = read_message_log(wh).where(F.col("run_id") == wh.run_id)
    # Pieces of one message rejoin in order; these messages are one piece each.
    return log.groupBy("seq").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk_no", "message"))),
                                 lambda x: x["message"]), "").alias("message"),
        F.first("message_type").alias("message_type"),
    ).select(F.col("seq").cast("int"), "message", F.col("message_type").cast("int"))


def chunk_log_messages(spark: SparkSession, input_dir: str, size: int = MESSAGE_PIECE) -> DataFrame:
    """Split long messages (document texts) into ordered pieces of at most
    ``size`` characters, as the message log stores them."""
    docs = spark.read.parquet(f"{input_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return chunk_text(docs, "text", size, keep=("doc_id",)).select(
        F.col("doc_id").cast("long"), "chunk_no", "chunk"
    )



def turnover_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every posting day's totals against the stored turnover mart, which is
    filled first if there is none yet."""
    from ledgerbook.jobs.marts import refresh_turnover_range

    ledger = open_ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    span = posting_day_range(ledger.accepted_lines("ft_posting_f"))
    if span and not path_exists(spark, wh.table_path("dm", TURNOVER_MART)):
        refresh_turnover_range(spark, ledger, wh, *span, INTENDED)
    return reconcile_turnover(ledger.postings, read_turnover_mart(wh))


def reconcile_turnover(postings: DataFrame, turnover: DataFrame) -> DataFrame:
    """Per day, credit and debit totals of the loaded postings against the
    own-currency totals of the turnover mart. A difference shows a stale or
    damaged mart, legs the mart dropped (no account version begun in the month
    and valid that day) or counted several times (overlapping versions or rate
    rows)."""
    posted = postings.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(DAY_SUM).alias("posted_credit"),
        F.coalesce(F.sum("debet_amount"), F.lit(0)).cast(DAY_SUM).alias("posted_debit"),
    )
    mart = turnover.groupBy("on_date").agg(
        F.sum("credit_amount").cast(DAY_SUM).alias("mart_credit"),
        F.sum("debet_amount").cast(DAY_SUM).alias("mart_debit"),
    )
    z = F.lit(0).cast(DAY_SUM)
    j = posted.join(mart, "on_date", "full")
    pc, pd_ = F.coalesce("posted_credit", z), F.coalesce("posted_debit", z)
    mc, md = F.coalesce("mart_credit", z), F.coalesce("mart_debit", z)
    return j.select(
        "on_date", pc.alias("posted_credit"), mc.alias("mart_credit"),
        (mc - pc).cast("decimal(30,4)").alias("credit_difference"),
        pd_.alias("posted_debit"), md.alias("mart_debit"),
        (md - pd_).cast("decimal(30,4)").alias("debit_difference"),
    )
