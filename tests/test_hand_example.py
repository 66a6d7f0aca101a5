"""A small ledger worked out by hand: five accounts in one month, two
currencies (the foreign one changing rate mid-month), six postings. All
accounts, rates and postings are made up for the test."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from ledgerbook.plans.turnover import INTENDED, LITERAL, turnover_for_days
from ledgerbook.jobs.postings import extremes_as_int, extremes_by_day

D = dt.date
JAN1, JAN31 = D(2018, 1, 1), D(2018, 1, 31)


@pytest.fixture(scope="module")
def book(spark):
    accounts = spark.createDataFrame(
        [(JAN1, JAN31, 1, "30102810000000000001", "A", 643, "643"),
         (JAN1, JAN31, 2, "30109810000000000002", "P", 643, "643"),
         (JAN1, JAN31, 3, "30114840000000000003", "A", 840, "840"),
         (JAN1, JAN31, 4, "30220840000000000004", "P", 840, "840"),
         (JAN1, JAN31, 5, "30102810000000000005", "A", 643, "643")],
        "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, "
        "char_type string, currency_rk long, currency_code string",
    )
    currencies = spark.createDataFrame(
        [(643, JAN1, JAN31, "643", "RUB"), (840, JAN1, JAN31, "840", "USD")],
        "currency_rk long, data_actual_date date, data_actual_end_date date, currency_code string, code_iso_char string",
    )
    rates = spark.createDataFrame(
        [(JAN1, JAN31, 643, Dec("1"), "643"),
         (JAN1, D(2018, 1, 15), 840, Dec("50"), "840"),
         (D(2018, 1, 16), JAN31, 840, Dec("60"), "840")],
        "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8), code_iso_num string",
    )
    chart = spark.createDataFrame(
        [("A", code, JAN1, JAN31) for code in (30102, 30109, 30114, 30220)],
        "chapter string, ledger_account int, start_date date, end_date date",
    )
    balances = spark.createDataFrame(
        [(D(2017, 12, 31), k, c, Dec(b)) for k, c, b in
         [(1, 643, "1000"), (2, 643, "500"), (3, 840, "10"), (4, 840, "20"), (5, 643, "70")]],
        "on_date date, account_rk long, currency_rk long, balance_out decimal(19,4)",
    )
    postings = spark.createDataFrame(
        [(D(2018, 1, 10), 2, 1, Dec("100"), Dec("100")),
         (D(2018, 1, 10), 1, 2, Dec("30"), Dec("30")),
         (D(2018, 1, 10), 4, 3, Dec("2"), Dec("2")),
         (D(2018, 1, 20), 2, 1, Dec("40.5"), Dec("40.5")),
         (D(2018, 1, 20), 3, 4, Dec("1.5"), Dec("1.5")),
         (D(2018, 1, 20), 4, 3, Dec("3.5"), Dec("3.5"))],
        "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(19,4), debet_amount decimal(19,4)",
    )
    return dict(accounts=accounts, currencies=currencies, rates=rates, chart=chart,
                balances=balances, postings=postings)


def _rows(df, cols):
    return {tuple(r[c] for c in cols[:2]): tuple(None if r[c] is None else float(r[c]) for c in cols[2:])
            for r in df.collect()}


TURN_COLS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def test_daily_turnover_both_semantics(book):
    args = (book["postings"], book["accounts"], book["rates"], JAN1, JAN31)
    intended = _rows(turnover_for_days(*args, INTENDED), TURN_COLS)
    literal = _rows(turnover_for_days(*args, LITERAL), TURN_COLS)
    d10, d20 = D(2018, 1, 10), D(2018, 1, 20)
    assert intended == {
        (d10, 1): (30, 30, 100, 100), (d10, 2): (100, 100, 30, 30),
        (d10, 3): (0, 0, 2, 100), (d10, 4): (2, 100, 0, 0),
        (d20, 1): (0, 0, 40.5, 40.5), (d20, 2): (40.5, 40.5, 0, 0),
        (d20, 3): (1.5, 90, 3.5, 210), (d20, 4): (3.5, 210, 1.5, 90),
    }
    assert literal == {
        (d10, 1): (30, None, 100, None), (d10, 2): (100, None, 30, None),
        (d10, 3): (None, None, 2, 100), (d10, 4): (2, 100, None, None),
        (d20, 1): (None, None, 40.5, None), (d20, 2): (40.5, None, None, None),
        (d20, 3): (1.5, 90, 3.5, 210), (d20, 4): (3.5, 210, 1.5, 90),
    }


def test_posting_extremes(book):
    ex = extremes_by_day(book["postings"]).where("oper_date = DATE'2018-01-20'")
    r = ex.collect()[0]
    assert float(r["max_credit_amount"]) == 40.5 and float(r["min_credit_amount"]) == 1.5
    ri = extremes_as_int(ex).collect()[0]
    assert (ri["max_credit_amount"], ri["min_credit_amount"]) == (40, 2)
    assert extremes_by_day(book["postings"]).where("oper_date = DATE'2018-01-21'").count() == 0
