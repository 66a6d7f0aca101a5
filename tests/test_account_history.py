"""Account histories from versions that the test makes up."""

import datetime as dt

from ledgerbook.plans.account_history import account_periods


def test_nested_adjoining_and_reversed_versions(spark):
    day = lambda n: dt.date(2018, 1, n)
    versions = [  # account, first day, last day, number
        (1, 1, 31, "a"), (1, 10, 15, "b"), (1, 12, 12, "a"),
        (2, 1, 9, "a"), (2, 10, 20, "a"), (2, 22, 25, "a"), (2, 27, 26, "z"),
    ]
    rows = [(a, day(s), day(e), n, "A", 643, "643") for a, s, e, n in versions]
    accounts = spark.createDataFrame(
        rows, "account_rk long, data_actual_date date, data_actual_end_date date, account_number string, char_type string, currency_rk long, currency_code string")
    found = sorted((r.account_rk, r.period_no, r.valid_from.day, r.valid_to.day, r.account_number) for r in account_periods(accounts).collect())
    assert found == [(1, 1, 1, 9, "a"), (1, 2, 10, 11, "b"), (1, 3, 12, 12, "a"), (1, 4, 13, 15, "b"), (1, 5, 16, 31, "a"),
                     (2, 1, 1, 20, "a"), (2, 2, 22, 25, "a")]
