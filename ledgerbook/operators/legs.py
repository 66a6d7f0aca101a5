"""Posting legs.

A posting moves money from its credit account to its debit account and carries
both amounts. Its two legs are read in one pass with ``stack``, so the postings
are scanned once whichever side is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEGS = (
    "stack(2, "
    "'C', credit_account_rk, debet_account_rk, credit_amount, "
    "'D', debet_account_rk, credit_account_rk, debet_amount"
    ") as (side, account_rk, counter_account_rk, amount)"
)


def posting_legs(postings: DataFrame, keep: tuple[str, ...] = ("oper_date", "credit_account_rk", "debet_account_rk")) -> DataFrame:
    """One row per (posting, side): side 'C' is the credit account with the
    credit amount, side 'D' the debit account with the debit amount.
    A self-posting gives both rows; NULL amounts stay NULL."""
    return postings.select(*keep, F.expr(_LEGS))


def account_legs(postings: DataFrame) -> DataFrame:
    return posting_legs(postings).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "side",
        "account_rk", "counter_account_rk", "amount",
    )
