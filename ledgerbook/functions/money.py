"""Exact money arithmetic.

Amounts are DECIMAL(19,4), rates DECIMAL(14,8) and converted amounts
DECIMAL(34,12). A product of an amount and a rate fits DECIMAL(34,12) exactly,
but Spark widens sums to 38 digits and then trims the scale of any further
product, so sums are cast back to their declared type before more arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerbook.schemas import AMOUNT, CONVERTED, DAY_SUM, RATE

# Currency codes of the local currency (the rouble, new and old code).
LOCAL_CURRENCY_CODES = ("643", "810")


def amount(c: Column) -> Column:
    return c.cast(AMOUNT)


def converted(c: Column) -> Column:
    return c.cast(CONVERTED)


def day_sum(c: Column) -> Column:
    return c.cast(DAY_SUM)


def rate(c: Column) -> Column:
    return c.cast(RATE)


def to_roubles(amount_col: Column, rate_col: Column) -> Column:
    """amount * rate as an exact DECIMAL(34,12)."""
    return converted(amount(amount_col) * rate(rate_col))


def is_local_code(code: Column, local_codes: tuple[str, ...] = LOCAL_CURRENCY_CODES) -> Column:
    """True for a local code, False for another code, NULL for a NULL code."""
    return code.isin(*local_codes)


def round_half_even_int(c: Column) -> Column:
    """Round to the nearest integer, halves to the even neighbour, as INT.

    Under ANSI mode a value outside the 32-bit range fails the job."""
    return F.bround(c, 0).cast("int")
