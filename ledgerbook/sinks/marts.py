"""Writing the marts and the logs.

Each refresh follows the same steps: log begin and delete, compute, replace
exactly the refreshed periods (clearing periods left empty), then log the insert
and the row count. Begin and delete records are appended before anything is
replaced, so they survive a failed refresh, and the old rows of a period are only
replaced once all new ones are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.plans.audit import log_records, messages_frame, refresh_messages
from ledgerbook.schemas import F101_SCHEMA, MESSAGE_LOG_SCHEMA, TURNOVER_SCHEMA
from ledgerbook.workspace import Warehouse

TURNOVER_MART = "dm_account_turnover_f"
TURNOVER_MART_LITERAL = "dm_account_turnover_f_literal"
F101_MART = "dm_f101_round_f"
F101_MART_LITERAL = "dm_f101_round_f_literal"
DAILY_BALANCE_MART = "dm_daily_balance"
MESSAGE_LOG = "lg_messages"


def create_marts(wh: Warehouse) -> None:
    """Create the four marts, empty and typed, where they do not exist yet."""
    for name in (TURNOVER_MART, TURNOVER_MART_LITERAL):
        wh.create_if_absent("dm", name, TURNOVER_SCHEMA, "on_date")
    for name in (F101_MART, F101_MART_LITERAL):
        wh.create_if_absent("dm", name, F101_SCHEMA, "from_date")


def turnover_mart_name(semantics: str) -> str:
    return TURNOVER_MART if semantics == "intended" else TURNOVER_MART_LITERAL


def f101_mart_name(semantics: str) -> str:
    return F101_MART if semantics == "intended" else F101_MART_LITERAL


def append_messages(wh: Warehouse, msgs: list[tuple[int, str, int]]) -> None:
    recs = log_records(messages_frame(wh.spark, msgs), wh.run_id)
    wh.append("logs", MESSAGE_LOG, recs)


def read_message_log(wh: Warehouse) -> DataFrame:
    return wh.read("logs", MESSAGE_LOG, MESSAGE_LOG_SCHEMA)


def refresh_periods(
    wh: Warehouse,
    mart: str,
    rows: DataFrame,
    period_col: str,
    periods: list[dt.date],
    as_of: dt.date,
    gathered: bool = False,
) -> int:
    """Replace ``periods`` of ``mart`` with ``rows``; returns the row count.

    ``gathered`` rows already lie in few tasks per period."""
    append_messages(wh, refresh_messages(as_of, None)[:2])
    n = wh.replace_periods("dm", mart, rows, period_col, periods, gathered)
    append_messages(wh, refresh_messages(as_of, n)[2:])
    return n


def read_turnover_mart(wh: Warehouse, semantics: str = "intended") -> DataFrame:
    return wh.read("dm", turnover_mart_name(semantics), TURNOVER_SCHEMA).select(*TURNOVER_SCHEMA.names)


def read_f101_mart(wh: Warehouse, semantics: str = "intended") -> DataFrame:
    return wh.read("dm", f101_mart_name(semantics), F101_SCHEMA).select(*F101_SCHEMA.names)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def refresh_turnover(wh: Warehouse, rows: DataFrame, days: list[dt.date], semantics: str, as_of: dt.date,
                     gathered: bool = False) -> int:
    return refresh_periods(
        wh, turnover_mart_name(semantics), rows, "on_date", days, as_of, gathered
    )


def refresh_f101(wh: Warehouse, rows: DataFrame, months: list[dt.date], semantics: str, as_of: dt.date) -> int:
    return refresh_periods(
        wh, f101_mart_name(semantics), rows, "from_date", months, as_of
    )


def clear_marts(wh: Warehouse) -> None:
    for name in (TURNOVER_MART, TURNOVER_MART_LITERAL):
        wh.clear("dm", name, TURNOVER_SCHEMA, "on_date")
    for name in (F101_MART, F101_MART_LITERAL):
        wh.clear("dm", name, F101_SCHEMA, "from_date")


def day_filter(df: DataFrame, col: str, days: list[dt.date]) -> DataFrame:
    return df.where(F.col(col).isin(days))
