"""Comparison helpers: run reference SQL in DuckDB over the landed tables and
compare rows exactly (decimals as exact values)."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

LANDED = (
    "ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d",
    "md_exchange_rate_d", "md_ledger_account_s",
)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*LANDED, "documents"):
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    got = spark_rows(df if columns is None else df.select(*columns))
    want = sql_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} reference {len(want)}\n"
            f"only in spark: {extra}\nonly in reference: {missing}"
        )
