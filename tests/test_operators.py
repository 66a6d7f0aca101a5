"""Operators on small rows built here, odd rows included."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from ledgerbook.functions.dates import month_ends_in_range, parse_date_text
from ledgerbook.functions.money import round_half_even_int
from ledgerbook.operators.chunking import chunk_text
from ledgerbook.operators.merge import line_files, merge_into, merge_lines
from ledgerbook.operators.validate import clean_lines
from ledgerbook.schemas import ACCOUNTS, CHART, TableSpec

T0 = dt.datetime(2018, 1, 1, 10, 0)


def test_chunks_have_expected_counts_and_rejoin(spark):
    texts = [(1, None), (2, ""), (3, "a"), (4, "b" * 4000), (5, "c" * 4001), (6, "é" * 8001), (7, " x \n y ")]
    df = spark.createDataFrame(texts, "id long, text string")
    chunks = chunk_text(df, "text", 4000, keep=("id",))
    counts = {r["id"]: r["n"] for r in chunks.groupBy("id").count().withColumnRenamed("count", "n").collect()}
    assert counts == {3: 1, 4: 1, 5: 2, 6: 3, 7: 1}
    rows = sorted(chunks.collect(), key=lambda r: (r["id"], r["chunk_no"]))
    rebuilt = {}
    for r in rows:
        assert len(r["chunk"]) <= 4000
        rebuilt[r["id"]] = rebuilt.get(r["id"], "") + r["chunk"]
    for i, t in texts:
        if t:
            assert rebuilt[i] == t


def test_upsert_keeps_first_value_of_insert_only_column(spark):
    spec = TableSpec(name="t", columns=(("k", ACCOUNTS.columns[2][1]), ("a", CHART.columns[0][1]), ("b", CHART.columns[0][1])),
                     key=("k",), keep_first=("b",))
    lines = spark.createDataFrame(
        [(1, "x", "p", "f1", 1, T0), (1, None, "q", "f1", 2, T0), (2, "y", "r", "f1", 3, T0)],
        "k long, a string, b string, file_name string, row_no int, file_ts timestamp",
    )
    merged = merge_lines(lines, spec).select("k", "a", "b")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, None, "p"), (2, "y", "r")]


def test_merge_is_order_independent_and_idempotent(spark):
    spec = TableSpec(name="t", columns=(("k", ACCOUNTS.columns[2][1]), ("a", CHART.columns[0][1])), key=("k",))
    schema = "k long, a string, file_name string, row_no int, file_ts timestamp"
    early = spark.createDataFrame([(1, "old", "f1", 1, T0), (2, "two", "f1", 2, T0)], schema)
    late = spark.createDataFrame([(1, "new", "f2", 1, T0 + dt.timedelta(days=1))], schema)
    # late file first, then the early one, then the early one replayed
    step1 = merge_lines(late, spec)
    step2 = merge_into(step1, early, spec)
    step3 = merge_into(step2, early, spec)
    want = sorted(tuple(r) for r in merge_lines(early.unionByName(late), spec).select("k", "a").collect())
    assert sorted(tuple(r) for r in step3.select("k", "a").collect()) == want == [(1, "new"), (2, "two")]


def test_account_line_checks(spark):
    # Made-up account lines for the test, with odd values.
    rows = [
        (dt.date(2018, 1, 1), dt.date(2018, 1, 31), 1, " 40702810000000000001 ", "A", 643, "643"),
        (dt.date(2018, 1, 1), dt.date(2018, 1, 31), 2, "407028100000000000012", "A", 643, "643"),  # too long
        (dt.date(2018, 1, 1), dt.date(2018, 1, 31), 3, "40702810000000000003", "  ", 643, "643"),  # blank type
        (dt.date(2018, 1, 1), None, None, "40702810000000000004", "P", None, "810"),
    ]
    df = spark.createDataFrame(
        [(*r, "f", i, T0) for i, r in enumerate(rows, 1)],
        "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, char_type string, "
        "currency_rk long, currency_code string, file_name string, row_no int, file_ts timestamp",
    )
    got = {r["row_no"]: (r["account_number"], r["reasons"]) for r in clean_lines(df, ACCOUNTS).collect()}
    assert got[1] == ("40702810000000000001", [])
    assert got[2][1] == ["width:account_number"]
    assert got[3][1] == ["null:char_type"]
    assert got[4][1] == ["null:account_rk", "null:currency_rk", "null:data_actual_end_date"]


def test_chart_strips_stray_commas_and_keeps_inner_ones(spark):
    row = ["А", "n", 1, "s", "ss", 101, "l1", 10101, " Name, with comma  ", "П", 0, 0, 0, 0, 0, 0, 0, "",
           dt.date(2008, 1, 1), dt.date(2050, 12, 31), 0, "", "", "", "", "", "", ",,"]
    cols = ", ".join(f"{c} {t.simpleString()}" for c, t in CHART.columns)
    df = spark.createDataFrame([(*row, "f", 1, T0)], cols + ", file_name string, row_no int, file_ts timestamp")
    r = clean_lines(df, CHART).collect()[0]
    assert r["ledger_account_name"] == "Name, with comma"
    assert r["is_correct"] is None and r["pair_account"] is None
    assert r["reasons"] == []


def test_two_date_formats(spark):
    df = spark.createDataFrame([(" 31.01.2018",), ("2018-01-31",), ("",), ("31/01/2018",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date_text(F.col("s"))).collect()]
    assert got == [dt.date(2018, 1, 31), dt.date(2018, 1, 31), None, None, None]


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(Dec("40.5"),), (Dec("1.5"),), (Dec("-2.5"),), (Dec("2.4999"),)], "x decimal(19,4)")
    assert [r[0] for r in df.select(round_half_even_int(F.col("x"))).collect()] == [40, 2, -2, 2]


def test_round_out_of_int_range_fails(spark):
    df = spark.createDataFrame([(Dec("3000000000.5"),)], "x decimal(19,4)")
    with pytest.raises(Exception):
        df.select(round_half_even_int(F.col("x"))).collect()


def test_month_ends_in_range():
    assert month_ends_in_range(dt.date(2018, 1, 15), dt.date(2018, 3, 10)) == [
        (dt.date(2018, 1, 1), dt.date(2018, 1, 31)),
        (dt.date(2018, 2, 1), dt.date(2018, 2, 28)),
        (dt.date(2018, 3, 1), dt.date(2018, 3, 10)),
    ]


def test_lines_are_dealt_by_key_before_they_are_aggregated(spark):
    spec = TableSpec(name="t", columns=(("k", ACCOUNTS.columns[2][1]), ("a", CHART.columns[0][1])), key=("k",))
    lines = spark.createDataFrame([(1, "x", "f1", 1, T0)], "k long, a string, file_name string, row_no int, file_ts timestamp")
    for merged in (merge_lines(lines, spec), merge_into(None, lines, spec, F.broadcast(line_files(lines)))):
        plan = merged.select("k", "a")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate [k") < plan.index("RepartitionByExpression [k")
