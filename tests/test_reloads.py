"""Loads that follow other loads: corrections, time zones, changed files, failed writes."""

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest

from ledgerbook.jobs import load, marts
from ledgerbook.plans.detail import Ledger
from ledgerbook.workspace import Warehouse


@pytest.fixture
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def replace_lines(spark, source, folder, table, changed):
    """A copy of a landed table in ``folder`` with rows that the test makes up added."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    rows.unionByName(changed(rows)).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Moscow", "America/New_York"], indirect=True)
@pytest.mark.parametrize("table, column", [("md_exchange_rate_d", "reduced_cource"), ("md_ledger_account_s", "section_name")])
def test_correction_wins_on_reload(spark, tiny_dir, tmp_path, zone, table, column):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.load_table(Ledger(spark, tiny_dir), wh, table)
    value = "7.5" if "rate" in table else "'made up'"

    def corrected(rows):  # one minute after the latest file
        late = rows.agg({"file_ts": "max"}).first()[0] + dt.timedelta(minutes=1)
        return rows.selectExpr(*[
            f"cast({value} as {rows.schema[c].dataType.simpleString()}) {c}" if c == column
            else f"timestamp_ntz'{late}' file_ts" if c == "file_ts" else "'made_up' file_name" if c == "file_name" else c
            for c in rows.columns])

    replace_lines(spark, tiny_dir, tmp_path, table, corrected)
    detail, _ = load.load_table(Ledger(spark, str(tmp_path)), wh, table)
    assert [r[0] for r in detail.select(column).distinct().collect()] == [7.5 if "rate" in table else "made up"]
    log = wh.spark.read.parquet(wh.table_path("logs", "load_log")).orderBy("started").collect()
    assert log[0]["keys_inserted"] == log[1]["keys_updated"] == detail.count() and log[1]["keys_inserted"] == 0


def test_failed_write_leaves_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    ten = spark.range(10)
    wh.overwrite("ds", "t", ten)
    with pytest.raises(Exception):
        wh.overwrite("ds", "t", ten.selectExpr("id + assert_true(id < 5, 'made to fail') id"))
    assert wh.read("ds", "t", ten.schema).count() == 10
    wh.overwrite("ds", "t", wh.read("ds", "t", ten.schema).where("id < 3"))
    assert wh.read("ds", "t", ten.schema).count() == 3


def test_marts_read_the_stored_detail_layer(spark, tiny_dir, tmp_path):
    before, day = spark.conf.get("spark.ledgerbook.warehouse"), dt.date(2018, 1, 15)
    spark.conf.set("spark.ledgerbook.warehouse", str(tmp_path))

    def merges():
        turnover = marts.compute_turnover(marts.opened(spark, tiny_dir)[0], day, day)
        return "max_by" in turnover._jdf.queryExecution().optimizedPlan().toString()

    try:
        assert merges()
        landed = sorted(marts.fill_account_turnover(spark, tiny_dir, day).collect())
        load.load_detail_layer(spark, tiny_dir)
        assert not merges()
        assert sorted(marts.fill_account_turnover(spark, tiny_dir, day).collect()) == landed
    finally:
        spark.conf.set("spark.ledgerbook.warehouse", before)
