"""Loading one folder of CSV extract files, again and again. All extract lines are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as Dec

import pytest

from ledgerbook.jobs.load import load_csv_folder
from ledgerbook.operators.merge import merge_into
from ledgerbook.plans.detail import Ledger
from ledgerbook.schemas import CHART, EXTRACTS, POSTINGS
from ledgerbook.sinks.details import QUARANTINE_SCHEMA, loaded_files
from ledgerbook.workspace import Warehouse

CHART_LINE = "А;n;1;s;ss;101;l;10101;Cash;А;0;0;0;0;0;0;0;;2008-01-01;2050-12-31;0;;;;;;;,,"
FILES = {
    "ft_balance_f.csv": ["31.12.2017;1;643;10.5000", "2017-12-31;2;643;1.0000", "2017-12-31;2;643"],
    "md_account_d.csv": ["2018-01-01;2018-01-31;1;10101810000000000001;A;643;643", "2018-02-01;2018-02-28;1;10101810000000000001;A;643;643",
                         "2018-02-01;2018-02-28;2;;A;643;643"],
    "md_currency_d.csv": ["643;2000-01-01;2050-12-31;643;RUB"],
    "md_exchange_rate_d.csv": ["2018-01-01;2018-01-31;840;57.5;840"],
    "md_ledger_account_s.csv": [CHART_LINE],
    "january_ft_posting_f_a.csv": ["2018-01-02;1;2;5.0000;5.0000", "2018-01-03;1;2;;7.0000"],
}


def put(folder, name, lines, day):
    """Write an extract file that was extracted on a day of 2018."""
    table = next(t for t in EXTRACTS if t in name)
    header = "\t;" + ";".join(c.upper() for c in EXTRACTS[table].column_names) + (",,," if "ledger" in name else "")
    text = "\r\n".join([header] + [f"{i};{line}" for i, line in enumerate(lines, 1)])
    (folder / name).write_bytes(text.encode())
    at = dt.datetime(2018, 1, day, tzinfo=dt.timezone.utc).timestamp()
    os.utime(folder / name, (at, at))


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    (path / "notes.txt").write_text("not an extract")
    for name, lines in FILES.items():
        put(path, name, lines, 5)
    return path


def read_files(wh):
    """Names of the files that every run has read."""
    runs = {}
    for table in EXTRACTS:
        for r in loaded_files(wh, table).collect():
            runs.setdefault(r.run_id, set()).add(r.file_name)
    return runs


def quarantined(wh, table):
    return {(r.row_no, r.line, tuple(r.reasons)) for r in wh.read("quarantine", table, QUARANTINE_SCHEMA).collect()}


def test_flat_folder_loads_with_counts_and_rejects(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ledger = load_csv_folder(spark, str(folder), wh)
    assert sorted(ledger.postings.collect()) == sorted([
        (dt.date(2018, 1, 2), 1, 2, Dec(5), Dec(5)), (dt.date(2018, 1, 3), 1, 2, None, Dec(7))], key=lambda r: r[0])
    assert ledger.chart.first().is_correct is None and ledger.chart.count() == 1
    assert quarantined(wh, "ft_balance_f") == {(3, "3;2017-12-31;2;643", ("fields",))}
    assert quarantined(wh, "md_account_d") == {(3, "3;2018-02-01;2018-02-28;2;;A;643;643", ("null:account_number",))}
    assert not quarantined(wh, "md_ledger_account_s")  # its header is known despite the commas after it
    log = {r.table_name: (r.rows_read, r.rows_rejected, r.keys_inserted, r.keys_updated) for r in spark.read.parquet(f"{wh.root}/logs/load_log").collect()}
    assert log["ft_balance_f"] == (3, 1, 2, 0) and log["md_account_d"] == (3, 1, 2, 0) and log["ft_posting_f"] == (2, 0, 2, 0)


def test_table_without_files_fails_by_name(spark, folder, tmp_path):
    (folder / "md_currency_d.csv").rename(folder / "other.csv")
    with pytest.raises(ValueError, match="no extract files found for md_currency_d$"):
        load_csv_folder(spark, str(folder), Warehouse(spark, str(tmp_path / "wh")))
    assert not (tmp_path / "wh" / "ds").exists()


def test_reload_reads_only_new_and_edited_files(spark, folder, tmp_path):
    put(folder, "ft_posting_f_b.csv", ["2018-01-03;1;2;9.0000;9.0000"], 7)
    warehouse = lambda: Warehouse(spark, str(tmp_path / "wh"))
    load_csv_folder(spark, str(folder), warehouse())
    put(folder, "january_ft_posting_f_a.csv", ["2018-01-02;1;2;6.5000;6.5000", "2018-01-03;1;2;8.5000;8.5000"], 5)
    put(folder, "ft_posting_f_c.csv", ["2018-01-04;1;2;1.0000;1.0000", "broken"], 8)
    second, third = warehouse(), warehouse()
    ledger = load_csv_folder(spark, str(folder), second)
    want = [(2, Dec("6.5")), (3, Dec(9)), (4, Dec(1))]  # the edited line wins over itself, not over the later file
    assert sorted((r.oper_date.day, r.credit_amount) for r in ledger.postings.collect()) == want
    assert read_files(second)[second.run_id] == {"january_ft_posting_f_a.csv", "ft_posting_f_c.csv"}
    log = spark.read.parquet(f"{second.root}/logs/load_log").where(f"run_id = '{second.run_id}'").collect()
    assert [(r.table_name, r.rows_read, r.rows_rejected, r.keys_inserted, r.keys_updated) for r in log] == [("ft_posting_f", 4, 1, 1, 1)]
    put(folder, "ft_posting_f_c.csv", ["2018-01-04;1;2;1.0000;1.0000"], 9)
    assert len(quarantined(third, "ft_posting_f")) == 1
    load_csv_folder(spark, str(folder), third)
    assert read_files(third)[third.run_id] == {"ft_posting_f_c.csv"} and not quarantined(third, "ft_posting_f")
    last = warehouse()
    assert sorted((r.oper_date.day, r.credit_amount) for r in load_csv_folder(spark, str(folder), last).postings.collect()) == want
    assert last.run_id not in read_files(last)


def test_latest_version_is_read_whatever_the_times(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for n in (7, 9, 8):
        wh.overwrite("ds", "t", spark.range(n))
        for path, _, names in os.walk(tmp_path):
            for name in names:
                os.utime(os.path.join(path, name), (1e9, 1e9))
        assert wh.read("ds", "t", spark.range(1).schema).count() == n


def test_merge_hashes_postings_and_corrections_win(spark, tiny_dir):
    lines = Ledger(spark, tiny_dir).accepted_lines("ft_posting_f")
    cut = dt.datetime(2018, 1, 20)
    late, early = lines.where(lines.file_ts >= cut), lines.where(lines.file_ts < cut)
    merged = merge_into(merge_into(None, late, POSTINGS).drop("_inserted", "_updated"), early, POSTINGS)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert sorted(merged.select(*POSTINGS.column_names).collect(), key=repr) == sorted(Ledger(spark, tiny_dir).postings.collect(), key=repr)


def test_edited_first_line_keeps_first_value_columns(spark):
    line = dict(zip(CHART.column_names, [None] * 28)) | {"ledger_account": 1, "start_date": dt.date(2008, 1, 1)}
    types = ", ".join(f"{c} {t.simpleString()}" for c, t in CHART.columns) + ", file_ts timestamp_ntz, file_name string, row_no int"

    def lines(*rows):
        return spark.createDataFrame([(*(line | {"ledger_account_name": n, "section_name": n}).values(), dt.datetime(2018, 1, d), "f", 1) for n, d in rows], types)

    stored = merge_into(None, lines(("first", 1), ("second", 2)), CHART).drop("_inserted", "_updated")
    row = merge_into(stored, lines(("edited", 1)), CHART).first()
    assert (row.ledger_account_name, row.section_name, row._inserted, row._updated) == ("edited", "second", False, True)
