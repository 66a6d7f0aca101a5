"""Load jobs: landed extract lines into the typed, keyed detail layer.

Each table load cleans and validates its lines, quarantines the rejects with
their text and reasons, merges the accepted lines with the rows already stored
(the latest line of a key wins; a key once loaded is never deleted), and logs
what it did, per table and per file. Extracts are read once per load. Rerunning
a load on the same input leaves every table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.plans.detail import Ledger
from ledgerbook.schemas import EXTRACTS, LOAD_LOG_SCHEMA
from ledgerbook.sinks.details import apply_lines, loaded_files, read_detail
from ledgerbook.sources.csv_extract import checked_lines, read_extract_lines, typed_lines
from ledgerbook.sources.extract_files import find_files
from ledgerbook.sources.landing import extract_files
from ledgerbook.workspace import Warehouse, path_exists, side_by_side

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
])


def _log_records(wh: Warehouse, entries) -> None:
    """Append load-log records, one per (summary row, start, end, what was applied), in one write."""
    rec = wh.spark.createDataFrame(
        [(wh.run_id, table, None, started, finished, "loaded", done.read, done.rejected, done.inserted, done.updated)
         for (table, *_), started, finished, done in entries],
        LOAD_LOG_SCHEMA,
    )
    wh.append("logs", "load_log", rec)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def load_table(ledger: Ledger, wh: Warehouse, table: str) -> tuple[DataFrame, DataFrame]:
    """Load one extract and log it; returns (detail rows, one-row summary)."""
    detail, *record = _load(ledger, wh, table)
    _log_records(wh, [record])
    return detail, wh.spark.createDataFrame([record[0]], SUMMARY_SCHEMA)


def _load(ledger: Ledger, wh: Warehouse, table: str, sizes: DataFrame | None = None):
    """Load one extract without logging; returns (detail rows, summary row,
    start time, end time, what was applied)."""
    started = _now()
    done = apply_lines(wh, table, ledger.checked(table), sizes)
    detail = read_detail(wh, table)
    return detail, (table, done.read, done.rejected, detail.count()), started, _now(), done


def _load_one(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    ledger = Ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    detail, _ = load_table(ledger, wh, table)
    return detail.select(*EXTRACTS[table].column_names)


def load_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Posting lines into the postings detail table: one row per (day, credit
    account, debit account), amounts from the latest line, NULLs included."""
    return _load_one(spark, input_dir, "ft_posting_f")


def load_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-end balance lines into the balance detail table; text dates are
    read as ISO or day-first dotted dates."""
    return _load_one(spark, input_dir, "ft_balance_f")


def load_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Account version lines into the versioned account table, enforcing
    NOT NULL columns and text widths."""
    return _load_one(spark, input_dir, "md_account_d")


def load_currencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Currency version lines into the currency table; padded codes are
    trimmed and blank codes become NULL."""
    return _load_one(spark, input_dir, "md_currency_d")


def load_exchange_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exchange-rate intervals into the rate table; the latest correction of
    an interval wins, gaps and overlaps stay."""
    return _load_one(spark, input_dir, "md_exchange_rate_d")


def load_ledger_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    """The chart of ledger accounts; stray commas are stripped, and the name,
    loan flag and maximum term keep their first loaded value."""
    return _load_one(spark, input_dir, "md_ledger_account_s")


def load_all(ledger: Ledger, wh: Warehouse, parallel: bool = True) -> DataFrame:
    """Load all six extracts; returns the per-table summary. Fails when a
    table has no input lines.

    The six loads are independent, so they are submitted concurrently from a
    small thread pool and Spark runs their jobs side by side. Each load gets
    its own warehouse handle (same folder and run id) so that releasing one
    table's staging never touches another's."""
    def one(table: str):
        return _load(ledger, wh.handle(), table)[1:]

    results = side_by_side(one, list(EXTRACTS), parallel)
    # Concurrent appends to one folder would collide, so the six load-log
    # records are written together once every load has finished.
    _log_records(wh, results)
    rows = [r[0] for r in results]
    if empty := [table for table, read, *_ in rows if not read]:
        raise ValueError(f"no input lines for: {', '.join(empty)}")
    return ledger.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def load_detail_layer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all six ledger extracts into the detail layer in one go, with
    rejects quarantined and one load-log record per table; returns
    rows_read, rows_rejected and rows_loaded per table."""
    return load_all(Ledger(spark, input_dir), Warehouse.for_input(spark, input_dir))


def stored_ledger(ledger: Ledger, wh: Warehouse) -> Ledger:
    """A ledger whose detail tables are the ones stored in the warehouse."""
    return ledger.with_details({t: read_detail(wh, t) for t in EXTRACTS})


def open_ledger(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> Ledger:
    """The ledger of an input folder: the stored detail tables if all six have
    been loaded, else what the landed lines give."""
    ledger, wh = Ledger(spark, input_dir), wh or Warehouse.for_input(spark, input_dir)
    loaded = all(path_exists(spark, wh.table_path("ds", t)) for t in EXTRACTS)
    return stored_ledger(ledger, wh) if loaded else ledger


class CsvLedger(Ledger):
    """A ledger whose extracts are CSV files; ``paths`` names those of each table."""

    def __init__(self, spark: SparkSession, folder: str, paths: dict[str, list[str]]):
        super().__init__(spark, folder)
        self.paths = paths

    def csv_lines(self, table: str) -> DataFrame:
        return read_extract_lines(self.spark, self.paths[table], table)

    def lines(self, table: str) -> DataFrame:
        return typed_lines(self.csv_lines(table), self.spec(table))

    def checked(self, table: str) -> DataFrame:
        return checked_lines(self.csv_lines(table), self.spec(table))


def changed_files(wh: Warehouse, found: DataFrame) -> DataFrame:
    """The files of ``found`` that are new, or whose time or size differs from when they were last loaded."""
    known = None
    for table in EXTRACTS:
        files = loaded_files(wh, table).groupBy("file_name").agg(F.max_by(F.struct("file_ts", "size"), "loaded").alias("was"))
        known = files if known is None else known.unionByName(files)
    joined = found.join(known, "file_name", "left")
    same = (F.col("was.file_ts") == F.col("file_ts")) & (F.col("was.size") == F.col("size"))
    return joined.where(~F.coalesce(same, F.lit(False))).drop("was")


def load_csv_folder(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> Ledger:
    """Load a folder of CSV extract files into the detail layer; returns the stored ledger.

    Only files that are new or were edited since the last load are read. An
    edited line replaces its own earlier text, while later lines of its key
    still win; after an edit that changes a key, the old key stays. Lines that
    can't be loaded are quarantined with their text and reasons. A table without
    files fails the load by name before anything is written."""
    wh = wh or Warehouse.for_input(spark, folder)
    found = wh.handle().stage(changed_files(wh, find_files(spark, folder)))
    # The driver lists the files of every scan anyway; these are their names.
    paths = {r["table_name"]: r["paths"] for r in found.groupBy("table_name").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()}
    ledger = CsvLedger(spark, folder, paths)

    def one(table: str):
        sizes = found.where(F.col("table_name") == table).select("file_name", "file_ts", "size")
        return _load(ledger, wh.handle(), table, sizes)[1:]

    if paths:
        _log_records(wh, side_by_side(one, list(paths)))
    return stored_ledger(ledger, wh)


# ------------------------------------------------------------------ reports on the load

def validate_extract_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every extract line the load rejects, across the six extracts, with the
    sorted list of its failures (``null:``, ``width:`` or ``date:`` COLUMN)."""
    ledger = Ledger(spark, input_dir)
    out = None
    for table in EXTRACTS:
        r = ledger.rejected_lines(table)
        out = r if out is None else out.unionByName(r)
    return out


def discover_extract_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The extract files of each table in the order the load applies them,
    with line counts and line-number ranges. Fails for a table with no files."""
    ledger = Ledger(spark, input_dir)
    out = None
    for table in EXTRACTS:
        lines = ledger.lines(table)
        if not lines.select("file_name").limit(1).collect():
            raise ValueError(f"no extract files found for {table}")
        f = extract_files(lines, table)
        out = f if out is None else out.unionByName(f)
    return out


def file_load_stats(ledger: Ledger, table: str) -> DataFrame:
    """Per file of one extract: lines read and rejected, keys the file inserts
    (no earlier file accepted them) and updates, and repeated lines of a key
    within the file. Files apply in (file_ts, file_name) order."""
    spec = EXTRACTS[table]
    cleaned = ledger.cleaned(table)
    per_file = cleaned.groupBy("file_name").agg(
        F.min("file_ts").alias("file_ts"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~F.col("_ok"), 1)).alias("rows_rejected"),
    )
    acc = cleaned.where(F.col("_ok"))
    # Distinct lines of a key within a file (copies of one line count once).
    key_file = acc.groupBy(*spec.key, "file_name").agg(
        F.min("file_ts").alias("file_ts"),
        F.countDistinct("row_no").alias("lines"),
    )
    w = Window.partitionBy(*spec.key)
    first = F.min(F.struct("file_ts", "file_name")).over(w)
    marked = key_file.withColumn(
        "inserted", first == F.struct(F.col("file_ts"), F.col("file_name"))
    )
    per_file_keys = marked.groupBy("file_name").agg(
        F.count(F.when(F.col("inserted"), 1)).alias("keys_inserted"),
        F.count(F.when(~F.col("inserted"), 1)).alias("keys_updated"),
        F.sum(F.col("lines") - 1).alias("repeats_in_file"),
    )
    return per_file.join(per_file_keys, "file_name", "left").select(
        F.lit(table).alias("table_name"),
        "file_name", "file_ts", "rows_read", "rows_rejected",
        F.coalesce("keys_inserted", F.lit(0)).cast("long").alias("keys_inserted"),
        F.coalesce("keys_updated", F.lit(0)).cast("long").alias("keys_updated"),
        F.coalesce("repeats_in_file", F.lit(0)).cast("long").alias("repeats_in_file"),
    )


def load_audit_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per extract file: lines read and rejected, keys inserted and updated,
    and repeats within the file; also appended to the load log."""
    ledger = Ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    started = _now()
    out = None
    for table in EXTRACTS:
        s = file_load_stats(ledger, table)
        out = s if out is None else out.unionByName(s)
    staged = wh.stage(out)
    wh.append("logs", "load_log", staged.select(
        F.lit(wh.run_id).alias("run_id"), "table_name", "file_name",
        F.lit(started).alias("started"),
        F.current_timestamp().alias("finished"), F.lit("file").alias("status"),
        "rows_read", "rows_rejected", "keys_inserted", "keys_updated",
    ))
    return staged


def scheduled_full_reload(spark: SparkSession, input_dir: str, interval_seconds: float = 60.0,
                          runs: int = 1) -> DataFrame:
    """Re-read every extract file and re-merge all of it, ``runs`` times,
    ``interval_seconds`` apart (the load's one-minute schedule). A full
    re-read picks up files edited in place, which a file stream would not.
    Returns the summary of the last run with its time."""
    import time

    ledger = Ledger(spark, input_dir)
    wh = Warehouse.for_input(spark, input_dir)
    summary = None
    for i in range(max(1, int(runs))):
        if i:
            time.sleep(interval_seconds)
        summary = load_all(ledger, wh)
    return summary.withColumn("reloaded_at", F.current_timestamp())
