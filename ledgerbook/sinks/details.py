"""Detail tables in the warehouse: reading them, and applying checked lines to them.

Lines are staged once. The counts for the log, the quarantine and the merge all
read that copy, never the extract. A table that is partitioned by a period only
has the periods merged and rewritten that the lines touch.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.operators.merge import merge_into
from ledgerbook.schemas import EXTRACTS, LANDING_COLUMNS, LOADED_FILES_SCHEMA, TableSpec
from ledgerbook.workspace import Warehouse, path_exists

ORDER_STRUCT = T.StructType([
    T.StructField("file_ts", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("line", T.StringType()),
])


#: A period is merged and written in parts of about this many rows.
ROWS_PER_PART = 1_000_000


@dataclass(frozen=True)
class Applied:
    """What applying lines did: lines read and rejected, keys inserted and updated."""

    read: int
    rejected: int
    inserted: int
    updated: int


def stored_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(c, t) for c, t in spec.columns]
        + [T.StructField("_first", ORDER_STRUCT), T.StructField("_last", ORDER_STRUCT)]
    )


def period(spec: TableSpec) -> Column:
    """The period of a row in a partitioned table: a day, or the first day of a month."""
    return F.trunc(spec.month_of, "month") if spec.month_of else F.col(spec.partition_by)


def read_detail(wh: Warehouse, table: str, periods: list[dt.date] | None = None) -> DataFrame:
    """A stored detail table with its line orders (empty if never loaded), or only some of its periods."""
    spec = EXTRACTS[table]
    schema = stored_schema(spec)
    if spec.month_of:
        schema = T.StructType([*schema.fields, T.StructField(spec.partition_by, T.DateType())])
    rows = wh.read("ds", table, schema)
    if periods is not None:
        rows = rows.where(F.col(spec.partition_by).isin(periods))
    return rows.select(*stored_schema(spec).names)


def rows_by_period(rows: DataFrame, spec: TableSpec) -> Counter:
    """How many rows each period has (bounded by the calendar)."""
    return Counter(dict(map(tuple, rows.groupBy(period(spec)).count().collect())))


def merge_accepted(wh: Warehouse, table: str, lines: DataFrame) -> tuple[int, int]:
    """Merge accepted lines into a detail table; returns the keys inserted and updated."""
    spec, stored, periods, parts = EXTRACTS[table], None, None, None
    exists = path_exists(wh.spark, wh.table_path("ds", table))
    if spec.partition_by:
        sizes = rows_by_period(lines, spec)
        periods = sorted(sizes)
        if exists and not periods:
            return 0, 0
    if exists:
        stored = read_detail(wh, table, periods)
    if periods:
        if exists:
            sizes += rows_by_period(stored, spec)
        parts = ceil(max(sizes.values()) / ROWS_PER_PART)
    changes = Observation()
    merged = merge_into(stored, lines, spec, parts=parts).observe(
        changes, F.count_if("_inserted").alias("inserted"), F.count_if("_updated").alias("updated"))
    rows = merged.select(*stored_schema(spec).names)
    if spec.month_of:
        rows = rows.withColumn(spec.partition_by, period(spec))
    if periods:
        wh.replace_periods("ds", table, rows, spec.partition_by, periods, gathered=True)
    else:
        wh.overwrite("ds", table, rows, spec.partition_by)
    return changes.get["inserted"], changes.get["updated"]


def rejected_lines(checked: DataFrame, table: str) -> DataFrame:
    """Rejected lines with their text and reasons, copies of one line once."""
    rejects = checked.where(~F.col("_ok")).select(F.lit(table).alias("table_name"), *QUARANTINE_SCHEMA.names[1:])
    return rejects.dropDuplicates(["file_name", "row_no", "line"])


def apply_lines(wh: Warehouse, table: str, checked: DataFrame, sizes: DataFrame | None = None, batch: int | None = None) -> Applied:
    """Bring a detail table, its quarantine and the log of its files up to date with checked lines.

    ``checked`` is computed once. Lines that were quarantined from the same files
    before are replaced. ``sizes`` holds (file_name, size) of the files. A stream
    gives the number of its batch, so that a batch that runs again replaces its
    own records. Files are logged last: a load that fails is done again."""
    checked = wh.stage(checked.withColumn("line", F.when(~F.col("_ok"), F.col("line"))))  # only rejects need their text
    rejects = rejected_lines(checked, table)
    lines = checked.where("_ok").select(*EXTRACTS[table].column_names, *LANDING_COLUMNS)
    inserted, updated = merge_accepted(wh, table, lines)
    files = checked.groupBy("file_name").agg(
        F.min("file_ts").alias("file_ts"), F.count("*").alias("rows_read"), F.count_if(~F.col("_ok")).alias("rows_rejected"))
    if batch is None:
        before = wh.read("quarantine", table, QUARANTINE_SCHEMA)
        wh.overwrite("quarantine", table, before.join(files, "file_name", "left_anti").select(*QUARANTINE_SCHEMA.names).unionByName(rejects))
    else:
        rejects.write.mode("overwrite").parquet(f"{wh.table_path('quarantine', table)}/batch_id={batch}")
    if sizes is None:
        files = files.withColumn("size", F.lit(None).cast("long"))
    else:  # a file without lines is logged too
        files = sizes.join(files.drop("file_ts"), "file_name", "left").na.fill(0, ["rows_read", "rows_rejected"])
    counts = Observation()
    files = files.withColumns({"run_id": F.lit(wh.run_id), "loaded": F.current_timestamp()}).select(*LOADED_FILES_SCHEMA.names)
    files = files.observe(counts, F.sum("rows_read").alias("read"), F.sum("rows_rejected").alias("rejected"))
    if batch is None:
        wh.append("files", table, files)
    else:
        files.write.mode("overwrite").parquet(f"{wh.table_path('files', table)}/batch_id={batch}")
    wh.release_staging()
    return Applied(counts.get["read"] or 0, counts.get["rejected"] or 0, inserted, updated)


def loaded_files(wh: Warehouse, table: str) -> DataFrame:
    """Every file that loads of a table have read, once per load."""
    return wh.read("files", table, LOADED_FILES_SCHEMA).select(*LOADED_FILES_SCHEMA.names)
