"""Keyed merge of extract lines: the latest line of a key wins.

Lines are ordered by ``(file_ts, file_name, row_no)``. A merged detail row
keeps the order of the line it took its values from (``_last``) and, for
columns that keep their first loaded value, the order of that first line
(``_first``). Merging stored rows with new lines therefore gives the same
table as merging all lines at once, in any arrival order, and replaying a
batch changes nothing.

Both merges deal the lines by key first and aggregate afterwards. Few lines share
a key, so aggregating what a task has read would hold nearly all of it and spill,
only to pass on as many rows. :func:`merge_lines` compares orders as they are and
needs nothing but the lines. :func:`merge_into`, which the loads use, numbers the
files first. File and line number then fit one ``long``, and for tables of
numbers and dates the aggregate hashes instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.operators.broadcast import broadcast_if_small
from ledgerbook.operators.spread import PART, dealt, dealt_by_period, month_number
from ledgerbook.schemas import LINE_ORDER, TableSpec

ORDER_FIELDS = LINE_ORDER


def line_order() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def as_merge_input(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Attach first- and last-line order structs to raw accepted lines."""
    order = line_order()
    return lines.select(
        *spec.column_names,
        order.alias("_first"),
        order.alias("_last"),
    )


def merge_latest(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge rows that carry ``_first``/``_last`` orders to one row per key."""
    last_cols = [c for c in spec.value_columns if c not in spec.keep_first]
    aggs = [
        F.max_by(F.struct(*[F.col(c) for c in last_cols], F.col("_last").alias("_o")), "_last").alias("_l"),
        F.min("_first").alias("_first"),
    ]
    if spec.keep_first:
        aggs.append(
            F.min_by(F.struct(*[F.col(c) for c in spec.keep_first]), "_first").alias("_k")
        )
    merged = rows.groupBy(*spec.key).agg(*aggs)
    out = []
    for c in spec.column_names:
        if c in spec.key:
            out.append(F.col(c))
        elif c in spec.keep_first:
            out.append(F.col(f"_k.{c}").alias(c))
        else:
            out.append(F.col(f"_l.{c}").alias(c))
    return merged.select(*out, F.col("_first"), F.col("_l._o").alias("_last"))


def by_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows dealt by key. Tables with periods grow with the data, the others stay small."""
    return dealt(rows, *spec.key) if spec.partition_by else rows.repartition(*spec.key)


def merge_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted raw lines to one row per key."""
    return merge_latest(as_merge_input(by_key(lines, spec), spec), spec)


def line_files(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(file_ts, file_name, file_no): the files that lines and stored rows come from,
    numbered in the order the load applies them."""
    names = lines.select("file_ts", "file_name")
    for order in ("_first", "_last") if stored is not None else ():
        names = names.union(stored.select(f"{order}.file_ts", f"{order}.file_name"))
    # One row per file, so a single ordered partition is cheap.
    order = Window.orderBy("file_ts", "file_name")
    return names.distinct().withColumn("file_no", F.row_number().over(order).cast("long"))


def _placed(rows: DataFrame, files: DataFrame, name: str, order: Column, newer: int) -> DataFrame:
    """Add ``name``: file number, line number and ``newer`` in one long. ``newer`` decides between two texts of one line."""
    numbers = files.select(F.struct("file_ts", "file_name").alias("_file"), "file_no")
    joined = rows.withColumn("_o", order).join(numbers, F.struct("_o.file_ts", "_o.file_name") == F.col("_file"))
    place = F.shiftleft("file_no", 32) + F.shiftleft(F.col("_o.row_no").cast("long"), 1) + F.lit(newer)
    return joined.withColumn(name, place).drop("_o", "_file", "file_no")


def _named(rows: DataFrame, files: DataFrame, name: str, place: str) -> DataFrame:
    """Replace a packed order by the struct it stands for."""
    numbers = files.select(F.col("file_no").alias("_no"), "file_ts", "file_name")
    joined = rows.join(numbers, F.shiftright(place, 32) == F.col("_no"))
    line = F.shiftright(F.col(place).bitwiseAND(F.lit((1 << 32) - 1)), 1).cast("int")
    return joined.withColumn(name, F.struct("file_ts", "file_name", line.alias("row_no"))).drop("_no", "file_ts", "file_name", place)


def period_number(spec: TableSpec) -> Column:
    """A count of the periods of a partitioned table: days or months."""
    return month_number(F.col(spec.month_of)) if spec.month_of else F.unix_date(spec.partition_by)


def merge_into(stored: DataFrame | None, lines: DataFrame, spec: TableSpec, files: DataFrame | None = None,
               parts: int | None = None) -> DataFrame:
    """Merge new accepted lines into stored detail rows (with orders).

    A line that was edited since it was stored replaces its own earlier text.
    Adds ``_inserted`` (the key is new) and ``_updated`` (a later line or text
    replaced a value of the key). ``files`` are those of :func:`line_files`. With
    ``parts``, the rows come dealt by period, each in so many parts, ready to be written."""
    files = broadcast_if_small(line_files(lines, stored) if files is None else files)
    names, values = spec.column_names, F.xxhash64(*spec.value_columns)
    new = _placed(lines, files, "_l", line_order(), 1).withColumn("_f", F.col("_l") - 1)
    rows = new.select(*names, "_f", "_l", F.lit(False).alias("_is_old"))
    if stored is not None:
        old = _placed(_placed(stored, files, "_l", F.col("_last"), 0), files, "_f", F.col("_first"), 1)
        rows = rows.unionByName(old.select(*names, "_f", "_l", F.lit(True).alias("_is_old")))
    together = dealt_by_period(rows, period_number(spec), parts, *spec.key) if parts else by_key(rows, spec)
    merged = together.groupBy(*spec.key, *([PART] if parts else [])).agg(
        *[F.min_by(c, "_f").alias(c) if c in spec.keep_first else F.max_by(c, "_l").alias(c) for c in spec.value_columns],
        F.min("_f").alias("_f"), F.max("_l").alias("_l"),
        F.max(F.when(F.col("_is_old"), F.col("_l"))).alias("_old"), F.max(F.when(F.col("_is_old"), values)).alias("_hash"),
    )
    line = lambda place: F.shiftright(place, 1)
    inserted = F.col("_old").isNull()
    flagged = merged.withColumns({
        "_inserted": inserted,
        "_updated": F.when(inserted, line("_f") != line("_l")).otherwise((line("_old") != line("_l")) | (F.col("_hash") != values)),
    })
    flagged = _named(_named(flagged, files, "_first", "_f"), files, "_last", "_l")
    return flagged.select(*names, "_first", "_last", "_inserted", "_updated")
