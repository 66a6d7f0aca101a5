"""Cleaning and validation of extract lines against a table specification.

Every line gets a sorted list of reasons it cannot be loaded:
``null:COLUMN`` for a missing required value, ``width:COLUMN`` for text longer
than its declared width and ``date:COLUMN`` for date text in no known format.
Accepted lines have an empty list. All checks are column expressions, so they
run inside the scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.functions.dates import DATE_FORMATS, parse_date_text
from ledgerbook.functions.text import char_length, clean_text
from ledgerbook.schemas import LANDING_COLUMNS, TableSpec


def clean_lines(lines: DataFrame, spec: TableSpec, date_formats=DATE_FORMATS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim text, turn blanks into NULL, strip stray commas and parse date text.

    Adds ``_ok`` (the line passes every check) and ``reasons`` (the sorted
    failures). Paths that only need accepted lines filter on ``_ok``, so the
    reasons array is pruned from their plans and only built for rejects.
    The source columns come out with their declared types; ``keep`` names others that stay."""
    cols = []
    reasons = []
    failures = []
    for c, t in spec.columns:
        if c in spec.date_text:
            raw = clean_text(F.col(c))
            parsed = parse_date_text(raw, date_formats)
            cols.append(parsed.alias(c))
            reasons.append(F.when(raw.isNull(), F.lit(f"null:{c}")))
            reasons.append(F.when(raw.isNotNull() & parsed.isNull(), F.lit(f"date:{c}")))
            failures.append(parsed.isNull())
            continue
        if c in spec.text:
            v = clean_text(F.col(c), c in spec.strip_trailing_commas)
        else:
            v = F.col(c)
        cols.append(v.cast(t).alias(c))
        if c in spec.required:
            reasons.append(F.when(v.isNull(), F.lit(f"null:{c}")))
            failures.append(v.isNull())
        if c in spec.widths:
            too_wide = char_length(v) > spec.widths[c]
            reasons.append(F.when(too_wide, F.lit(f"width:{c}")))
            failures.append(F.coalesce(too_wide, F.lit(False)))
    reason_list = F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))
    ok = F.lit(True)
    for f in failures:
        ok = ok & ~f
    return lines.select(*cols, *LANDING_COLUMNS, *keep, ok.alias("_ok"), reason_list.alias("reasons"))


def checked_landed(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned lines with their text: the line number and the fields as they landed, ``;``-separated."""
    text = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("row_no", *spec.column_names)])
    return clean_lines(lines.withColumn("line", text), spec, keep=("line",))


def accepted(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("_ok")).drop("_ok", "reasons", "line")


def rejected(cleaned: DataFrame, table: str) -> DataFrame:
    """One row per rejected line: table, file, line number and reasons.

    Copies of one line are identical, so duplicates are removed by the line's
    identity only."""
    return (
        cleaned.where(~F.col("_ok"))
        .select(F.lit(table).alias("table_name"), "file_name", "row_no", "reasons")
        .dropDuplicates(["file_name", "row_no"])
    )
