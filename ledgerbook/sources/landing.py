"""Landed extract tables.

Each extract table holds one row per extract line as it landed: the source
columns plus ``file_name``, ``row_no`` and ``file_ts``. Lines that agree in
``file_name`` and ``row_no`` are copies of one line delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.schemas import EXTRACTS, LANDING_COLUMNS, TableSpec


def landing_schema(spec: TableSpec) -> T.StructType:
    """Schema of a landed extract: the source columns as the source types them
    (dates of the balance extract are still text) and the landing columns."""
    fields = []
    for c, t in spec.columns:
        fields.append(T.StructField(c, T.StringType() if c in spec.date_text else t))
    fields += [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("file_ts", T.TimestampNTZType()),
    ]
    return T.StructType(fields)


def read_landed(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one landed extract table from ``input_dir``.

    Extract times have no time zone: they only order files, and must compare
    alike in every session."""
    spec = EXTRACTS[table]
    df = spark.read.parquet(f"{input_dir.rstrip('/')}/{table}.parquet")
    return df.select(*spec.column_names, *LANDING_COLUMNS).withColumn("file_ts", F.col("file_ts").cast("timestamp_ntz"))


def extract_files(lines: DataFrame, table: str) -> DataFrame:
    """The files of one extract, in the order the load applies them.

    One row per file: its extract time, line count (repeats included), first
    and last line number and its position in the apply order."""
    from pyspark.sql import Window

    files = lines.groupBy("file_name").agg(
        F.min("file_ts").alias("file_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )
    # The window below sees one row per file, a set whose size is the number of
    # files of one table, so a single ordered partition is cheap.
    order = Window.orderBy("file_ts", "file_name")
    return files.select(
        F.lit(table).alias("table_name"),
        "file_name",
        "file_ts",
        "lines",
        F.col("first_row_no").cast("int").alias("first_row_no"),
        F.col("last_row_no").cast("int").alias("last_row_no"),
        F.row_number().over(order).cast("int").alias("apply_order"),
    )
