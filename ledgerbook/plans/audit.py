"""Audit records: the messages a mart refresh writes, and load statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerbook.operators.chunking import MESSAGE_PIECE, chunk_text

# Message severities of the procedure log.
NOTICE, WARNING, ERROR, DEBUG = 1, 2, 3, 4

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("message_type", T.IntegerType()),
])


def refresh_messages(day: dt.date, row_count: int | None) -> list[tuple[int, str, int]]:
    """The four records of one refresh run for report day ``day``: begin,
    delete, insert and end with the row count (left out while unknown)."""
    d = day.isoformat()
    msgs = [
        (1, f"[BEGIN] fill(i_OnDate => date '{d}');", NOTICE),
        (2, f"delete on_date = {d}", NOTICE),
        (3, "insert", NOTICE),
    ]
    if row_count is not None:
        msgs.append((4, f"[END] inserted {int(row_count)} rows.", NOTICE))
    return msgs


def messages_frame(spark: SparkSession, msgs: list[tuple[int, str, int]]) -> DataFrame:
    return spark.createDataFrame(msgs, MESSAGE_SCHEMA)


def log_records(messages: DataFrame, run_id: str, size: int = MESSAGE_PIECE) -> DataFrame:
    """Message rows as the log stores them: pieces of at most ``size``
    characters, stamped with the event time and the session's user."""
    pieces = chunk_text(messages, "message", size, keep=("seq", "message_type"))
    return pieces.select(
        F.lit(run_id).alias("run_id"),
        F.col("seq").cast("int").alias("seq"),
        "chunk_no",
        F.current_timestamp().alias("date_time"),
        F.col("chunk").alias("message"),
        F.col("message_type").cast("int").alias("message_type"),
        F.current_user().alias("usename"),
        F.lit(messages.sparkSession.sparkContext.appName).alias("application_name"),
    )
