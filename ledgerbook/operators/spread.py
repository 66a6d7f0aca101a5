"""Dealing rows over tasks by key, and joins on keys of which a few hold very many rows.

A shuffled join puts all rows of one key in one task. Here busy keys are found
first, from counts that every task makes of its own rows. Their rows are dealt
over several parts, and the other side's rows of these keys are repeated once
per part. Only a bounded number of keys can be busy, so they are broadcast.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerbook.operators.broadcast import broadcast_bounded

#: A key is busy if it holds more than this share of the rows that a task gets on average.
BUSY_SHARE = 1 / 16


#: A task that sorts or sums rows gets those of about this many bytes of Parquet files, which take some twenty times that in memory.
BYTES_PER_TASK = 8 << 20


def file_bytes(rows: DataFrame) -> int:
    """The size of the files behind ``rows``."""
    spark, size = rows.sparkSession, 0
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    for name in rows.inputFiles():
        file = path(spark.sparkContext._jvm.java.net.URI(name))
        size += file.getFileSystem(conf).getFileStatus(file).getLen()
    return size


def tasks_for(rows: DataFrame) -> int:
    """The session's number of shuffle partitions, or more if the files behind ``rows`` are too large for that."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(file_bytes(rows) / BYTES_PER_TASK))


def dealt(rows: DataFrame, *key: str, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt by key over ``tasks`` tasks, or as many as :func:`tasks_for` finds.

    For rows that grow with the data and are sorted or summed next. Adaptive execution
    joins shuffle partitions until they have a certain size in compressed form. Decimals
    in a sort or a sum take many times that, so that tasks would run out of memory and spill."""
    return rows.repartition(tasks or tasks_for(rows), *key)


#: Column of :func:`dealt_by_period`, which follows from the key.
PART = "_part"


def month_number(month: Column) -> Column:
    """A count of months."""
    return F.year(month) * 12 + F.month(month)


def month_parts(rows: DataFrame, days: list[dt.date]) -> int | None:
    """In how many parts to deal each month of ``days`` if rows per day are made from ``rows`` and written by day.

    Dealt by month, they needn't be shuffled again by day. That takes a file per day and part,
    so parts are no smaller than a task can hold. None for days of a single month: they may be a
    small share of the files behind ``rows``, and gathering them by day costs little."""
    months = {(d.year, d.month) for d in days}
    return max(1, ceil(file_bytes(rows) / (len(months) * BYTES_PER_TASK))) if len(months) > 1 else None


def dealt_by_period(rows: DataFrame, number: Column, parts: int, *key: str, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt by period and key at once: each period in ``parts`` parts, neighbouring ones to different tasks.

    Sums by key and :data:`PART` need no further shuffle, and neither does a write
    partitioned by period, as each task has few periods. ``number`` counts the periods."""
    part = number * parts + F.pmod(F.xxhash64(*key), F.lit(parts))
    return rows.withColumn(PART, part.cast("int")).repartitionById(tasks or tasks_for(rows), F.col(PART))


def busy_keys(rows: DataFrame, key: list[str]) -> DataFrame | None:
    """(key, parts) of the keys whose rows one task shouldn't get alone; None if there are none."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = Observation()
    counts = rows.groupBy(*key).agg(F.count("*").alias("parts")).observe(seen, F.sum("parts").alias("rows"))
    most = counts.orderBy(F.desc("parts")).limit(ceil(tasks / BUSY_SHARE)).collect()  # more can't be busy
    limit = (seen.get["rows"] or 0) * BUSY_SHARE / tasks
    busy = [(*r[:-1], ceil(r["parts"] / max(limit, 1))) for r in most if r["parts"] > max(limit, 1) and None not in tuple(r)]
    return rows.sparkSession.createDataFrame(busy, counts.schema) if busy else None


def join_spread(rows: DataFrame, other: DataFrame, key: list[str], how: str = "inner", busy: DataFrame | None = None) -> DataFrame:
    """``rows.join(other, key, how)`` for an inner or left join, with the rows of ``busy`` keys dealt over several tasks.

    A row's part follows from its values, so that a task that runs again deals alike."""
    if busy is None:
        return rows.join(other, key, how)
    busy = broadcast_bounded(busy)
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("parts")), F.lit(0))
    dealt = rows.join(busy, key, "left").withColumn("_part", part).drop("parts")
    repeated = other.join(busy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    return dealt.join(repeated.drop("parts"), [*key, "_part"], how).drop("_part")
