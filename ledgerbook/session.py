"""Spark settings the ledger jobs are designed for.

``apply_defaults`` sets each of them only where the session has no value, so
a cluster's own configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones
    # (the correspondent account), turn joins into broadcasts at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Rebalanced partitioned writes aim at files of about this size.
    "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    # Dates and extract times are compared without time-zone shifts.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "ledgerbook", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
