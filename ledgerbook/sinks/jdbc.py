"""Publishing a mart to a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000) -> None:
    """Replace the content of ``table`` with ``df``: overwrite with truncate
    keeps the table's definition, and rerunning leaves the same content.
    Spark writes in parallel, one connection per partition."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
