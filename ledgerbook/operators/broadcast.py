"""Broadcasting a join side only when its size is proven small.

Spark's own choice rests on size estimates, which are unreliable after joins
and unknown for locally built frames. Here a side is counted first, with a
limit so that counting a large side stops early, and broadcast only when it
holds at most ``max_rows`` rows. Otherwise the join is left to Spark (a
sort-merge join, with adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS_CONF = "spark.ledgerbook.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def broadcast_max_rows(df: DataFrame) -> int:
    v = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(v) if v else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``."""
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (for example a
    calendar of the requested months built on the driver)."""
    return F.broadcast(df)
