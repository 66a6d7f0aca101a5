"""Splitting long text into ordered, fixed-size pieces.

The message log stores at most 4,000 characters per row, so a longer message
becomes several rows. The split is a generator expression (``posexplode`` of
the piece start positions), evaluated per row inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_PIECE = 4000


def chunk_text(df: DataFrame, column: str, size: int = MESSAGE_PIECE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: ``chunk_no`` from 1 and ``chunk`` holding characters
    ((k-1)*size+1 .. k*size). NULL or empty text gives no row; pieces joined in
    order give the text back exactly."""
    if size < 1:
        raise ValueError("size must be positive")
    text = F.col(column)
    n = F.char_length(text)
    nonempty = df.where(text.isNotNull() & (n > 0))
    starts = F.sequence(F.lit(1), F.char_length(F.col(column)), F.lit(size))
    exploded = nonempty.select(*keep, column, F.posexplode(starts).alias("_pos", "_start"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("chunk_no"),
        F.expr(f"substring({column}, _start, {int(size)})").alias("chunk"),
    )
