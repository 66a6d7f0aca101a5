"""Helpers that several text operators share: words, staged tables, components."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.workspace import checkpoint_root

#: White space between words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order. A null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later jobs then start from files that every executor can read, so a lost
    executor never costs more than its own tasks."""
    path = f"{checkpoint_root(df.sparkSession)}/text-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``a``-``b``: (node, component).

    ``component`` is the smallest node that can be reached. Each pass links the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones (large-star and small-star); the number of passes grows with the
    logarithm of the longest chain. Only a count and a checksum reach the
    driver. A node without links has no row; a link of a node to itself or with
    a null end is ignored."""
    edges = staged(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = seen
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        # every link now points from the larger node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
        edges = staged(small.where("a <> b").distinct())
