"""Mixing the sources of a corpus to target weights.

Every document has a fixed place in the unit interval, the hash of its id. A
source that should give a part of its words takes the documents below a
threshold; a source that should give more than it has takes all of them, and
those below the threshold once more. The threshold comes from histograms of
words by source and hash bucket: find the bucket in which the budget runs out,
split only that bucket further, and filter. No document is sorted or moved.
Thresholds are nested: a larger budget keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.common import SPACES, staged, text_or_empty

#: Digits of the hash that one histogram resolves, and the number of histograms.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACES.replace("[", "[^", 1))).cast("long")


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that each source should give: (source, source_size, weight, target).

    ``sources`` has one row per source. All sources together give ``share`` of
    their words, dealt by weight; none gives more than ``most`` times its own,
    and what it cannot give goes to the others by weight. In the order of
    source_size / weight, sources reach their limit one after the other, so
    running totals tell which ones do. That order puts one small row per source
    into one task."""
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    full = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # What a unit of weight gets if exactly the sources before this one are at
    # their limit. It grows as long as the next source is above its limit, and
    # falls after that, so the largest value is the one that holds.
    dealt = sources.withColumn("unit", (total * share - full) / rest).withColumn("unit", F.max("unit").over(every))
    limit = F.col("source_size") * F.lit(float(most))
    return dealt.select(
        "source", "source_size", "weight", F.least(limit, F.col("unit") * F.col("weight")).alias("target")
    )


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``copies`` and ``below``: how often a source gives all its
    documents, and the hash below which it gives them once more.

    Level by level, only documents in the bucket where a source's budget runs
    out are counted again, in finer buckets. After the last level the bucket
    goes in if that brings the source nearer to its target."""
    found = wanted.withColumn("copies", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "left", F.col("target") - F.col("copies") * F.col("source_size")
    ).withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        width = 1 << (BITS * (LEVELS - level))
        bucket = (F.floor(F.col("place") / width) * width).cast("long")
        edge = found.select(F.col("source").alias("of"), "below", "left")
        inside = sized if level == 1 else sized.join(
            edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("below"))
            & (F.col("place") < F.col("below") + width * (1 << BITS))
        )
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("bucket")
        running = histogram.withColumn("upto", F.sum("words").over(order)).join(
            edge, F.col("source").eqNullSafe(F.col("of"))
        )
        last = level == LEVELS
        goes_in = F.col("upto") - (F.col("words") / 2 if last else 0) <= F.col("left")
        # the first bucket that doesn't go in holds the boundary
        cut = running.groupBy("of").agg(
            F.min(F.when(~goes_in, F.col("bucket"))).alias("cut"),
            F.coalesce(F.max(F.when(goes_in, F.col("upto"))), F.lit(0)).alias("taken"),
            F.max("bucket").alias("top"),
        )
        found = staged(
            found.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
                *[c for c in found.columns if c not in ("below", "left")],
                F.coalesce("cut", F.col("top") + width, "below").cast("long").alias("below"),
                (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"),
            )
        )
    return found


def sized_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """(key, source, size, place): words of every document and its place among
    the hashes. Rows with equal keys and texts have one place and stay together."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.xxhash64(text)), 64 - BITS * LEVELS)
    return staged(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"), word_count(text_or_empty(text)).alias("size"), place.alias("place")
        )
    )


def repeating_weights(sized: DataFrame, pattern: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, source_size, weight): sources in code-point order, null last, weigh ``pattern``, repeating."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in pattern]), (rank % len(pattern) + 1).cast("int"))
    return sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)


def mixed(sized: DataFrame, share: float = 1.5) -> DataFrame:
    """Every sized document with its source's target and ``times``, how often the mix takes it.

    Null sources form one source. Sources without words take nothing and have
    target 0. Repeated rows count each; an empty table gives an empty result.
    The same documents always give the same mix."""
    found = thresholds(sized, targets(repeating_weights(sized), share))
    per_source = found.select(F.col("source").alias("of"), "source_size", "target", "copies", "below")
    # one row per source: adaptive execution broadcasts it while that is small and splits hot sources else
    joined = sized.join(per_source, F.col("source").eqNullSafe(F.col("of")))
    times = F.col("copies") + (F.col("place") < F.col("below")).cast("long")
    return joined.withColumn("times", times)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    The place of a document is computed again from its row, so texts aren't shuffled."""
    per_source = mixed(sized_documents(docs)).groupBy("of").agg(
        F.first("copies").alias("copies"), F.first("below").alias("below")
    )
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text")), 64 - BITS * LEVELS)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), place.alias("place"))
    joined = rows.join(per_source, F.col("source").eqNullSafe(F.col("of")))
    times = (F.col("copies") + (F.col("place") < F.col("below")).cast("long")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def document_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of every document go into the mix, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixed(sized_documents(docs)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
