"""Near-duplicate documents by SimHash and meet-in-the-middle search.

Two fingerprints that differ in at most 2r bits have a value between them that
differs in at most r bits from either. So every distinct fingerprint emits all
values within r bits, equal values meet in a shuffle, and whoever shares one is
linked. A value is shared by a bounded number of fingerprints, whatever the
corpus holds, and copies of a text count as one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerbook.llm.common import components, staged, text_or_empty

SEED = 42


def fingerprint(text: bytes, size: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    Shingles are ``size`` consecutive words, lower-cased in A-Z, repeats
    included; a text with fewer words is one shingle, one without words has
    fingerprint 0. A bit is set if over half the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxh64_intdigest(x, SEED) for x in shingles], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 3) -> DataFrame:
    """(key, fingerprint) of every row; a null text has no words."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, size) for t in frame["body"]], dtype=np.int64)
            yield pd.DataFrame({"key": frame["key"], "fingerprint": prints})

    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).cast("binary").alias("body"))
    return staged(rows.mapInPandas(batches, "key long, fingerprint long"))


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links a-b that join all distinct values of ``prints.fingerprint`` that
    differ in at most ``distance`` bits into the same components.

    ``distance`` is even, so that both halves of a difference are equal. Around
    each shared value all fingerprints are linked to the smallest one; the
    check of the distance guards that star."""
    if distance < 2 or distance % 2:
        raise ValueError("distance must be an even number from 2")
    masks = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    ball = F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: m.bitwiseXOR(F.col("a"))))
    near = prints.select(F.col("fingerprint").alias("a")).distinct().select("a", ball.alias("between"))
    stars = near.withColumn("b", F.min("a").over(Window.partitionBy("between")))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return stars.where("a <> b").select("a", "b").distinct().where(apart <= distance)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 3, distance: int = 2) -> DataFrame:
    """(key, fingerprint, component) for every row of ``docs``.

    ``component`` is the smallest key that a chain of links reaches. Texts
    without words share a fingerprint and so a component. Rows that repeat a key
    are each fingerprinted. A null key never names a component unless no other
    row is in it. An empty table gives an empty result."""
    prints = fingerprints(docs, text, key, size)
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    joined = first.join(components(links(prints, distance)), F.col("fingerprint") == F.col("node"), "left")
    group = F.coalesce("component", "fingerprint")
    smallest = joined.groupBy(group.alias("group")).agg(F.min("first").alias("component"))
    named = joined.select("fingerprint", group.alias("group")).join(smallest, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("key", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near duplicates.

    A hash of all its values tells a row from others, so doc_ids may be null or
    repeat. Of rows that are equal in every column, one stays too."""
    hashed = docs.withColumn("__row", F.xxhash64(*docs.columns))
    found = near_duplicates(hashed, key="__row", size=size, distance=distance)
    marks = found.groupBy(F.col("key").alias("__row")).agg(
        F.bool_or(F.col("key") != F.col("component")).alias("__gone"), (F.count("*") > 1).alias("__repeats"))
    marked = hashed.join(marks.where("__gone or __repeats"), "__row", "left")
    repeats = marked.where("not __gone and __repeats").dropDuplicates(["__row"])
    return marked.where("__gone is null").unionByName(repeats).select(docs.columns)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
