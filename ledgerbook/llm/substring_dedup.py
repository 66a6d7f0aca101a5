"""Passages that an earlier document has already.

A window of 50 words is a repeat if a document with a smaller id has it too. Of
the short word sequences in a window, the one with the smallest hash is its
anchor; equal windows have equal anchors. So the windows around anchors that
only one document has are done, and the rest, with as much text as they cover,
goes to shards by anchor. Where very many different passages share an anchor, as
around a common phrase, longer anchors divide their windows. A shard indexes each distinct passage once (a
compressed FM-index) and searches its windows by backward search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerbook.llm.common import staged, text_or_empty
from ledgerbook.llm.fm_index import FmIndex

#: Words of a window and of an anchor; distinct passages that a shard indexes, and most that one anchor may have.
WINDOW, ANCHOR, SHARD = 50, 8, 8000


def anchored(words: list[bytes], window: int = WINDOW, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor of ``size`` words: hash of the anchor, first window, and number of windows."""
    if len(words) < window:
        return (np.empty(0, dtype=np.int64),) * 3
    hashes = np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64)
    count = len(words) - size + 1
    mers = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        mers = (mers ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mers ^= mers >> np.uint64(29)
    inside = np.lib.stride_tricks.sliding_window_view(mers, window - size + 1)
    at = np.concatenate([inside[i : i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(inside))) for i in range(0, len(inside), 65536)])
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return mers[at[first]].view(np.int64), first, np.diff(np.append(first, len(at)))


def anchors(docs: DataFrame) -> DataFrame:
    """(doc, anchor) of all documents (doc, body)."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(anchored(body.split())[0]) for body in frame["body"]]
            docs = np.repeat(frame["doc"].to_numpy(), [len(x) for x in found])
            yield pd.DataFrame({"doc": docs, "anchor": np.concatenate([np.empty(0, dtype=np.int64), *found])})

    return docs.mapInPandas(batches, "doc long, anchor long")


def passages(docs: DataFrame) -> DataFrame:
    """(anchor, doc, start, windows, words) of the windows in (doc, body, shared) around shared anchors."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, found = ["anchor", "doc", "start", "windows", "words"], []
        for frame in frames:
            for doc, body, shared in zip(frame["doc"], frame["body"], frame["shared"]):
                if len(found) > 5000:
                    yield pd.DataFrame(found, columns=names)
                    found = []
                words = body.split()
                keys, first, count = anchored(words)
                pick = np.isin(keys, shared)
                rows = zip(keys[pick].tolist(), first[pick].tolist(), count[pick].tolist())
                found += [(key, doc, a, n, b" ".join(words[a : a + n + WINDOW - 1])) for key, a, n in rows]
        yield pd.DataFrame(found, columns=names)

    return docs.mapInPandas(batches, "anchor long, doc long, start int, windows int, words binary")


def divided(found: DataFrame, size: int) -> DataFrame:
    """The windows of passages (doc, start, words) around anchors of ``size`` words that several documents have."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["anchor", "doc", "start", "windows", "words"], []
        for frame in frames:
            for doc, start, text in zip(frame["doc"], frame["start"], frame["words"]):
                if len(rows) > 5000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
                words = text.split()
                runs = zip(*[x.tolist() for x in anchored(words, size=size)])
                rows += [(key, doc, start + a, n, b" ".join(words[a : a + n + WINDOW - 1])) for key, a, n in runs]
        yield pd.DataFrame(rows, columns=names)

    parts = found.select("doc", "start", "words").mapInPandas(batches, "anchor long, doc long, start int, windows int, words binary")
    parts = staged(parts.withColumn("passage", F.unhex(F.md5("words"))))
    shared = parts.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("anchor")
    return staged(parts.join(shared, "anchor", "left_semi"))


def spread(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``found`` and its distinct passages (anchor, passage, first, words), so that no anchor has over ``SHARD`` of these.

    Equal windows have equal anchors of every length, so they stay together. An
    anchor as long as a window has one passage only, so this ends."""
    size, all_found, all_distinct = ANCHOR, [], []
    while True:
        distinct = staged(found.groupBy("anchor", "passage").agg(F.min("doc").alias("first"), F.first("words").alias("words")))
        crowded = staged(distinct.groupBy("anchor").count().where(F.col("count") > SHARD).select("anchor"))
        if size == WINDOW or crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*all_found, found]), reduce(DataFrame.unionByName, [*all_distinct, distinct])
        all_found.append(found.join(crowded, "anchor", "left_anti"))
        all_distinct.append(distinct.join(crowded, "anchor", "left_anti"))
        size = min(2 * size, WINDOW)
        found = divided(found.join(crowded, "anchor", "left_semi"), size)


def earlier_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """(anchor, words, seen) for distinct passages with the smallest document ``first``
    that has each: ``seen`` are the windows that a smaller document than that has."""
    split = [words.split() for words in shard["words"]]
    sizes = np.array([len(x) for x in split])
    ends = np.cumsum(sizes + 1)
    codes = pd.factorize(np.array([w for words in split for w in (*words, b"\n")], dtype=object))[0]
    index = FmIndex(codes, WINDOW)
    owner = np.repeat(shard["first"].to_numpy(), sizes + 1)
    windows = sizes - WINDOW + 1
    group = np.repeat(np.arange(len(split)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    twice, low, high = index.repeated((ends - sizes - 1)[group] + offset, WINDOW)
    docs = np.append(owner[index.order], np.iinfo(np.int64).max)
    some, at = np.unique(low, return_index=True)
    least = np.minimum.reduceat(docs, np.stack((some, high[at]), axis=1).ravel())[::2] if len(some) else docs[:0]
    least = least[np.searchsorted(some, low)]
    seen = twice[least < shard["first"].to_numpy()[group[twice]]]
    cut = np.split(offset[seen], np.searchsorted(group[seen], np.arange(1, len(split))))
    return pd.DataFrame({"passage": shard["passage"].to_numpy(), "seen": [x.tolist() for x in cut]})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc, spans): the parts of each document (doc, body) that a smaller document has,
    as (first word, words) of runs of windows."""
    held = staged(anchors(docs))
    shared = held.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("anchor")
    of_doc = held.join(shared, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("shared"))
    found = staged(passages(docs.join(of_doc, "doc")).withColumn("passage", F.unhex(F.md5("words"))))
    found, distinct = spread(found)
    shards = distinct.count() // SHARD + 1
    seen = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(earlier_windows, "passage binary, seen array<int>")
    # whoever isn't the first to have a passage repeats all of it
    firsts = distinct.select("passage", "first").join(seen, "passage")
    again = F.when(F.col("doc") > F.col("first"), F.array(F.struct(F.col("start"), (F.col("windows") + WINDOW - 1).alias("words")))).otherwise(
        F.transform("seen", lambda i: F.struct((F.col("start") + i).alias("start"), F.lit(WINDOW).alias("words")))
    )
    rows = found.drop("words").join(firsts, "passage").select("doc", F.explode(again).alias("span"))
    return rows.groupBy("doc").agg(F.collect_list("span").alias("spans"))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_removed, kept) for every row: ``kept`` is the text, words
    joined by one blank, without the words of repeated windows.

    Null texts have no words; texts under 50 words are never touched. Rows that
    repeat a key count as one document, so they don't remove each other. A null
    key counts as the largest."""
    largest = F.lit((1 << 63) - 1)
    bodies = docs.select(F.coalesce(F.col(key).cast("long"), largest).alias("doc"), text_or_empty(text).cast("binary").alias("body"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, body, spans in zip(frame["doc"], frame["body"], frame["spans"]):
                words = body.split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans if spans is not None else ():
                    if span["start"] + span["words"] <= len(words):
                        gone[span["start"]] += 1
                        gone[span["start"] + span["words"]] -= 1
                stays = np.cumsum(gone[:-1]) == 0
                kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept"])

    joined = bodies.join(repeated_windows(bodies), "doc", "left").select("doc", "body", "spans")
    found = joined.mapInPandas(cut, "key long, n_words long, n_removed long, kept binary")
    return found.withColumn("key", F.when(F.col("key") != largest, F.col("key")))


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
