"""Ranked search for texts among all documents, skipping what can't reach the top.

Documents are indexed in blocks, for the terms that the queries hold. A query
asks its terms from the rarest on. Each block knows how much a term adds to a
score at most. Frequent terms are bounded in pairs: the block intersects their
lists and keeps the most that both add to one document, which is less than what
each adds at most. Once the terms that are left can't lift a document to the
top, only documents that are found already are followed, and only while they
have a chance. Results equal those of scoring everything.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.common import staged, text_or_empty

#: Documents in a result, documents in a block, and bytes of queries that are asked together.
TOP, BLOCK, TOGETHER = 20, 4096, 4 << 20
#: A term that more than one in so many documents hold is bounded in pairs.
FREQUENT = 64
#: Stands for a null id in a block.
NO_ID = np.iinfo(np.int64).min

#: Letters and digits of any script stay, A-Z in lower case; all other signs separate terms.
SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX = "ids binary, lengths binary, terms binary, ends binary, docs binary, counts binary, n_docs long, n_terms long, held array<struct<term:int,n:long>>"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(SIGNS).split()


@dataclass(frozen=True)
class Query:
    """Its terms by number, the rarest first, in units of one term or of a pair of frequent ones."""

    number: int
    units: list[tuple[int, ...]]
    times: dict[int, int]


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, terms of all documents, and the weight of every term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def indexed(docs: DataFrame, numbers: dict[bytes, int], text: str, key: str) -> DataFrame:
    """Blocks of documents: their ids and lengths, and for each known term the documents that hold it and how often."""

    def block(ids: pd.Series, bodies: pd.Series) -> dict:
        lengths, docs, found, counts = [], [], [], []
        for at, body in enumerate(bodies):
            words = terms(body)
            held = Counter(filter(numbers.__contains__, words))
            lengths.append(len(words))
            docs += [at] * len(held)
            found += map(numbers.__getitem__, held)
            counts += held.values()
        found, docs = np.array(found, dtype=np.int32), np.array(docs, dtype=np.int32)
        order = np.lexsort((docs, found))
        every, first = np.unique(found[order], return_index=True)
        ends = np.append(first, len(found))
        arrays = {"ids": ids.fillna(NO_ID).to_numpy(np.int64), "lengths": np.array(lengths, dtype=np.int64), "terms": every,
                  "ends": ends, "docs": docs[order], "counts": np.array(counts, dtype=np.int64)[order]}
        return {name: x.tobytes() for name, x in arrays.items()} | {
            "n_docs": sum(n > 0 for n in lengths), "n_terms": sum(lengths),
            "held": [{"term": int(t), "n": int(n)} for t, n in zip(every, np.diff(ends))]}

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at : at + BLOCK]
                yield pd.DataFrame([block(part["key"].astype("Int64"), part["body"])])

    # ids travel as text: next to nulls, numbers would lose digits
    rows = docs.select(F.col(key).cast("string").alias("key"), text_or_empty(text).cast("binary").alias("body"))
    return staged(rows.mapInPandas(batches, INDEX))


class Block:
    """One block of the index, with what each term adds to each of its documents."""

    def __init__(self, row, corpus: Corpus, pairs: set[tuple[int, int]]):
        def array(name: str, kind=np.int64) -> np.ndarray:
            return np.frombuffer(getattr(row, name), dtype=kind)

        self.ids, ends, counts = array("ids"), array("ends"), array("counts")
        every, docs = array("terms", np.int32), array("docs", np.int32)
        length = 100 - 25 + 25 * array("lengths") * corpus.n_docs // max(corpus.n_terms, 1)
        adds = np.repeat(corpus.weights[every], np.diff(ends)) * (10**9 * counts // (1000 * counts + 12 * length[docs]))
        self.lists = {t: (docs[a:b], adds[a:b]) for t, a, b in zip(every.tolist(), ends[:-1].tolist(), ends[1:].tolist())}
        self.most = {t: int(added.max()) for t, (_, added) in self.lists.items()}
        rows = {}
        for t in {t for pair in pairs for t in pair if t in self.lists}:
            rows[t] = np.zeros(len(self.ids), dtype=np.int64)
            rows[t][self.lists[t][0]] = self.lists[t][1]
        self.joint = {}
        for a, b in pairs:
            if a in rows and b in rows:
                docs, added = self.lists[a]
                both = rows[b][docs]
                self.joint[a, b] = int((added + both)[both > 0].max(initial=0))

    def bound(self, unit: tuple[int, ...], times: dict[int, int]) -> int:
        """The most that the terms of a unit add to one document."""
        alone = [times[t] * self.most.get(t, 0) for t in unit]
        if unit not in self.joint:
            return max(alone)  # no document holds two of them
        a, b = unit
        shared = min(times[a], times[b])
        together = shared * self.joint[unit] + (times[a] - shared) * self.most[a] + (times[b] - shared) * self.most[b]
        return max(*alone, min(together, sum(alone)))

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all documents that score ``least`` or more."""
        bounds = [self.bound(unit, query.times) for unit in query.units]
        left, scores, found = sum(bounds), np.zeros(len(self.ids), dtype=np.int64), None
        for unit, bound in zip(query.units, bounds):
            if left < least:  # new documents have no chance
                found = np.flatnonzero(scores) if found is None else found
                found = found[scores[found] + left >= least]
                if not len(found):
                    break
            for t in unit:
                if t in self.lists:
                    docs, added = self.lists[t]
                    if found is None:
                        scores[docs] += query.times[t] * added
                    else:
                        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                        scores[found] += query.times[t] * np.where(docs[at] == found, added[at], 0)
            left -= bound
        found = np.arange(len(self.ids)) if found is None else found
        found = found[(scores[found] >= least) & (self.ids[found] != NO_ID)]
        return self.ids[found], scores[found]


def best(blocks: DataFrame, queries: list[Query], corpus: Corpus, top: int) -> DataFrame:
    """(number, doc_id, score): the highest scores of every query in each task."""
    pairs = {unit for query in queries for unit in query.units if len(unit) == 2}

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)
        for frame in frames:
            for row in frame.itertuples():
                block = Block(row, corpus, pairs)
                for i, query in enumerate(queries):
                    ids, scores = results[i]
                    found = block.search(query, scores[-1] if len(scores) == top else 1)
                    if len(found[0]):
                        ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
                        order = np.lexsort((ids, -scores))[:top]
                        results[i] = ids[order], scores[order]
        for query, (ids, scores) in zip(queries, results):
            yield pd.DataFrame({"number": query.number, "doc_id": ids, "score": scores})

    names = ["ids", "lengths", "terms", "ends", "docs", "counts"]
    return blocks.select(*names).mapInPandas(search, "number long, doc_id long, score long")


def planned(number: int, held: Counter, docs_with: dict[int, int], n_docs: int) -> Query:
    """The terms of a query from the rarest on; frequent ones are paired with the next."""
    order = sorted((t for t in held if t in docs_with), key=lambda t: (docs_with[t], t))
    rare = [t for t in order if docs_with[t] * FREQUENT <= n_docs]
    often = order[len(rare):]
    return Query(number, [(t,) for t in rare] + [tuple(often[i : i + 2]) for i in range(0, len(often), 2)], dict(held))


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, text: str = "text", key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """(query_key, rank, key, score): for each row of ``queries`` the ``top`` documents with the highest scores above 0.

    Equal scores rank by key. Null texts have no terms, and queries without
    terms that a document holds have no rows. Documents with a null key count in
    all figures but aren't ranked. Rows that repeat are ranked each for itself.
    Queries are asked in blocks of about :data:`TOGETHER` bytes."""
    asked = queries.select(F.col(query_key).alias("query"), text_or_empty(text).cast("binary").alias("body"))
    size = asked.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + size // TOGETHER
    found = None
    for part in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query", "body"), F.lit(blocks)) == part).collect()
        held = [Counter(terms(r["body"])) for r in rows]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*held)))}
        index = indexed(docs, numbers, text, key)
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        docs_with = dict(index.select(F.inline("held")).groupBy("term").agg(F.sum("n")).collect())  # no more than ``numbers``
        weights = [floor(1000 * log((2 * n_docs + 2) / (2 * docs_with.get(i, 0) + 1))) if n_docs else 0 for i in range(len(numbers))]
        plans = [planned(i, Counter({numbers[t]: n for t, n in h.items()}), docs_with, n_docs or 0) for i, h in enumerate(held)]
        corpus = Corpus(n_docs or 0, n_terms or 0, np.array(weights, dtype=np.int64))
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        ranked = staged(best(index, plans, corpus, top)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], f"number long, query {dict(asked.dtypes)['query']}")
        ranked = ranked.join(F.broadcast(names), "number").select(
            F.col("query").alias(query_key), "rank", F.col("doc_id").alias(key), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
