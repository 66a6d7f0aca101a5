"""Ranked search against scoring every document for every query, on texts that the tests make up."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from ledgerbook.llm import ranked_search
from ledgerbook.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, ids string, number string, score string, rank string, query string"


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, queries, top):
    held = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    docs_with = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for (i, c), n in zip(held, sizes):
            m = 75 + 25 * n * n_docs // max(n_terms, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * docs_with[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in rows], COLUMNS)


@pytest.mark.parametrize("block, together", [(4096, 4 << 20), (16, 3000)])
def test_equals_scoring_everything(spark, monkeypatch, block, together):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "TOGETHER", together)
    random.seed(block)
    often, rare = ["The", "of", "to", "ÉTÉ", "été", "and"], [f"w{i}" for i in range(900)]
    texts = [" ".join(random.choices(often, k=n) + random.choices(rare, k=n)) for n in random.choices((1, 5, 30, 200), k=500)]
    texts += texts[:40] + [None, "", "-- !", "the " * 40_000, "漢字 漢字-X"]
    docs = [(i * 7 % 545, t) for i, t in enumerate(texts)] + [(None, texts[3])]
    queries = [(i, t) for i, t in enumerate(texts[:30])] + [(90, None), (91, "unheard-of"), (92, "The the of"), (93, "漢字 x")]
    found = search(table(spark, docs).repartition(3), table(spark, queries).withColumnRenamed("doc_id", "item_id"), top=7)
    assert sorted(map(tuple, found.collect())) == plain(docs, queries, 7)


def test_empty_tables(spark):
    one = table(spark, [(1, "a b")])
    items = one.withColumnRenamed("doc_id", "item_id")
    assert search(one.where("false"), items).collect() == []
    assert search(one, items.where("false")).collect() == []
