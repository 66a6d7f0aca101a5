"""Licences that texts name or quote.

An ordered list of signatures (``license_rules.txt``) is matched over the words
of a text. A search for all keywords at once tells which signatures can match at
all. Of overlapping detections, one that lies within another of an earlier rule
is dropped, so a licence with its version hides the plain name inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import text_or_empty


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str


#: Phrases that always count, wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words are runs of letters and digits, and of all signs beyond ASCII; the rest becomes a blank.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

DETECTIONS = "array<struct<label string, first int, last int>>"


def read_rules(path: str | Path = Path(__file__).with_name("license_rules.txt")) -> tuple[Rule, ...]:
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return tuple(Rule(*(x.strip() for x in line.split("|", 2))) for line in lines if line and line[0] != "#")


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    """The search for keywords, which gives the rules of each, and the signatures."""
    of: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        of.setdefault(f" {rule.keyword}", []).append(i)
    keywords = ahocorasick.Automaton()
    for word, numbers in of.items():
        keywords.add_word(word, tuple(numbers))
    keywords.make_automaton()
    return keywords, [re.compile(f"(?<= )(?:{rule.pattern})(?= )") for rule in rules]


def detect(words: str, rules: tuple[Rule, ...]) -> list[tuple[str, int, int]]:
    """(label, first word, last word) of what the rules find in words with a blank around each."""
    keywords, patterns = compiled(rules)
    possible = sorted({i for _, numbers in keywords.iter(words) for i in numbers})
    kept: list[tuple[int, int, str]] = []
    for i in possible:
        for match in patterns[i].finditer(words):
            start, end = match.span()
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rules[i].label))
    place = lambda at: words.count(" ", 0, at) - 1
    return [(label, place(a), place(b)) for a, b, label in sorted(kept)]


def phrases(words: str) -> list[tuple[str, int]]:
    """(phrase, first word) of every place where a phrase of :data:`PHRASES` stands."""
    found = []
    for phrase in PHRASES:
        at = words.find(f" {phrase} ")
        while at >= 0:
            found.append((phrase, words.count(" ", 0, at)))
            at = words.find(f" {phrase} ", at + 1)
    return found


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """(key, n_words, places, detections) for every row.

    ``places`` are the phrases with their first word, ``detections`` the labels
    with their first and last word, counted from 0. Null and empty texts have
    none. Repeated rows are scanned each for itself."""
    rules = rules or read_rules()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for body in frame["body"]:
                split = body.translate(PLAIN).split()
                words = f" {b' '.join(split).decode()} "
                found.append((len(split), phrases(words), detect(words, rules)))
            yield pd.DataFrame({"key": frame["key"]} | dict(zip(("n_words", "places", "detections"), zip(*found))))

    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).cast("binary").alias("body"))
    schema = f"key long, n_words long, places array<struct<phrase string, first long>>, detections {DETECTIONS}"
    return rows.mapInPandas(batches, schema)


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licences of every document. The score is the share of its words that detections cover."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base = F.array_distinct(F.transform("places.phrase", lambda p: F.element_at(label, p)))
    covered = F.aggregate("detections", F.lit(0), lambda n, d: n + d["last"] - d["first"] + 1)
    return found.select(
        F.col("key").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.first").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("detections.label"))), ",").alias("labels"),
        F.when(F.col("n_words") == 0, 0.0).otherwise(F.least(F.lit(1.0), covered / F.greatest("n_words", F.lit(1)))).alias("score"),
    )
