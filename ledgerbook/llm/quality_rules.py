"""Quality rules for documents, as a short-circuit cascade.

Every rule is a condition on a few figures of a text. A bounded sample tells
what each rule costs, with the figures it needs, and how much it rejects; the
cascade then asks the rules in the order of rejections per cost. A document leaves
at the first rule that rejects it, and figures that only later rules need are
never taken of it. The order changes the work, never the verdict.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import let, staged, text_or_empty, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition on :data:`FIGURES` and ``body``, the text."""

    name: str
    rejects: str


#: A document below these limits is no prose for training.
BASE_RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
)

#: Signs of markup, shouting, tables and noise.
RULES = (
    Rule("symbols", "4 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("exclamations", "4 * (length(body) - length(replace(body, '!', ''))) > n_words"),
    Rule("capitals", "5 * length(regexp_replace(body, '[^A-Z]+', '')) > 2 * word_chars"),
    Rule("no_letters", "2 * length(regexp_replace(body, '[^\\\\p{L}]+', '')) < word_chars"),
)


def repeated_words(tokens: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    If no two hashes of windows are equal, none does. Else the hashes are sorted with their positions in the low digits, so
    equal windows are neighbours; neighbours are compared word by word."""

    def same(a: Column, b: Column) -> Column:
        match = F.get(tokens, a) == F.get(tokens, b)
        for k in range(1, size):
            match = match & (F.get(tokens, a + k) == F.get(tokens, b + k))
        return match

    n = F.size(tokens)

    def hashed(i: Column) -> Column:
        return F.shiftright(F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]), 1)

    def covered(keys: Column) -> Column:
        def equal(x: Column, y: Column) -> Column:
            at, other = F.pmod(x, n), F.pmod(y, n)
            return (x - at == y - other) & same(at.cast("int"), other.cast("int"))

        def twice(x: Column, j: Column) -> Column:
            before, after = F.get(keys, j - 1), F.get(keys, j + 1)
            return ((x - before < n) & equal(x, before)) | ((after - x < n) & equal(x, after))

        starts = F.array_sort(F.transform(F.filter(keys, twice), lambda x: F.pmod(x, n)))
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda x, j: F.least(F.lit(size).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(size)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def counted(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, n) + i))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(keys, covered)).otherwise(none)

    none = F.lit(0).cast("long")
    return F.when(n > size, let(F.transform(F.sequence(F.lit(0), n - size), hashed), counted)).otherwise(none)


def of_words() -> Column:
    return let(words(F.col("body")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars")
    ))


def of_symbols() -> Column:
    symbols = F.length("body") - F.length(F.regexp_replace("body", f"[{SYMBOLS}]+", ""))
    return F.struct(symbols.cast("long").alias("n_symbols"))


def of_lines() -> Column:
    filled = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(filled, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))


def of_phrases() -> Column:
    return F.struct(let(words(F.col("body")), lambda w: repeated_words(w)).alias("n_repeat_words"))


#: What rules may ask about a text: figures that are taken together, and how.
FIGURES = {
    ("n_words", "word_chars"): of_words,
    ("n_symbols",): of_symbols,
    ("n_lines", "n_dup_lines"): of_lines,
    ("n_repeat_words",): of_phrases,
}


def with_figures(rows: DataFrame, asked: str) -> DataFrame:
    """``rows`` with the figures that the condition ``asked`` names, unless they are there already."""
    names = set(re.findall(r"\w+", asked))
    for group, taken in FIGURES.items():
        if names & set(group) and group[0] not in rows.columns:
            # inline() makes the figures columns of their own, so no later condition computes them again
            rows = rows.select("*", F.inline(F.array(taken())))
    return rows


def measured(docs: DataFrame, text: str = "text", keep: Column | None = None) -> DataFrame:
    """The figures of every text, beside ``keep`` (by default the whole row, as ``row``).

    Words are runs of other characters than ASCII white space. A null or empty
    text has zero of everything. The result has the columns row, body and those of
    :data:`FIGURES`, so input columns with these names cannot clash with them."""
    row = F.struct("*") if keep is None else keep
    bodies = docs.select(row.alias("row"), text_or_empty(text).alias("body"))
    return with_figures(bodies, " ".join(name for group in FIGURES for name in group))


def ordered_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per second, from a sample of at most ``sample_rows`` rows.

    The sample is written to the shared checkpoint folder; only counts reach the driver."""
    sample = staged(docs.select(text_or_empty(text).alias("body")).limit(sample_rows))

    def timed(rule: Rule) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = with_figures(sample, rule.rejects).where(rule.rejects).count()
        return rejected, time.perf_counter() - began

    nothing = Rule("nothing", "length(body) < 0")
    timed(nothing)  # the first job also pays for the start
    start = timed(nothing)[1]
    worth = {}
    for rule in rules:
        rejected, seconds = timed(rule)
        worth[rule] = (rejected + 0.5) / max(seconds - start, 0.001)
    return sorted(rules, key=lambda r: -worth[r])


def any_of(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """The name of the first rule that rejects a row, else null. Later rules aren't evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), F.lit(rule.name))
    return verdict


def judged(docs: DataFrame, text: str = "text", keep: Column | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """:func:`measured` plus ``base_failed`` and ``kept``.

    A document is kept if no base rule and no rule of ``rules`` rejects it.
    Null and empty texts fail, as they have too few words. Repeated rows are
    judged alike, each for itself; an empty table gives an empty result."""
    figures = measured(docs, text, keep)
    cascade = any_of([*BASE_RULES, *ordered_rules(docs, text, rules)])
    return figures.withColumn("base_failed", any_of(BASE_RULES).isNotNull()).withColumn("kept", cascade.isNull())


def passed(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects. Each figure is taken when the first
    rule asks for it, of the rows that are left then."""
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("body"))
    for rule in rules:
        rows = with_figures(rows, rule.rejects).where(f"not ({rule.rejects})")
    return rows.select("row.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged."""
    return passed(docs, ordered_rules(docs, text, BASE_RULES + RULES), text)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Figures and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judged(docs, keep=F.struct("doc_id")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
