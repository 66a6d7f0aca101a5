"""Toxicity of whole texts, by a weighted finite-state grammar over clauses.

Words are insults, threats, targets, negations, signs of reported speech, or
nothing of these. Small machines read a clause: one knows whether a word is
negated, the others whether the clause insults, threatens, names a target or
reports what somebody says. Composed, they tell the kind of the clause. A text's
score follows from the strengths of its clauses of every kind.

Strengths of words and weights of kinds are learned from labelled documents.
Many insults are variants of a stem, so beginnings of words count too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import staged, text_or_empty

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words with a known role, in English, German, French and Spanish.
WORDS = {
    INSULT: """idiot idiots moron morons stupid dumb loser losers pathetic worthless trash scum clown disgusting fool
        dumm trottel versager abschaum widerlich wertlos imbécile crétin stupide minable ordure abruti
        idiota imbécil estúpido basura escoria patético asqueroso payaso""",
    THREAT: """kill hurt destroy beat burn shoot stab töten umbringen schlagen verletzen tuer frapper détruire
        matar golpear destruir quemar""",
    TARGET: "you your they them he she du ihr euch dich tu toi vous ils elles tú usted ustedes ellos ellas",
    NEGATION: "not never no nor cannot nicht kein keine nie ne pas jamais aucun nunca jamás tampoco",
    REPORT: """said says called calls wrote claimed according sagte nannte schrieb laut dit écrit appelé selon
        dijo llamó escribió según""",
}
#: Strength of a listed insult or threat before any document is seen.
LISTED = 3.0
#: Words after a negation that it reaches.
REACH = 3

CLAUSE = regex.compile(r"[.!?;:\n]+")
WORD = regex.compile(r"\p{L}+")
#: Lengths of word beginnings that may be a stem.
STEMS = range(4, 8)

#: Labelled documents that are learned from, at most, and word beginnings that are looked into.
LEARNED, LOOKED_INTO = 20_000, 50_000
#: Toxic documents that a learned word or stem occurs in, at least, and the standard errors that its strength stays below the estimate.
LEAST_SEEN, CAUTION = 4, 2.5

KINDS = ("threat", "insult at a target", "insult", "reported", "negated")
#: Weights before any document is seen: the bias, then for each kind the strength in all and per word.
PRIOR = np.array([-4.0, 1.5, 1.5, 1.2, 1.2, 1.0, 1.0, 0.5, 0.5, 0.1, 0.1])


def negation(left: int, symbol: int) -> int:
    return REACH if symbol == NEGATION else max(left - 1, 0)


def composed() -> dict[tuple, tuple]:
    """All steps of the machines side by side: (state, symbol) to state.

    States hold (negation, insult or threat that is not negated, threat, target, report)."""
    steps = {}
    for left, harm, threat, target, report in product(range(REACH + 1), *[range(2)] * 4):
        for symbol in range(6):
            free = symbol if not left else OTHER  # what a negation reaches is read as nothing
            steps[(left, harm, threat, target, report), symbol] = (
                negation(left, symbol), harm | (free in (INSULT, THREAT)), threat | (free == THREAT),
                target | (symbol == TARGET), report | (symbol == REPORT),
            )
    return steps


STEPS = composed()


def kind_of(symbols: Iterable[int]) -> int:
    """The place in :data:`KINDS` of a clause that holds an insult or a threat."""
    state = (0, 0, 0, 0, 0)
    for symbol in symbols:
        state = STEPS[state, symbol]
    _, harm, threat, target, report = state
    if not harm:
        return 4
    return 3 if report else 0 if threat and target else 1 if target else 2


def stems(word: str) -> list[str]:
    """The word itself, marked by a blank, and its beginnings."""
    return [word + " "] + [word[:n] for n in STEMS if n < len(word)]


class Lexicon(dict):
    """Symbol and strength of words; learned strengths are those of the strongest stem. Remembers a bounded number of words."""

    LISTED = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __init__(self, learned: dict[str, float]):
        self.learned = learned

    def __missing__(self, word: str) -> tuple[int, float]:
        symbol = self.LISTED.get(word, OTHER)
        strength = max(self.learned.get(s, 0.0) for s in stems(word))
        if symbol in (INSULT, THREAT):
            strength = max(strength, LISTED)
        elif strength:
            symbol = INSULT
        if len(self) > 300_000:
            self.clear()
        self[word] = symbol, strength
        return self[word]

    def figures(self, text: str) -> list[float]:
        """Strength of each kind of clause, in all and per word, both as logarithms."""
        totals, n = [0.0] * len(KINDS), 0
        for clause in CLAUSE.split(text.lower()):
            marks = [self[word] for word in WORD.findall(clause)]
            n += len(marks)
            if strength := sum([s for _, s in marks]):
                totals[kind_of([symbol for symbol, _ in marks])] += strength
        return [f(x) for x in totals for f in (np.log1p, lambda x: np.log1p(100 * x / (n + 20)))] if any(totals) else [0.0] * 2 * len(KINDS)


def learning_set(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str) -> DataFrame:
    """(toxic, half, body) of at most :data:`LEARNED` labelled documents, chosen by a hash of their key."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("of")).agg(F.max(label).alias("toxic"))
    known = known.where("of is not null").orderBy(F.xxhash64("of"), "of").limit(LEARNED)
    half = F.pmod(F.xxhash64("of", F.lit(1)), F.lit(2)).cast("int")
    rows = docs.join(F.broadcast(known), F.col(key) == F.col("of"))
    return staged(rows.select(F.col("toxic").cast("int").alias("toxic"), half.alias("half"), text_or_empty(text).alias("body")))


def counted(rows: DataFrame, among: set[str] | None = None) -> DataFrame:
    """(stem, half, n): documents that hold each stem."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                found = Counter()
                for half, body in zip(frame["half"][at : at + 200], frame["body"][at : at + 200]):
                    held = {s for word in set(WORD.findall(body.lower())) for s in stems(word)}
                    found.update((s, half) for s in (held if among is None else held & among))
                yield pd.DataFrame([(s, half, n) for (s, half), n in found.items()], columns=["stem", "half", "n"])

    return rows.mapInPandas(count, "stem string, half int, n long").groupBy("stem", "half").agg(F.sum("n").alias("n"))


def strengths(toxic: dict, clean: dict, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Logarithm of how much oftener toxic documents hold a stem, less some standard errors; only what is clearly above 0."""
    found = {}
    for stem, n in toxic.items():
        other = clean.get(stem, 0)
        odds = np.log((n + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_clean + 1))
        strength = odds - CAUTION * np.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if n >= LEAST_SEEN and strength > 0.5:
            found[stem] = float(strength)
    return found


def fitted(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression that stays near :data:`PRIOR` where documents say little."""
    x, weights = np.column_stack([np.ones(len(figures)), figures]), PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - (weights - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> tuple[dict[str, float], np.ndarray]:
    """Strengths of words and stems, and weights of the kinds of clauses.

    Words are learned on each half of the documents apart, to weigh the kinds on
    the other half; the result holds the words of both. Without labels, it is
    what the lists and :data:`PRIOR` say."""
    rows = learning_set(docs, labels, text, key, label)
    sizes = {(toxic, half): n for toxic, half, n in rows.groupBy("toxic", "half").count().collect()}
    often = counted(rows.where("toxic = 1")).groupBy("stem").pivot("half", [0, 1]).agg(F.first("n")).na.fill(0)
    often = often.where(F.col("0") + F.col("1") >= LEAST_SEEN).orderBy(F.desc(F.col("0") + F.col("1")), "stem").limit(LOOKED_INTO).collect()
    clean = counted(rows.where("toxic = 0"), {r["stem"] for r in often}).collect()  # no more than twice the rows of often

    def learned(halves: tuple[int, ...]) -> dict[str, float]:
        other = Counter()
        for stem, half, n in clean:
            other[stem] += n * (half in halves)
        n_toxic, n_clean = (sum(sizes.get((y, h), 0) for h in halves) for y in (1, 0))
        return strengths({r["stem"]: sum(r[str(h)] for h in halves) for r in often}, other, n_toxic, n_clean)

    apart = [learned((1,)), learned((0,))]

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicons = [Lexicon(words) for words in apart]
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "figures": [lexicons[h].figures(b) for h, b in zip(frame["half"], frame["body"])]})

    found = rows.mapInPandas(measure, "toxic int, figures array<double>").collect()
    if not found:
        return {}, PRIOR
    return learned((0, 1)), fitted(np.array([r["figures"] for r in found]), np.array([float(r["toxic"] > 0) for r in found]))


def scored(docs: DataFrame, words: dict[str, float], weights: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) of every row of ``docs``, from 0 to 1. A null text counts as
    empty; texts without harmful clauses all score alike. Rows that repeat are
    scored each, with null keys too. An empty table gives an empty result."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(words)
        for frame in frames:
            figures = np.array([lexicon.figures(b) for b in frame["body"]]).reshape(len(frame), -1)
            odds = weights[0] + figures @ weights[1:] if len(frame) else []
            yield pd.DataFrame({"key": frame["key"], "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    kind = docs.schema[key].dataType.simpleString()  # keys travel as text: next to nulls, numbers would lose digits
    keyed = docs.select(F.col(key).cast("string").alias("key"), text_or_empty(text).alias("body"))
    return keyed.mapInPandas(score, "key string, score double").withColumn("key", F.col("key").cast(kind))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document. Documents whose id falls in one of four groups are held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    words, weights = learn(docs, labels.where(~held_out))
    return scored(docs, words, weights).withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
