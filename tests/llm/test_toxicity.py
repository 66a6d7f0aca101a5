"""The toxicity grammar on texts that the tests make up; the insults "zorbling" and "gribnak..." are invented."""

import random

import pytest

from ledgerbook.llm.toxicity import PRIOR, Lexicon, learn, scored

WORDS = [a + b for a in "mar ten sol vi pra lon ket dum".split() for b in "a el on ish ure am".split()]
COLUMNS = "doc_id long, text string, toxic int, score double, key string, body string, half int"


def texts(count, seed):
    """(text, toxic): a tenth has insults, of which half are a stem with changing endings."""
    random.seed(seed)
    for i in range(count):
        words = random.choices(WORDS, k=random.choice((15, 60, 400)))
        for _ in range(2 + len(words) // 50 if i % 10 == 0 else 0):
            words.insert(random.randrange(len(words)), random.choice(["zorbling", "gribnak" + random.choice(WORDS)]))
        yield " ".join(w + random.choice(["", "", "", ".", ","]) for w in words), int(i % 10 == 0)


def table(spark, rows):
    """Documents with columns whose names clash with those that the operator uses."""
    return spark.createDataFrame([(i, t, None, 0.5, "k", "b", 7) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def learned(spark):
    rows = list(texts(800, 1))
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    return learn(table(spark, [(i, t) for i, (t, _) in enumerate(rows)]).drop("toxic"), labels)


def test_held_out_texts(spark, learned):
    rows = list(texts(400, 2))
    found = {r.key: r.score for r in scored(table(spark, [(i, t) for i, (t, _) in enumerate(rows)]), *learned).collect()}
    assert min(found[i] for i, (_, y) in enumerate(rows) if y) > 0.3 > max(found[i] for i, (_, y) in enumerate(rows) if not y)


def test_whole_text_counts_and_odd_rows(spark, learned):
    calm = "marel solon " * 30_000
    rows = [(1, None), (1, ""), (None, "\n.\n"), (None, calm), (2**60 + 1, "you zorbling. " * 5), (3, calm + "zorbling. " * 900)]
    found = [(r.key, r.score) for r in scored(table(spark, rows), *learned).collect()]
    scores = dict(zip("null empty blank calm short long".split(), [s for _, s in found]))
    assert [k for k, _ in found] == [i for i, _ in rows]
    assert scores["null"] == scores["empty"] == scores["blank"] == scores["calm"] < 0.3 < min(scores["short"], scores["long"])
    assert scored(table(spark, []), *learned).collect() == []


def test_clauses_not_words():
    lexicon = Lexicon({})
    kinds = {t: lexicon.figures(t)[::2] for t in (
        "I will hurt you", "you idiot", "what an idiot", "she said idiot", "he is not an idiot", "not today. idiot", "a calm day")}
    assert [[i for i, x in enumerate(k) if x] for k in kinds.values()] == [[0], [1], [2], [3], [4], [2], []]


def test_without_labels(spark):
    docs, none = table(spark, [(1, "you idiot"), (2, "a calm day")]), spark.createDataFrame([], "doc_id long, toxic int")
    words, weights = learn(docs.drop("toxic"), none)
    assert words == {} and (weights == PRIOR).all()
    low, high = sorted(r.score for r in scored(docs, words, weights).collect())
    assert low < 0.1 and high > low
