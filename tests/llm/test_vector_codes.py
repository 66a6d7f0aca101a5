"""Vector codes against plain comparison with every codebook entry, on vectors that the tests make up."""

import math

import numpy as np
import pytest

from ledgerbook.llm.vector_codes import ENTRIES, PARTS, ROUNDS, SCALE, NearestEntry, decode, encode

TYPES = "vec_id long, embedding array<float>, label int, steps string, code string"


def vectors(spark, rows):
    """Vectors with columns whose names clash with those that the operator uses."""
    return spark.createDataFrame([(i, v, label, "s", "c") for i, v, label in rows], TYPES)


def plain(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    steps = np.floor(np.array([np.float32(r[1]) for r in kept], dtype=np.float64) * SCALE).astype(np.int64).reshape(len(kept), PARTS, -1)
    books = steps[:ENTRIES].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((steps[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(ROUNDS):
        entry, _ = nearest()
        for part in range(PARTS):
            for k in set(entry[:, part]):
                own = steps[entry[:, part] == k, part]
                books[part, k] = own.sum(axis=0) // len(own)
    entry, error = nearest()
    return [(r[0], r[2], bytes(map(int, e)), int(x)) for r, e, x in zip(kept, entry, error)], books


@pytest.mark.parametrize("count, size", [(600, 16), (300, 40), (5, 16)])
def test_codes_equal_plain_comparison(spark, count, size):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(7, size))
    rows = [(i * 3, (centres[i % 7] + rng.normal(size=size) * 0.3).tolist(), i % 4 or None) for i in range(count)]
    rows += [(1, None, 1), (4, [None] * size, 1), (7, [math.nan] * size, 1), (10, [math.inf] * size, 2), (13, [], 3)]
    rows += [(10_000 + i, rows[i % 3][1], None) for i in range(60)]  # copies
    coded, books = encode(vectors(spark, rows).repartition(5))
    want, want_books = plain(rows)
    assert sorted((r.key, r.label, bytes(r.code), r.error) for r in coded.collect()) == sorted(want, key=lambda r: r[0])
    assert np.array_equal(books, want_books)
    assert decode(want[0][2], books).shape == (size,)


def test_odd_tables(spark):
    coded, books = encode(vectors(spark, []))
    assert coded.collect() == [] and books.size == 0
    rows = [(None, [0.5] * 9, None), (None, [0.5] * 9, None), (2, [1e30] * 9, 1), (2, [-1e30] * 9, 1), (3, [1.0], 1)]
    coded, _ = encode(vectors(spark, rows))
    assert sorted((str(r.key), r.error) for r in coded.collect()) == [("2", 0), ("2", 0), ("None", 0), ("None", 0)]


def test_no_nearest_entry_drops_out():
    rng = np.random.default_rng(3)
    entries = rng.integers(-900, 900, size=(ENTRIES, 3))
    find = NearestEntry(np.concatenate([entries[:8], entries[:8]]))  # every entry stands twice
    for _ in range(4):
        parts = rng.integers(-2000, 2000, size=(5000, 3))
        apart = ((parts[:, None] - find.entries) ** 2).sum(axis=2)
        entry, error = find(parts)
        assert np.array_equal(entry, apart.argmin(axis=1)) and np.array_equal(error, apart.min(axis=1))
