"""Short codes for vectors: per part of a vector the number of the nearest codebook entry.

Vectors are cut into equal parts, and each part position has its own codebook,
trained by repeated averaging. To find nearest entries, space is cut into cells
of equal width. An entry drops out of a cell if another is nearer throughout
it: if the least difference of their distances over the cell is above zero. What
is left is remembered per cell, and only that is compared exactly. All
arithmetic is on whole numbers, so codes don't depend on the partitioning.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import staged
from ledgerbook.operators.broadcast import broadcast_if_small

#: Whole steps of a component per unit, parts of a vector, entries of a codebook, rounds of training.
SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Width of a cell as a power of two, and cells that a task remembers per part position.
CELL_BITS, REMEMBERED = 8, 1 << 16
#: Numbers that spread the coordinates of a cell over the places of the memory.
MIX = 0x9E3779B97F4A7C15


class NearestEntry:
    """Finds the nearest entry of one codebook; remembers what is left to compare per cell.

    Each cell has one place in the memory. A cell that finds its place taken
    within a batch is compared with all entries, so results are always exact."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = (entries**2).sum(axis=1)
        self.apart = np.abs(entries[:, None] - entries).sum(axis=2)
        self.cells = np.zeros((REMEMBERED, entries.shape[1]), dtype=np.int64)
        self.left = np.zeros((REMEMBERED, len(entries)), dtype=bool)  # an empty place leaves nothing
        powers = [pow(MIX, i + 1, 1 << 64) for i in range(entries.shape[1])]
        self.spread = np.array(powers, dtype=np.uint64)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each cell.

        ``best`` is nearest to the middle. Over the cell, the squared distances
        of two entries differ by that at the middle, give or take the width
        times the sum of what their components differ in."""
        width = (1 << CELL_BITS) - 1
        middle = 2 * (cells << CELL_BITS) + width  # doubled, so that it is whole
        ranked = self.squares - middle @ self.entries.T
        best = ranked.argmin(axis=1)
        return ranked - ranked.min(axis=1)[:, None] <= width * self.apart[best]

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        cells = parts >> CELL_BITS
        place = ((cells.astype(np.uint64) * self.spread).sum(axis=1, dtype=np.uint64) >> np.uint64(40)).astype(np.int64) % REMEMBERED

        def known() -> np.ndarray:
            return (self.cells[place] == cells).all(axis=1) & self.left[place].any(axis=1)

        new = np.flatnonzero(~known())
        if len(new):
            places, first = np.unique(place[new], return_index=True)
            self.cells[places] = cells[new[first]]
            self.left[places] = self.undominated(cells[new[first]])
        return self.left[place] | ~known()[:, None]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of every row; the lower entry wins a tie."""
        row, entry = np.nonzero(self.candidates(parts))
        apart = parts[row] - self.entries[entry]
        ranked = np.einsum("ij,ij->i", apart, apart) * len(self.entries) + entry
        best = np.minimum.reduceat(ranked, np.flatnonzero(np.diff(row, prepend=-1)))
        return best % len(self.entries), best // len(self.entries)


def whole_steps(values: np.ndarray, length: int) -> np.ndarray:
    """Components as whole steps in [vector, part, component]; the last part is filled up with zeros."""
    width = -(-length // PARTS)
    most = isqrt((1 << 60) // (width * ENTRIES * PARTS))  # squared distances and their sum fit a long
    steps = np.clip(np.floor(values.astype(np.float64) * SCALE), -most, most).astype(np.int64)
    return np.pad(steps.reshape(-1, length), ((0, 0), (0, PARTS * width - length))).reshape(-1, PARTS, width)


def usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(finite)


def first_vectors(vectors: DataFrame) -> list[list[float]]:
    rows = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    return [r["vector"] for r in rows]


def unpacked(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy().astype(np.int64).reshape(-1, PARTS, width)


def trained(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks [part, entry, component] after all rounds over ``packed.steps``, starting from ``books``.

    Each task sends one sum per entry and component, whatever it has read."""
    shape = (*books.shape[:2], books.shape[2] + 1)  # the last sum counts the vectors

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        totals = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            steps = np.pad(unpacked(batch, books.shape[2]), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            for part, find in enumerate(nearest):
                entry, _ = find(steps[:, part, :-1])
                for k in np.unique(entry):
                    totals[part, k] += steps[entry == k, part].sum(axis=0)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["at", "total"])

    for _ in range(ROUNDS):
        totals = np.zeros(shape, dtype=np.int64)
        found = packed.select("steps").mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total"))
        for at, total in found.collect():  # one row per component of the codebooks
            totals.reshape(-1)[at] = total
        count = totals[..., -1:]
        books = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, as (key, label, code, error), and the codebooks [part, entry, component].

    ``code`` holds one byte per part, ``error`` the squared distance in whole
    steps. Vectors that are null, empty or hold null or non-finite components
    have no row. So have those whose length differs from the one that most of
    the first 16 share. Components beyond some 5,000 (with parts of 8) count as
    that. Rows that repeat a key are coded each for itself; null keys come last.
    An empty table gives an empty result and codebooks without entries."""
    rows = usable(vectors, key, vector, label).where(F.size("vector") > 0)
    first = first_vectors(rows)
    length = Counter(map(len, first)).most_common(1)[0][0] if first else PARTS
    rows = rows.where(F.size("vector") == length)
    if any(len(v) != length for v in first):
        first = first_vectors(rows)
    books = whole_steps(np.array(first), length).transpose(1, 0, 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = whole_steps(batch.column("vector").flatten().to_numpy(zero_copy_only=False), length).astype(np.int32)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * steps[0].size if len(batch) else [0]
            packed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(steps.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), packed], ["key", "label", "steps"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "vector")
    packed = staged(rows.mapInArrow(pack, f"{kept}, steps array<int>"))
    if first:
        books = trained(packed, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        for batch in batches:
            steps = unpacked(batch, books.shape[2])
            found = [find(steps[:, part]) for part, find in enumerate(nearest)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([error for _, error in found], axis=0)
            columns = [batch.column("key"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "code", "error"])

    return packed.mapInArrow(code, f"{kept}, code binary, error long"), books


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)]) / SCALE


def embedding_codes(spark, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label and a checksum of the codebooks."""
    coded, books = encode(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    coded = staged(coded)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.reshape(-1).tolist()))
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
