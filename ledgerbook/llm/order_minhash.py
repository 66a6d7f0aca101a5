"""Fingerprints whose likeness follows the edit distance of texts.

The k-mers of a text (here of two words) are numbered by occurrence, and each is
hashed together with its number. The hash deals them to bins; of each bin the
smallest two are kept, put back in the order of the text, and hashed together. So
moving or repeating a passage changes a fingerprint, which a comparison of sets of
k-mers wouldn't see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import let, text_or_empty, words

#: Bins, a power of two; k-mers kept of each; words of a k-mer.
BINS, KEPT, SIZE = 32, 2, 2
#: Hexadecimal digits of a bin; all zero: the bin is empty.
DIGITS = 4


def fingerprint(text: Column) -> Column:
    """``BINS`` groups of ``DIGITS`` hexadecimal digits. Equal texts have equal
    fingerprints. A text with fewer words than a k-mer is one k-mer; one without
    words has empty bins only, like a null text."""

    def sketch(tokens: Column) -> Column:
        n = F.size(tokens)

        def key(i: Column, *number: Column) -> Column:
            # 63 bits of hash, of which the lowest digits give way to the position
            h = F.shiftrightunsigned(F.xxhash64(*[F.get(tokens, i + k) for k in range(SIZE)], *number), 1)
            return h - F.pmod(h, n) + i

        def numbered(keys: Column) -> Column:
            # equal k-mers are neighbours, in the order of the text; the first keeps its key
            def mer(x: Column) -> Column:
                return x - F.pmod(x, n)

            def run(start: Column, end: Column) -> Column:
                again = lambda x, j: F.when(j == 0, x).otherwise(key(F.pmod(x, n).cast("int"), j))
                return F.transform(F.slice(keys, start + 1, end - start), again)

            places = F.sequence(F.lit(0), F.size(keys) - 1)
            starts = F.filter(places, lambda j: (j == 0) | (mer(F.get(keys, j)) != mer(F.get(keys, j - 1))))

            def renumbered(s: Column) -> Column:
                runs = F.transform(s, lambda a, i: run(a, F.coalesce(F.get(s, i + 1), F.size(keys))))
                return F.when(F.size(s) == F.size(keys), keys).otherwise(F.sort_array(F.flatten(runs)))

            return let(starts, renumbered)

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(n - SIZE, F.lit(0))), lambda i: key(i)))
        sketched = let(keys, lambda k: let(numbered(k), lambda m: let(smallest(m), lambda s: digits(s, n))))
        return F.when(n > 0, sketched).otherwise("0" * BINS * DIGITS)

    def bin_of(x: Column) -> Column:
        return F.shiftright(x, 63 - (BINS.bit_length() - 1))

    def smallest(keys: Column) -> Column:
        return F.filter(keys, lambda x, j: (j < KEPT) | (bin_of(x) != bin_of(F.get(keys, j - KEPT))))

    def digits(kept: Column, n: Column) -> Column:
        def one(b: Column) -> Column:
            inside = F.filter(kept, lambda x: bin_of(x) == b)
            ordered = F.transform(
                F.array_sort(F.transform(inside, lambda x: F.struct(F.pmod(x, n).alias("at"), F.shiftright(x, 31).alias("mer")))),
                lambda x: x["mer"],
            )
            value = F.pmod(F.xxhash64(ordered), F.lit(16**DIGITS - 1)) + 1
            return let(ordered, lambda o: F.when(F.size(o) == 0, "0" * DIGITS).otherwise(F.lpad(F.hex(value), DIGITS, "0")))

        return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), one), ""))

    return let(words(text), sketch)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bins among those that either fingerprint fills, from 0 to 1.
    Two texts without words are alike."""
    empty = "0" * DIGITS
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda i: F.struct(F.substring(a, i * DIGITS + 1, F.lit(DIGITS)).alias("a"), F.substring(b, i * DIGITS + 1, F.lit(DIGITS)).alias("b")),
    )
    filled = F.filter(pairs, lambda p: (p["a"] != empty) | (p["b"] != empty))
    same = F.size(F.filter(filled, lambda p: p["a"] == p["b"]))
    return F.when(F.size(filled) == 0, 1.0).otherwise(same / F.greatest(F.size(filled), F.lit(1)))


def fingerprints(docs: DataFrame, *texts: str) -> DataFrame:
    """``docs`` with a column ``<text>_fingerprint`` for each of the columns ``texts``."""
    return docs.withColumns({f"{t}_fingerprint": fingerprint(text_or_empty(t)) for t in texts})
