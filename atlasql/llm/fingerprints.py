"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Each five-word shingle is hashed once.  The top bits of the hash choose one of
128 bins, and each bin keeps its least hash.  A bin that stays empty borrows
the value of a filled bin, chosen by a hash of both bin numbers, so any two
texts that fill the same bins choose alike (optimal densification).  The low
eight bits of each bin, written as hexadecimal digits, are the fingerprint.

The share of equal bins overstates the Jaccard similarity of two texts, as
unlike bins agree by chance once in 256; ``likeness`` takes that out.

Built-in expressions only, one row at a time: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atlasql.llm.words import bound, words_of

BIN_BITS, KEPT_BITS, WORDS = 7, 8, 5
BINS = 1 << BIN_BITS


# The highest hash of each bin, in the order of the sorted hashes.
_NONE = [((b - BINS // 2) << (64 - BIN_BITS)) | ((1 << (64 - BIN_BITS)) - 1) for b in range(BINS)]
_EMPTY = (1 << (64 - BIN_BITS)) - 1
_TRIES = 8


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BIN_BITS)


def _shingles(words: Column) -> Column:
    """Hashes of the runs of five words, or of all words where there are fewer."""

    def runs(h: Column) -> Column:
        full = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WORDS - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(h, i + j) for j in range(1, WORDS))))
        return F.when(F.size(h) >= WORDS, full).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)


def bins(text: Column) -> Column:
    """The kept bits of each of the 128 bins, as bytes; an empty array for a
    text without words and for null."""

    def least(h: Column) -> Column:
        return F.filter(h, lambda x, i: F.coalesce(_bin(x) != _bin(F.get(h, i - 1)), F.lit(True)))

    def dense(mins: Column) -> Column:
        filled = lambda m: F.when(m.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, m)

        def borrowed(b: Column) -> Column:
            tries = [filled(F.get(mins, F.xxhash64(b, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int"))) for t in range(_TRIES)]
            # where few bins are filled: the one of least hash together with b
            ranked = F.array_min(F.transform(F.filter(mins, lambda m: filled(m).isNotNull()), lambda m: F.struct(F.xxhash64(b, _bin(m)).alias("rank"), m.alias("m"))))
            return F.coalesce(*tries, ranked["m"])

        return F.transform(mins, lambda m, b: F.coalesce(filled(m), borrowed(b))).cast("array<bigint>")

    def kept(h: Column) -> Column:
        every = F.sort_array(F.concat(h, F.array(*map(F.lit, _NONE))))
        low = F.transform(bound(bound(every, least), dense), lambda m: (m.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))
        return F.when(F.size(h) > 0, low).otherwise(F.array().cast("array<tinyint>"))

    return bound(_shingles(words_of(text)), kept)


def fingerprint(bins: Column) -> Column:
    """Bins as 256 hexadecimal digits.  Equal texts have equal fingerprints."""
    digits = F.array(*(F.lit(f"{i:02x}") for i in range(256)))
    return F.array_join(F.transform(bins, lambda b: F.get(digits, b.cast("int") + 128)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two arrays of
    bins.  Two texts without words are alike, 1; one without words and one with
    are not, 0."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    chance = 1.0 / (1 << KEPT_BITS)
    corrected = F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(F.size(a) == F.size(b), F.when(F.size(a) == 0, 1.0).otherwise(corrected)).otherwise(0.0)
