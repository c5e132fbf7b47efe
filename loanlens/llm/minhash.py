"""Document fingerprints by one-permutation MinHash. DataFrame functions only.

A text's word shingles are hashed once and binned by their highest bits. The smallest hash of
each bin stands for it; an empty bin borrows from a filled one, which it finds by a fixed
sequence of attempts of its own (optimal densification). What stands for a bin is hashed with
the bin's number, so that borrowed hashes differ, and its lowest four bits are kept, packed as one
hexadecimal digit. Two fingerprints agree in a bin by chance once in sixteen times, and
``likeness`` corrects the share of equal digits for that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.tables import SPACE

BIN_BITS = 8
BINS = 1 << BIN_BITS
SHINGLE = 5
#: Attempts after which an empty bin ranks all filled bins instead.
ATTEMPTS = 6


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, also where it is used inside a loop."""
    return F.transform(F.array(value), then)[0]


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")


def shingle_hashes(text: Column, words: int = SHINGLE) -> Column:
    """A hash for each run of ``words`` words; one for the whole text if it has fewer. Null counts as empty."""
    split = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), f"[{SPACE}]+")
    runs = lambda h: F.when(F.size(h) <= words, F.array(F.xxhash64(h))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(h) - words),
                    lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])))
    return _let(F.transform(split, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column, words: int = SHINGLE) -> Column:
    """The text's fingerprint, one hexadecimal digit for each of the 256 bins.

    Equal texts have equal fingerprints, and so have texts that differ in white space only. Repeated shingles count once.
    """
    first = lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1))))

    def digits(low: Column) -> Column:
        return _let(F.transform(low, _bin), lambda filled: F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: digit(low, filled, j)), ""))

    def digit(low: Column, filled: Column, j: Column) -> Column:
        at = lambda b: F.get(low, F.array_position(filled, b.cast("int")).cast("int") - 1)
        ranked = F.array_min(F.transform(low, lambda h: F.struct(F.xxhash64(j, _bin(h)).alias("rank"), h.alias("hash"))))
        found = F.coalesce(at(j), *[at(F.pmod(F.xxhash64(F.lit(t), j), F.lit(BINS))) for t in range(ATTEMPTS)], ranked["hash"])
        return F.lower(F.hex(F.xxhash64(found, j).bitwiseAND(F.lit(15))))

    return _let(_let(F.sort_array(shingle_hashes(text, words)), first), digits)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints."""
    same = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")),
                       F.lit(0), lambda n, x: n + x)
    return F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - 1 / 16) / (1 - 1 / 16))
