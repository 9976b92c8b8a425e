"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: every run of five words is hashed once, the top bits of the hash pick
one of ``BINS`` bins, and each bin keeps its least hash. An empty bin borrows from the first
filled one in a probing order of its own, the same for all texts. A fingerprint holds the low
eight bits of each bin; what agrees by chance is taken out of the estimate.

Everything is built from column expressions, so that no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8  # two hexadecimal digits
WORDS = 5
EARLY_PROBES = 6
SPACES = " \t\n\x0b\x0c\r"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of ``WORDS`` words, or of the whole text if it has fewer."""
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        whole = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WORDS - 1), F.lit(1)))
        return F.transform(whole, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WORDS))))

    return _let(hashes, runs)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _least_by_bin(hashes: Column) -> Column:
    """``BINS`` least hashes, null for an empty bin: sorted, each bin's run starts with it."""
    firsts = _let(
        F.sort_array(hashes),
        lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))),
    )
    held = _let(firsts, lambda f: F.map_from_arrays(F.transform(f, _bin), f))
    return _let(held, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(m, b)))


def _filled(bins: Column) -> Column:
    """Empty bins with what they borrow: bin b probes b + step, b + 2 step and so on.

    Each bin has its own odd step, so its probes visit every bin once before they end.
    """

    def borrow(b: Column) -> Column:
        step = F.pmod(F.xxhash64(b), F.lit(BINS)).cast("int").bitwiseOR(F.lit(1))
        probe = lambda n: F.get(bins, (b + step * n).bitwiseAND(F.lit(BINS - 1)))
        all_others = F.transform(F.sequence(F.lit(EARLY_PROBES + 1), F.lit(BINS)), probe)
        last = F.filter(all_others, lambda x: x.isNotNull())[0]
        return F.coalesce(*(probe(F.lit(n)) for n in range(1, EARLY_PROBES + 1)), last)

    return F.transform(bins, lambda x, b: F.when(x.isNotNull(), x).otherwise(borrow(b)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as hexadecimal digits; a null counts as an empty text.

    Equal texts have equal fingerprints, and so have texts that differ in white space only.
    """
    bins = _let(_least_by_bin(_shingle_hashes(F.coalesce(text, F.lit("")))), _filled)
    one = 1 << KEPT_BITS  # in front, so that zeros keep their place
    digits = lambda x: F.substring(F.hex(x.bitwiseAND(F.lit(one - 1)).bitwiseOR(F.lit(one))), 2, KEPT_BITS // 4)
    return F.lower(F.array_join(F.transform(bins, digits), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word runs (0 to 1) of the texts of two fingerprints."""
    width = KEPT_BITS // 4
    part = lambda s, i: F.substring(s, i * width + 1, F.lit(width))
    same = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: part(a, i) == part(b, i))
    chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (F.size(same) / BINS - chance) / (1 - chance))
