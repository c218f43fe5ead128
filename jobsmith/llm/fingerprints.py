"""Fixed-size fingerprints of texts by one-permutation MinHash.

Every five-word shingle is hashed once.  The top bits of a hash choose a bin and
each bin keeps its least hash.  A bin that stays empty borrows from a filled
one: it tries the bins in a random order of its own, the same for every text,
until it meets one that is filled (optimal densification; Shrivastava, 2017).
Of each bin only four low bits are kept, packed into eight 64-bit numbers.  The
bits are drawn anew for each bin, so that a value borrowed many times does not
agree by chance in many bins at once.  Two unlike bins still agree once in 16
times, which the likeness corrects.

All of it is column expressions, evaluated inside the scan of the texts.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_SHINGLE = 5
BIN_BITS, KEPT_BITS = 7, 4
BINS = 1 << BIN_BITS
BINS_PER_NUMBER = 64 // KEPT_BITS
#: Bins that an empty one tries one by one before it compares its whole order with the filled ones.
TRIED_SINGLY = 6

#: The lowest bit of each four.
_EACH_FOUR = 0x1111111111111111


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(words: Column) -> Column:
    n = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(1), n - WORDS_PER_SHINGLE + 1),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(-1, WORDS_PER_SHINGLE - 1))),
    )
    return F.when(n >= WORDS_PER_SHINGLE, runs).when(n > 0, F.array(F.xxhash64(words)))


def _bin(value: Column) -> Column:
    """0 to BINS - 1, rising with the value."""
    return (F.shiftright(value, 64 - BIN_BITS) + BINS // 2).cast("int")


def _borrowing_order(b: Column) -> Column:
    """All bins in the order in which bin ``b`` looks for a filled one.

    The orders of all bins stand in one text, which Spark reads once into a constant.
    """
    shuffle = random.Random(20170).sample
    orders = json.dumps([shuffle(range(BINS), BINS) for _ in range(BINS)])
    return F.get(F.from_json(F.lit(orders), "array<array<int>>"), b)


def _fill(least: Column) -> Column:
    """One value per bin, from the least values of the filled bins."""

    def fill(by_bin: Column) -> Column:
        def value_of(b: Column) -> Column:
            order = _borrowing_order(b)
            first = (F.try_element_at(by_bin, F.get(order, F.lit(k))) for k in range(TRIED_SINGLY))
            lender = F.get(F.array_intersect(order, F.map_keys(by_bin)), F.lit(0))
            return F.coalesce(F.try_element_at(by_bin, b), *first, F.try_element_at(by_bin, lender))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value_of)

    by_bin = F.map_from_arrays(F.transform(least, _bin), least)
    return F.when(F.size(least) == BINS, least).otherwise(_with(by_bin, fill))


def _pack(values: Column) -> Column:
    """The low bits of all bins, packed into numbers."""
    low = F.transform(values, lambda v, i: F.xxhash64(v, i).bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))

    def pack(bits: Column) -> Column:
        def number(k: Column) -> Column:
            part = F.slice(bits, k * BINS_PER_NUMBER + 1, BINS_PER_NUMBER)
            return F.aggregate(part, F.lit(0).cast("long"), lambda packed, v: F.shiftleft(packed, KEPT_BITS).bitwiseOR(v))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_PER_NUMBER - 1)), number)

    return _with(low, pack)


def fingerprint(text: Column | str) -> Column:
    """The packed fingerprint of a text, ``array<bigint>``; an empty array for a text without words, or null.

    Words are split at white space.  A text of fewer than five words counts as
    one shingle.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def least(ordered: Column) -> Column:  # the first value of every bin
        def opens_bin(v: Column, i: Column) -> Column:
            return F.shiftrightunsigned(v.bitwiseXOR(F.get(ordered, i - 1)), 64 - BIN_BITS) != 0

        return F.filter(ordered, lambda v, i: F.coalesce(opens_bin(v, i), F.lit(True)))

    binned = _with(F.sort_array(_with(words, _shingles)), least)
    packed = _with(binned, lambda v: F.when(v.isNotNull(), _with(_fill(v), _pack)))
    return _with(packed, lambda p: F.coalesce(p, F.array().cast("array<bigint>")))


def fingerprint_text(packed: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(packed, lambda v: F.lpad(F.hex(v), BINS_PER_NUMBER, "0")), ""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated Jaccard similarity, 0 to 1, of the shingles behind two fingerprints.

    Two empty fingerprints are alike; an empty one and any other are not.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def unlike(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(_EACH_FOUR)))

    different = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-KEPT_BITS
    return F.when(F.size(a) != F.size(b), 0.0).otherwise(F.greatest(F.lit(0.0), 1 - different / BINS / (1 - chance)))
