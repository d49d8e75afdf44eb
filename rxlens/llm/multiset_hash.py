"""Document fingerprints that add up: a sum of wide vectors hashed from the parts of paragraphs.

A part ends at a line break or at a mark such as a full stop or comma, so the parts of a text make
up the whole text. Each part is hashed to a vector of small numbers, and a fingerprint is the sum
over all parts, whatever their order. Parts can be added to or taken from a fingerprint without
the rest of the text, and the difference of two fingerprints tells how many parts differ.

Three 20-bit lanes share a long, and longs are added modulo 2**60. Everything is a column
expression; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGS = 22
LANE_BITS = 20
MODULUS_MASK = (1 << 3 * LANE_BITS) - 1
VALUE_MASK = sum(15 << LANE_BITS * k for k in range(3))
MEAN, VARIANCE = 7.5, 255 / 12  # of a lane's value for one part, uniform on 0..15

_PART_END = r"(?<=[.,;:!?\n])"


def fingerprint(text: Column) -> Column:
    """An array of longs: the number of parts, then the lanes."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), _PART_END), lambda p: p != "")
    parts = F.transform(parts, lambda p: F.xxhash64(p))

    def add(total: Column, part: Column) -> Column:
        return F.transform(total, lambda lanes, k: (lanes + F.when(k == 0, F.lit(1).cast("long")).otherwise(
            F.xxhash64(part, k).bitwiseAND(F.lit(VALUE_MASK)))).bitwiseAND(F.lit(MODULUS_MASK)))

    return F.aggregate(parts, F.array_repeat(F.lit(0).cast("long"), LONGS + 1), add)


def combined(a: Column, b: Column) -> Column:
    """The fingerprint of two lots of parts together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS_MASK)))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` after parts ``b`` are taken out."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(value: Column) -> Column:
    """A fingerprint as a hexadecimal string, equal for equal fingerprints only."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common parts (Jaccard similarity, 0 to 1) of two fingerprints.

    Equal fingerprints give 1. The estimate comes from the spread of the lanes' differences; its
    error is about a sixth of the number of parts that differ.
    """
    counts = (a[0] + b[0]).cast("double")
    shift = (a[0] - b[0]).cast("double") * MEAN
    whole = F.floor(shift)
    half, size = 1 << (LANE_BITS - 1), 1 << LANE_BITS
    # the shift in every lane, modulo 2**60 like the lanes themselves
    expected = sum((F.shiftleft(whole.bitwiseAND(F.lit(MODULUS_MASK >> LANE_BITS * k)), LANE_BITS * k) for k in range(1, 3)),
                   whole.bitwiseAND(F.lit(MODULUS_MASK)))

    def squares(x: Column) -> Column:
        # The expected shift goes first, as it can exceed a lane's range. Half of each lane's range is
        # added, so that no lane borrows from the next.
        lifted = (x - expected + F.lit(sum(half << LANE_BITS * k for k in range(3)))).bitwiseAND(F.lit(MODULUS_MASK))
        total = F.lit(0.0)
        for k in range(3):
            lane = F.shiftright(lifted, LANE_BITS * k).bitwiseAND(F.lit(size - 1)) - half
            total = total + F.pow(lane - (shift - whole), F.lit(2.0))
        return total

    spread = F.aggregate(F.slice(removed(a, b), 2, LONGS), F.lit(0.0), lambda s, x: s + squares(x))
    differing = spread / (3 * LONGS * VARIANCE)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), counts - differing) / (counts + differing))
