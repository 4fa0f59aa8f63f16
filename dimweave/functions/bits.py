"""Activity bitmasks over date lists.

A day of age ``a`` (snapshot day minus active day) carries weight
``2 ** (top_bit - a)`` for ``0 <= a <= top_bit``; older days add nothing.
With ``top_bit = 32`` the snapshot day itself is bit 32, which lies outside
the low 32 bits shown by the string form and counted by the popcount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW32 = 0xFFFFFFFF


def activity_bits(days: Column, as_of: Column, top_bit: int = 32) -> Column:
    """Sum of the weights of the listed days (each day listed once)."""
    aged = F.transform(days, lambda d: F.datediff(as_of, d))
    kept = F.filter(aged, lambda a: (a >= 0) & (a <= top_bit))
    return F.aggregate(
        kept,
        F.lit(0).cast("long"),
        lambda acc, a: acc
        + F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(top_bit) - a).cast("int")),
    )


def low_bits_string(bits: Column, width: int = 32) -> Column:
    """The low ``width`` bits as '0'/'1' characters, most significant first."""
    mask = (1 << width) - 1
    return F.lpad(F.bin(bits.bitwiseAND(F.lit(mask).cast("long"))), width, "0")


def popcount_low(bits: Column, width: int = 32) -> Column:
    """Number of set bits among the low ``width`` bits."""
    mask = (1 << width) - 1
    return F.bit_count(bits.bitwiseAND(F.lit(mask).cast("long"))).cast("long")


def age_mask(max_age: int, top_bit: int = 32) -> int:
    """Bits of ages 0 to ``max_age`` inclusive, with age ``a`` at bit ``top_bit - a``."""
    return sum(1 << (top_bit - a) for a in range(0, max_age + 1))


def active_within(bits: Column, days: int, top_bit: int = 32) -> Column:
    """True when the bitmask has activity in the ``days`` days ending on its snapshot day."""
    return bits.bitwiseAND(F.lit(age_mask(days - 1, top_bit)).cast("long")) != F.lit(0).cast("long")
