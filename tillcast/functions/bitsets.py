"""Exact, mergeable integer bitsets stored as 64-bit words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    """Return the bitset word index of an integer. Group by it unless all values are in [0, 63]."""
    return F.shiftright(value, 6)


def bitset_agg(value: Column) -> Column:
    """Aggregate values into a 64-bit word with one bit set per distinct value."""
    bit_position = F.pmod(value, 64).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position))
