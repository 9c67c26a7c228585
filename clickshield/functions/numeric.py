"""Integer narrowing and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_unsigned(col: Column | str, bits: int = 16) -> Column:
    """Narrow a non-negative count to ``bits`` unsigned bits, wrapping on overflow.

    This reproduces storing a count in an unsigned 8- or 16-bit integer:
    65,536 becomes 0 and 80,000 becomes 14,464 for 16 bits.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(1 << bits)).cast("long")


def round_half_even(col: Column | str) -> Column:
    """Round to the nearest integer, halves to even (0.5 -> 0, 1.5 -> 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0)
