"""Rounding, change and validity expressions on numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, on its exact binary value.

    This is Python's ``round(x, places)``: 2.675 is stored as 2.67499.. and
    gives 2.67, while 0.125 is exact and gives 0.12. ``format_number`` rounds
    the exact binary value half-even; the grouping commas are removed before
    the text is read back. Adding 0.0 turns -0.0 into 0.0.
    """
    text = F.translate(F.format_number(col(c), places), ",", "")
    return F.when(col(c).isNull(), F.lit(None).cast("double")).otherwise(
        text.try_cast("double") + F.lit(0.0))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the shortest decimal text of the double."""
    return F.round(col(c), places) + F.lit(0.0)


def round_whole_even(c: Column | str) -> Column:
    """Whole number, ties to even (2.5 gives 2), as a bigint."""
    return F.bround(col(c), 0).cast("bigint")


def round_whole_half_up(c: Column | str) -> Column:
    """Whole number, half away from zero (2.5 gives 3, -0.4 gives 0), as a bigint."""
    return F.round(col(c), 0).cast("bigint")


def pct_change(first: Column | str, last: Column | str) -> Column:
    """(last - first) / first * 100, null when first is 0 or missing."""
    return F.try_divide(col(last) - col(first), col(first)) * F.lit(100.0)


def exact_sum(c: Column | str) -> Column:
    """Sum of whole numbers as a decimal, which doesn't overflow where a bigint would."""
    return F.sum(col(c).cast("decimal(38,0)"))


def is_valid_number(c: Column | str) -> Column:
    """Not null and not NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def round_to(c: Column | str, rounding: str, places: int = 2) -> Column:
    """Round by the named rule: ``half_even`` or ``half_up``."""
    if rounding == "half_even":
        return round_half_even(c, places)
    if rounding == "half_up":
        return round_half_up(c, places)
    raise ValueError(f"unknown rounding rule: {rounding!r}")
