"""Display text for report values: fixed decimals, percentages and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthlens.functions.numeric import round_half_even


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_text(c: Column | str, decimals: int, suffix: str = "") -> Column:
    """Text of a number with ``decimals`` places, the way Python's ``%.Nf`` prints it.

    Java's formatter rounds half up on the shortest decimal form, so the value is
    first rounded exactly (ties to even on the binary value) and only then
    printed; the rounded value prints without further rounding. A null gives an
    empty string. A negative value that rounds to zero keeps its sign, as in Python.
    """

    def write(x: Column) -> Column:
        rounded = round_half_even(x, decimals)
        # x * 0.0 is a zero with the sign of x, so -0.004 prints as -0.00 like in Python.
        signed = F.when(rounded == 0, x * F.lit(0.0)).otherwise(rounded)
        text = F.format_string(f"%.{decimals}f{suffix.replace('%', '%%')}", signed)
        return F.when(x.isNull(), F.lit("")).otherwise(text)

    # As an element of an array the value is worked out once, not wherever ``write`` names it.
    return F.transform(F.array(_col(c)), write)[0]


def percent_text(c: Column | str, decimals: int = 1) -> Column:
    """A percentage such as ``12.2%``; empty for null."""
    return fixed_text(c, decimals, "%")


def flag_text(c: Column | str) -> Column:
    """``True`` for a set flag and an empty string otherwise; never null."""
    return F.when(_col(c), F.lit("True")).otherwise(F.lit(""))
