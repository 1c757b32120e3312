"""Numeric expressions shared by the analytics: rounding, ratios, correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, used to split a double into two
# halves whose products with a small integer are exact.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round a double to ``decimals`` places, ties to even, on its exact binary value.

    ``rint(x * 10**d) / 10**d`` is right except when the product lands exactly
    on a half although the exact product does not (the multiplication itself
    rounded). The exact rounding error of the product is recovered with a
    Veltkamp split (valid while ``10**d`` needs at most 27 bits, so ``d <= 8``)
    and decides those ties. ``+ 0.0`` turns ``-0.0`` into ``0.0``.
    Spark's ``round`` (half up) and ``bround`` (on the shortest decimal
    representation) both differ from this rule on ordinary inputs.
    """
    if not 0 <= decimals <= 8:
        raise ValueError("decimals must be between 0 and 8")
    x = _col(c)
    scale = float(10**decimals)
    p = x * F.lit(scale)
    nearest = F.rint(p)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    tie = F.abs(p - nearest) == F.lit(0.5)
    k = (
        F.when(tie & (err > 0), p + F.lit(0.5))
        .when(tie & (err < 0), p - F.lit(0.5))
        .otherwise(nearest)
    )
    return k / F.lit(scale) + F.lit(0.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when either is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, null for a missing side or a zero whole."""
    return safe_ratio(part, whole) * F.lit(100.0)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current / previous - 1) * 100``; null for a missing side or a zero base."""
    return (safe_ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation aggregate over the rows where both sides are present.

    Built from ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` so that null pairs
    are skipped pairwise. A constant side or fewer than two pairs give null. A side
    is constant when its least and greatest value are equal: merging the partial
    sums of several tasks can leave it a tiny spread.
    """
    y, x = _col(y), _col(x)
    both = y.isNotNull() & x.isNotNull()
    varies = [F.max(F.when(both, side)) > F.min(F.when(both, side)) for side in (y, x)]
    ratio = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies[0] & varies[1], ratio)
