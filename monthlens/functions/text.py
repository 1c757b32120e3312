"""Validation and parsing of the raw text fields of a monthly feed.

The feeds deliver periods and values as strings. A row is usable only when
both fields pass the patterns below; everything else is quarantined instead
of being guessed at. All checks are plain Spark expressions, so they run
inside whole-stage code generation and behave the same under ANSI and
legacy casting rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month written as four digits, a hyphen and a month number 01 to 12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# A plain decimal number: optional sign, digits with an optional fraction or a
# point followed by digits, then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Period text exactly as a request for monthly data returns it (no padding).
STRICT_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_is_valid(c: Column | str) -> Column:
    """True when the text, blanks trimmed, is a valid ``YYYY-MM`` month; never null."""
    return F.coalesce(F.trim(_col(c)).rlike(PERIOD_PATTERN), F.lit(False))


def value_is_blank(c: Column | str) -> Column:
    """True when the value text is null or empty after trimming blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def value_is_valid(c: Column | str) -> Column:
    """True when the value text is blank or a plain decimal number; never null."""
    c = _col(c)
    return value_is_blank(c) | F.coalesce(F.trim(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_period(c: Column | str) -> Column:
    """First day of the month for a valid period text, else null."""
    c = _col(c)
    return F.when(period_is_valid(c), F.to_date(F.trim(c), "yyyy-MM"))


def parse_value(c: Column | str) -> Column:
    """The number for a valid non-blank value text, else null.

    The text is validated before the cast, so malformed texts such as ``NaN``
    or ``1d`` (which a bare cast would accept) never become numbers.
    """
    c = _col(c)
    ok = value_is_valid(c) & ~value_is_blank(c)
    return F.when(ok, F.trim(c).try_cast("double"))


def bad_field(period: Column | str, value: Column | str) -> Column:
    """``period``, ``value`` or ``both`` for a malformed row; null for a good one."""
    p_bad = ~period_is_valid(period)
    v_bad = ~value_is_valid(value)
    return (
        F.when(p_bad & v_bad, F.lit("both"))
        .when(p_bad, F.lit("period"))
        .when(v_bad, F.lit("value"))
    )

