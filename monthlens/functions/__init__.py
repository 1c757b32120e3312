"""Column expressions: text validation, exact rounding, ratios, correlation, display."""

from monthlens.functions.display import fixed_text, flag_text, percent_text
from monthlens.functions.numeric import (
    pearson,
    percent_change,
    percent_of,
    round_half_even,
    safe_ratio,
)
from monthlens.functions.text import (
    NUMBER_PATTERN,
    PERIOD_PATTERN,
    bad_field,
    parse_period,
    parse_value,
    period_is_valid,
    value_is_blank,
    value_is_valid,
)

__all__ = [
    "NUMBER_PATTERN",
    "PERIOD_PATTERN",
    "bad_field",
    "fixed_text",
    "flag_text",
    "parse_period",
    "parse_value",
    "pearson",
    "percent_change",
    "percent_of",
    "percent_text",
    "period_is_valid",
    "round_half_even",
    "safe_ratio",
    "value_is_blank",
    "value_is_valid",
]
