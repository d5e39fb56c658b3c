"""Column expressions shared by the operators: text parsing and cleaning rules."""

from wxframe.functions.predicates import (
    has_source,
    is_missing,
    is_temperature,
    is_valid,
    quality_accepted,
    rule_reasons,
)
from wxframe.functions.text import (
    calendar_date,
    decimal_number,
    eight_digit_date,
    field,
    split_fields,
    strict_long,
    strip_whitespace,
)

__all__ = [
    "calendar_date", "decimal_number", "eight_digit_date", "field", "has_source", "is_missing",
    "is_temperature", "is_valid", "quality_accepted", "rule_reasons",
    "split_fields", "strict_long", "strip_whitespace",
]
