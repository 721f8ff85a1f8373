"""Column-level helpers shared by the operators."""

from ridgeline.functions.text import tokens
from ridgeline.functions.validation import (
    is_calendar_date,
    is_int32_text,
    parse_date,
    parse_int32,
    reject_reason,
)

__all__ = [
    "tokens",
    "is_calendar_date",
    "is_int32_text",
    "parse_date",
    "parse_int32",
    "reject_reason",
]
