"""Column expressions that validate and type the raw text fields of the
observation feed. All are Spark built-ins, so they stay inside whole-stage
code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer reading: optional minus sign and ASCII digits, nothing else.
# \z (not $) so that a trailing newline is not accepted.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A yyyyMMdd date: exactly eight ASCII digits; calendar validity is checked
# by parsing.
DATE_TEXT = r"^[0-9]{8}\z"
DATE_PATTERN = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c: str | Column) -> Column:
    """True when the text is an optional minus sign and decimal digits whose
    value fits a 32-bit integer; false for null, blanks, decimals, NaN."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: str | Column) -> Column:
    """The integer value of valid text, else null."""
    c = _col(c)
    return F.when(is_int32_text(c), c.try_cast("int"))


def is_calendar_date(c: str | Column) -> Column:
    """True when the text is a real yyyyMMdd calendar date."""
    c = _col(c)
    return F.coalesce(
        c.rlike(DATE_TEXT) & F.try_to_date(c, DATE_PATTERN).isNotNull(), F.lit(False)
    )


def parse_date(c: str | Column) -> Column:
    """The date of valid yyyyMMdd text, else null."""
    c = _col(c)
    return F.when(is_calendar_date(c), F.try_to_date(c, DATE_PATTERN))


def reject_reason(element: str | Column, value: str | Column, obs_date: str | Column) -> Column:
    """First failing check of a raw observation row, or null when it passes:
    ``short_row`` (element or value missing), ``bad_date``, ``bad_value``."""
    element, value, obs_date = _col(element), _col(value), _col(obs_date)
    return (
        F.when(element.isNull() | value.isNull(), F.lit("short_row"))
        .when(~is_calendar_date(obs_date), F.lit("bad_date"))
        .when(~is_int32_text(value), F.lit("bad_value"))
    )
