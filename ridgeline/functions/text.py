"""Tokenizing text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, carriage return and form feed separate tokens. Every
# other character, including no-break and zero-width spaces, is part of one.
SEPARATOR_RUN = r"[ \t\n\r\f]+"


def tokens(c: str | Column) -> Column:
    """Array of the maximal runs of non-separator characters of a line, in
    order, with case, punctuation and code points kept as written."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(c, SEPARATOR_RUN), lambda t: t != F.lit(""))
