"""Rendering doubles the way the project's text files spell them.

A double is written as the shortest decimal that reads back as the same
value, with at least one fractional digit (``215.0``, ``-15.0``), and in
``E`` form below 0.001 or from 10^7 (``1.0E-4``, ``1.2345E7``). This is the
layout of ``java.lang.Double.toString`` on current JVMs. Spark's own cast to
string uses the JVM it runs on, and older JVMs sometimes print a digit more
than needed, so the shortest digits come from Python's ``repr`` (which is
exactly shortest) inside an Arrow-batched UDF. It runs only in text sinks,
over the rows being written.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_text(x: float) -> str:
    """One double in the project's text spelling."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0:
        return sign + "0.0"
    text = repr(abs(x))
    mantissa, _, exp_text = text.partition("e")
    exponent = int(exp_text) if exp_text else 0
    int_part, _, frac_part = mantissa.partition(".")
    digits = int_part + frac_part
    # decimal exponent of the first digit of `digits`
    point = len(int_part) - 1 + exponent
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point >= 0:
            whole = digits[: point + 1].ljust(point + 1, "0")
            frac = digits[point + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-point - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point}"


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    # Nulls arrive as NaN here; callers mask them before use.
    return pd.Series([java_double_text(float(v)) for v in values], dtype=object)


def double_text(c: str | Column, missing: str | None = None) -> Column:
    """String column of a double column in the project's spelling; a null
    becomes ``missing`` (left null when ``missing`` is None)."""
    c = F.col(c) if isinstance(c, str) else c
    rendered = _double_text_udf(c.cast("double"))
    if missing is None:
        return F.when(c.isNotNull(), rendered)
    return F.when(c.isNotNull(), rendered).otherwise(F.lit(missing))
