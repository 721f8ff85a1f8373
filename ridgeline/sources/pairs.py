"""``key<sep>value`` lines: a vertex dictionary (``page~~id``), a vector
(``id~~value``) or word counts (``word<TAB>count``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.formatting import double_text
from ridgeline.sources.text_lines import write_lines


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(name)
    return F.col(name).cast("string")


def pair_lines(df: DataFrame, key: str, value: str, sep: str = "~~") -> DataFrame:
    """``key, line`` with line ``key<sep>value``; doubles in the project's
    spelling, integers in decimal."""
    return df.select(F.col(key), F.concat(_text(df, key), F.lit(sep), _text(df, value)).alias("line"))


def parse_pair_lines(lines: DataFrame, key: str, value: str, sep: str = "~~",
                     key_type: str = "string", value_type: str = "string", text_col: str = "value") -> DataFrame:
    """Two typed columns from lines split at the last ``sep``, since a page
    name may contain it and a number can't; lines without it are skipped."""
    line = F.col(text_col)
    shape = rf"(?s)^(.*)\Q{sep}\E(.*)\z"
    return lines.filter(F.instr(line, sep) > 0).select(
        F.regexp_extract(line, shape, 1).try_cast(key_type).alias(key),
        F.regexp_extract(line, shape, 2).try_cast(value_type).alias(value),
    )


def read_pairs(spark: SparkSession, paths: str | list[str], key: str, value: str, sep: str = "~~",
               key_type: str = "string", value_type: str = "string") -> DataFrame:
    """Scan ``key<sep>value`` text files with the given column types."""
    return parse_pair_lines(spark.read.text(paths), key, value, sep, key_type, value_type)


def write_pairs(df: DataFrame, path: str, key: str, value: str, sep: str = "~~", mode: str = "error") -> None:
    """Write ``key<sep>value`` lines."""
    write_lines(pair_lines(df, key, value, sep), path, mode)
