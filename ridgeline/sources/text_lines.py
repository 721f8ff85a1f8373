"""Plain text folders: one record per line.

Sinks refuse to write into an existing folder unless ``mode="overwrite"``
is asked for, so a mistyped path never deletes earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("error", "errorifexists", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    return mode


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files (plain, or compressed with any codec Hadoop knows,
    such as bz2 or gzip) as a ``value`` column."""
    return spark.read.text(paths)


def write_lines(lines: DataFrame, path: str, mode: str = "error", column: str = "line") -> None:
    """Write one column as a text folder, one line per row, in parallel."""
    lines.select(F.col(column).alias("value")).write.mode(_check_mode(mode)).text(path)


def write_ordered_file(lines: DataFrame, path: str, order_by: str, mode: str = "error",
                       column: str = "line") -> None:
    """Write a short, ordered list (a top-k report) as exactly one text file
    with its lines in ``order_by`` order. Only for inputs of bounded size:
    the rows pass through one task."""
    (
        lines.select(F.col(order_by), F.col(column).alias("value"))
        .coalesce(1)
        .sortWithinPartitions(order_by)
        .select("value")
        .write.mode(_check_mode(mode))
        .text(path)
    )
