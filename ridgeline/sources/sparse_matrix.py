"""Sparse matrix lines: ``id~~(j:w)##(j:w)``, one per vertex.

Entries of a row are in ascending target id; ``w`` is written in the
project's double spelling; a vertex without entries is written ``id~~``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.formatting import double_text
from ridgeline.sources.text_lines import write_lines

ROW_SEPARATOR = "~~"
ENTRY_SEPARATOR = "##"


def sparse_matrix_lines(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, line`` for every id of ``ids``, from ``entries(src, dst,
    weight)``. The entries of a row are gathered per source, so a row's
    list is as long as that vertex's out-degree."""
    rendered = entries.filter(F.col("dst").isNotNull()).select(
        "src", "dst", F.concat(F.lit("("), F.col("dst").cast("string"), F.lit(":"),
                               double_text("weight"), F.lit(")")).alias("text")
    )
    rows = rendered.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("dst", "text"))).alias("parts"))
    joined = ids.select(F.col("id")).join(rows.withColumnRenamed("src", "id"), "id", "left")
    body = F.coalesce(F.array_join(F.transform("parts", lambda p: p["text"]), ENTRY_SEPARATOR), F.lit(""))
    return joined.select("id", F.concat(F.col("id").cast("string"), F.lit(ROW_SEPARATOR), body).alias("line"))


def parse_sparse_matrix_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Coordinates ``src, dst, weight`` from matrix lines, plus one row with
    null ``dst`` and ``weight`` for each row without entries."""
    line = F.col(text_col)
    pos = F.instr(line, ROW_SEPARATOR)
    rows = lines.filter(pos > 0).select(
        F.substring(line, F.lit(1), pos - F.lit(1)).cast("long").alias("src"),
        F.substring(line, pos + F.lit(len(ROW_SEPARATOR)), F.lit(1 << 30)).alias("rest"),
    )
    entries = rows.select(
        "src",
        F.explode_outer(
            F.when(F.col("rest") == F.lit(""), F.array().cast("array<string>")).otherwise(
                F.split("rest", ENTRY_SEPARATOR, -1))
        ).alias("entry"),
    )
    shape = r"^\((-?[0-9]+):(.*)\)\z"
    return entries.select(
        "src",
        F.regexp_extract("entry", shape, 1).try_cast("long").alias("dst"),
        F.regexp_extract("entry", shape, 2).try_cast("double").alias("weight"),
    )


def read_sparse_matrix(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan matrix text files into coordinates (empty rows kept as nulls)."""
    return parse_sparse_matrix_lines(spark.read.text(paths))


def write_sparse_matrix(entries: DataFrame, ids: DataFrame, path: str, mode: str = "error") -> None:
    """Write one line per vertex, empty rows included."""
    write_lines(sparse_matrix_lines(entries, ids), path, mode)
