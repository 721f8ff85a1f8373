"""Adjacency-list lines: ``name<sep>[a, b, c]``, optionally ``<sep>rank``.

The separator is a parameter because two conventions exist: ``~~`` and two
backticks. Targets inside the brackets are separated by comma and space, so a
name that itself contains ``, `` cannot be written (the sink refuses it) and,
when read, splits into two names, exactly as the lines say.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.formatting import double_text
from ridgeline.sources.text_lines import write_lines

TARGET_SEPARATOR = ", "


def _quote(text: str) -> str:
    """A regex (Java syntax) matching ``text`` literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def parse_adjacency_lines(lines: DataFrame, sep: str = "~~", text_col: str = "value",
                          merge: bool = True) -> DataFrame:
    """Adjacency rows ``page, links, rank`` from a DataFrame of lines.

    A line counts if it contains ``sep``: the page is the text before the
    first ``sep`` and must be non-empty; the rest, blanks around it
    removed, must be ``[...]`` optionally followed by ``sep`` and a rank,
    else the line is skipped. Targets are the bracket text split at each
    ``, `` (none for ``[]``). With ``merge`` (default) the lines of one page
    are merged into one row whose links are the distinct targets in
    code-point order; ``rank`` is null when no line carries one.
    """
    line = F.col(text_col)
    pos = F.instr(line, sep)
    page = F.substring(line, F.lit(1), pos - F.lit(1))
    rest = F.regexp_replace(F.substring(line, pos + F.lit(len(sep)), F.lit(1 << 30)), r"^[ \t]+|[ \t]+$", "")
    shape = r"^\[(.*)\](?:" + _quote(sep) + r"(.*))?\z"
    parsed = lines.select(
        page.alias("page"),
        rest.alias("rest"),
        (pos > F.lit(0)).alias("has_sep"),
    ).filter(F.col("has_sep") & (F.col("page") != F.lit("")) & F.col("rest").rlike(r"(?s)" + shape))
    inner = F.regexp_extract(F.col("rest"), r"(?s)" + shape, 1)
    rank_text = F.regexp_extract(F.col("rest"), r"(?s)" + shape, 2)
    # after the bracket, only a rank may follow
    parsed = parsed.filter(F.col("rest").endswith("]") | F.trim(rank_text).try_cast("double").isNotNull())
    rows = parsed.select(
        "page",
        F.when(inner == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(inner, _quote(TARGET_SEPARATOR), -1))
        .alias("links"),
        F.when(rank_text != F.lit(""), F.trim(rank_text).try_cast("double")).alias("rank"),
    )
    if not merge:
        return rows
    # Merged on link rows: (page, target) pairs are deduplicated map-side
    # before the shuffle, so repeated lines and repeated targets cost nothing
    # extra and only each page's final list is gathered.
    pairs = rows.select("page", F.explode_outer("links").alias("target"), "rank").groupBy("page", "target").agg(
        F.max("rank").alias("rank"))
    return pairs.groupBy("page").agg(
        F.array_sort(F.collect_list("target")).alias("links"),
        F.max("rank").alias("rank"),
    )


def read_adjacency(spark: SparkSession, paths: str | list[str], sep: str = "~~") -> DataFrame:
    """Scan adjacency text files (plain or compressed)."""
    return parse_adjacency_lines(spark.read.text(paths), sep)


def writable(adj: DataFrame, sep: str = "``") -> DataFrame:
    """Condition column: neither the page nor any target contains ``sep`` or
    the target separator, so the line reads back as the same graph."""
    def clean(c):
        return ~(F.contains(c, F.lit(sep)) | F.contains(c, F.lit(TARGET_SEPARATOR)))
    return clean(F.col("page")) & F.forall(F.col("links"), clean)


def adjacency_lines(adj: DataFrame, sep: str = "``", with_rank: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(lines, unwritable)``: ``page, line`` for each writable page and
    the ``page`` names that cannot be written with ``sep``."""
    ok = writable(adj, sep)
    line = F.concat(F.col("page"), F.lit(sep), F.lit("["), F.array_join("links", TARGET_SEPARATOR), F.lit("]"))
    if with_rank:
        line = F.concat(line, F.lit(sep), double_text("rank", missing=""))
    flagged = adj.withColumn("_ok", ok)
    lines = flagged.filter(F.col("_ok")).select("page", line.alias("line"))
    bad = flagged.filter(~F.col("_ok")).select("page")
    return lines, bad


def write_adjacency(adj: DataFrame, path: str, sep: str = "``", with_rank: bool = False,
                    mode: str = "error") -> None:
    """Write the graph as text; refuses (raises ``ValueError``) when a name
    contains the separator or ``, ``."""
    lines, bad = adjacency_lines(adj, sep, with_rank)
    offenders = bad.limit(5).collect()
    if offenders:
        names = ", ".join(repr(r.page) for r in offenders)
        raise ValueError(f"cannot write names containing {sep!r} or ', ': {names}")
    write_lines(lines, path, mode)
