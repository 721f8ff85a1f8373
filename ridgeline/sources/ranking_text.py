"""Top-k ranking files: one ordered text file, in one of three styles.

* ``tuple``: ``(page,rank)``
* ``backticks``: page, two backticks, rank
* ``tilde``: ``page~~rank``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.formatting import double_text
from ridgeline.sources.text_lines import write_ordered_file

STYLES = ("tuple", "backticks", "tilde")


def ranking_lines(top: DataFrame, style: str = "tuple", key: str = "page", score: str = "rank",
                  position: str = "pos") -> DataFrame:
    """``pos, line`` for each row of a top-k table."""
    value = double_text(score)
    if style == "tuple":
        line = F.concat(F.lit("("), F.col(key), F.lit(","), value, F.lit(")"))
    elif style == "backticks":
        line = F.concat(F.col(key), F.lit("``"), value)
    elif style == "tilde":
        line = F.concat(F.col(key), F.lit("~~"), value)
    else:
        raise ValueError(f"style must be one of {STYLES}")
    return top.select(F.col(position).alias("pos"), line.alias("line"))


def write_ranking(top: DataFrame, path: str, style: str = "tuple", mode: str = "error") -> None:
    """Write a top-k table as exactly one text file, lines in rank order."""
    write_ordered_file(ranking_lines(top, style), path, "pos", mode)
