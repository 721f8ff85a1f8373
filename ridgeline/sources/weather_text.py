"""Text renderings of the weather results.

* station means: ``station,min, max`` — minimum first, comma then comma and
  space, a missing mean written ``NaN`` (``ST2,NaN, 50.0``);
* station series: ``station,[(year, min, max), ...]`` with years ascending
  and a missing mean written ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.formatting import double_text
from ridgeline.sources.text_lines import write_lines


def station_means_lines(means: DataFrame) -> DataFrame:
    """``station_id, line`` for a table of station means."""
    line = F.concat(
        F.col("station_id"),
        F.lit(","),
        double_text("mean_tmin", missing="NaN"),
        F.lit(", "),
        double_text("mean_tmax", missing="NaN"),
    )
    return means.select("station_id", line.alias("line"))


def station_series_lines(series: DataFrame) -> DataFrame:
    """``station_id, line`` for a table of station series.

    The series array is unnested, each entry rendered, and the entries put
    back in year order; each station's list is bounded by its years."""
    entries = series.select("station_id", F.explode("series").alias("e"))
    rendered = entries.select(
        "station_id",
        F.col("e.year").alias("year"),
        F.concat(
            F.lit("("),
            F.col("e.year").cast("string"),
            F.lit(", "),
            double_text("e.mean_tmin", missing="null"),
            F.lit(", "),
            double_text("e.mean_tmax", missing="null"),
            F.lit(")"),
        ).alias("text"),
    )
    joined = rendered.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "text"))).alias("parts")
    )
    line = F.concat(
        F.col("station_id"), F.lit(",["), F.array_join(F.transform("parts", lambda p: p["text"]), ", "), F.lit("]")
    )
    return joined.select("station_id", line.alias("line"))


def write_station_means(means: DataFrame, path: str, mode: str = "error") -> None:
    """S6: write station means as text lines."""
    write_lines(station_means_lines(means), path, mode)


def write_station_series(series: DataFrame, path: str, mode: str = "error") -> None:
    """S7: write station series as text lines."""
    write_lines(station_series_lines(series), path, mode)
