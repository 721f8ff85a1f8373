"""The wiki link graph kept current while dump chunks stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.operators.links import page_links, split_dump_lines
from ridgeline.streaming.sinks import batch_writer, read_appended, start


def start_link_graph(dump: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each page's links the first time that any of its lines has them.

    Spark's state store knows the links seen so far, one row each, so neither
    the stored graph nor a popular page is ever rewritten. A page without
    links leaves a row without a target."""
    found = page_links(split_dump_lines(dump)).select("page", F.explode_outer("links").alias("target"))
    return start(
        found.dropDuplicates(["page", "target"]).writeStream.outputMode("append").foreachBatch(batch_writer(output)),
        checkpoint,
        available_now,
    )


def read_link_graph(spark: SparkSession, output: str) -> DataFrame:
    """``page, links``: the distinct targets of all lines so far."""
    return read_appended(spark, output).groupBy("page").agg(F.array_sort(F.collect_list("target")).alias("links"))
