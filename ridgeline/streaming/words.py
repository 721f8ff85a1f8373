"""Word counts kept current while text lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridgeline.operators.words import word_count
from ridgeline.streaming.sinks import read_latest, start, table_writer


def start_word_counts(lines: DataFrame, output: str, checkpoint: str, column: str = "text",
                      available_now: bool = False) -> StreamingQuery:
    """Running ``word, n`` in Spark's state store; each batch writes the
    words it changed."""
    return start(
        word_count(lines, column).writeStream.outputMode("update")
        .foreachBatch(table_writer(output, ["word"])),
        checkpoint,
        available_now,
    )


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``word, n``."""
    return read_latest(spark, output, ["word"])
