"""Wiki dump lines: ``name:html``, one page per line, plain or bz2."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.links import split_dump_lines


def read_page_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan dump files into ``page, html`` split at the first colon (lines
    without one are dropped), with the file each line came from as
    ``dump_file``. bz2 and other Hadoop codecs are read transparently."""
    lines = spark.read.text(paths).withColumn("dump_file", F.input_file_name())
    return split_dump_lines(lines, text_col="value")
