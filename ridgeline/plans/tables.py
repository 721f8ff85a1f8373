"""Loading the stored input tables of a data folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``:

* ``observations`` — the weather feed, one row per CSV line as delivered
  (all fields as text, plus ``source_file`` and ``received_at``);
* ``corpus_lines`` — lines of plain-text volumes;
* ``page_dump`` — one ``name:html`` wiki dump line per row;
* ``link_lists`` — one ``name~~[a, b]`` adjacency line per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One stored table, pruned to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
