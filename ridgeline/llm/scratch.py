"""Intermediate tables of one job, kept in the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.session import scratch_path


class Scratch:
    """Writes tables that cut lineage and removes them when the job is done.

    Tables go below ``spark.checkpoint.dir``, which every executor can read,
    so a lost executor costs only its running tasks. Leaving the context
    removes each folder that this object made, except those of ``keep``: the
    result reads from them after the job has returned.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: list[str] = []

    def store(self, df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
        path = self._write(df, label, compression)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
        path = self._write(df, label, compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, df: DataFrame, label: str, compression: str | None) -> str:
        path = scratch_path(self.spark, label)
        df.write.parquet(path, compression=compression)
        return path

    def drop_stored(self) -> None:
        """Remove the tables stored so far; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._made:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self._made.clear()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc: object) -> None:
        self.drop_stored()
