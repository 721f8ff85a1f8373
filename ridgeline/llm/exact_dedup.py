"""Exact deduplication by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.scratch import Scratch

_DIGEST = ["sha256", "size", "check"]


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """Group identical texts; one row per input row, dropped ones included.

    Every scan partition's digests form part of one of ``runs`` sorted runs.
    Each round merges ``fan_in`` neighbouring runs into one, keeping per
    digest the id that stays and the number of copies, so a text that a third
    of all rows repeat reaches any merge as at most one row per task. Texts
    count as equal when SHA-256, byte length and a second, independent hash
    all agree.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (lower-case
    hex). ``keep`` says whether the smallest or the largest id of a group
    stays. A null text counts as empty. Null ids never stay while the group
    has another id; rows that repeat an id are kept or dropped together.
    Other columns of ``docs`` are ignored. No rows give no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col), F.lit(""))
    with Scratch(docs.sparkSession) as scratch:
        prints = scratch.store(
            docs.select(
                F.col(id_col).alias("doc_id"),
                F.unhex(F.sha2(text, 256)).alias("sha256"),
                F.octet_length(text).alias("size"),
                F.xxhash64(text).alias("check"),
                F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
            ).sortWithinPartitions(*_DIGEST),
            "digests",
        )
        merged = prints.select("run", *_DIGEST, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"))
        while runs > 1:
            runs = -(-runs // fan_in)
            merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *_DIGEST).agg(
                best("keep_id").alias("keep_id"), F.sum("n").alias("n")
            )
        return scratch.keep(
            prints.drop("run")
            .join(merged.drop("run"), _DIGEST)
            .select(
                "doc_id",
                "keep_id",
                F.col("n").alias("group_size"),
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("sha256")).alias("text_sha256"),
            ),
            "exact-duplicates",
        )
