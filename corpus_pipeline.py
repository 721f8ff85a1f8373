"""Cleaning and packing a corpus for training, as a list of stages.

Each stage is a function ``(spark, docs, data_dir)``. It gets all documents that
the stage before it kept, and its own decisions take effect in what it
returns. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.line_dedup import drop_recurring_lines
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.quality import quality_scorer
from ridgeline.llm.queries import table
from ridgeline.llm.scratch import Scratch
from ridgeline.llm.toxicity import toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that resemble those labelled toxic."""
    scorer = toxicity_scorer(docs, table(spark, data_dir, "labels"))
    return docs.where(scorer(F.col("text"))["score"] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that aren't running text, and empty ones."""
    return docs.where(quality_scorer(docs)(F.col("text"))["score"] >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; every document stays."""
    return drop_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, vocabulary, end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written
    before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
        return scratch.keep(STAGES[-1][1](spark, docs, data_dir), "pipeline")
