"""Jobs over a folder of document tables, each ``name(spark, data_dir)``.

The folder holds one Parquet table per input: ``documents`` (``doc_id, text,
lang, source, n_chars``), ``labels`` (``doc_id, quality, toxic``) and
``embeddings`` (``vec_id, embedding``). Vocabulary files are looked up in the
folder that ``TOKENIZER_DIR`` names, unless another one is passed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.bpe import encode_documents
from ridgeline.llm.embedding_dedup import near_duplicate_embeddings
from ridgeline.llm.exact_dedup import exact_duplicates
from ridgeline.llm.fill_in_middle import fill_in_middle, original_text
from ridgeline.llm.license_scan import LICENSE_NAMES, scan_licenses
from ridgeline.llm.line_dedup import drop_recurring_lines
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.packing import pack_documents, sequence_pieces
from ridgeline.llm.quality import quality_scores
from ridgeline.llm.sharding import shard_documents
from ridgeline.llm.token_files import read_token_files, write_token_files
from ridgeline.llm.toxicity import toxicity_scores
from ridgeline.llm.vector_codes import compress_vectors
from ridgeline.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their group of identical texts, of which the newest
    (largest id) stays."""
    return exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of word tokens of each document, with digests of its ids and of
    the text decoded from them, to compare two tokenizer versions."""
    encoded = encode_documents(
        table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, "word_bpe_49k.json"), decode=True
    )
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and list each
    document's place, size and checksum in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write training sequences of 4096 tokens, and list where each piece of
    each document lies in them, with the checksum of its written ids."""
    sequences = pack_documents(
        table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, "word_bpe_49k.json"), end_id=2
    )
    return sequence_pieces(sequences).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their group of near copies: at least 85 % of the runs of
    three words in common."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sixteen shards of equally many documents, each a narrow range of
    source, language and length, and list what they hold."""
    text = F.coalesce("text", F.lit(""))
    shards = shard_documents(table(spark, data_dir, "documents"), 16, ["source", "lang", "n_chars"])
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert_index",
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(table(spark, data_dir, "documents"))


def in_held_out_fold(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth kept aside for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return toxicity_scores(docs, labels, held_out=in_held_out_fold()).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", "predicted", "evidence"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a scorer that heuristics have taught."""
    return quality_scores(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with their links and group of near copies (cosine of 0.95)."""
    return near_duplicate_embeddings(table(spark, data_dir, "embeddings"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged to fill in their middle, with digests of the
    training text and of the text rebuilt from it."""
    arranged = fill_in_middle(table(spark, data_dir, "documents"))
    return arranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name or whose notices they hold; ``base``
    columns tell of the plain license names alone."""
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    scanned = scanned.withColumn("base", F.filter("found", lambda x: x["notice"] < len(LICENSE_NAMES)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        "score",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as codes of four bytes, with what the codes lose, also by
    label, and the digest of the codebooks."""
    codes, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
