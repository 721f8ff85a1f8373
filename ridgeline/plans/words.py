"""Word-count jobs over text lines.

Each ``name(spark, data_dir)`` function reads the stored ``corpus_lines``
table of a data folder; ``run_word_count`` is the command-line job over raw
text files (``python -m ridgeline.plans.words --help``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import passages, words
from ridgeline.plans.tables import load_table
from ridgeline.session import build_session, checkpoint_dir
from ridgeline.sources import pairs
from ridgeline.sources.text_lines import read_lines, write_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "corpus_lines", ["text"])


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token of the corpus."""
    return words.word_count(_lines(spark, data_dir))


def volume_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token per text volume (``source_file, word,
    n``); summed over volumes they give the corpus word count."""
    lines = load_table(spark, data_dir, "corpus_lines", ["source_file", "text"])
    return words.token_rows(lines, keep=["source_file"]).groupBy("source_file", "word").agg(
        F.count("*").alias("n"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts rendered as ``word<TAB>count`` lines."""
    return pairs.pair_lines(word_frequencies(spark, data_dir), "word", "n", sep="\t")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words."""
    return words.top_words(word_frequencies(spark, data_dir), 100)


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, empty lines, tokens and distinct words of the corpus."""
    return words.corpus_token_totals(_lines(spark, data_dir))


def volume_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each volume apart from the rest of the corpus.
    The corpus is counted once; the counts are small beside it."""
    checkpoint_dir(spark)
    return words.keywords(volume_word_frequencies(spark, data_dir).checkpoint(eager=True), "source_file")


def volume_shared_passages(spark: SparkSession, data_dir: str, min_words: int = 7) -> DataFrame:
    """The longest passages that volumes share: quotations, reprints and
    boilerplate of at least ``min_words`` tokens."""
    checkpoint_dir(spark)
    lines = load_table(spark, data_dir, "corpus_lines", ["source_file", "line_no", "line_id", "text"])
    return passages.shared_passages(lines, min_words)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and set phrases: neighbouring words that occur together far more
    often than chance explains."""
    checkpoint_dir(spark)
    return words.collocations(words.neighbour_pairs(_lines(spark, data_dir)).checkpoint(eager=True))


def corpus_misspellings(spark: SparkSession, data_dir: str, ratio: float = 20) -> DataFrame:
    """Likely misprints: words one letter away from one at least ``ratio`` times
    as frequent, which is suggested instead."""
    checkpoint_dir(spark)
    return words.misspellings(words.plain_words(word_frequencies(spark, data_dir)).checkpoint(eager=True), ratio)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words and exact token count."""
    return words.approx_distinct_words(_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, in bounded memory."""
    return words.frequent_words(_lines(spark, data_dir), support=0.001)


def run_word_count(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> None:
    """Text files to ``word<TAB>count`` lines."""
    counts = words.word_count(read_lines(spark, input_path).select(F.col("value").alias("text")))
    write_lines(pairs.pair_lines(counts, "word", "n", sep="\t"), output_path,
                "overwrite" if overwrite else "error")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline.plans.words", description=__doc__)
    parser.add_argument("input", help="text file or folder (plain or compressed)")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    run_word_count(build_session("ridgeline-word-count"), args.input, args.output, args.overwrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
