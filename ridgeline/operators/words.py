"""Token frequencies over text lines.

Tokens are the maximal runs of characters other than space, tab, newline,
carriage return and form feed (:func:`ridgeline.functions.text.tokens`).
Counting is a ``groupBy(word)`` whose partial phase folds each partition's
tokens to one row per distinct word before the shuffle, so a word that makes
up a large share of the corpus costs one row per partition.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridgeline.functions.text import tokens
from ridgeline.operators.ordering import top_k


def token_rows(lines: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``word``, after the ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "text") -> DataFrame:
    """``word, n``: occurrences of every token."""
    return token_rows(lines, column).groupBy("word").agg(F.count("*").alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word."""
    return top_k(counts, "n", "word", k, position="rank").select("rank", "word", "n")


def corpus_token_totals(lines: DataFrame, column: str = "text") -> DataFrame:
    """One row: ``lines``, ``empty_lines`` (no token), ``tokens`` and
    ``words`` (distinct tokens, exact)."""
    # one row per token, and one without a word for an empty line
    rows = lines.select(F.posexplode_outer(tokens(column)).alias("at", "word"))
    by_word = rows.groupBy("word").agg(
        F.count("*").alias("n"), F.count(F.when(F.coalesce("at", F.lit(0)) == 0, 1)).alias("first")
    )
    found = F.col("word").isNotNull()
    return by_word.agg(
        F.coalesce(F.sum("first"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(~found, F.col("n"))), F.lit(0)).cast("long").alias("empty_lines"),
        F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0)).cast("long").alias("tokens"),
        F.count("word").alias("words"),
    )


def approx_distinct_words(lines: DataFrame, column: str = "text", rsd: float = 0.005) -> DataFrame:
    """One row: ``distinct_words`` (HyperLogLog++ estimate; ``rsd`` 0.005
    keeps it within 2% with probability well above 0.95) and the exact
    ``tokens``."""
    return token_rows(lines, column).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
        F.count("*").alias("tokens"),
    )


def frequent_words(lines: DataFrame, column: str = "text", support: float = 0.001) -> DataFrame:
    """``word, n, share``: every word that makes up at least ``support`` of
    all tokens, with its exact count.

    Spark's aggregation spills to disk when the words outgrow its memory, so
    exact counts need no more of it than estimates would."""
    total = lines.agg(F.sum(F.size(tokens(column)))).first()[0] or 0
    return word_count(lines, column).filter(F.col("n") >= F.lit(support * total)).select(
        "word", "n", (F.col("n") / F.lit(float(total))).alias("share")
    )


def keywords(counts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """``group, pos, word, n, volumes, score``: the ``k`` words that set each
    group apart, from the counts ``group, word, n``.

    A word scores ``n * ln(groups / volumes)``, where ``volumes`` is the number
    of groups that have it. Scores are compared rounded to 9 decimals; ties go
    to the larger ``n``, then to the word in code-point order. Spark keeps
    each task's ``k`` best rows of a group before it shuffles them."""
    groups = counts.agg(F.count_distinct(group)).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("volumes"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.col("n") * F.log(F.lit(float(groups)) / F.col("volumes")))
    best_first = Window.partitionBy(group).orderBy(F.round("score", 9).desc(), F.desc("n"), "word")
    return (
        scored.withColumn("pos", F.row_number().over(best_first))
        .filter(F.col("pos") <= k)
        .select(group, "pos", "word", "n", "volumes", "score")
    )


def neighbour_pairs(lines: DataFrame, column: str = "text") -> DataFrame:
    """``first, second, n``: how often two tokens stand next to each other in a
    line, in that order."""
    words = tokens(column)
    following = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"),
                             F.slice("words", 2, F.size("words") - 1).alias("second"))
    return (
        lines.select(words.alias("words"))
        .filter(F.size("words") > 1)
        .select(F.inline(following).alias("first", "second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("n"))
    )


def collocations(pairs: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """``first, second, n, score``: pairs that stand together more often than
    chance explains, from the counts of :func:`neighbour_pairs`.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table of
    counts; 10.83 is passed by chance once in a thousand. Only pairs with
    ``min_count`` occurrences are joined with their words' totals, so a word
    that starts a large share of all pairs costs its frequent pairs only.
    ``pairs`` is read three times; store it first."""
    total = float(pairs.agg(F.sum("n")).first()[0] or 0)
    starts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    n, a, b, every = F.col("n").cast("double"), F.col("a"), F.col("b"), F.lit(total)

    def term(observed: Column, row: Column, col: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * every / (row * col))).otherwise(0.0)

    score = 2 * (term(n, a, b) + term(a - n, a, every - b) + term(b - n, every - a, b)
                 + term(every - a - b + n, every - a, every - b))
    return (
        pairs.filter(F.col("n") >= min_count)
        .join(starts, "first")
        .join(ends, "second")
        .filter(n * every > a * b)
        .select("first", "second", "n", score.alias("score"))
        .filter(F.col("score") >= min_score)
    )


@F.arrow_udf(StringType())
def _composed(words: pa.Array) -> pa.Array:
    return pc.utf8_normalize(words, form="NFC")


def plain_words(counts: DataFrame, min_letters: int = 5) -> DataFrame:
    """``word, n`` of words without regard to case, outer punctuation and
    Unicode form, from the counts ``word, n`` of tokens as written. Tokens with
    anything but letters inside, or with fewer than ``min_letters``, are left
    out."""
    letters = F.regexp_extract(_composed(F.lower("word")), rf"^\P{{L}}*+(\p{{L}}{{{min_letters},}}+)\P{{L}}*+$", 1)
    return counts.select(letters.alias("word"), "n").filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def misspellings(words: DataFrame, ratio: float = 20) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: words one letter away from one
    that is at least ``ratio`` times as frequent.

    Two words are one insertion, removal, replacement or swap of neighbours
    apart exactly if they become equal by leaving out at most one letter of
    each: none of one, the same place of both, or the same letter at
    neighbouring places. So words meet on what is left of them, and no two
    words are compared that don't share it."""
    places = F.sequence(F.lit(0), F.length("word"))
    # place 0 leaves out nothing
    rest = F.transform(places, lambda i: F.struct(
        i.alias("place"),
        F.when(i > 0, F.substring("word", i, F.lit(1))).alias("letter"),
        F.when(i == 0, F.col("word")).otherwise(
            F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))).alias("rest"),
    ))
    cut = words.select("word", "n", F.inline(rest))
    rare = cut.alias("rare")
    common = cut.filter(F.col("n") >= ratio).alias("common")
    i, j = F.col("rare.place"), F.col("common.place")
    close = (i == 0) | (j == 0) | (i == j) | ((F.abs(i - j) == 1) & (F.col("rare.letter") == F.col("common.letter")))
    found = rare.join(common, (F.col("rare.rest") == F.col("common.rest")) & close
                      & (F.col("common.n") >= F.col("rare.n") * ratio))
    best = F.min(F.struct((-F.col("common.n")).alias("n"), F.col("common.word").alias("word")))
    return found.groupBy(F.col("rare.word").alias("word"), F.col("rare.n").alias("n")).agg(best.alias("best")).select(
        "word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.n")).alias("suggestion_n"))
