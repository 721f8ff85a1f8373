"""Dropping lines that recur across documents, by a tree of line templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.scratch import Scratch

_FIELD = "<*>"
_DIGITS = r"[^ ]*[0-9][^ ]*"
#: Hashes that a text's sketch has at most.
_SKETCH = 24
#: Words of a line from which on some may be variable fields.
_TEMPLATE_WORDS = 6


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _leaves(words: str) -> Column:
    """The leaves that a line descends to in the tree of templates.

    The first level is the number of words. The next ones take the words at
    the line's beginning, in its middle and at its end, of which one place may
    be a variable field, whatever stands there.
    """
    n = F.size(words)
    width = F.least(F.lit(3), F.floor(n / 4)).cast("int")
    begins = F.slice(words, F.lit(1), width)
    middle = F.slice(words, (F.floor((n - width) / 2) + 1).cast("int"), width)
    ends = F.slice(words, n - width + 1, width)
    paths = [(begins, middle), (begins, ends), (middle, ends)]
    leaves = F.array(*(F.xxhash64(n, F.lit(i), *places) for i, places in enumerate(paths)))
    return F.when(n >= _TEMPLATE_WORDS, leaves).otherwise(F.array().cast("array<bigint>"))


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's phrases, which tell how much two texts share."""
    phrases = F.array_distinct(F.split(text, r"[\p{P}\s]*[\p{P}\n]\s*"))
    return F.slice(F.sort_array(F.transform(phrases, lambda x: F.hash(x))), 1, _SKETCH)


def _copies(a: Column, b: Column) -> Column:
    """Whether two texts have half of their phrases in common, a third of all."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, _SKETCH)
    return 3 * F.size(F.array_intersect(F.array_intersect(least, a), b)) >= F.size(least)


def _words(line: Column) -> Column:
    """Hashes of a line's words; every word with a digit is the same variable field."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _DIGITS, _FIELD)).otherwise(line)
    return F.transform(F.split(masked, " "), lambda w: F.hash(w))


def _templates(shared: DataFrame, constant: float, agree: float) -> DataFrame:
    """``place, n_words, key`` for the lines of leaves that keep enough constant words."""
    distinct = shared.select("leaf", "words").distinct()
    sizes = distinct.groupBy("leaf").agg(F.count("*").alias("size"))

    def placed(words: Column) -> Column:
        """Each word and its place as one number; null for a field."""
        return F.transform(words, lambda w, i: F.when(w != F.hash(F.lit(_FIELD)), F.shiftleft(i.cast("long"), 32) + w))

    common = (
        distinct.select("leaf", F.explode_outer(placed(F.col("words"))).alias("word"))
        .groupBy("leaf", "word")
        .agg(F.count("*").alias("n"))
        .join(sizes.hint("merge"), "leaf")
        .where(F.col("n") >= F.greatest(agree * F.col("size"), F.least("size", F.lit(2))))
        # a few words for each place of a line; a set leaves out nulls
        .groupBy("leaf")
        .agg(F.collect_set("word").alias("common"))
    )
    kept = F.array_intersect(placed(F.col("words")), F.col("common"))
    enough = F.size("kept") >= constant * F.col("n_words")
    # a null key instead of a filter, which would compute the words twice
    return (
        shared.join(common.hint("merge"), "leaf")
        .select("place", "leaf", F.size("words").alias("n_words"), kept.alias("kept"))
        .select("place", "n_words", F.when(enough, F.xxhash64("leaf", "kept")).alias("key"))
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_bytes: int = 12,
    constant: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_words: int = 50,
    agree: float = 0.3,
) -> DataFrame:
    """Remove boilerplate: lines that recur across documents, or whose template does.

    A line descends a tree of fixed depth: by its number of words, then by the
    words at its beginning, middle and end, one of which may vary. A word
    stays in the template where a share of ``agree`` of the leaf's different
    lines have it; other places, and words with digits, are variable fields. A
    template counts if it is constant in a share of ``constant`` of its words;
    identical lines match without one, however short their words are.

    A line recurs if it stands in ``min_documents`` (two at least) documents
    that aren't copies of each other, or in two if it has ``long_words``
    words. Documents with half of their phrases in common are copies and count
    as one, so they stay whole for document-level deduplication, however many
    there are. The first document with a recurring line keeps it, the others
    lose theirs.

    Returns ``docs`` with the same rows and columns and shorter texts. Lines
    of under ``min_bytes`` bytes (a Chinese character has three), and null or
    empty texts, stay as they are; an empty table stays empty. A null id, or
    an id that several rows repeat, counts as one document. Columns of any
    name may be in ``docs``.
    """
    plain = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.col(text_col).alias("text"))
    line = F.trim("line")
    # every joined table grows with the documents, so all joins are merge joins
    # and the plan is the same at every size
    with Scratch(docs.sparkSession) as scratch:
        # The outer form keeps Spark from adding a filter that splits the texts
        # again. Words travel as hashes, and every text is read once here.
        lines = scratch.store(
            plain.select("doc", F.posexplode_outer(_lines(F.col("text"))).alias("at", "line"))
            .where(F.octet_length(line) >= min_bytes)
            .select(
                F.struct("doc", "at").alias("place"),
                F.xxhash64(line).alias("hash"),
                _words(line).alias("words"),
            ),
            "lines",
        )
        by_leaf = lines.select("place", "hash", F.explode_outer(_leaves("words")).alias("leaf")).where("leaf is not null")
        # leaves that hold different lines
        leaves = scratch.store(
            by_leaf.groupBy("leaf").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("leaf"),
            "leaves",
        )
        inside = scratch.store(by_leaf.join(leaves.hint("merge"), "leaf").select("leaf", "place"), "places-in-leaves")
        shared = scratch.store(lines.select("place", "words").join(inside.hint("merge"), "place"), "shared-lines")
        found = scratch.store(
            lines.select("place", F.size("words").alias("n_words"), F.col("hash").alias("key")).unionByName(
                _templates(shared, constant, agree)
            ),
            "keyed-lines",
        )
        repeated = scratch.store(
            found.where("key is not null")
            .groupBy("key")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .where("first.doc <> last.doc")
            .select("key", "first"),
            "repeated",
        )
        members = found.join(repeated.hint("merge"), "key").groupBy("key", "place.doc").agg(F.max("n_words").alias("n_words"))
        sketches = plain.where("text is not null").select("doc", _sketch(F.col("text")).alias("sketch"))
        others = scratch.store(
            members.join(sketches.groupBy("doc").agg(F.min("sketch").alias("sketch")).hint("merge"), "doc"), "members"
        )
        # each step leaves the documents that are no copies of those taken so far
        recurring = None
        for n in range(2, max(2, min_documents) + 1):
            taken = others.groupBy("key").agg(F.min_by("sketch", "doc").alias("taken"))
            others = scratch.store(
                others.join(taken.hint("merge"), "key").where(~_copies(F.col("sketch"), F.col("taken"))).drop("taken"), "others"
            )
            if n == 2:
                recurring = others.where(F.col("n_words") >= long_words).select("key")
        recurring = repeated.join(recurring.union(others.select("key")).hint("merge"), "key", "left_semi")
        dropped = scratch.keep(
            found.join(recurring.hint("merge"), "key")
            .where("place <> first")
            .groupBy("place.doc")
            .agg(F.collect_set("place.at").alias("at")),
            "dropped-lines",
        )
    # names that no column of the documents can have, since they hold it all
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.col(f"row.`{text_col}`")
    kept = F.filter(_lines(text), lambda x, i: ~F.array_contains("at", i))
    shorter = F.when(F.col("at").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return rows.join(dropped.hint("merge"), F.struct(F.col(f"row.`{id_col}`").alias("id")) == F.col("doc"), "left").select(
        *((shorter if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns)
    )
