"""Longest passages that several text volumes have in common.

All tokens get a position in one sequence, volume after volume. Stretches of
``min_words`` tokens that stand in two volumes are the seeds; everything else
is left behind. Prefix doubling then names stretches of 2, 4, 8, ... seeds by
content, as long as two volumes share them, and a walk back down through the
same names finds how far each position's text is shared.

Volumes, lines and passages of any size are spread over tasks: no step
gathers a volume, or all places of a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.text import tokens

#: Tokens kept together in one row.
_CHUNK = 4096
_ROW_BITS = 33  # of monotonically_increasing_id


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _place_tokens(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``at, volume, word`` for every token and ``volume, source_file``.

    ``at`` counts all tokens in order of volume, line number and line id;
    ``volume`` is the ``at`` of the volume's first token. Sorted partitions
    number their own tokens, and one count per partition moves them apart."""
    in_order = (
        lines.repartitionByRange("source_file", "line_no")
        .groupBy("source_file", "line_no", "text")
        .agg(F.min("line_id").alias("line_id"))
        .sortWithinPartitions("source_file", "line_no", "line_id", "text")
        .select("source_file", F.explode(tokens("text")).alias("word"))
        .select("source_file", "word", F.monotonically_increasing_id().alias("row"))
        .select("source_file", "word", F.shiftright("row", _ROW_BITS).alias("part"),
                F.col("row").bitwiseAND((1 << _ROW_BITS) - 1).alias("row"))
        .checkpoint()
    )
    pieces = in_order.groupBy("part", "source_file").agg(F.count("*").alias("n"), F.min("row").alias("row"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    at = F.col("offset") + F.col("row")
    volumes = pieces.join(F.broadcast(parts), "part").groupBy("source_file").agg(F.min(at).alias("volume")).checkpoint()
    placed = in_order.join(F.broadcast(parts), "part").join(volumes, "source_file")
    return placed.select(at.alias("at"), "volume", "word"), volumes


def _chunks(placed: DataFrame, overlap: int) -> DataFrame:
    """``chunk, tokens``: tokens in rows of ``_CHUNK``, each followed by the
    first ``overlap`` tokens of the next."""
    chunk = F.floor(F.col("at") / _CHUNK)
    also = F.when((F.col("at") % _CHUNK < overlap) & (chunk > 0), F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    return (
        placed.select(F.explode(also).alias("chunk"), F.struct("at", "volume", "word").alias("token"))
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )


def _seeds(chunks: DataFrame, min_words: int) -> DataFrame:
    """``at, volume, name`` of each stretch of ``min_words`` tokens."""
    stretch = F.transform(
        F.sequence(F.lit(0), F.least(F.size("tokens") - min_words, F.lit(_CHUNK - 1))),
        lambda i: F.struct(
            F.col("tokens")[i]["at"].alias("at"),
            F.col("tokens")[i]["volume"].alias("volume"),
            F.col("tokens")[i + (min_words - 1)]["volume"].alias("last"),
            # tokens hold no blanks, so joining them keeps different ones apart
            _name(F.concat_ws(" ", F.slice("words", i + 1, min_words))).alias("name"),
        ),
    )
    return (
        chunks.where(F.size("tokens") >= min_words)
        .withColumn("words", F.col("tokens.word"))
        .select(F.explode(stretch).alias("s"))
        .where("s.volume = s.last")
        .select("s.at", "s.volume", "s.name")
    )


def _in_two_volumes(stretches: DataFrame) -> DataFrame:
    shared = stretches.groupBy("name").agg(F.min("volume").alias("lo"), F.max("volume").alias("hi")).where("lo < hi")
    return stretches.join(shared, "name", "left_semi").select("at", "volume", "name")


def _doublings(seeds: DataFrame) -> list[DataFrame]:
    """Names of the shared stretches of 1, 2, 4, ... seeds at each position."""
    level, levels = _in_two_volumes(seeds).checkpoint(), []
    while not level.isEmpty():
        ahead = level.select((F.col("at") - (1 << len(levels))).alias("at"), F.col("name").alias("next"))
        levels.append(level)
        level = _in_two_volumes(
            level.join(ahead, "at").select("at", "volume", _name(F.col("name"), F.col("next")).alias("name"))
        ).checkpoint()
    return levels


def _shared_lengths(levels: list[DataFrame]) -> DataFrame:
    """``at, volume, seeds, name``: the longest shared stretch from each
    position on, in seeds.

    A position joins at its longest doubling and tries each smaller one behind
    it. Positions with the same text so far and the same text ahead move on
    together if they lie in two volumes. One of them stays behind as a stand-in
    for all, so that those that branch off later still find their partners.
    """
    state = None
    for k in reversed(range(len(levels))):
        here = levels[k]
        enter = here.select("at", "volume", F.lit(1 << k).cast("long").alias("seeds"), "name",
                            F.lit(True).alias("real"), F.col("volume").alias("lo"), F.col("volume").alias("hi"))
        if state is None:
            state = enter.checkpoint()
            continue
        longer = levels[k + 1]
        stand_ins = longer.groupBy("name").agg(
            F.min("at").alias("at"), F.min("volume").alias("lo"), F.max("volume").alias("hi")).drop("name")
        enter = enter.join(longer, "at", "left_anti").unionByName(
            here.join(stand_ins, "at").select(
                "at", "volume", F.lit(1 << k).cast("long").alias("seeds"), "name", F.lit(False).alias("real"), "lo", "hi"))
        ahead = here.select(F.col("at").alias("end"), F.col("name").alias("next"))
        tried = state.join(ahead, F.col("at") + F.col("seeds") == F.col("end"), "left").drop("end")
        together = (
            tried.where("next is not null")
            .groupBy("name", "next")
            .agg(F.min("at").alias("at"), F.min("volume").alias("volume"), F.min("seeds").alias("seeds"),
                 F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("real").alias("moves"))
            .where("lo < hi")
        )
        moved = tried.join(together.select("name", "next", "moves"), ["name", "next"], "left").where(
            "moves is null or moves")
        goes = F.col("moves").isNotNull()
        state = (
            moved.select(
                "at", "volume",
                (F.col("seeds") + F.when(goes, 1 << k).otherwise(0)).alias("seeds"),
                F.when(goes, _name(F.col("name"), F.col("next"))).otherwise(F.col("name")).alias("name"),
                "real", "lo", "hi")
            .unionByName(together.select("at", "volume", "seeds", "name", F.lit(False).alias("real"), "lo", "hi"))
            .unionByName(enter)
            .checkpoint()
        )
    return state.where("real").select("at", "volume", "seeds", "name")


def _count_volumes(passages: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``name, volumes``: how many volumes each different passage stands in.

    Two doublings, one from its beginning and one up to its end, cover a
    passage, so it stands wherever both do at the same distance."""
    named = levels[0].withColumn("k", F.lit(0))
    for k, level in enumerate(levels[1:], 1):
        named = named.unionByName(level.withColumn("k", F.lit(k)))
    k = F.length(F.bin("seeds")) - 1
    wanted = passages.select("name", "at", k.alias("k"), (F.col("seeds") - F.pow(F.lit(2), k).cast("long")).alias("gap"))
    first = named.select("k", "at", F.col("name").alias("first"))
    last = named.select("k", F.col("at").alias("last_at"), F.col("name").alias("last"))
    wanted = (
        wanted.join(first, ["k", "at"])
        .withColumn("last_at", F.col("at") + F.col("gap"))
        .join(last, ["k", "last_at"])
        .select("name", "k", "gap", "first", "last")
    )
    begins = named.select("k", "at", "volume", F.col("name").alias("first"))
    return (
        wanted.join(begins, ["k", "first"])
        .withColumn("last_at", F.col("at") + F.col("gap"))
        .join(last, ["k", "last_at", "last"])
        .groupBy("name")
        .agg(F.count_distinct("volume").alias("volumes"))
    )


def _texts(passages: DataFrame, chunks: DataFrame, min_words: int) -> DataFrame:
    """``name, passage``: the tokens of each different passage."""
    end = F.col("at") + F.col("seeds") + (min_words - 1)
    spans = passages.select(
        "name", "at", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("at") / _CHUNK), F.floor((end - 1) / _CHUNK))).alias("chunk"))
    begin = F.greatest(F.col("at") - F.col("chunk") * _CHUNK, F.lit(0)).cast("int")
    stop = F.least(F.col("end") - F.col("chunk") * _CHUNK, F.lit(_CHUNK)).cast("int")
    return (
        spans.join(chunks, "chunk")
        .select("name", F.struct("chunk", F.slice(F.col("tokens.word"), begin + 1, stop - begin).alias("words")).alias("part"))
        .groupBy("name")
        .agg(F.concat_ws(" ", F.flatten(F.sort_array(F.collect_list("part"))["words"])).alias("passage"))
    )


def shared_passages(lines: DataFrame, min_words: int = 7) -> DataFrame:
    """``source_file, start, words, volumes, passage``: stretches of at least
    ``min_words`` tokens (two or more) that also stand in another volume and
    aren't part of a longer such stretch of their own volume.

    ``lines`` has ``source_file, line_no, line_id, text``; a line that repeats
    under the same number counts once. ``start`` is the 1-based position of the
    first token in its volume and ``volumes`` the number of other volumes with
    the passage. Line ends and blanks don't matter. No shared text gives no
    rows. Needs a checkpoint folder."""
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    placed, volumes = _place_tokens(lines)
    chunks = _chunks(placed, min_words - 1).checkpoint()
    levels = _doublings(_seeds(chunks, min_words))
    if not levels:
        return volumes.where(F.lit(False)).select(
            "source_file", F.col("volume").alias("start"), F.col("volume").alias("words"),
            F.col("volume").alias("volumes"), F.col("source_file").alias("passage"))
    lengths = _shared_lengths(levels)
    # the position before reaches just as far: this stretch is part of its own
    inner = lengths.select((F.col("at") + 1).alias("at"), (F.col("seeds") - 1).alias("seeds"))
    longest = lengths.join(inner, ["at", "seeds"], "left_anti").checkpoint()
    different = longest.groupBy("name").agg(F.min("at").alias("at"), F.min("seeds").alias("seeds")).checkpoint()
    about = _count_volumes(different, levels).join(_texts(different, chunks, min_words), "name")
    return longest.join(about, "name").join(volumes, "volume").select(
        "source_file",
        (F.col("at") - F.col("volume") + 1).alias("start"),
        (F.col("seeds") + (min_words - 1)).alias("words"),
        (F.col("volumes") - 1).alias("volumes"),
        "passage",
    )
