"""Finding license notices in texts by diagonal voting.

Runs of words of a text are looked up among the runs of known notices. A hit
lies on a diagonal: the word's place in the text minus its place in the
notice. A notice that stands in a text whole puts all its hits on one diagonal;
one with words added or left out spreads them over neighbouring diagonals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a license, and the license they name.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

#: Names of particular versions and further licenses, and the opening words of
#: public license texts and of the notices that their authors ask for.
LICENSE_NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("bsd", "BSD License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl", "Mozilla Public License"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 4.0 International License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
)

#: Notices of fewer words must stand in a text whole and are looked up in runs
#: of two words; the others in runs of four.
_SHORT = 8
_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z): letters, digits and all that isn't ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NOT_A_WORD), "")


def _with_runs(df: DataFrame) -> DataFrame:
    """Add the rolling hashes of two and of four words, one of each per word."""
    def paired(column: str, apart: int) -> Column:
        later = F.slice(column, apart + 1, F.size(column))
        return F.zip_with(column, later, lambda x, y: F.xxhash64(x, y))

    return df.withColumn("two", paired("words", 1)).withColumn("four", paired("two", 2))


def _notice_runs(docs: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """The notices' runs by hash, with their words and all places they have."""
    table = docs.sparkSession.createDataFrame(
        [(i, label, text) for i, (label, text) in enumerate(notices)], "notice int, label string, text string"
    )
    n = F.size("words")
    runs = F.when(n < _SHORT, 2).otherwise(4)
    hashes = F.when(n < _SHORT, F.col("two")).otherwise(F.col("four"))
    return (
        _with_runs(table.withColumn("words", words_of(F.col("text"))))
        .select("notice", "words", runs.alias("run"), (n - runs + 1).alias("runs"), F.posexplode(hashes).alias("at", "hash"))
        .where("at < runs")
        .withColumn("run_words", F.expr("slice(words, at + 1, run)"))
        .groupBy("run", "hash", "run_words")
        .agg(F.collect_list(F.struct("notice", "at", "runs")).alias("places"))
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
    share: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the places where license notices stand in texts.

    ``notices`` are pairs of a label and a text of two words or more. One of
    fewer than eight words must stand in a document word for word. A longer one
    is found if ``share`` of its runs of four words are there, on diagonals no
    further apart than an eighth of its words.

    Returns one row per input row: ``doc_id, n_words, found`` and ``score``, the
    largest share of a notice that the text holds (0 to 1). ``found`` lists the
    places as ``notice`` (its number in ``notices``), ``label, first_word,
    last_word`` (counted from 0) and ``share``. Null and empty texts, and those
    without a notice, have an empty list. Only the hits travel, never the
    texts. Rows that repeat an id are told apart by their texts. Texts of any
    length are read whole, an empty table gives no rows, and other columns are
    ignored.
    """
    if any(len(text.split()) < 2 for _, text in notices):
        raise ValueError("a notice needs two words or more")
    known = _notice_runs(docs, notices)
    label = F.element_at(F.array(*(F.lit(label) for label, _ in notices)), F.col("notice") + 1)

    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), words_of(F.col(text_col)).alias("words")
    )
    # The place after a text's last word stands for the document itself, so no
    # list is empty. The outer form keeps Spark from adding a filter on that,
    # which would split every text again.
    ended = _with_runs(texts).withColumn("four", F.concat("four", F.array(F.lit(None).cast("long"))))
    rolled = ended.select(
        "doc_id", "digest", "words", "two", F.size("words").alias("n_words"), F.posexplode_outer("four").alias("at", "four_hash")
    ).withColumn("two_hash", F.get("two", F.col("at")))
    for name, run in (("two", 2), ("four", 4)):
        # as many rows as the notices have words
        runs = known.where(F.col("run") == run).select(
            F.col("hash").alias(f"{name}_hash"), F.col("run_words").alias(f"{name}_words"), F.col("places").alias(f"{name}_places")
        )
        rolled = rolled.join(F.broadcast(runs), f"{name}_hash", "left")

    def verified(name: str, run: int) -> Column:
        same = F.slice("words", F.col("at") + 1, F.lit(run)) == F.col(f"{name}_words")
        return F.when(same, F.col(f"{name}_places")).otherwise(F.array())

    hits = rolled.where("two_places is not null or four_places is not null or at = n_words").select(
        "doc_id", "digest", "n_words", "at", F.concat(verified("two", 2), verified("four", 4)).alias("places")
    )
    # dealt by document once; all that follows stays in place
    hits = (
        hits.repartition("doc_id", "digest")
        .select("doc_id", "digest", "n_words", "at", F.explode_outer("places").alias("place"))
        .select("doc_id", "digest", "n_words", "at", "place.notice", "place.runs", F.col("place.at").alias("inside"))
    )
    document = ["doc_id", "digest"]
    diagonals = hits.groupBy(*document, "notice", (F.col("at") - F.col("inside")).alias("diagonal")).agg(
        F.first("runs").alias("runs"),
        F.first("n_words").alias("n_words"),
        F.collect_set("inside").alias("votes"),
        F.min("at").alias("first_word"),
        F.max("at").alias("last_run"),
        F.sum((F.col("notice").isNull() & (F.col("at") == F.col("n_words"))).cast("long")).alias("copies"),
    )
    along = Window.partitionBy(*document, "notice").orderBy("diagonal")
    drift = F.when(F.col("runs") + 1 < _SHORT, 0).otherwise(F.floor(F.col("runs") / 8))
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    places = (
        diagonals.withColumn("opens", opens.cast("int"))
        .withColumn("place", F.sum("opens").over(along))
        .groupBy(*document, "notice", "place")
        .agg(
            F.first("runs").alias("runs"),
            F.first("n_words").alias("n_words"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("votes")))) / F.first("runs")).alias("share"),
            F.min("first_word").alias("first_word"),
            F.max("last_run").alias("last_run"),
            F.max("copies").alias("copies"),
        )
    )
    short = F.col("runs") + 1 < _SHORT
    is_found = F.col("share") >= F.when(short, 1.0).otherwise(share)
    last_word = F.col("last_run") + F.when(short, 1).otherwise(3)
    place = F.struct("first_word", last_word.alias("last_word"), "notice", label.alias("label"), "share")
    documents = places.groupBy(*document).agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(is_found, place))).alias("found"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.max("copies").alias("copies"),
    )
    # equal rows were scanned as one document
    return documents.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_words", "found", "score"
    )
