"""Shared passages against a direct search over all pairs of positions."""

from __future__ import annotations

import random
import re

import pytest

from ridgeline.operators import passages
from ridgeline.plans import words

SCHEMA = "source_file string, line_no int, line_id long, text string"


def direct_search(rows, min_words):
    first = {}
    for source, no, line_id, text in rows:
        first[source, no, text] = min(line_id, first.get((source, no, text), line_id))
    volumes = {}
    for (source, _no, text), _id in sorted(first.items(), key=lambda r: (r[0][0], r[0][1], r[1], r[0][2])):
        volumes.setdefault(source, []).extend(w for w in re.split(r"[ \t\n\r\f]+", text) if w)
    places = {}
    for source, own in volumes.items():
        for i in range(len(own) - min_words + 1):
            places.setdefault(tuple(own[i : i + min_words]), []).append((source, i))
    out = set()
    for source, own in volumes.items():
        before = 0
        for i in range(len(own) - min_words + 1):
            reach = {}
            for other, j in places[tuple(own[i : i + min_words])]:
                if other != source:
                    n, theirs = min_words, volumes[other]
                    while i + n < len(own) and j + n < len(theirs) and own[i + n] == theirs[j + n]:
                        n += 1
                    reach[other] = max(n, reach.get(other, 0))
            longest = max(reach.values(), default=0)
            if longest and before <= longest:
                same = sum(n == longest for n in reach.values())
                out.add((source, i + 1, longest, same, " ".join(own[i : i + longest])))
            before = longest
    return out


def found(spark, rows, min_words):
    result = passages.shared_passages(spark.createDataFrame(rows, SCHEMA), min_words).collect()
    assert len(result) == len(set(result))
    return {tuple(r) for r in result}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_volumes(spark, monkeypatch, seed):
    # small rows of tokens, so that passages cross several of them
    monkeypatch.setattr(passages, "_CHUNK", 16)
    rng = random.Random(seed)
    quote = [rng.choice("abcdef") for _ in range(60)]
    rows = []
    for v in range(6):
        for no in range(12):
            text = [rng.choice("ab") for _ in range(rng.randrange(9))]
            if rng.random() < 0.3:
                i = rng.randrange(40)
                text += quote[i : i + rng.randrange(5, 40)]
            rows.append((f"v{v}", no, 100 * v + no, rng.choice([" ", "\t", "  "]).join(text)))
    rows += [(s, no, i + 1000, t) for s, no, i, t in rows[:9]]  # repeated lines count once
    want = direct_search(rows, 4)
    assert len(want) > 50
    assert found(spark, rows, 4) == want


def test_nothing_shared_and_no_lines(spark):
    rows = [("a", 1, 1, "one two three one two three"), ("b", 1, 2, "four five six"), ("c", 1, 3, "")]
    assert found(spark, rows, 3) == set()
    assert found(spark, [], 3) == set()


def test_stored_volumes(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        lines = spark.read.parquet(f"{folder}/corpus_lines.parquet").select(
            "source_file", "line_no", "line_id", "text")
        want = direct_search([tuple(r) for r in lines.collect()], 7)
        got = [tuple(r) for r in words.volume_shared_passages(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == want
