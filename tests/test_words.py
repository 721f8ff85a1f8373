"""Word counts: tokenizer rules, the bounded-memory frequent-word summary
against exact counts, and the distinct-word estimate."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import pytest
import regex
from pyspark.sql import functions as F

from ridgeline.operators import words
from ridgeline.plans import words as word_jobs


def test_tokenizer_rules(spark):
    # Invented lines: only space, tab, newline, CR and form feed separate.
    lines = ["the cat, The\tcat", "a b c​d", "x\x0by", "  lead  trail  ", "", "\f\r\n"]
    df = spark.createDataFrame([(s,) for s in lines], "text string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"the": 1, "cat,": 1, "The": 1, "cat": 1, "a b": 1, "c​d": 1, "x\x0by": 1,
                   "lead": 1, "trail": 1}
    totals = words.corpus_token_totals(df).first()
    assert (totals.lines, totals.empty_lines, totals.tokens, totals.words) == (6, 2, 9, 9)


def _exact(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/corpus_lines.parquet").select("text").collect()]
    counts = Counter()
    for t in texts:
        counts.update(w for w in __import__("re").split(r"[ \t\n\r\f]+", t) if w)
    return counts


@pytest.mark.parametrize("partitions,support,error", [(1, 0.001, 0.0005), (16, 0.001, 0.0005), (16, 0.01, 0.005)])
def test_frequent_words_bounds(spark, sf001, partitions, support, error):
    exact = _exact(spark, sf001)
    total = sum(exact.values())
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet").select("text").repartition(partitions)
    got = {r.word: r.n for r in words.frequent_words(lines, support=support).collect()}
    for w, n in exact.items():
        if n >= support * total:
            assert w in got
        if n < (support - error) * total:
            assert w not in got
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + error * total


def test_top_words_and_frequencies(spark, sf001):
    exact = _exact(spark, sf001)
    top = word_jobs.top_words(spark, sf001).orderBy("rank").collect()
    want = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    assert [(r.word, r.n) for r in top] == want
    assert [r.rank for r in top] == list(range(1, 101))


def test_distinct_estimate_within_two_percent(spark, sf001):
    exact = len(_exact(spark, sf001))
    est = word_jobs.approx_distinct_words(spark, sf001).first()
    assert abs(est.distinct_words - exact) <= 0.02 * exact
    assert est.tokens == sum(_exact(spark, sf001).values())


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet").select("text")
    one = sorted(words.word_count(lines.coalesce(1)).collect())
    many = sorted(words.word_count(lines.repartition(23)).collect())
    assert one == many
    assert words.word_count(lines).agg(F.sum("n")).first()[0] == sum(_exact(spark, sf001).values())


def test_volume_counts_sum_to_corpus_counts(spark, sf001):
    per_volume = word_jobs.volume_word_frequencies(spark, sf001)
    summed = per_volume.groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted((r.word, r.n) for r in summed.collect()) == sorted(
        (r.word, r.n) for r in word_jobs.word_frequencies(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_collocations_against_plain_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = Counter()
    for r in spark.read.parquet(f"{data_dir}/corpus_lines.parquet").select("text").collect():
        pairs.update(pairwise(w for w in re.split(r"[ \t\n\r\f]+", r.text or "") if w))
    total, starts, ends = sum(pairs.values()), Counter(), Counter()
    for (first, second), n in pairs.items():
        starts[first] += n
        ends[second] += n
    want = {}
    for (first, second), n in pairs.items():
        a, b = starts[first], ends[second]
        table = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b),
                 (total - a - b + n, (total - a) * (total - b))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in table if o)
        if n >= 5 and n * total > a * b and score >= 10.83:
            want[first, second] = (n, score)
    got = {(r.first, r.second): (r.n, r.score) for r in word_jobs.word_collocations(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], s, rel_tol=1e-7) for k, (n, s) in want.items())


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    at = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])


def _best_suggestions(counts, ratio):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if m >= ratio * n and v != w and _one_letter_apart(v, w)]
        if near:
            m, v = min(near, key=lambda x: (x[0], x[1].encode()))
            out[w] = (n, v, -m)
    return out


def test_misspellings_of_the_corpus(spark, sf001):
    counts = Counter()
    for w, n in _exact(spark, sf001).items():
        letters = regex.sub(r"^\P{L}+|\P{L}+$", "", unicodedata.normalize("NFC", w.lower()))
        if regex.fullmatch(r"\p{L}{5,}", letters):
            counts[letters] += n
    got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in word_jobs.corpus_misspellings(spark, sf001).collect()}
    assert got == _best_suggestions(counts, 20)


def test_every_kind_of_misspelling(spark):
    """Made-up words over two letters, so that every kind of slip, repeated
    letters and ties occur."""
    all_words = [format(i, f"0{k}b").replace("0", "a").replace("1", "b") for k in (3, 4, 5) for i in range(2**k)]
    counts = {w: (i * 7919) % 97 + 1 for i, w in enumerate(all_words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in words.misspellings(df, 3).collect()}
    assert got == _best_suggestions(counts, 3)
