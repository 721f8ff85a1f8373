"""Fill-in-middle texts, license notices and vector codes, each compared with
a direct version on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.fill_in_middle import BoundaryCache, ChunkedText, fill_in_middle, original_text
from ridgeline.llm.license_scan import LICENSE_NAMES, LICENSE_NOTICES, scan_licenses
from ridgeline.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "doc_id long, text string, form string, notice int"


def mixed_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice("ab cé日😀\n") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, with columns named like some of the results."""
    texts = [None, "", "x", "é", "a<P>b", "aaaa" * 5000, mixed_text(1, 70_000), mixed_text(1, 70_000) + "tail"]
    texts += [mixed_text(i, i) for i in range(2, 80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, "x", "x", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_byte_of_every_code_point():
    cache = BoundaryCache()
    for text in (mixed_text(5, 3000), mixed_text(5, 3000)[700:], "plain " * 400, ""):
        chunked = ChunkedText(text.encode(), cache)
        assert chunked.length == len(text)
        assert [chunked.byte_of(i) for i in range(0, len(text) + 1, 7)] == [
            len(text[:i].encode()) for i in range(0, len(text) + 1, 7)
        ]


def arranged(doc_id: int | None, text: str | None) -> tuple:
    """The same by slicing the text."""
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or "<P>" in text or whether % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((first % (n + 1), second % (n + 1)))
    if order % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle_equals_slicing(docs):
    result = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    want = sorted((arranged(r.doc_id, r.text) for r in docs.collect()), key=repr)
    assert sorted((tuple(r)[:6] for r in result), key=repr) == want
    assert sorted(r.restored for r in result) == sorted(r.text or "" for r in docs.collect())
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_license_places(spark):
    permission = dict(LICENSE_NOTICES)["mit"]
    edited = permission.replace("free of charge", "wholly free of any charge").upper()
    texts = [
        "The MIT License, mit license; MIT\tLicense",
        "CC BY CC BY",
        "gnu general license, GNU General Public\nLicense",
        f"Some words. {edited} and more",
        None,
        "",
        "Mİt license",  # another letter than i
        "license",
        "word " * 30_000 + "apache license",
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(1, "CC BY CC BY", "x", 1), (1, "MIT License", "x", 1)]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found if r.doc_id != 1}
    places = {i: [(p.first_word, p.last_word, p.label) for p in r.found] for i, r in by_id.items()}
    assert places[0] == [(1, 2, "mit"), (3, 4, "mit"), (5, 6, "mit")]
    assert places[2] == [(3, 6, "gpl")]
    assert [p[2] for p in places[3]] == ["mit"] and 0.6 <= by_id[3].score < 1
    assert places[8] == [(30_000, 30_001, "apache")]
    assert all(not places[i] and by_id[i].score == 0 for i in (4, 5, 6, 7))
    assert sorted(len(r.found) for r in found if r.doc_id == 1) == [1, 2, 2]


def test_license_names_equal_a_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "License", "gnu", "General", "public", "license", "Apache", "CC", "BY", "other"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(60)]
    result = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), LICENSE_NAMES)
    for r in result.collect():
        words = texts[r.doc_id].lower().split()
        want = []
        for label, name in LICENSE_NAMES:
            phrase = name.lower().split()
            want += [(k, label) for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
        assert sorted((p.first_word, p.label) for p in r.found) == sorted(want)


def test_nearest_entries_equal_all_distances():
    rng = np.random.default_rng(4)
    for n, k, spread in ((1, 1, 9), (40, 3, 2), (700, 50, 3), (3000, 256, 300)):
        centres = rng.integers(-spread, spread + 1, (8, 4))
        points = centres[rng.integers(0, 8, n)] + rng.integers(-2, 3, (n, 4))
        book = points[rng.integers(0, n, k)]  # with repeated entries
        own, sums, counts = nearest_entries(points, book)
        want = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert (own == want).all()
        assert (counts == np.bincount(want, minlength=k)).all()
        assert all((sums[c] == points[want == c].sum(0)).all() for c in range(k))


def test_vector_codes(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in rng.normal(size=8)], i % 3) for i in range(300)]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1)]
    odd += [(904, [1e30] * 8, 1), (905, [1.0], 1), (906, [], 1)]
    schema = "vec_id long, embedding array<float>, codes int"
    rows = spark.createDataFrame(vectors + odd + vectors[:1], schema).repartition(5)
    codes, books = compress_vectors(rows, parts=2, entries=16, rounds=3)
    x = np.floor(np.float32([v for _, v, _ in [vectors[0], *vectors]]).astype(float) * 1024).astype(np.int64)
    for part, book in zip(np.split(x, 2, axis=1), books, strict=True):
        own = part[:16].copy()
        for _ in range(3):
            near = ((part[:, None] - own[None]) ** 2).sum(2).argmin(1)
            own = np.array([part[near == c].sum(0) // (near == c).sum() if (near == c).any() else own[c] for c in range(16)])
        assert (own == book).all()
    got = {r.vec_id: r for r in codes.collect()}
    assert codes.count() == 301 and set(got) == set(range(300))
    r = got[7]
    coded = np.concatenate([book[c] for book, c in zip(books, r.codes, strict=True)])
    assert r.error == ((x[8] - coded) ** 2).sum()
    nothing, no_books = compress_vectors(rows.limit(0))
    assert nothing.count() == 0 and no_books == []
