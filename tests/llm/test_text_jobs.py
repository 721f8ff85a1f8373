"""Jobs over document tables, on small made-up rows: nulls, empty and very
long texts, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm.bpe import BytePairEncoder, encode_documents
from ridgeline.llm.embedding_dedup import near_duplicate_embeddings
from ridgeline.llm.exact_dedup import exact_duplicates
from ridgeline.llm.groups import in_blocks
from ridgeline.llm.line_dedup import drop_recurring_lines
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.packing import best_fit_plan, pack_documents, sequence_pieces
from ridgeline.llm.quality import quality_scores
from ridgeline.llm.sharding import hilbert_index, read_shards, shard_documents, write_shards
from ridgeline.llm.token_files import pack_blocks, read_token_files, unpack_blocks, write_token_files
from ridgeline.llm.toxicity import toxicity_scores

WORDS = "amber basalt cedar delta ember fjord grove harbor inlet juniper kelp lagoon meadow north ocean pine".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.choice("abcdefgh")) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies and odd rows."""
    near = prose(1).split()
    near[30] = "changed"
    texts = [prose(1), prose(1), " ".join(near), prose(2), None, "", " \n\t", "one", "One", prose(3, 30_000)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, prose(2), "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, n int")


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return {k: os.path.join(folder, f"{k}.json") for k in ("word_bpe_49k", "byte_bpe_50k")}


def test_exact_duplicates(docs):
    rows = {r.doc_id: r for r in exact_duplicates(docs, keep="largest", runs=5, fan_in=2).collect()}
    assert (rows[0].keep_id, rows[0].group_size, rows[0].kept) == (1, 2, False) and rows[1].kept
    assert (rows[4].keep_id, rows[4].group_size) == (5, 2)  # null counts as empty
    assert rows[7].text_sha256 == hashlib.sha256(b"one").hexdigest() and rows[8].kept
    assert exact_duplicates(docs).count() == docs.count()
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    rows = {r.doc_id: r for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert [rows[i].component_id for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9]
    assert [rows[i].n_shingles for i in (4, 5, 6, 7)] == [0, 0, 0, 1]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_two_rows_of_a_group_meet(spark):
    rows = spark.range(40).select(F.lit(1).alias("g"), "id", F.lit(4).alias("parts"))
    tasks = defaultdict(set)
    for r in in_blocks(rows, "g", "id", "parts").collect():
        tasks[r.low, r.high].add(r.id)
    assert all(any({a, b} <= t for t in tasks.values()) for a in range(40) for b in range(a))


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encoder_equals_library(vocabularies, name):
    library = Tokenizer.from_file(vocabularies[name])
    with open(vocabularies[name], encoding="utf-8") as f:
        encoder = BytePairEncoder(f.read(), cache_words=500)
    rng = random.Random(3)
    parts = [*"aB é\n\t'1!\x1c\x1e\x85", "'s", "<|endoftext|>", "<|", "  ", "Σ", "é", "日本", "hello", " The"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)] + ["x" * 3000, ""]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_token_files_round_trip(docs, vocabularies, tmp_out):
    encoded = encode_documents(docs.dropDuplicates(["doc_id"]), vocabularies["byte_bpe_50k"]).collect()
    write_token_files(docs.dropDuplicates(["doc_id"]), vocabularies["byte_bpe_50k"], tmp_out)
    back = {r.doc_id: r for r in read_token_files(docs.sparkSession, tmp_out).collect()}
    start = 0
    for r in sorted(encoded):
        assert bytes(back[r.doc_id].ids) == bytes(r.ids) + bytes(4) and back[r.doc_id].start == start
        start += r.n_tokens + 1


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [7], rng.integers(0, 50_000, 1000), np.r_[rng.integers(0, 9, 500), 2**32 - 1], [5] * 300):
        ids = np.array(ids, np.int64)
        assert unpack_blocks(pack_blocks(ids), len(ids)).tolist() == ids.tolist()


def test_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(100):
        items = [min(50, int(rng.expovariate(0.06)) + 1) for _ in range(rng.randrange(1, 150))]
        room: list[int] = []
        for size in sorted(items, reverse=True):
            fit = min((r for r in room if r >= size), default=None)
            if fit is not None:
                room.remove(fit)
            room.append((50 if fit is None else fit) - size)
        used: Counter = Counter()
        for size, first, last, sequence, each, _ in best_fit_plan(Counter(items), 50):
            for i in range(last - first):
                used[sequence + i // each] += size
        assert sorted(50 - u for u in used.values()) == sorted(room)


def test_packing_holds_every_token_once(docs, vocabularies):
    sequences = pack_documents(docs, vocabularies["word_bpe_49k"], end_id=2, window=512)
    rows = sequence_pieces(sequences).withColumn("ids_crc32", F.crc32("ids")).collect()
    places, texts = defaultdict(list), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        places[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32
        texts[r.doc_id] += bytes(r.ids)
    for r in encode_documents(docs.where("doc_id <> 3"), vocabularies["word_bpe_49k"]).collect():
        assert texts[r.doc_id] == bytes(r.ids) + (2).to_bytes(4, "little")
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences.collect()} == {
        k: sum(n for _, n in spans) for k, spans in places.items()
    }
    for spans in places.values():
        spans.sort()
        ends = [o + n for o, n in spans]
        assert [o for o, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 512
    assert {r.doc_id for r in rows} == set(range(10))


def test_hilbert_neighbours_and_equal_shards(spark, docs):
    grid = spark.range(64).select((F.col("id") % 8).alias("a"), F.floor(F.col("id") / 8).alias("b"))
    cells = hilbert_index(grid, ["a", "b"], 3, "h").orderBy("h").collect()
    assert [c.h for c in cells] == list(range(64))
    assert all(abs(x.a - y.a) + abs(x.b - y.b) == 1 for x, y in zip(cells, cells[1:], strict=False))
    slots = defaultdict(list)
    for r in shard_documents(docs, 4, ["keep_id", "n"]).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3]
    assert shard_documents(docs.limit(0), 4, ["n"]).count() == 0


def test_shard_files_hold_whole_rows_in_narrow_ranges(spark, tmp_out):
    rows = [(i, f"text {i}", i % 4, i * 7 % 64) for i in range(64)] + [(64, "copy", 1, 1)] * 8
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int, b int")
    write_shards(docs, tmp_out, 8, ["a", "b"])
    got = read_shards(docs, tmp_out)
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(rows)
    files = spark.read.parquet(tmp_out)
    assert [r["count"] for r in files.groupBy("shard").count().collect()] == [9] * 8
    assert files.where("a = 0 and b < 16").select("shard").distinct().count() <= 3
    places = [(r.hilbert_index, zlib.crc32(r.text.encode()), r.doc_id) for r in got.orderBy("shard", "slot").collect()]
    assert places == sorted(places)


def test_recurring_lines(spark):
    """Made-up boilerplate with a number that varies; copies stay whole."""
    texts = [f"{prose(i, 12)}\nPage {i} of the harbor records office\n{prose(i + 50, 12)}" for i in range(6)]
    texts += [prose(99, 12) + "\n" + prose(98, 12)] * 5 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = dict(drop_recurring_lines(docs).collect())
    assert new[0] == texts[0] and all(new[i] == texts[i].replace(f"Page {i} of the harbor records office\n", "") for i in range(1, 6))
    assert all(new[i] == texts[i] for i in range(6, 13))
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def without_recurring(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [t for _, t in sorted(drop_recurring_lines(docs).collect())]


def sentences(seed: int) -> str:
    return " ".join(prose(100 * seed + i, 6) for i in range(8))


def test_neither_a_second_shared_line_nor_copies_keep_a_recurring_line(spark):
    """Made-up menus of two lines, and many copies of one of the documents."""
    menu = "Home News Contact Imprint\nAll rights belong to their owners"
    texts = [f"{sentences(i)}\n{menu}" for i in range(6)]
    got = without_recurring(spark, texts + [texts[5]] * 20)
    assert got == texts[:1] + [sentences(i) for i in range(1, 6)] + [sentences(5)] * 20


def test_long_lines_recur_from_two_documents_on(spark):
    long, short = prose(7, 55), prose(8, 10)
    texts = [f"{sentences(i)} {sentences(i + 50)}\n{long}\n{short}" for i in range(2)]
    assert without_recurring(spark, texts) == [texts[0], texts[1].replace(f"{long}\n", "")]


def test_common_values_of_fields_stay_variable(spark):
    """Made-up lines with two fields, whose values are frequent but not their pairs."""
    texts = [
        f"{sentences(10 * i + j)}\nPosted in the section {WORDS[i]} by our editor {WORDS[j]} for all readers"
        for i in range(8)
        for j in range(8)
    ]
    assert without_recurring(spark, texts) == texts[:1] + [t.split("\n")[0] for t in texts[1:]]


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.vstack((base, base[:20] + 0.1 * rng.normal(size=(20, 16)), base[:5])).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [])]
    got = {r.vec_id: r for r in near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (90, 91, 92, 93))


def test_links_count_from_both_ends(spark):
    """With a poor search that often finds a link from one side only, made-up
    pairs of vectors still show the same link at both ends."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 16))
    twin = base / np.linalg.norm(base, axis=1, keepdims=True) + 0.07 * rng.normal(size=base.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack((base, twin)))] + [(5000, base[7].tolist())]
    got = near_duplicate_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.05, codewords=24
    ).collect()
    groups: dict[int, list[tuple[int, int]]] = {}
    for r in got:
        groups.setdefault(r.component_id, []).append((r.vec_id, r.n_links))
    sizes = {len(g) for g in groups.values()}
    assert sizes >= {1, 2} and len(got) == len(rows)
    assert all(n == len(g) - 1 for g in groups.values() if len(g) <= 2 for _, n in g)


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    toxic = toxicity_scores(docs, labels, held_out=held_out).join(labels, "doc_id").where(held_out)
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9
    good = quality_scores(docs).join(labels, "doc_id")
    assert good.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_classifiers_take_odd_rows(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity_scores(docs, labels).where("score between 0 and 1").count() == docs.count()
    scores = {r.doc_id: r for r in quality_scores(docs).collect()}
    assert scores[4].score == 0 and not scores[5].kept
    assert quality_scores(docs.limit(0)).count() == 0


def test_common_boilerplate_goes(spark):
    """Made-up documents with short lines, lines without blanks and names at
    the beginning of a line."""
    names = [prose(1000 + i, 2).rstrip(".") for i in range(12)]
    lines = ["Share this article", "版权所有保留一切权利", "Written by {} for the harbor weekly paper today"]
    texts = ["\n".join([sentences(i), *lines]).format(name) for i, name in enumerate(names)]
    assert without_recurring(spark, texts) == texts[:1] + [sentences(i) for i in range(1, 12)]


def test_lines_of_clashing_columns_and_null_ids(spark):
    rows = [(i if i else None, f"{sentences(i)}\nShare this article", "x", 1, [2]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, at int, place array<int>")
    got = drop_recurring_lines(docs).collect()
    assert len(got) == 5 and sum("Share" in r.text for r in got) == 1 and {tuple(r)[2:4] for r in got} == {("x", 1)}


def test_recurring_lines_equal_a_direct_count(spark):
    """Made-up unrelated documents with lines shared by one to six of them."""
    rng = random.Random(8)
    shared = [prose(500 + i, 8) for i in range(12)]
    holders = [sorted(rng.sample(range(25), 1 + i % 6)) for i in range(12)]
    texts = ["\n".join([sentences(i), *(s for s, h in zip(shared, holders, strict=True) if i in h)]) for i in range(25)]
    want = []
    for i, text in enumerate(texts):
        gone = {s for s, h in zip(shared, holders, strict=True) if len(h) >= 3 and i in h[1:]}
        want.append("\n".join(x for x in text.split("\n") if x not in gone))
    assert without_recurring(spark, texts) == want
