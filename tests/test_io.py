"""Readers and writers: literal lines, and round trips through real files."""

from __future__ import annotations

import bz2
import os

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.formatting import java_double_text
from ridgeline.plans import adjacency, wiki, words
from ridgeline.sources import adjacency as adj_io
from ridgeline.sources import pairs, ranking_text
from ridgeline.sources.text_lines import write_lines


@pytest.mark.parametrize("value,text", [
    (215.0, "215.0"), (-15.0, "-15.0"), (0.0001, "1.0E-4"), (0.001, "0.001"), (1e7, "1.0E7"),
    (9999999.0, "9999999.0"), (12345678.9, "1.23456789E7"), (0.1 + 0.2, "0.30000000000000004"),
    (1 / 3, "0.3333333333333333"), (-0.0, "-0.0"), (0.0, "0.0"), (float("nan"), "NaN"),
    (float("inf"), "Infinity"), (2.0e-3, "0.002"), (1.0e-3 * 0.999, "9.99E-4"), (5e-324, "5.0E-324"),
    (1.7976931348623157e308, "1.7976931348623157E308"), (100.0, "100.0"), (123456.0, "123456.0"),
])
def test_double_spelling(value, text):
    assert java_double_text(value) == text


def test_adjacency_round_trip_both_separators(spark, tmp_out):
    # Invented lines: blanks around brackets, a rank field, repeated lines and pages.
    lines = ["A~~[B, C]", "A~~[C, D]", "B~~ [A] ", "C~~[]", "C~~[]", "bad line", "~~[X]", "E~~B, C"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    adj = adj_io.parse_adjacency_lines(df).select("page", "links")
    assert {r.page: r.links for r in adj.collect()} == {"A": ["B", "C", "D"], "B": ["A"], "C": []}
    for sep in ("~~", "``"):
        out = f"{tmp_out}-{sep == '``'}"
        adj_io.write_adjacency(adj, out, sep=sep)
        back = adj_io.read_adjacency(spark, out, sep=sep).select("page", "links")
        assert sorted(back.collect()) == sorted(adj.collect())
    ranked = spark.createDataFrame([("A``[B]``0.25",)], "value string")
    assert adj_io.parse_adjacency_lines(ranked, sep="``").first().rank == 0.25


def test_adjacency_sink_refuses_unwritable_names(spark, tmp_out):
    adj = spark.createDataFrame([("Smith, Jr.", ["A"])], "page string, links array<string>")
    with pytest.raises(ValueError):
        adj_io.write_adjacency(adj, tmp_out)
    lines, bad = adj_io.adjacency_lines(adj)
    assert lines.count() == 0 and bad.first().page == "Smith, Jr."


def test_bz2_dump_is_read(spark, tmp_out):
    os.makedirs(tmp_out)
    # Invented two-page dump.
    text = 'P1:<html><div id="bodyContent"><a href="../P2.html"/></div></html>\nP2:<html/>\n'
    with open(os.path.join(tmp_out, "dump.bz2"), "wb") as f:
        f.write(bz2.compress(text.encode("utf-8")))
    out = tmp_out + "-graph"
    wiki.run_link_graph(spark, tmp_out, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["P1``[P2]", "P2``[]"]


def test_pairs_round_trip(spark, sf001, tmp_out):
    index = adjacency.vertex_index(spark, sf001)
    pairs.write_pairs(index, tmp_out, "page", "id")
    back = pairs.read_pairs(spark, tmp_out, "page", "id", value_type="long")
    assert sorted(back.collect()) == sorted(index.collect())
    got = adjacency.vertex_dictionary_roundtrip(spark, sf001)
    n = index.count()
    assert got.count() == n and got.filter(F.col("value") != F.lit(1.0 / n)).count() == 0


def test_ranking_file_is_one_ordered_file(spark, tmp_out):
    top = spark.createDataFrame([(2, "B", 0.25), (1, "A", 0.5), (3, "C", 1e-4)], "pos int, page string, rank double")
    for style, first in (("tuple", "(A,0.5)"), ("backticks", "A``0.5"), ("tilde", "A~~0.5")):
        out = f"{tmp_out}-{style}"
        ranking_text.write_ranking(top, out, style=style)
        parts = [p for p in os.listdir(out) if p.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(out, parts[0])) as f:
            got = f.read().splitlines()
        assert got[0] == first and len(got) == 3
    assert got[2] == "C~~1.0E-4"


def test_word_count_job_writes_tab_lines(spark, tmp_out):
    os.makedirs(tmp_out)
    # Invented text with tabs, form feeds, a no-break space and CRLF.
    with open(os.path.join(tmp_out, "t.txt"), "w", newline="") as f:
        f.write("the cat,\tThe cat\r\n\fa b  $1,800\n\n")
    out = tmp_out + "-counts"
    words.run_word_count(spark, tmp_out, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(["the\t1", "cat,\t1", "The\t1", "cat\t1", "a b\t1", "$1,800\t1"])


def test_sinks_refuse_existing_folder(spark, tmp_out):
    df = spark.createDataFrame([("x",)], "line string")
    write_lines(df, tmp_out)
    with pytest.raises(Exception):
        write_lines(df, tmp_out)
    write_lines(df, tmp_out, mode="overwrite")


def test_command_line_jobs(spark, sf001, tmp_out):
    from ridgeline.plans import adjacency as adj_jobs
    from ridgeline.plans import wiki as wiki_jobs

    # adjacency text in, every intermediate table and the top list out
    src = tmp_out + "-lists"
    lines = spark.read.parquet(f"{sf001}/link_lists.parquet").select("line")
    write_lines(lines, src)
    out = tmp_out + "-matrix-job"
    adj_jobs.run_matrix_job(spark, src, out)
    steps = sorted(os.listdir(os.path.join(out, "ranks")))
    assert steps == sorted(f"step-{i}" for i in range(1, 11))
    top = [r.value for r in spark.read.text(os.path.join(out, "top")).collect()]
    want = adj_jobs.matrix_top_pages(spark, sf001).orderBy("pos").collect()
    assert [t.split("~~")[0] for t in top] == [r.page for r in want]
    with pytest.raises(FileExistsError):
        adj_jobs.run_matrix_job(spark, src, out)
    # dump text in, top list and rank table out
    dump = tmp_out + "-dump"
    write_lines(spark.read.parquet(f"{sf001}/page_dump.parquet").select("line"), dump)
    wiki_jobs.run_top_pages(spark, dump, tmp_out + "-top", style="backticks")
    top = [r.value.split("``")[0] for r in spark.read.text(tmp_out + "-top").collect()]
    assert top == [r.page for r in wiki_jobs.wiki_top_pages(spark, sf001).orderBy("pos").collect()]
    wiki_jobs.run_pagerank_table(spark, dump, tmp_out + "-ranks")
    assert spark.read.parquet(tmp_out + "-ranks").count() == wiki_jobs.wiki_pagerank(spark, sf001).count()


def test_rendered_lines_read_back(spark, sf001):
    from ridgeline.plans import weather

    means = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in weather.station_temperature_means(spark, sf001).collect()}
    for r in weather.station_means_lines(spark, sf001).collect():
        station, rest = r.line.rsplit(",", 2)[0], r.line.rsplit(",", 2)[1:]
        lo, hi = (None if t.strip() == "NaN" else float(t) for t in rest)
        assert station == r.station_id and (lo, hi) == means[r.station_id]
    series = {r.station_id: [(e.year, e.mean_tmin, e.mean_tmax) for e in r.series]
              for r in weather.station_yearly_series(spark, sf001).collect()}
    for r in weather.station_series_lines(spark, sf001).collect():
        body = r.line[len(r.station_id) + 2:-1]
        entries = [tuple(x.strip() for x in part.split(",")) for part in body[1:-1].split("), (")]
        back = [(int(y), None if lo == "null" else float(lo), None if hi == "null" else float(hi))
                for y, lo, hi in entries]
        assert back == series[r.station_id]
    counts = {r.word: r.n for r in words.word_frequencies(spark, sf001).collect()}
    for r in words.word_count_lines(spark, sf001).collect():
        w, n = r.line.rsplit("\t", 1)
        assert w == r.word and int(n) == counts[w]
    top = {r.pos: (r.page, r.rank) for r in wiki.wiki_top_pages(spark, sf001).collect()}
    for r in wiki.ranking_lines(spark, sf001).collect():
        page, rank = r.line[1:-1].rsplit(",", 1)
        # two separate runs: sums of doubles may differ in the last bits
        assert page == top[r.pos][0] and float(rank) == pytest.approx(top[r.pos][1], rel=1e-12)


def test_only_a_rank_may_follow_the_bracket(spark):
    lines = spark.createDataFrame([(x,) for x in ("J~~[A]~~junk", "K~~[A]~~0.5", "L~~[A]", "M~~[A]~~")], "value string")
    from ridgeline.sources.adjacency import parse_adjacency_lines

    assert {r.page: r["rank"] for r in parse_adjacency_lines(lines).collect()} == {"K": 0.5, "L": None}


def test_names_with_the_separator_keep_it(spark):
    from ridgeline.sources.pairs import parse_pair_lines

    row = parse_pair_lines(spark.createDataFrame([("B~~C~~7",)], "value string"), "page", "id", value_type="long").first()
    assert (row.page, row.id) == ("B~~C", 7)


def test_undecodable_href_stays_raw(spark):
    from ridgeline.operators.links import decode_href

    hrefs = spark.createDataFrame([("../100%+Cotton.html",), ("../a%C3%A9+b.html",)], "h string")
    got = [r[0] for r in hrefs.select(decode_href(F.col("h"))).collect()]
    assert got == ["../100%+Cotton.html", "../a\u00e9 b.html"]
