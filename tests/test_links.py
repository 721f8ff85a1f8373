"""Link extraction from wiki dump lines: each href rule, each page rule, and
the whole dump against a brute-force reading with the standard library."""

from __future__ import annotations

import re
import tracemalloc
import urllib.parse
import xml.parsers.expat

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.functions.html import batch_hrefs, lenient_body_hrefs, xml_body_hrefs
from ridgeline.operators import links
from ridgeline.plans import wiki


def _page(body: str, outside: str = "") -> str:
    return f'<html>{outside}<div id="bodyContent">{body}</div></html>'


HREF_CASES = [
    ("../../a/B.html", "B"),
    ("./Caf%C3%A9.html", "Café"),
    ("./C%2B%2B.html", "C++"),
    ("./a+b.html", "a b"),
    ("./100%.html", "100%"),
    ("../~d/E.html", "E"),
    ("../User~X.html", None),
    ("./X%7EY.html", None),
    ("../F.html#s", None),
    ("http://x/G.html", None),
    ("H.html", None),
    ("./.html", None),
    (".H.html", None),
]


@pytest.mark.parametrize("href,target", HREF_CASES)
def test_href_rules(spark, href, target):
    df = spark.createDataFrame([(href,)], "h string")
    got = df.select(links.article_name(links.decode_href(F.col("h"))).alias("t")).first().t
    assert got == (target or "")


def test_page_rules(spark):
    # Invented dump lines, one per rule.
    lines = [
        "NoColonHere",
        ":<html/>",
        "User~Someone:" + _page('<a href="../A.html"/>'),
        "Broken:<html><div id=\"bodyContent\"><a href=\"../A.html\"></html>",
        "Empty:<html><p>no container</p></html>",
        "Caps:" + '<html><DIV id="BODYCONTENT"><a href="../A.html"/></DIV></html>',
        "Nested:" + _page('<div><p/></div><a href="../B.html"/><a href="../B.html"/>'),
        "After:" + _page('<a href="../C.html"/>') .replace("</html>", '<a href="../D.html"/></html>'),
        "Outside:" + _page('<a href="../E.html"/>', outside='<a href="../Nav.html"/>'),
        "Entity:" + _page("&nbsp;<a href=\"../F.html\"/>"),
        "Doctype:<!DOCTYPE html PUBLIC \"-//W3C//DTD XHTML 1.0 Strict//EN\" "
        "\"http://www.w3.org/TR/xhtml1/DTD/xhtml1-strict.dtd\">" + _page("&nbsp;<a href=\"../G.html\"/>"),
        "NoHref:" + _page('<a name="x">x</a><a HREF="../H.html"/>'),
        "Reopen:" + '<html><div id="bodyContent"><a href="../I.html"/></div><a href="../J.html"/>'
        '<div id="bodycontent"><a href="../K.html"/></div></html>',
        "Self:" + _page('<a href="../Self.html"/>'),
    ]
    dump = spark.createDataFrame([(i, "chunk", line) for i, line in enumerate(lines)],
                                 "line_id long, dump_file string, line string")
    split = links.split_dump_lines(dump)
    got = {r.page: r.links for r in links.page_links(split).collect()}
    assert got == {
        "Empty": [],
        "Caps": ["A"],
        "Nested": ["B"],
        "After": ["C"],
        "Outside": ["E"],
        "Doctype": ["G"],
        "NoHref": [],
        "Reopen": ["I", "K"],
        "Self": ["Self"],
    }
    assert split.count() == len(lines) - 1


def test_strict_and_lenient_parsers():
    page = _page('<a href="../A.html"/>&nbsp;')
    assert xml_body_hrefs(page) is None
    assert lenient_body_hrefs(page) == ["../A.html"]
    assert xml_body_hrefs(_page('<a href="x"/><p><a href="y"/></p>')) == ["x", "y"]
    assert lenient_body_hrefs('<nav><a href="/w">w</a></nav>', tag="nav", container_id=None) == ["/w"]


def _brute_force_graph(rows):
    """Reading of the dump with the standard library only, page by page."""
    graph: dict[str, set] = {}
    for line in rows:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if not page or "~" in page:
            continue
        hrefs, depth = [], 0

        def start(name, attrs):
            nonlocal depth
            if depth == 0:
                if name.lower() == "div" and (attrs.get("id") or "").lower() == "bodycontent":
                    depth = 1
                return
            depth += 1
            if name.lower() == "a" and "href" in attrs:
                hrefs.append(attrs["href"])

        def end(name):
            nonlocal depth
            depth = max(0, depth - 1)

        p = xml.parsers.expat.ParserCreate(encoding="UTF-8")
        p.StartElementHandler, p.EndElementHandler = start, end
        try:
            p.Parse(html.encode("utf-8"), True)
        except xml.parsers.expat.ExpatError:
            continue
        targets = graph.setdefault(page, set())
        for h in hrefs:
            d = _decode(h)
            if d.startswith(".") and d.endswith(".html") and "/" in d:
                stem = d[d.rindex("/") + 1:-len(".html")]
                if stem and "~" not in stem:
                    targets.add(stem)
    return {k: sorted(v) for k, v in graph.items()}


def _decode(h: str) -> str:
    """URL decoding as the JVM does it: raw text when a % lacks two hex
    digits, else UTF-8 with replacement of malformed bytes."""
    if re.search(r"%(?![0-9A-Fa-f]{2})", h):
        return h
    return urllib.parse.unquote_plus(h, encoding="utf-8", errors="replace")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_graph_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = [r.line for r in spark.read.parquet(f"{data_dir}/page_dump.parquet").select("line").collect()]
    want = _brute_force_graph(raw)
    got = {r.page: r.links for r in wiki.wiki_link_graph(spark, data_dir).collect()}
    assert got == want


def test_summary_is_consistent(spark, sf001):
    s = wiki.link_graph_summary(spark, sf001).first()
    adj = wiki.wiki_link_graph(spark, sf001)
    assert s.pages == adj.count()
    assert s.dangling == wiki.dangling_pages(spark, sf001).count()
    assert s.dead_targets == wiki.dead_link_targets(spark, sf001).count()
    assert s.unlinked == wiki.unlinked_pages(spark, sf001).count()
    assert s.vertices == s.pages + s.dead_targets
    assert s.edges == wiki.link_edges(spark, sf001).count()
    assert s.repeated_pages == wiki.repeated_page_names(spark, sf001).count()
    assert s.kept_lines == wiki.page_anchors(spark, sf001).count()


def test_approx_vertex_count_within_two_percent(spark, sf001):
    s = wiki.link_graph_summary(spark, sf001).first()
    est = wiki.approx_vertex_count(spark, sf001).first()
    assert abs(est.vertices - s.vertices) <= 0.02 * s.vertices
    assert est.pages == s.kept_lines


def test_adjacency_lines_read_back(spark, sf001):
    from ridgeline.sources.adjacency import parse_adjacency_lines

    lines = wiki.adjacency_lines(spark, sf001)
    back = parse_adjacency_lines(lines.select(F.col("line").alias("value")), sep="``")
    graph = wiki.wiki_link_graph(spark, sf001).join(lines.select("page"), "page", "left_semi")
    assert sorted(back.select("page", "links").collect()) == sorted(graph.collect())


def test_repeated_page_names_brute_force(spark, sf001):
    raw = [r.line for r in spark.read.parquet(f"{sf001}/page_dump.parquet").select("line").collect()]
    kept: dict[str, list[str]] = {}
    for line in raw:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if not page or "~" in page:
            continue
        p = xml.parsers.expat.ParserCreate(encoding="UTF-8")
        try:
            p.Parse(html.encode("utf-8"), True)
        except xml.parsers.expat.ExpatError:
            continue
        kept.setdefault(page, []).append(html)
    want = {k: (len(v), len(set(v))) for k, v in kept.items() if len(v) >= 2}
    got = {r.page: (r.lines, r.distinct_html) for r in wiki.repeated_page_names(spark, sf001).collect()}
    assert got == want


def test_a_batch_of_pages_is_not_copied():
    page = _page("<a href='../A.html'/>" + "x" * 100_000)
    pages = pa.array([page] * 200 + [None])
    tracemalloc.start()
    found = batch_hrefs(pages, xml_body_hrefs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [["../A.html"]] * 200 + [None]
    assert peak < 20 * len(page)
