"""Reports on the wiki link graph, each against the same taken from the
collected graph in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from ridgeline.plans import wiki
from tests.test_properties import python_pagerank


@pytest.fixture(scope="module")
def graph(spark, sf0001) -> dict[str, list[str]]:
    return {r.page: r.links for r in wiki.wiki_link_graph(spark, sf0001).collect()}


def _names(df) -> list[str]:
    return sorted(r.page for r in df.collect())


def test_pages_without_links_on_one_side(spark, sf0001, graph):
    targets = {t for links in graph.values() for t in links}
    assert _names(wiki.dangling_pages(spark, sf0001)) == sorted(p for p, links in graph.items() if not links)
    assert _names(wiki.dead_link_targets(spark, sf0001)) == sorted(targets - graph.keys())
    assert _names(wiki.unlinked_pages(spark, sf0001)) == sorted(graph.keys() - targets)


def test_edges_and_degrees(spark, sf0001, graph):
    edges = sorted((p, t, len(links)) for p, links in graph.items() for t in links)
    assert sorted(map(tuple, wiki.link_edges(spark, sf0001).collect())) == edges
    assert dict(wiki.out_degree_histogram(spark, sf0001).collect()) == Counter(map(len, graph.values()))
    linked = Counter(t for _, t, _ in edges)
    top = sorted(linked.items(), key=lambda x: (-x[1], x[0].encode()))[:100]
    got = sorted(map(tuple, wiki.in_degree_top_pages(spark, sf0001).collect()))
    assert got == [(i, page, n) for i, (page, n) in enumerate(top, 1)]


def test_unwritable_pages(spark, sf0001, graph):
    bad = [p for p, links in graph.items() if any("``" in x or ", " in x for x in (p, *links))]
    assert _names(wiki.unwritable_pages(spark, sf0001)) == sorted(bad)


@pytest.mark.parametrize("mode", ["vertex", "leak", "redistribute"])
def test_top_pages(spark, sf0001, graph, mode):
    job = {
        "vertex": wiki.wiki_top_pages,
        "leak": wiki.wiki_top_pages_leak,
        "redistribute": wiki.wiki_top_pages_redistribute,
    }[mode]
    ranks = python_pagerank(graph, mode)
    got = job(spark, sf0001).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, min(100, len(ranks)) + 1))
    best = sorted(ranks.values(), reverse=True)[:100]
    assert [r["rank"] for r in got] == pytest.approx(best, abs=2e-9)
    assert all(r["rank"] == pytest.approx(ranks[r.page], abs=1e-12) for r in got)
