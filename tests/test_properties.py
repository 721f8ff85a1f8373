"""Property tests on generated inputs: PageRank against a plain-Python
evaluation of the same recurrences, tokenizing against Python's regex split,
and merged totals against one pass."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridgeline.operators import ranking, stations, words
from ridgeline.sources.adjacency import parse_adjacency_lines

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

pages = st.lists(st.sampled_from([f"P{i}" for i in range(6)]), min_size=1, max_size=6, unique=True)
targets = st.sampled_from([f"P{i}" for i in range(6)] + ["X0", "X1"])


@st.composite
def graphs(draw):
    listed = draw(pages)
    return {p: sorted(set(draw(st.lists(targets, max_size=4)))) for p in listed}


def python_pagerank(graph: dict[str, list[str]], mode: str, steps: int = 10, a: float = 0.15) -> dict[str, float]:
    """The recurrences evaluated directly on dictionaries."""
    listed = set(graph)
    dead = {t for ts in graph.values() for t in ts} - listed
    dangling = {p for p, ts in graph.items() if not ts}
    n = len(listed | dead) if mode == "vertex" else len(listed)
    ranked = listed | dead if mode != "redistribute" else listed
    r = {v: (1.0 / n if v in listed or mode != "redistribute" else 0.0) for v in listed | dead}
    for _ in range(steps):
        c = {v: 0.0 for v in r}
        for u, ts in graph.items():
            for t in ts:
                c[t] += r[u] / len(ts)
        if mode == "vertex":
            d = sum(r[v] for v in dangling | dead)
            r = {v: a / n + (1 - a) * (c[v] + d / n) for v in r}
        elif mode == "leak":
            d = sum(r[v] for v in dangling)
            r = {v: a / n + (1 - a) * (c[v] + d / n) for v in r}
        else:
            d = sum(r[v] for v in dangling) + sum(a / n + (1 - a) * c[x] for x in dead)
            r = {v: (a / n + (1 - a) * c[v] + d / n if v in listed else 0.0) for v in r}
    return {v: r[v] for v in ranked}


def _adj(spark, graph):
    lines = [f"{p}~~[{', '.join(ts)}]" for p, ts in graph.items()]
    return parse_adjacency_lines(spark.createDataFrame([(s,) for s in lines], "value string")).select("page", "links")


@SLOW
@given(graph=graphs(), mode=st.sampled_from(ranking.MODES), salt=st.sampled_from([1, 2, 100_000]))
def test_pagerank_matches_direct_evaluation(spark, graph, mode, salt):
    ranks = ranking.pagerank(_adj(spark, graph), dead_links=mode, salt_edges=salt)
    got = {r.page: r.rank for r in ranks.collect()}
    want = python_pagerank(graph, mode)
    assert got.keys() == want.keys()
    for v in want:
        assert abs(got[v] - want[v]) < 1e-12


alphabet = st.sampled_from(list("ab.,É") + [" ", "\t", "\n", "\r", "\f", " ", "​", "\x0b"])


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=8), parts=st.integers(1, 4))
def test_word_count_matches_regex_split(spark, lines, parts):
    df = spark.createDataFrame([(s,) for s in lines], "text string").repartition(parts)
    got = {r.word: r.n for r in words.word_count(df).collect()}
    want: dict[str, int] = {}
    for s in lines:
        for w in re.split(r"[ \t\n\r\f]+", s):
            if w:
                want[w] = want.get(w, 0) + 1
    assert got == want


readings = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.sampled_from(["TMIN", "TMAX"]),
              st.integers(-500, 500), st.integers(0, 1)),
    min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=readings)
def test_merged_totals_equal_one_pass(spark, rows):
    import datetime

    df = spark.createDataFrame(
        [(s, datetime.date(1990, 1, 1), e, v, part) for s, e, v, part in rows],
        "station_id string, obs_date date, element string, value int, part int")
    one = sorted(stations.station_totals(df).collect())
    halves = [stations.station_totals(df.filter(df.part == p)) for p in (0, 1)]
    assert sorted(stations.merge_totals(*halves).collect()) == one
