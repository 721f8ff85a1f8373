"""PageRank and the link matrix: exact small cases, edge cases, and the
properties that must hold on the stored graphs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import graph, ranking
from ridgeline.plans import adjacency
from ridgeline.plans.resume import completed_steps, resumable_pagerank
from ridgeline.sources.adjacency import parse_adjacency_lines

# A small graph: D dangling, X a dead target, D and E unlinked.
SMALL = ["A~~[B, C]", "B~~[C, X]", "C~~[A]", "D~~[]", "E~~[C]"]

# Ten steps of each recurrence in exact fractions, rounded to nine places.
EXPECTED = {
    "vertex": {"A": 0.301103737, "B": 0.178135940, "C": 0.295814635, "D": 0.049862794,
               "E": 0.049862794, "X": 0.125220099},
    "leak": {"A": 0.228595089, "B": 0.134857156, "C": 0.223525093, "D": 0.036144582,
             "E": 0.036144582, "X": 0.094089611},
    "redistribute": {"A": 0.419330309, "B": 0.247945704, "C": 0.412738792, "D": 0.071084005,
                     "E": 0.071084005},
}


def _adj(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    return parse_adjacency_lines(df).select("page", "links")


def _ranks(df, key="page"):
    return {r[key]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("mode", ranking.MODES)
def test_small_graph_three_modes(spark, mode):
    got = _ranks(ranking.pagerank(_adj(spark, SMALL), dead_links=mode))
    assert set(got) == set(EXPECTED[mode])
    for page, value in EXPECTED[mode].items():
        assert round(got[page], 9) == pytest.approx(value, abs=1e-9)


@pytest.mark.parametrize("mode", ranking.MODES)
def test_salting_does_not_change_ranks(spark, mode):
    adj = _adj(spark, SMALL)
    plain = _ranks(ranking.pagerank(adj, dead_links=mode))
    salted = _ranks(ranking.pagerank(adj, dead_links=mode, salt_edges=1))
    assert plain.keys() == salted.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], abs=1e-15)


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "page string, links array<string>")
    for mode in ranking.MODES:
        assert ranking.pagerank(empty, dead_links=mode).count() == 0
    loop = _ranks(ranking.pagerank(_adj(spark, ["A~~[A]"])))
    assert loop == {"A": pytest.approx(1.0)}
    no_edges = _ranks(ranking.pagerank(_adj(spark, ["A~~[]", "B~~[]", "C~~[]"])))
    assert all(v == pytest.approx(1 / 3) for v in no_edges.values())
    cycle = ranking.pagerank(_adj(spark, ["A~~[B]", "B~~[C]", "C~~[A]"]), dead_links="leak")
    assert all(v == pytest.approx(1 / 3) for v in _ranks(cycle).values())


def test_step_from_saved_ranks(spark):
    adj = _adj(spark, SMALL)
    one = ranking.pagerank_step(adj)
    two = ranking.pagerank_step(adj, ranks=one)
    assert _ranks(two) == pytest.approx(_ranks(ranking.pagerank(adj, iterations=2)))


def test_vertex_ranks_sum_to_one(spark, sf001):
    total = adjacency.pagerank_vertex(spark, sf001).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-9)


def test_ids_dense_and_in_name_order(spark, sf001):
    index = adjacency.vertex_index(spark, sf001).orderBy("id").collect()
    assert [r.id for r in index] == list(range(len(index)))
    names = [r.page for r in index]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))


def test_matrix_rows_sum_to_one(spark, sf001):
    tm = adjacency.transition_matrix(spark, sf001)
    sums = tm.groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


def test_resume_equals_uninterrupted(spark, tmp_out):
    adj = _adj(spark, SMALL)
    for k in (1, 5, 9):
        state = os.path.join(tmp_out, f"state-{k}")
        partial = resumable_pagerank(adj, state, iterations=10, max_steps_this_run=k)
        assert completed_steps(spark, state) == k
        assert partial.count() == 6
        final = _ranks(resumable_pagerank(adj, state, iterations=10))
        assert completed_steps(spark, state) == 10
        for page, value in EXPECTED["vertex"].items():
            assert final[page] == pytest.approx(value, abs=1e-9)
        # a finished run resumes to the same ranks without new steps
        again = _ranks(resumable_pagerank(adj, state, iterations=10))
        assert again == pytest.approx(final)


def test_converged_and_trace(spark):
    adj = _adj(spark, SMALL)
    ranks, steps = ranking.pagerank_until(adj, tolerance=1e-10, max_steps=200)
    trace = ranking.pagerank_trace(adj, iterations=10)
    assert [s.step for s in trace] == list(range(1, 11))
    assert all(s.rank_sum == pytest.approx(1.0) for s in trace)
    assert trace[-1].l1_change < trace[0].l1_change
    assert 10 < steps < 200
    longer = _ranks(ranking.pagerank(adj, iterations=steps + 5))
    got = _ranks(ranks)
    for k in got:
        assert got[k] == pytest.approx(longer[k], abs=1e-9)


def test_contributions_and_mass(spark):
    adj = _adj(spark, SMALL)
    uniform = ranking.uniform_ranks(graph.vertices(adj))
    contrib = {(r.src, r.dst): r.contribution for r in ranking.rank_contributions(adj, uniform).collect()}
    assert contrib[("A", "B")] == pytest.approx(1 / 12)
    assert contrib[("C", "A")] == pytest.approx(1 / 6)
    mass = ranking.dangling_mass(adj, uniform).first()
    assert (mass.dangling_mass, mass.dead_mass) == (pytest.approx(1 / 6), pytest.approx(1 / 6))


def test_top_pages_ordering(spark, sf001):
    top = adjacency.matrix_top_pages(spark, sf001).orderBy("pos").collect()
    assert [r.pos for r in top] == list(range(1, len(top) + 1))
    keys = [(-round(r.rank, 9), r.page.encode("utf-8")) for r in top]
    assert keys == sorted(keys)
