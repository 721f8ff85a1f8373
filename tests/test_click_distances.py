"""Click distances and per-step top lists on small graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest

from ridgeline.operators.graph import click_distances
from ridgeline.plans import adjacency

SCHEMA = "page string, links array<string>"


def _distances(graph: dict[str, list[str]], start: str) -> dict[str, int | None]:
    """The same by a queue."""
    out = dict.fromkeys([*graph, *(t for links in graph.values() for t in links)])
    out[start] = 0
    queue = deque([start])
    while queue:
        page = queue.popleft()
        for target in graph.get(page, []):
            if out[target] is None:
                out[target] = out[page] + 1
                queue.append(target)
    return out


def test_distances_equal_a_walk(spark):
    rng = random.Random(4)
    graph = {f"p{i}": sorted({f"p{rng.randrange(60)}" for _ in range(rng.randrange(3))}) for i in range(50)}
    graph |= {f"q{i}": [f"q{i + 1}"] for i in range(12)}
    adj = spark.createDataFrame(list(graph.items()), SCHEMA)
    assert dict(click_distances(adj, "q0").collect()) == _distances(graph, "q0")
    first = min(graph, key=lambda p: (-len(graph[p]), p))
    assert dict(click_distances(adj).collect()) == _distances(graph, first)


def test_distances_without_a_start(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert click_distances(empty).count() == 0
    with pytest.raises(ValueError, match="no page"):
        click_distances(empty, "A")


def test_last_step_equals_the_top_pages(spark, sf0001):
    steps = adjacency.pagerank_top_pages_by_step(spark, sf0001).cache()
    assert {r["step"] for r in steps.select("step").distinct().collect()} == set(range(1, 11))
    last = steps.where("step = 10").orderBy("pos").collect()
    top = adjacency.matrix_top_pages(spark, sf0001).orderBy("pos").collect()
    assert [(r.pos, r.page) for r in last] == [(r.pos, r.page) for r in top]
    assert [r["rank"] for r in last] == pytest.approx([r["rank"] for r in top])
