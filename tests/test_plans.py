"""Plan checks: filters and columns reach the scan, Python runs only where
it must, and the ranking step keeps its edge table in place."""

from __future__ import annotations

from ridgeline.operators import ranking
from ridgeline.plans import adjacency, weather, wiki, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(weather.station_temperature_means(spark, sf001))
    assert "PushedFilters: [In(element, [TMAX,TMIN])]" in plan
    assert "ReadSchema: struct<station_id:string,obs_date:string,element:string,value:string>" in plan
    assert "partial_sum" in plan  # map-side combine before the shuffle
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_word_count_stays_in_the_jvm(spark, sf001):
    plan = _plan(words.word_frequencies(spark, sf001))
    assert "EvalPython" not in plan and "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_page_parse_is_the_only_python(spark, sf001):
    plan = _plan(wiki.page_links(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_rank_step_does_not_move_edges(spark, sf001):
    # another number of partitions than the session's shuffles have
    graph = ranking.adjacency_graph(adjacency.adjacency_graph(spark, sf001), num_partitions=5)
    with ranking.fixed_layout(spark, graph.partitions):
        plan = _plan(graph._gather(graph.initial_ranks()))
    assert "BroadcastExchange" not in plan
    # exactly two shuffles: ranks sent to the edges, and the partial sums
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(src" in plan and "hashpartitioning(dst" in plan


def test_raw_rows_are_aggregated_before_any_shuffle(spark, sf001):
    plan = _plan(weather.station_temperature_means(spark, sf001))
    assert "RoundRobinPartitioning" not in plan and plan.count("Exchange") == 1


def test_token_totals_scan_the_corpus_once(spark, sf001):
    assert _plan(words.corpus_token_totals(spark, sf001)).count("FileScan") == 1
