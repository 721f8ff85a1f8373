"""Jobs over adjacency-list lines (``name~~[a, b]``): graph profile, vertex
ids, the link matrix and PageRank in its variants.

Each ``name(spark, data_dir)`` function reads the stored ``link_lists``
table of a data folder; ``run_matrix_job`` is the command-line job that goes
from adjacency text files to the top pages, writing every intermediate
table as text (``python -m ridgeline.plans.adjacency --help``).
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import graph, matrix, ranking
from ridgeline.operators.ordering import top_k
from ridgeline.plans.tables import load_table
from ridgeline.session import build_session, checkpoint_dir, path_exists, scratch_path
from ridgeline.sources import adjacency as adj_io
from ridgeline.sources import pairs, ranking_text, sparse_matrix
from ridgeline.sources.text_lines import write_lines


def adjacency_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged adjacency rows ``page, links`` of the stored lines."""
    lines = load_table(spark, data_dir, "link_lists", ["line"]).select(F.col("line").alias("value"))
    return adj_io.parse_adjacency_lines(lines, sep="~~").select("page", "links")


def parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page with its distinct targets in code-point order."""
    return adjacency_graph(spark, data_dir)


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vertices: listed pages and every link target."""
    return graph.vertices(adjacency_graph(spark, data_dir))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listed pages and of vertices."""
    return graph.graph_size(adjacency_graph(spark, data_dir))


def vertex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..N-1 for the vertices in name order."""
    return matrix.graph_vertex_index(adjacency_graph(spark, data_dir))


def encoded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with both endpoints replaced by vertex ids."""
    adj = adjacency_graph(spark, data_dir)
    index = matrix.graph_vertex_index(adj)
    return matrix.encode_edges(graph.to_edges(adj).select("src", "dst"), index)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates ``src, dst, weight`` with weight 1/out_degree(src)."""
    adj = adjacency_graph(spark, data_dir)
    return matrix.transition_matrix(adj, matrix.graph_vertex_index(adj))


def _matrix_with_rows(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The link matrix with one null-target row for each vertex without
    entries, as stored, and the vertex index."""
    index = matrix.graph_vertex_index(adj)
    entries = matrix.transition_matrix(adj, index)
    empty = index.select(F.col("id").alias("src")).join(entries.select("src").distinct(), "src", "left_anti")
    stored = entries.unionByName(
        empty.select("src", F.lit(None).cast("long").alias("dst"), F.lit(None).cast("double").alias("weight"))
    )
    return stored, index


def sparse_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link matrix as ``id~~(j:w)##(j:w)`` lines, empty rows included."""
    adj = adjacency_graph(spark, data_dir)
    index = matrix.graph_vertex_index(adj)
    return sparse_matrix.sparse_matrix_lines(matrix.transition_matrix(adj, index), index)


def parse_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the written link matrix: lines parsed back into
    coordinates, with a null entry for each empty row."""
    lines = sparse_matrix_lines(spark, data_dir).select(F.col("line").alias("value"))
    return sparse_matrix.parse_sparse_matrix_lines(lines)


def vertex_dictionary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertex dictionary (``page~~id``) and the uniform vector
    (``id~~value``) as text under the checkpoint folder, read both back with
    their types, and join them."""
    adj = adjacency_graph(spark, data_dir)
    index = matrix.graph_vertex_index(adj)
    vector = matrix.uniform_vector(index)
    base = scratch_path(spark, "vertex-dictionary")
    pairs.write_pairs(index, f"{base}/dictionary", "page", "id")
    pairs.write_pairs(vector, f"{base}/vector", "id", "value")
    dictionary = pairs.read_pairs(spark, f"{base}/dictionary", "page", "id", key_type="string", value_type="long")
    values = pairs.read_pairs(spark, f"{base}/vector", "id", "value", key_type="long", value_type="double")
    return dictionary.join(values, "id").select("page", "id", "value")


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex at 1/N."""
    return ranking.uniform_ranks(graph.vertices(adjacency_graph(spark, data_dir)))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each link passes on from uniform starting ranks."""
    adj = adjacency_graph(spark, data_dir)
    return ranking.rank_contributions(adj, ranking.uniform_ranks(graph.vertices(adj)))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rank on dangling pages and on dead targets."""
    adj = adjacency_graph(spark, data_dir)
    return ranking.dangling_mass(adj, ranking.uniform_ranks(graph.vertices(adj)))


def sparse_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product of the link matrix with the uniform vector, every vertex
    given a value (0 when nothing reaches it)."""
    adj = adjacency_graph(spark, data_dir)
    index = matrix.graph_vertex_index(adj)
    x = matrix.uniform_vector(index)
    y = matrix.matvec(matrix.transition_matrix(adj, index), x)
    return matrix.complete_vector(index, y)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every vertex and whether it is listed."""
    return graph.vertex_degrees(adjacency_graph(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped update from uniform ranks."""
    return ranking.pagerank_step(adjacency_graph(spark, data_dir))


def pagerank_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard PageRank, dead targets as dangling vertices, ten steps."""
    return ranking.pagerank(adjacency_graph(spark, data_dir), dead_links="vertex")


def pagerank_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank where dead targets are ranked but pass nothing on."""
    return ranking.pagerank(adjacency_graph(spark, data_dir), dead_links="leak")


def pagerank_redistribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank where dead targets are dropped and their rank is spread."""
    return ranking.pagerank(adjacency_graph(spark, data_dir), dead_links="redistribute")


def pagerank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the stored integer-keyed link matrix, ten steps."""
    stored, _ = _matrix_with_rows(adjacency_graph(spark, data_dir))
    return ranking.pagerank_matrix(stored)


def matrix_top_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Adjacency lines to ids, link matrix, ten steps, best k pages by name.

    Ids are in name order, so breaking ties by id breaks them by name and the
    top list is taken before decoding: only k ids are looked up."""
    stored, index = _matrix_with_rows(adjacency_graph(spark, data_dir))
    ranks = ranking.pagerank_matrix(stored)
    top = top_k(ranks, "rank", "id", k, rounding=9)
    return matrix.decode_vertices(top, index).select("pos", "page", "rank")


def pagerank_resume(spark: SparkSession, data_dir: str, stop_after: int = 4) -> DataFrame:
    """A ten-step run that is stopped after ``stop_after`` steps and
    resumed from its saved state; ends with the uninterrupted ranks."""
    from ridgeline.plans.resume import resumable_pagerank

    adj = adjacency_graph(spark, data_dir)
    state = scratch_path(spark, "pagerank-resume")
    resumable_pagerank(adj, state, iterations=10, max_steps_this_run=stop_after)
    return resumable_pagerank(adj, state, iterations=10)


def dead_link_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of every vertex under the three treatments of dead links. The
    lines are parsed once for all three."""
    checkpoint_dir(spark)
    adj = adjacency_graph(spark, data_dir).checkpoint(eager=True)
    out = None
    for mode in ranking.MODES:
        r = ranking.pagerank(adj, dead_links=mode, materialize=False).withColumnRenamed("rank", f"rank_{mode}")
        out = r if out is None else out.join(r, "page", "left")
    return out.select("page", "rank_vertex", "rank_leak", "rank_redistribute")


def pagerank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step 1..10: sum of ranks, L1 change and largest rank."""
    history = ranking.pagerank_trace(adjacency_graph(spark, data_dir))
    rows = [(s.step, s.rank_sum, s.l1_change, s.max_rank) for s in history]
    return spark.createDataFrame(rows, "step int, rank_sum double, l1_change double, max_rank double")


def pagerank_top_pages_by_step(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 10) -> DataFrame:
    """The ``k`` best pages after each step, to see when the order settles.
    A graph without pages gives no rows."""
    graph = ranking.adjacency_graph(adjacency_graph(spark, data_dir))
    if graph.n == 0:
        return spark.createDataFrame([], "step int, pos int, page string, rank double")
    tops: list[DataFrame] = []

    def keep(step: int, ranks: DataFrame) -> None:
        top = top_k(graph.output(ranks), "rank", "page", k, rounding=9)
        tops.append(top.select(F.lit(step).cast("int").alias("step"), "pos", "page", "rank"))

    graph.run(iterations, on_step=keep)
    return reduce(DataFrame.unionByName, tops)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank run until one step changes ranks by under 1e-10 in total."""
    ranks, steps = ranking.pagerank_until(adjacency_graph(spark, data_dir), tolerance=1e-10, max_steps=200)
    return ranks.withColumn("steps", F.lit(steps).cast("int"))


# --- command-line job ------------------------------------------------------

def run_matrix_job(spark: SparkSession, input_path: str, output_path: str, iterations: int = 10,
                   k: int = 100, sep: str = "~~", overwrite: bool = False) -> None:
    """Adjacency text to the top pages, writing below ``output_path``:
    ``dictionary/`` (page~~id), ``matrix/`` (sparse rows), ``ranks/step-N/``
    (the vector after each step) and ``top/`` (one ordered file)."""
    mode = "overwrite" if overwrite else "error"
    if path_exists(spark, output_path) and not overwrite:
        raise FileExistsError(output_path)
    adj = adj_io.read_adjacency(spark, input_path, sep).select("page", "links")
    stored, index = _matrix_with_rows(adj)
    index = index.checkpoint(eager=True)
    pairs.write_pairs(index, f"{output_path}/dictionary", "page", "id", mode=mode)
    sparse_matrix.write_sparse_matrix(stored, index, f"{output_path}/matrix", mode=mode)
    entries = sparse_matrix.read_sparse_matrix(spark, f"{output_path}/matrix")
    g = ranking.matrix_graph(entries)

    def save(step: int, ranks: DataFrame) -> None:
        vector = ranks.select(F.col("v").alias("id"), F.col("rank").alias("value"))
        write_lines(pairs.pair_lines(vector, "id", "value"), f"{output_path}/ranks/step-{step}", mode)

    final, _, _ = g.run(iterations, on_step=save)
    top = top_k(g.output(final, key="id"), "rank", "id", k, rounding=9)
    decoded = matrix.decode_vertices(top, index)
    ranking_text.write_ranking(decoded, f"{output_path}/top", style="tilde", mode=mode)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline.plans.adjacency", description=__doc__)
    parser.add_argument("input", help="adjacency text file or folder")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--iterations", type=int, default=10)
    parser.add_argument("--top", type=int, default=100)
    parser.add_argument("--sep", default="~~")
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session("ridgeline-matrix-pagerank")
    run_matrix_job(spark, args.input, args.output, args.iterations, args.top, args.sep, args.overwrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
