"""Jobs over a wiki HTML dump: link extraction, graph profile and PageRank.

Each ``name(spark, data_dir)`` function reads the stored ``page_dump``
table of a data folder. ``run_link_graph`` and ``run_top_pages`` are the
command-line jobs over raw (plain or bz2) dump files; see ``python -m
ridgeline.plans.wiki --help``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import graph, links, ranking, structure
from ridgeline.operators.ordering import top_k
from ridgeline.operators.related import related_pages
from ridgeline.plans.tables import load_table
from ridgeline.session import build_session, checkpoint_dir, path_exists
from ridgeline.sources import adjacency as adj_io
from ridgeline.sources import ranking_text
from ridgeline.sources.page_dump import read_page_dump


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.split_dump_lines(load_table(spark, data_dir, "page_dump", ["line_id", "dump_file", "line"]))


def _kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines with their raw body hrefs: ``line_id, dump_file, page,
    html, hrefs``."""
    return links.extract_anchors(links.filter_pages(_dump(spark, data_dir)))


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged wiki link graph ``page, links``, parsed once and
    checkpointed so that every later use reads the parsed graph."""
    checkpoint_dir(spark)
    per_line = links.resolve_links(_kept_lines(spark, data_dir))
    return links.merge_links(per_line).checkpoint(eager=True)


def parse_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines split into page name and html at the first colon."""
    return _dump(spark, data_dir).select("line_id", "page", "html")


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw body hrefs of each kept line."""
    return _kept_lines(spark, data_dir).select("line_id", "page", "hrefs")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct article targets of each kept line."""
    return links.resolve_links(_kept_lines(spark, data_dir)).select("line_id", "page", "links")


def wiki_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated adjacency list of article links, one row per page."""
    return link_graph(spark, data_dir)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per directed link with the source's out-degree."""
    return graph.to_edges(link_graph(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pages that link to nothing."""
    return graph.dangling_pages(link_graph(spark, data_dir))


def dead_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that are not kept pages."""
    return graph.dead_link_targets(link_graph(spark, data_dir))


def unlinked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pages that no link points to."""
    return graph.unlinked_pages(link_graph(spark, data_dir))


def link_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report of the dump and its graph."""
    checkpoint_dir(spark)
    raw = load_table(spark, data_dir, "page_dump")
    kept = _kept_lines(spark, data_dir).select("line_id", "page", "hrefs").checkpoint(eager=True)
    adj = links.merge_links(links.resolve_links(kept)).checkpoint(eager=True)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias(name))

    parts = {
        "lines": count(raw, "lines"),
        "kept_lines": count(kept, "kept_lines"),
        "pages": count(adj, "pages"),
        "vertices": count(graph.vertices(adj), "vertices"),
        "edges": count(graph.to_edges(adj), "edges"),
        "dangling": count(graph.dangling_pages(adj), "dangling"),
        "dead_targets": count(graph.dead_link_targets(adj), "dead_targets"),
        "unlinked": count(graph.unlinked_pages(adj), "unlinked"),
        "self_links": count(graph.self_links(adj), "self_links"),
        "repeated_pages": count(kept.groupBy("page").count().filter(F.col("count") >= 2), "repeated_pages"),
    }
    return graph._one_row(parts)


def in_degree_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most linked-to articles."""
    return graph.in_degree_top(link_graph(spark, data_dir), 100)


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per number of distinct outgoing links."""
    return graph.out_degree_histogram(link_graph(spark, data_dir))


def wiki_click_distance(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest clicks from a start page (by default the one with the most
    links) to every article; null where readers can't get by links."""
    return graph.click_distances(link_graph(spark, data_dir), start)


def wiki_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten articles most alike to each article by the pages that link to
    them, for a see-also list."""
    return related_pages(link_graph(spark, data_dir))


def wiki_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of articles that all reach each other by links; small ones show
    where readers get stuck."""
    return structure.strong_components(link_graph(spark, data_dir))


def wiki_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every article, high in the dense core of the wiki."""
    return structure.core_numbers(link_graph(spark, data_dir))


def wiki_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly the neighbours of each article link to one another."""
    return structure.clustering(link_graph(spark, data_dir))


def wiki_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few clicks lead to each article from all others."""
    return structure.closeness(link_graph(spark, data_dir))


def repeated_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on two or more kept lines, with their count of distinct html."""
    checkpoint_dir(spark)
    kept = _kept_lines(spark, data_dir).select("line_id", "page").checkpoint(eager=True)
    return links.repeated_page_names(kept, _dump(spark, data_dir))


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vertex count and the exact number of kept lines."""
    checkpoint_dir(spark)
    per_line = links.resolve_links(_kept_lines(spark, data_dir)).select("page", "links")
    per_line = per_line.checkpoint(eager=True)
    estimate = graph.approx_vertex_count(per_line)
    pages = per_line.agg(F.count("*").alias("pages"))
    return graph._one_row({"vertices": estimate, "pages": pages})


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as ``page``two backticks``[a, b]`` lines; pages whose names
    cannot be written are left out (see ``unwritable_pages``)."""
    lines, _ = adj_io.adjacency_lines(link_graph(spark, data_dir), sep="``")
    return lines


def unwritable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the graph that the adjacency text format cannot carry."""
    _, bad = adj_io.adjacency_lines(link_graph(spark, data_dir), sep="``")
    return bad


def _top(spark: SparkSession, data_dir: str, dead_links: str, k: int = 100) -> DataFrame:
    ranks = ranking.pagerank(link_graph(spark, data_dir), dead_links=dead_links, materialize=False)
    return top_k(ranks, "rank", "page", k, rounding=9).select("pos", "page", "rank")


def wiki_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-ranked articles under standard PageRank."""
    return _top(spark, data_dir, "vertex")


def wiki_top_pages_redistribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best pages when dead links' rank is spread over all pages."""
    return _top(spark, data_dir, "redistribute")


def wiki_top_pages_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best pages when dead targets are ranked but pass nothing on."""
    return _top(spark, data_dir, "leak")


def ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard top 100 rendered as ``(page,rank)`` lines."""
    return ranking_text.ranking_lines(wiki_top_pages(spark, data_dir), style="tuple")


def wiki_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard PageRank of every vertex, for export as a table."""
    return ranking.pagerank(link_graph(spark, data_dir), dead_links="vertex", materialize=False)


# --- command-line jobs ---------------------------------------------------

def read_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Split raw dump lines (plain or bz2) into ``page, html``."""
    return read_page_dump(spark, paths)


def top_pages(pages: DataFrame, k: int = 100, iterations: int = 10, teleport: float = 0.15,
              dead_links: str = "vertex") -> DataFrame:
    """Whole pipeline from split dump lines (``page, html``) to the ``k``
    best-ranked pages ``pos, page, rank``: link extraction, one
    materialized graph, ``iterations`` PageRank steps, and a top-k by rank
    rounded to nine places with ties broken by name."""
    adj = links.build_link_graph(pages)
    ranks = ranking.pagerank(adj, iterations=iterations, teleport=teleport, dead_links=dead_links)
    return top_k(ranks, "rank", "page", k, rounding=9).select("pos", "page", "rank")


def run_link_graph(spark: SparkSession, input_path: str, output_path: str, sep: str = "``",
                   overwrite: bool = False) -> None:
    """Dump files to adjacency text lines ``page<sep>[a, b]``; refuses
    names containing the separator or ``, ``."""
    checkpoint_dir(spark)
    adj = links.build_link_graph(read_dump(spark, input_path)).checkpoint(eager=True)
    adj_io.write_adjacency(adj, output_path, sep=sep, mode="overwrite" if overwrite else "error")


def run_top_pages(spark: SparkSession, input_path: str, output_path: str, dead_links: str = "vertex",
                  iterations: int = 10, k: int = 100, style: str = "tuple", overwrite: bool = False) -> None:
    """Dump files to the top ``k`` pages, written as one ordered file. The
    dump is parsed once; every step reuses the parsed graph."""
    top = top_pages(read_dump(spark, input_path), k, iterations, dead_links=dead_links)
    ranking_text.write_ranking(top, output_path, style=style, mode="overwrite" if overwrite else "error")


def run_pagerank_table(spark: SparkSession, input_path: str, output_path: str, dead_links: str = "vertex",
                       iterations: int = 10, overwrite: bool = False) -> None:
    """Dump files to the rank of every vertex, written as a Parquet table
    ``page, rank`` for export."""
    adj = links.build_link_graph(read_dump(spark, input_path))
    ranks = ranking.pagerank(adj, iterations=iterations, dead_links=dead_links)
    ranks.write.mode("overwrite" if overwrite else "error").parquet(output_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline.plans.wiki", description=__doc__)
    parser.add_argument("job", choices=["link-graph", "top-pages", "ranks"])
    parser.add_argument("input", help="dump file or folder (plain or bz2)")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--dead-links", default="vertex", choices=list(ranking.MODES))
    parser.add_argument("--iterations", type=int, default=10)
    parser.add_argument("--top", type=int, default=100)
    parser.add_argument("--style", default="tuple", choices=list(ranking_text.STYLES))
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session("ridgeline-wiki")
    if not args.overwrite and path_exists(spark, args.output):
        raise FileExistsError(args.output)
    if args.job == "link-graph":
        run_link_graph(spark, args.input, args.output, overwrite=args.overwrite)
    elif args.job == "ranks":
        run_pagerank_table(spark, args.input, args.output, args.dead_links, args.iterations, args.overwrite)
    else:
        run_top_pages(spark, args.input, args.output, args.dead_links, args.iterations, args.top,
                      args.style, args.overwrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
