"""Directed link graphs held as adjacency rows ``page, links``.

``links`` holds a page's distinct targets. Vertices are the pages plus every
target; a target that is not a page is a *dead* target, a page without links
is *dangling*, and a page no edge points to is *unlinked*. Work is done on
edge rows (one per link) rather than on arrays wherever it shuffles, so that
partial aggregation absorbs popular targets and adaptive execution can split
large sources.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpoint_dir


def to_edges(adj: DataFrame) -> DataFrame:
    """One row per link: ``src, dst, out_degree``; pages without links give
    no row."""
    return adj.select(
        F.col("page").alias("src"),
        F.explode("links").alias("dst"),
        F.size("links").cast("long").alias("out_degree"),
    )


def dangling_pages(adj: DataFrame) -> DataFrame:
    """Pages with no outgoing link."""
    return adj.filter(F.size("links") == 0).select("page")


def link_targets(adj: DataFrame) -> DataFrame:
    """Distinct link targets, ``page``."""
    return to_edges(adj).select(F.col("dst").alias("page")).distinct()


def vertices(adj: DataFrame) -> DataFrame:
    """Distinct union of page names and link targets, ``page``."""
    return adj.select("page").unionByName(to_edges(adj).select(F.col("dst").alias("page"))).distinct()


def dead_link_targets(adj: DataFrame) -> DataFrame:
    """Targets that are not pages (exact comparison)."""
    return link_targets(adj).join(adj.select("page"), "page", "left_anti")


def unlinked_pages(adj: DataFrame) -> DataFrame:
    """Pages that no edge points to; a self-link counts as pointing."""
    return adj.select("page").join(link_targets(adj), "page", "left_anti")


def graph_size(adj: DataFrame) -> DataFrame:
    """One row: ``n_pages`` distinct pages, ``n_vertices`` distinct pages
    and targets together. Both are exact: each is a count over a distinct
    set computed by a partial-then-final aggregation."""
    pages = adj.select("page").distinct().agg(F.count("*").alias("n_pages"))
    verts = vertices(adj).agg(F.count("*").alias("n_vertices"))
    return _one_row({"n_pages": pages, "n_vertices": verts})


def _one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row without a
    cross join: stack them as (name, value) rows and pivot once."""
    stacked = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("_metric"), F.col(df.columns[0]).alias("_raw"))
        stacked = part if stacked is None else stacked.unionByName(part)
    names = list(parts)
    row = stacked.groupBy().pivot("_metric", names).agg(F.first("_raw"))
    return row.select(*names)


def vertex_degrees(adj: DataFrame) -> DataFrame:
    """Every vertex with ``out_degree`` (0 for dead targets and dangling
    pages), ``in_degree`` (distinct pages linking to it, itself included for
    a self-link) and ``listed`` (it is a page)."""
    ins = to_edges(adj).groupBy(F.col("dst").alias("page")).agg(F.count("*").alias("in_degree"))
    pages = adj.select("page", F.size("links").cast("long").alias("out_degree"), F.lit(True).alias("listed"))
    joined = pages.join(ins, "page", "full_outer")
    return joined.select(
        "page",
        F.coalesce("out_degree", F.lit(0).cast("long")).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0).cast("long")).alias("in_degree"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def in_degree_top(adj: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vertices with the most distinct linking pages:
    ``rank, page, in_degree``, ties by page."""
    from ridgeline.operators.ordering import top_k

    ins = to_edges(adj).groupBy(F.col("dst").alias("page")).agg(F.count("*").alias("in_degree"))
    return top_k(ins, "in_degree", "page", k, position="rank").select("rank", "page", "in_degree")


def out_degree_histogram(adj: DataFrame) -> DataFrame:
    """``out_degree, pages``: how many pages have each number of links."""
    return adj.groupBy(F.size("links").cast("long").alias("out_degree")).agg(F.count("*").alias("pages"))


def self_links(adj: DataFrame) -> DataFrame:
    """Pages that link to themselves."""
    return adj.filter(F.array_contains("links", F.col("page"))).select("page")


def approx_vertex_count(adj: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``vertices``: HyperLogLog++ estimate of the distinct names
    among pages and targets. The sketch merges per partition, so nothing is
    deduplicated exactly; ``rsd`` 0.005 keeps the estimate within 2% with
    probability well above 0.95."""
    names = adj.select(F.col("page").alias("name")).unionByName(
        adj.select(F.explode("links").alias("name"))
    )
    return names.agg(F.approx_count_distinct("name", rsd).alias("vertices"))


def click_distances(adj: DataFrame, start: str | None = None) -> DataFrame:
    """``page, clicks``: the fewest links to follow from ``start`` to every
    vertex, null where no path leads.

    ``start`` must be a page; by default it is the one with the most links,
    ties by name. Each round follows the links of the pages reached last and
    keeps the targets not reached before, so every link is followed once and
    there are as many rounds as the longest shortest path has links. A graph
    without pages gives no rows."""
    checkpoint_dir(adj.sparkSession)
    pages = adj if start is None else adj.filter(F.col("page") == start)
    first = pages.select("page", F.size("links").alias("degree")).orderBy(F.desc("degree"), "page").first()
    if first is None:
        if start is not None:
            raise ValueError(f"no page is named {start!r}")
        return adj.select("page", F.lit(None).cast("int").alias("clicks"))
    edges = to_edges(adj).select(F.col("src").alias("page"), "dst").checkpoint(eager=True)
    latest = adj.filter(F.col("page") == first["page"]).select("page", F.lit(0).alias("clicks")).distinct()
    reached = latest
    for clicks in count(1):
        targets = edges.join(latest.select("page"), "page", "left_semi").select(F.col("dst").alias("page")).distinct()
        latest = targets.join(reached, "page", "left_anti").withColumn("clicks", F.lit(clicks)).checkpoint(eager=True)
        if latest.isEmpty():
            break
        reached = reached.unionByName(latest)
        if clicks % 10 == 0:  # keep the union short on long paths
            reached = reached.repartition("page").checkpoint(eager=True)
    return vertices(adj).join(reached, "page", "left")
