"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component_id)`` of every linked id; the component is its smallest id.

    ``links`` has the long columns ``a`` and ``b``. Each round points the
    neighbours of a vertex at the smallest id around it, first the larger
    neighbours and then the smaller ones, until every vertex points straight
    at its component's smallest id. Minima are pre-aggregated before each
    shuffle, so a vertex with very many links costs one row per task. Nulls,
    self-links and repeated links are ignored; no links give no rows.
    """
    edges = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    for _ in range(max_rounds):
        edges = scratch.store(_point_smaller(_point_larger(edges)), "links")
        # one row of totals tells whether the round still moved anything
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct()
            )
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest id around it."""
    smallest = edges.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    return edges.join(smallest, F.col("v") == F.col("x"), "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    return (
        edges.join(smallest, F.col("u") == F.col("x"))
        .select(F.explode(F.array(F.struct(F.col("u"), F.col("m")), F.struct(F.col("v").alias("u"), F.col("m")))).alias("e"))
        .select(F.col("e.u").alias("u"), F.col("e.m").alias("v"))
        .where("u <> v")
        .distinct()
    )
