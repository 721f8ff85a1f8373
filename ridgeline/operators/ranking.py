"""PageRank over a link graph, with three treatments of dead links.

Let P be the listed pages, X the dead targets (linked to but not listed), Z
the dangling pages (listed, no links), ``a`` the teleport probability
(0.15) and ``c(v)`` the sum of ``r(u) / out_degree(u)`` over edges
``u -> v``. Every step is::

    vertex:        N = |P + X|, D = sum of r over Z and X,
                   r'(v) = a/N + (1-a) * (c(v) + D/N)         for v in P + X
    leak:          N = |P|,     D = sum of r over Z,
                   r'(v) = a/N + (1-a) * (c(v) + D/N)         for v in P + X
    redistribute:  N = |P|,     D = sum of r over Z + sum over x in X of
                                    (a/N + (1-a) * c(x)),
                   r'(v) = a/N + (1-a) * c(v) + D/N            for v in P only

All start from ``1/N`` (in ``redistribute`` only pages hold rank). Only
``vertex`` conserves total rank and is the default.

Execution plan of one step, designed so the edge table never moves:

* the edges are laid out once, hash-partitioned by ``(src, salt)`` and
  checkpointed; a source with more than ``salt_edges`` links is spread over
  ``ceil(out_degree / salt_edges)`` salts so no single task holds a huge
  source;
* each vertex sends its rank once per salt (a shuffle of about
  ``V + E / salt_edges`` rows) to meet its edges partition-locally;
* contributions are summed per target with a map-side partial sum, so a
  popular target costs one row per partition in the shuffle;
* the sums are joined back to the vertex state, which stays partitioned by
  vertex across steps;
* the step's table is checkpointed to the session's checkpoint folder, which
  cuts the lineage (the plan does not grow with the step count) and survives
  the loss of executors; the dangling mass and the step summary are
  observed while it is written, so each step is a single Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.graph import link_targets, to_edges
from ridgeline.session import checkpoint_dir

MODES = ("vertex", "leak", "redistribute")


@contextmanager
def fixed_layout(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Plan with a fixed partition layout for the duration of the loop.

    Adaptive execution re-plans each stage at run time and, in doing so,
    forgets the hash partitioning that a checkpointed table was written
    with; every step would then shuffle the vertex state again. The loop's
    layout is fixed by design (salted sources, ``partitions`` partitions in
    every shuffle), so it is planned statically and the previous settings are
    restored after."""
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


LINKED, DANGLING, DEAD = "linked", "dangling", "dead"
DEFAULT_SALT_EDGES = 100_000
# Edges of a partition, from which the number of partitions follows.
EDGES_PER_PARTITION = 500_000


@dataclass
class StepStats:
    """Summary of one step: sum of ranks, L1 change, largest rank."""

    step: int
    rank_sum: float
    l1_change: float
    max_rank: float


@dataclass
class RankGraph:
    """A graph laid out for ranking.

    ``edges``: ``src, salt, dst, weight``, partitioned by ``(src, salt)``;
    ``state``: ``v, kind, salts``, partitioned by ``v``; ``n``: the N of the
    recurrence for the chosen mode; ``mode``, ``teleport``.
    """

    edges: DataFrame
    state: DataFrame
    n: int
    mode: str
    teleport: float
    partitions: int

    @property
    def spark(self) -> SparkSession:
        return self.state.sparkSession

    # -- steps --------------------------------------------------------------

    def initial_ranks(self) -> DataFrame:
        """``v, kind, salts, rank`` at the start: ``1/N`` (dead targets hold
        none under ``redistribute``)."""
        init = F.lit(1.0 / self.n) if self.n else F.lit(0.0)
        if self.mode == "redistribute":
            init = F.when(F.col("kind") == F.lit(DEAD), F.lit(0.0)).otherwise(init)
        return self.state.withColumn("rank", init)

    def ranks_from(self, table: DataFrame, key: str = "page", rank: str = "rank") -> DataFrame:
        """Vertex state with ranks taken from a saved ``key, rank`` table;
        vertices missing from it start at 0."""
        saved = table.select(F.col(key).alias("v"), F.col(rank).cast("double").alias("rank"))
        return self.state.join(saved, "v", "left").withColumn("rank", F.coalesce("rank", F.lit(0.0)))

    def _gather(self, ranks: DataFrame) -> DataFrame:
        sent = ranks.filter(F.col("salts") > 0).select(
            F.col("v").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("salts") - F.lit(1))).alias("salt"),
            "rank",
        )
        # The edges stay where they are: the sent ranks are shuffled to the
        # edges' (src, salt) partitions and hashed there, per partition. The
        # edge table is never broadcast or re-shuffled.
        met = self.edges.join(sent.hint("shuffle_hash"), ["src", "salt"])
        contributions = met.groupBy(F.col("dst").alias("v")).agg(
            F.sum(F.col("rank") * F.col("weight")).alias("c"))
        before = F.col("prev") if "prev" in ranks.columns else F.lit(None).cast("double")
        return (
            ranks.select("v", "kind", "salts", F.col("rank").alias("prev"), before.alias("prev2"))
            .join(contributions.hint("shuffle_hash"), "v", "left")
            .withColumn("c", F.coalesce("c", F.lit(0.0)))
        )

    def _metrics(self) -> list:
        """Aggregates observed while a step's table is written: the mass D
        the step needs, and the summary of the step before it (its ranks are
        this table's ``prev``, and the ones before those ``prev2``)."""
        a, n = self.teleport, self.n
        kind = F.col("kind")
        if self.mode == "vertex":
            mass = F.sum(F.when(kind != F.lit(LINKED), F.col("prev")))
        elif self.mode == "leak":
            mass = F.sum(F.when(kind == F.lit(DANGLING), F.col("prev")))
        else:
            mass = F.coalesce(F.sum(F.when(kind == F.lit(DANGLING), F.col("prev"))), F.lit(0.0)) + F.coalesce(
                F.sum(F.when(kind == F.lit(DEAD), F.lit(a / n) + F.lit(1 - a) * F.col("c"))), F.lit(0.0)
            )
        ranked = kind != F.lit(DEAD) if self.mode == "redistribute" else F.lit(True)
        return [
            F.coalesce(mass, F.lit(0.0)).alias("mass"),
            F.sum(F.when(ranked, F.col("prev"))).alias("rank_sum"),
            F.sum(F.when(ranked, F.abs(F.col("prev") - F.col("prev2")))).alias("l1_change"),
            F.max(F.when(ranked, F.col("prev"))).alias("max_rank"),
        ]

    def _apply(self, gathered: DataFrame, mass: float) -> DataFrame:
        a, n = self.teleport, self.n
        if self.mode == "redistribute":
            rank = F.when(F.col("kind") == F.lit(DEAD), F.lit(0.0)).otherwise(
                F.lit(a / n) + F.lit(1 - a) * F.col("c") + F.lit(mass / n)
            )
        else:
            rank = F.lit(a / n) + F.lit(1 - a) * (F.col("c") + F.lit(mass / n))
        return gathered.select("v", "kind", "salts", "prev", rank.alias("rank"))

    def step(self, ranks: DataFrame, step: int = 1) -> tuple[DataFrame, StepStats | None]:
        """One damped update of ``v, kind, salts, rank``, as one Spark job.

        The step's table is checkpointed; the mass it needs and the summary
        of the previous step are observed while it is written, so no second
        pass is made. Returns the new ranks (with the previous rank as
        ``prev``) and the previous step's stats (None for the first)."""
        checkpoint_dir(self.spark)
        observation = Observation(f"rank-step-{step}")
        gathered = self._gather(ranks).observe(observation, *self._metrics()).checkpoint(eager=True)
        m = observation.get
        prior = None
        if m.get("l1_change") is not None:
            prior = StepStats(step - 1, float(m["rank_sum"] or 0.0), float(m["l1_change"]),
                              float(m["max_rank"] or 0.0))
        return self._apply(gathered, float(m["mass"] or 0.0)), prior

    def stats(self, ranks: DataFrame, step: int) -> StepStats:
        """Sum, L1 change and maximum of the ranked vertices after a step."""
        out = self._ranked(ranks)
        row = out.agg(
            F.sum("rank").alias("s"),
            F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("l1"),
            F.max("rank").alias("m"),
        ).collect()[0]
        return StepStats(step, float(row["s"] or 0.0), float(row["l1"] or 0.0), float(row["m"] or 0.0))

    def _ranked(self, ranks: DataFrame) -> DataFrame:
        if self.mode == "redistribute":
            return ranks.filter(F.col("kind") != F.lit(DEAD))
        return ranks

    def run(self, iterations: int = 10, ranks: DataFrame | None = None, start_step: int = 0,
            on_step: Callable[[int, DataFrame], None] | None = None,
            tolerance: float | None = None, trace: bool = False) -> tuple[DataFrame, int, list[StepStats]]:
        """Run steps ``start_step+1 .. iterations``, or with ``tolerance``
        until a step's L1 change is below it. Returns the final ``v, kind,
        salts, prev, rank`` table, the number of its step, and per-step
        stats when ``trace`` or ``tolerance`` is set.

        A step's stats are observed during the next step's job, so a
        converged run has computed one step beyond the one it returns."""
        current = ranks if ranks is not None else self.initial_ranks()
        history: list[StepStats] = []
        done = start_step
        with fixed_layout(self.spark, self.partitions):
            for t in range(start_step + 1, iterations + 1):
                previous = current
                current, prior = self.step(current, t)
                if prior is not None and (trace or tolerance is not None):
                    history.append(prior)
                    if tolerance is not None and prior.l1_change < tolerance:
                        return previous, prior.step, history
                done = t
                if on_step is not None:
                    on_step(t, current)
            if (trace or tolerance is not None) and done > start_step:
                history.append(self.stats(current, done))
        return current, done, history

    def output(self, ranks: DataFrame, key: str = "page") -> DataFrame:
        """``key, rank`` of the ranked vertices."""
        return self._ranked(ranks).select(F.col("v").alias(key), "rank")


def _partitions(kinds: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    edges = kinds.agg(F.sum("out_degree")).first()[0] or 0
    return max(1, -(-edges // EDGES_PER_PARTITION))


def prepare_graph(edges: DataFrame, kinds: DataFrame, dead_links: str = "vertex", teleport: float = 0.15,
                  salt_edges: int = DEFAULT_SALT_EDGES, num_partitions: int | None = None) -> RankGraph:
    """Lay out ``edges(src, dst, weight, out_degree)`` and vertex
    ``kinds(v, kind)`` for ranking. Both tables are checkpointed once.

    The number of partitions follows from the number of edges, unless
    ``num_partitions`` sets it."""
    if dead_links not in MODES:
        raise ValueError(f"dead_links must be one of {MODES}")
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = _partitions(kinds, num_partitions)
    salts = F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(float(salt_edges))).cast("int"))
    with fixed_layout(spark, parts):
        return _lay_out(edges, kinds, salts, dead_links, teleport, parts)


def _lay_out(edges: DataFrame, kinds: DataFrame, salts, dead_links: str, teleport: float,
             parts: int) -> RankGraph:
    sizes = Observation("rank-graph-sizes")
    state = (
        kinds.select(
            "v",
            "kind",
            F.when(F.col("kind") == F.lit(LINKED), salts).otherwise(F.lit(0)).alias("salts"),
        )
        .repartition(parts, "v")
        .observe(sizes, F.count(F.when(F.col("kind") != F.lit(DEAD), 1)).alias("pages"),
                 F.count(F.when(F.col("kind") == F.lit(DEAD), 1)).alias("dead"))
        .checkpoint(eager=True)
    )
    counted = sizes.get
    pages = int(counted.get("pages") or 0)
    vertices = pages + int(counted.get("dead") or 0)
    n = vertices if dead_links == "vertex" else pages
    laid = edges.select(
        "src",
        F.pmod(F.xxhash64("dst"), salts.cast("long")).cast("int").alias("salt"),
        "dst",
        F.col("weight").cast("double").alias("weight"),
    ).repartition(parts, "src", "salt")
    return RankGraph(laid.checkpoint(eager=True), state, n, dead_links, teleport, parts)


def _adjacency_kinds(adj: DataFrame) -> DataFrame:
    pages = adj.select(
        F.col("page").alias("v"),
        F.when(F.size("links") > 0, F.lit(LINKED)).otherwise(F.lit(DANGLING)).alias("kind"),
        F.size("links").cast("long").alias("out_degree"),
    )
    dead = link_targets(adj).join(adj.select("page"), "page", "left_anti").select(
        F.col("page").alias("v"), F.lit(DEAD).alias("kind"), F.lit(0).cast("long").alias("out_degree")
    )
    return pages.unionByName(dead)


def adjacency_graph(adj: DataFrame, dead_links: str = "vertex", teleport: float = 0.15,
                    salt_edges: int = DEFAULT_SALT_EDGES, num_partitions: int | None = None,
                    materialize: bool = True) -> RankGraph:
    """Rank layout of an adjacency graph ``page, links`` (distinct links):
    each edge weighted ``1 / out_degree``. With ``materialize`` the graph is
    checkpointed first, so that however costly its derivation (HTML
    parsing), it runs once for the edge and vertex layouts."""
    if materialize:
        checkpoint_dir(adj.sparkSession)
        adj = adj.checkpoint(eager=True)
    edges = to_edges(adj).withColumn("weight", F.lit(1.0) / F.col("out_degree"))
    return prepare_graph(edges, _adjacency_kinds(adj), dead_links, teleport, salt_edges, num_partitions)


def matrix_graph(entries: DataFrame, teleport: float = 0.15, salt_edges: int = DEFAULT_SALT_EDGES,
                 num_partitions: int | None = None) -> RankGraph:
    """Rank layout of a stored matrix ``src, dst, weight`` whose rows with a
    null ``dst`` mark vertices without entries; the stored weights are used
    as given. Ids without entries are dangling."""
    # written once, with adaptive execution on: it splits the large partitions
    # of whatever joins the entries come from
    checkpoint_dir(entries.sparkSession)
    entries = entries.checkpoint(eager=True)
    nonempty = entries.filter(F.col("dst").isNotNull())
    degree = nonempty.groupBy("src").agg(F.count("*").alias("out_degree"))
    edges = nonempty.join(degree, "src")
    rows = entries.select(F.col("src").alias("v")).distinct()
    targets = nonempty.select(F.col("dst").alias("v")).distinct()
    linked = degree.select(F.col("src").alias("v"), F.lit(LINKED).alias("kind"), "out_degree")
    empty = rows.join(linked.select("v"), "v", "left_anti").select(
        "v", F.lit(DANGLING).alias("kind"), F.lit(0).cast("long").alias("out_degree"))
    dead = targets.join(rows, "v", "left_anti").select(
        "v", F.lit(DEAD).alias("kind"), F.lit(0).cast("long").alias("out_degree"))
    kinds = linked.unionByName(empty).unionByName(dead)
    return prepare_graph(edges, kinds, "vertex", teleport, salt_edges, num_partitions)


def pagerank(adj: DataFrame, iterations: int = 10, teleport: float = 0.15, dead_links: str = "vertex",
             salt_edges: int = DEFAULT_SALT_EDGES, materialize: bool = True) -> DataFrame:
    """Ranks ``page, rank`` after exactly ``iterations`` steps (no
    convergence test). An empty graph gives no rows. Pass
    ``materialize=False`` when ``adj`` is already checkpointed."""
    graph = adjacency_graph(adj, dead_links, teleport, salt_edges, materialize=materialize)
    if graph.n == 0:
        return graph.state.select(F.col("v").alias("page"), F.lit(0.0).alias("rank")).limit(0)
    final, _, _ = graph.run(iterations)
    return graph.output(final)


def pagerank_trace(adj: DataFrame, iterations: int = 10, teleport: float = 0.15,
                   dead_links: str = "vertex") -> list[StepStats]:
    """Per-step sum of ranks, L1 change and largest rank."""
    graph = adjacency_graph(adj, dead_links, teleport)
    if graph.n == 0:
        return []
    _, _, history = graph.run(iterations, trace=True)
    return history


def pagerank_until(adj: DataFrame, tolerance: float = 1e-10, max_steps: int = 200, teleport: float = 0.15,
                   dead_links: str = "vertex") -> tuple[DataFrame, int]:
    """Ranks after stepping until one step's L1 change is below
    ``tolerance`` (or ``max_steps``), and the number of steps taken."""
    graph = adjacency_graph(adj, dead_links, teleport)
    if graph.n == 0:
        return graph.state.select(F.col("v").alias("page"), F.lit(0.0).alias("rank")).limit(0), 0
    final, steps, _ = graph.run(max_steps, tolerance=tolerance)
    return graph.output(final), steps


def pagerank_matrix(entries: DataFrame, iterations: int = 10, teleport: float = 0.15,
                    salt_edges: int = DEFAULT_SALT_EDGES) -> DataFrame:
    """Ranks ``id, rank`` of a stored integer-keyed matrix, using its
    weights; ids without entries are dangling."""
    graph = matrix_graph(entries, teleport, salt_edges)
    if graph.n == 0:
        return graph.state.select(F.col("v").alias("id"), F.lit(0.0).alias("rank")).limit(0)
    final, _, _ = graph.run(iterations)
    return graph.output(final, key="id")


def pagerank_step(adj: DataFrame, ranks: DataFrame | None = None, teleport: float = 0.15,
                  dead_links: str = "vertex") -> DataFrame:
    """One damped update from a given ``page, rank`` table (uniform ranks
    when omitted), the unit from which a saved run resumes."""
    graph = adjacency_graph(adj, dead_links, teleport)
    if graph.n == 0:
        return graph.state.select(F.col("v").alias("page"), F.lit(0.0).alias("rank")).limit(0)
    start = graph.initial_ranks() if ranks is None else graph.ranks_from(ranks)
    with fixed_layout(graph.spark, graph.partitions):
        stepped, _ = graph.step(start)
    return graph.output(stepped)


def uniform_ranks(vertex_names: DataFrame, key: str = "page") -> DataFrame:
    """Every vertex at ``1/N``; no rows for an empty graph."""
    distinct = vertex_names.select(key).distinct()
    n = distinct.count()
    if n == 0:
        return distinct.withColumn("rank", F.lit(0.0)).limit(0)
    return distinct.withColumn("rank", F.lit(1.0 / n))


def rank_contributions(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, contribution``: each link carries its source's rank over
    the source's out-degree (an inner equi-join of edges and ranks)."""
    edges = to_edges(adj)
    return edges.join(ranks.select(F.col("page").alias("src"), "rank"), "src").select(
        "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def dangling_mass(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row: ``dangling_mass`` (rank on listed pages without links) and
    ``dead_mass`` (rank on targets that are not pages); 0 when none."""
    kinds = _adjacency_kinds(adj).select(F.col("v").alias("page"), "kind")
    joined = kinds.join(ranks.select("page", "rank"), "page", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == F.lit(DANGLING), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.coalesce(F.sum(F.when(F.col("kind") == F.lit(DEAD), F.col("rank"))), F.lit(0.0)).alias("dead_mass"),
    )

