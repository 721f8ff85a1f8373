"""PageRank that saves its state after every step and resumes after the
last completed one.

Layout of the state folder (on a file system shared by the cluster):

* ``ranks/step-NNNN/`` — the vertex table after step N (Parquet);
* ``completed/step-NNNN`` — an empty marker written only after the table of
  step N is complete, so a run killed while writing step N resumes from
  step N-1 and never skips or repeats a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgeline.operators import ranking
from ridgeline.session import list_dir, touch

_PREFIX = "step-"


def _step_name(step: int) -> str:
    return f"{_PREFIX}{step:04d}"


def completed_steps(spark, state_dir: str) -> int:
    """The last step whose state was saved completely (0 if none)."""
    names = [n for n in list_dir(spark, f"{state_dir}/completed") if n.startswith(_PREFIX)]
    return max((int(n[len(_PREFIX):]) for n in names), default=0)


def resumable_pagerank(adj: DataFrame, state_dir: str, iterations: int = 10, teleport: float = 0.15,
                       dead_links: str = "vertex", max_steps_this_run: int | None = None) -> DataFrame:
    """Ranks ``page, rank`` after ``iterations`` steps in total, continuing
    from whatever a previous run saved under ``state_dir``.

    ``max_steps_this_run`` bounds the work of one call (for jobs that run in
    limited windows); the ranks returned are then those of the last step
    done."""
    spark = adj.sparkSession
    graph = ranking.adjacency_graph(adj, dead_links, teleport)
    done = completed_steps(spark, state_dir)
    if done:
        saved = spark.read.parquet(f"{state_dir}/ranks/{_step_name(done)}")
        ranks = saved.repartition(graph.partitions, "v")
    else:
        ranks = graph.initial_ranks()
    target = iterations if max_steps_this_run is None else min(iterations, done + max_steps_this_run)
    if graph.n == 0:
        return graph.output(ranks.limit(0))

    def save(step: int, table: DataFrame) -> None:
        table.select("v", "kind", "salts", "rank").write.mode("overwrite").parquet(
            f"{state_dir}/ranks/{_step_name(step)}")
        touch(spark, f"{state_dir}/completed/{_step_name(step)}")

    final, _, _ = graph.run(target, ranks=ranks, start_step=done, on_step=save)
    return graph.output(final)
