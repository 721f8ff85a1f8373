"""Comparing the rows of large groups in bounded tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Finds which of the given rows are linked with one row.
Compare = Callable[[int, np.ndarray], np.ndarray]


def in_blocks(rows: DataFrame, key: str, id_col: str, blocks: str | Column) -> DataFrame:
    """Deal a group's rows over tasks so that every two rows meet in one.

    ``blocks`` says into how many parts a group is cut; a task gets two parts
    of one group, or the whole of a group that has one part. Adds the columns
    ``low`` and ``high`` and sorts each partition by group and task.
    """
    n = F.greatest(F.col(blocks) if isinstance(blocks, str) else blocks, F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(id_col), n).cast("int")
    others = F.when(n == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), n - 1), own))
    return (
        rows.withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("low", F.least("_own", "_other"))
        .withColumn("high", F.greatest("_own", "_other"))
        .drop("_own", "_other")
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high")
    )


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys``, over the bounds of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            new |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            now = tuple(c[a] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, linked: Compare) -> tuple[list[int], list[int]]:
    """Links that connect whatever is connected among ``n`` rows.

    Searches breadth first and compares a row only with rows that nothing has
    reached yet, so a group of close copies takes little more than one pass,
    while no link between two components is missed.
    """
    a: list[int] = []
    b: list[int] = []
    open_rows = np.arange(n)
    while len(open_rows) > 1:
        queue, open_rows = [int(open_rows[0])], open_rows[1:]
        while queue and len(open_rows):
            x = queue.pop()
            hit = linked(x, open_rows)
            found = open_rows[hit].tolist()
            if found:
                a += [x] * len(found)
                b += found
                queue += found
                open_rows = open_rows[~hit]
    return a, b
